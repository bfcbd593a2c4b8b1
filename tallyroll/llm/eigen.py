"""Leading eigenpairs of a symmetric matrix that is known only through its products.

Block Jacobi-Davidson: the search space grows by approximate solutions of the
projected correction equations, which MINRES solves for all unfinished pairs side by
side, so that one product with a block of vectors serves all of them. Rayleigh-Ritz on
the search space gives the next estimates. A pair is locked once its residual has
reached double precision; it stays in the space and is corrected no further.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

FIRST_BLOCK = 3  # starting vectors per wanted pair
LARGEST_SPACE = 8  # vectors of the search space per wanted pair, before a restart
INNER_STEPS = 3
MOST_CYCLES = 200


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, one per column, after ``steps`` steps."""
    norm = np.linalg.norm(right, axis=0)
    shape = right.shape
    basis, before = right / np.where(norm > 0, norm, 1), np.zeros(shape)
    move, move_before, solution = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    cosine = cosine_before = np.ones(shape[1])
    sine = sine_before = off_diagonal = np.zeros(shape[1])
    left_over = norm
    for _ in range(steps):
        image = product(basis)
        diagonal = (basis * image).sum(axis=0)
        following = image - diagonal * basis - off_diagonal * before
        following_norm = np.linalg.norm(following, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations.
        first = sine_before * off_diagonal
        second = sine * diagonal + cosine_before * cosine * off_diagonal
        third = cosine * diagonal - cosine_before * sine * off_diagonal
        length = np.hypot(third, following_norm)
        length = np.where(length > 0, length, 1)
        cosine_before, sine_before = cosine, sine
        cosine, sine = third / length, following_norm / length
        move_before, move = move, (basis - first * move_before - second * move) / length
        solution = solution + cosine * left_over * move
        left_over = -sine * left_over
        before, basis = basis, following / np.where(following_norm > 0, following_norm, 1)
        off_diagonal = following_norm
    return solution


def new_directions(vectors: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Orthonormal columns for what ``vectors`` add to the orthonormal ``space``."""
    room = len(space) - space.shape[1]
    for _ in range(2):
        vectors = vectors - space @ (space.T @ vectors)
        vectors = np.linalg.qr(vectors)[0]
    return vectors[:, :room]


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a ``size`` by ``size`` positive semidefinite matrix with a
    block of columns. Residuals end below a few rounding errors of the largest
    eigenvalue. Fewer pairs come back if the matrix is smaller than ``wanted``.
    """
    wanted = min(wanted, size)
    start = np.random.default_rng(0).standard_normal((size, min(size, FIRST_BLOCK * wanted)))
    space = np.linalg.qr(start)[0]
    images = product(space)
    precision = 8 * np.sqrt(size) * np.finfo(float).eps
    for _ in range(MOST_CYCLES):
        inner = space.T @ images
        values, turns = np.linalg.eigh((inner + inner.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        space, images = space @ turns, images @ turns
        found = space[:, :wanted]
        residuals = images[:, :wanted] - found * values[:wanted]
        unfinished = np.flatnonzero(np.linalg.norm(residuals, axis=0) > precision * abs(values[0]))
        if not len(unfinished):
            return values[:wanted], found
        if space.shape[1] + len(unfinished) > max(LARGEST_SPACE, FIRST_BLOCK + 1) * wanted:
            space, images = space[:, :2 * wanted], images[:, :2 * wanted]

        def outside(vectors: np.ndarray, found: np.ndarray = found) -> np.ndarray:
            return vectors - found @ (found.T @ vectors)

        def corrected(vectors: np.ndarray, shift: np.ndarray = values[unfinished]) -> np.ndarray:
            vectors = outside(vectors)
            return outside(product(vectors) - shift * vectors)

        steps = minres(corrected, -outside(residuals[:, unfinished]), INNER_STEPS)
        added = new_directions(steps, space)
        if added.shape[1]:
            space, images = np.hstack([space, added]), np.hstack([images, product(added)])
        else:  # The space is whole: only rounding errors in the images are left.
            images = product(space)
    raise ArithmeticError(f"{len(unfinished)} eigenpairs did not reach double precision")
