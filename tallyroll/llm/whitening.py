"""Whitening of embeddings: principal components scaled to unit variance.

The covariance matrix is never formed. ``eigen.leading_eigenpairs`` asks for its
products with a few vectors, and each product is one Spark job over the centred
vectors: every task multiplies its own blocks, and the partial results are added up per
dimension. Only matrices of one row per dimension reach Spark's driver.

Vectors hold whole numbers (see ``fixed_point``), so their sums, and each vector's
deviation from the mean, are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.eigen import leading_eigenpairs
from tallyroll.llm.storage import checkpointed

BLOCK_BYTES = 1 << 20
LARGEST_ENTRY = float(1 << 40)
EXACT = pa.decimal128(38, 0)


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """Each entry c as the whole number ``floor(scale * c) + offset``.

    Null if the vector is null or has a null, infinite, undefined or huge entry.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST_ENTRY, F.lit(False)))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)
    return F.when(usable, whole)


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors in the last column of a batch, one per row."""
    return batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(batch.num_rows, -1)


def summed(rows: DataFrame, part: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None],
           shape: tuple[int, int], kind: str = "double") -> np.ndarray:
    """Add up the matrices of one ``shape`` that ``part`` makes of each partition."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = part(batches)
        if values is not None:
            at = pa.array(np.arange(values.size, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([at, pa.array(values.ravel())], ["at", "value"])

    total = np.zeros(shape, dtype=np.int64 if kind == "long" else float)
    found = rows.mapInArrow(partial, f"at int, value {kind}").groupBy("at").agg(F.sum("value"))
    for at, value in found.collect():
        total.flat[at] = value
    return total


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: exact sums over ``n`` vectors, components as columns, their
    variances, and the variance of all dimensions together. ``identity_error`` is the
    largest entry by which the covariance of the whitened vectors misses the identity."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus the mean. Its whole part is taken off exactly, before any rounding."""
        whole, rest = np.divmod(self.sums, self.n)
        return (vectors - whole) - rest / self.n

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Sum over dimensions of ``(n * x - sum)`` squared, exactly."""
        off = vectors * self.n - self.sums
        if float(np.abs(off).max(initial=0)) ** 2 * off.shape[1] < 2.0 ** 62:
            return pa.array((off * off).sum(axis=1)).cast(EXACT)
        return pa.array([Decimal(int(s)) for s in (off.astype(object) ** 2).sum(axis=1)], EXACT)


def fit(vectors: DataFrame, vector_col: str, components: int) -> Whitening | None:
    """Learn a whitening from all ``vectors``; None without any variance or any row.

    Components without variance can't be scaled and are left out. The centred vectors are
    stored once in the shared checkpoint folder, in blocks, for the many passes.
    """
    rows = vectors.select(vector_col)
    size = rows.agg(F.max(F.size(vector_col))).first()[0]
    if not size:
        return None

    def sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = np.zeros((size, 2), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.stack([matrix(batch).sum(axis=0), np.full(size, batch.num_rows)], axis=1)
        return total

    total, counts = summed(rows, sums, (size, 2), "long").T
    plain = Whitening(int(counts[0]), total, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)

    def centred_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK_BYTES // (8 * size))
        for batch in batches:
            for begin in range(0, batch.num_rows, step):
                block = plain.centred(matrix(batch.slice(begin, step)))
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["block"])

    blocks = checkpointed(rows.mapInArrow(centred_blocks, "block binary"))

    def over_blocks(batches: Iterator[pa.RecordBatch], of_block: Callable) -> np.ndarray | None:
        total = None
        for batch in batches:
            for block in batch.column(0):
                values = of_block(np.frombuffer(block.as_buffer()).reshape(-1, size))
                total = values if total is None else total + values
        return total

    def covariance_times(directions: np.ndarray) -> np.ndarray:
        def product(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
            return over_blocks(batches, lambda block: block.T @ (block @ directions))
        return summed(blocks, product, directions.shape) / plain.n

    def squares(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        return over_blocks(batches, lambda block: (block * block).sum(axis=0)[:, None])

    total_variance = float(summed(blocks, squares, (size, 1)).sum() / plain.n)
    if total_variance <= 0:
        return None
    values, directions = leading_eigenpairs(covariance_times, size, components)
    varied = values > size * np.finfo(float).eps * total_variance
    values, directions = values[varied], directions[:, varied]
    scaled = directions / np.sqrt(values)

    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        def of_block(block: np.ndarray) -> np.ndarray:
            whitened = block @ scaled
            return whitened.T @ np.hstack([whitened, np.ones((len(block), 1))])
        return over_blocks(batches, of_block)

    found = summed(blocks, moments, (len(values), len(values) + 1)) / plain.n
    covariance = found[:, :-1] - np.outer(found[:, -1], found[:, -1])
    error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(plain.n, total, directions, values, total_variance, error)


def whitened(vectors: DataFrame, key_col: str, vector_col: str, components: int = 8) -> DataFrame:
    """Whitened coordinates of every vector: one row per vector and component.

    ``vector_col`` holds arrays of whole numbers. Null and empty vectors, vectors with a
    null entry, and vectors of another length than most have no row; repeated rows and
    keys are kept as they are. Other columns are ignored. Without a row or any variance
    the result is empty; components without variance are left out.

    Columns: the key, ``component`` from 1 by falling variance, ``n`` (number of vectors
    learned from), ``deviation`` (exact sum of squares of ``n * x - sum``), ``whitened``,
    ``explained`` (share of the whole variance) and ``identity_error``.
    """
    rows = vectors.select(F.col(key_col).alias("key"), F.col(vector_col).alias("vector")).filter(
        F.coalesce((F.size("vector") > 0) & F.forall("vector", lambda c: c.isNotNull()), F.lit(False)))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length")
    common = lengths.first()
    rows = rows.filter(F.size("vector") == (common["length"] if common else 0))
    model = fit(rows, "vector", components)
    key_type = dict(rows.dtypes)["key"]
    schema = f"key {key_type}, deviation decimal(38,0), coordinates array<double>"
    if model is None:
        model = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 1.0, 0.0)
        rows = rows.limit(0)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = model.components / np.sqrt(model.variances)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch)
            coordinates = model.centred(vectors) @ scaled
            starts = np.arange(batch.num_rows + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), model.deviations(vectors),
                 pa.ListArray.from_arrays(starts, coordinates.ravel())],
                ["key", "deviation", "coordinates"])

    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    spread = rows.mapInArrow(transform, schema).select(
        "key", "deviation", F.posexplode("coordinates").alias("at", "whitened"))
    return spread.select(
        F.col("key").alias(key_col), (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained.cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))
