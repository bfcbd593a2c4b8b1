"""Deterministic automata over bytes, compiled from small regular expressions.

A pattern may use literals, escapes (``\\x20``, ``\\.``), classes
(``[A-Za-z0-9_]``), groups, ``|``, ``?``, ``*``, ``+``, ``{m}``, ``{m,}`` and
``(?i:...)`` for letters in either case. ``compile_patterns`` turns a set of
patterns into one transition table by subset construction and then merges
states that no input can tell apart.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

ALPHABET = 256
ANY = frozenset(range(ALPHABET))
TOKEN = re.compile(rb"\\x[0-9A-Fa-f]{2}|\\.|\(\?i:|\{\d+(?:,\d*)?\}|\[(?:\\.|[^\]\\])+\]|.", re.DOTALL)


@dataclass(frozen=True)
class Automaton:
    """``rows[state][byte]`` is the next state. States from ``accepting`` on
    accept, and ``labels[state]`` names the patterns they accept. ``dead`` is
    the state that no input leaves, or -1."""

    rows: list[list[int]]
    start: int
    accepting: int
    labels: list[tuple[int, ...]]
    dead: int


def _byte(token: bytes) -> int:
    if token.startswith(b"\\x"):
        return int(token[2:], 16)
    return token[-1]


def _byte_class(token: bytes) -> frozenset[int]:
    items = re.findall(rb"\\x[0-9A-Fa-f]{2}|\\.|.", token[1:-1], re.DOTALL)
    members: set[int] = set()
    i = 0
    while i < len(items):
        if i + 2 < len(items) and items[i + 1] == b"-":
            members.update(range(_byte(items[i]), _byte(items[i + 2]) + 1))
            i += 3
        else:
            members.add(_byte(items[i]))
            i += 1
    return frozenset(members)


def parse(pattern: str) -> tuple:
    """The syntax tree: ("set", bytes), ("cat", parts), ("alt", parts), ("star", part)."""
    tokens = TOKEN.findall(pattern.encode())
    at = 0

    def alternatives(either_case: bool) -> tuple:
        nonlocal at
        options, parts = [], []
        while at < len(tokens) and tokens[at] != b")":
            token = tokens[at]
            at += 1
            if token == b"|":
                options.append(("cat", parts))
                parts = []
            elif token in (b"(", b"(?i:"):
                parts.append(alternatives(either_case or token == b"(?i:"))
                at += 1
            elif token == b"?":
                parts[-1] = ("alt", [parts[-1], ("cat", [])])
            elif token == b"*":
                parts[-1] = ("star", parts[-1])
            elif token == b"+":
                parts[-1] = ("cat", [parts[-1], ("star", parts[-1])])
            elif token[:1] == b"{" and len(token) > 1:
                low, _, high = token[1:-1].partition(b",")
                copies = [parts[-1]] * int(low)
                if token.endswith(b",}"):
                    copies.append(("star", parts[-1]))
                elif high:
                    copies += [("alt", [parts[-1], ("cat", [])])] * (int(high) - int(low))
                parts[-1] = ("cat", copies)
            else:
                members = _byte_class(token) if token[:1] == b"[" and len(token) > 1 \
                    else frozenset([_byte(token)])
                if either_case:
                    members |= {ord(f(chr(b))) for b in members if b < 128
                                for f in (str.lower, str.upper)}
                parts.append(("set", members))
        options.append(("cat", parts))
        return options[0] if len(options) == 1 else ("alt", options)

    return alternatives(False)


def reverse(tree: tuple) -> tuple:
    """The tree that matches the same strings read backwards."""
    kind, body = tree
    if kind == "set":
        return tree
    if kind == "star":
        return (kind, reverse(body))
    parts = [reverse(part) for part in body]
    return (kind, parts[::-1] if kind == "cat" else parts)


def compile_trees(trees: list[tuple], anywhere: bool) -> Automaton:
    """One minimal automaton for all ``trees``; with ``anywhere`` a match may start at any byte."""
    moves: list[list[tuple[frozenset[int] | None, int]]] = [[]]

    def new_state() -> int:
        moves.append([])
        return len(moves) - 1

    def add(tree: tuple, begin: int) -> int:
        kind, body = tree
        if kind == "cat":
            for part in body:
                begin = add(part, begin)
            return begin
        end = new_state()
        if kind == "set":
            moves[begin].append((body, end))
        elif kind == "alt":
            for part in body:
                moves[add(part, begin)].append((None, end))
        else:
            loop = new_state()
            moves[begin].append((None, loop))
            moves[add(body, loop)].append((None, loop))
            moves[loop].append((None, end))
        return end

    finals: dict[int, int] = {}
    for label, tree in enumerate(trees):
        entry = new_state()
        moves[0].append((None, entry))
        finals[add(tree, entry)] = label
    if anywhere:
        moves[0].append((ANY, 0))

    def closure(states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for members, target in moves[todo.pop()]:
                if members is None and target not in found:
                    found.add(target)
                    todo.append(target)
        return frozenset(found)

    subsets = {closure({0}): 0}
    table: list[list[int]] = []
    for subset in (queue := list(subsets)):
        targets: list[set[int]] = [set() for _ in range(ALPHABET)]
        for state in subset:
            for members, target in moves[state]:
                for byte in members or ():
                    targets[byte].add(target)
        row, seen = [], {}
        for target in map(frozenset, targets):
            if target not in seen:
                closed = closure(set(target))
                if closed not in subsets:
                    subsets[closed] = len(subsets)
                    queue.append(closed)
                seen[target] = subsets[closed]
            row.append(seen[target])
        table.append(row)
    labels = [tuple(sorted(finals[s] for s in subset if s in finals)) for subset in subsets]
    return _minimised(np.array(table), labels)


def _minimised(table: np.ndarray, labels: list[tuple[int, ...]]) -> Automaton:
    """Merge equivalent states by partition refinement; put accepting states last."""
    ranks = {label: i for i, label in enumerate(sorted(set(labels), key=lambda x: (x != (), x)))}
    block = np.array([ranks[label] for label in labels])
    while True:
        signature = np.column_stack([block, block[table]])
        _, first, refined = np.unique(signature, axis=0, return_index=True, return_inverse=True)
        refined = refined.reshape(-1)
        if len(first) == len(np.unique(block)):
            break
        block = refined
    rows = refined[table[first]].tolist()
    merged = [labels[i] for i in first]
    accepting = next((i for i, label in enumerate(merged) if label), len(merged))
    dead = next((i for i, row in enumerate(rows) if not merged[i] and set(row) == {i}), -1)
    return Automaton(rows, int(refined[0]), accepting, merged, dead)
