"""Benchmark decontamination by greedy string tiling.

Texts are compared as sequences of lower-case words of letters and digits, so
punctuation and line breaks don't matter. Every run of ``min_match`` words is a
seed. Documents are joined to the benchmark items with which they share a seed.
For each such pair, the longest run of words that both hold and that no earlier
tile covers becomes the next tile, until no run of ``min_match`` words is left.
Tiles may lie in any order, so a passage whose sentences were moved around or
scattered is still caught. A document is contaminated if tiles cover at least
``min_coverage`` of the words of one item.

Seeds are found with Karp-Rabin rolling hashes, on whole arrays in numpy, and
tiles confirm them word by word.

The benchmark goes to the workers in blocks of bounded size, one pass over the
documents for each. Items of fewer than ``min_match`` words say too little to
be recognised and match nothing, and so do null texts. Repeated items count
once per id.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tallyroll.llm.storage import pieces

WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)
BLOCK_CHARS = 16_000_000
UNKNOWN = 0  # the code of words that no item has; no seed contains it
START = -1  # stands for the word before an item's first


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every window of ``size`` codes, modulo 2**64."""
    count = len(codes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        hashes = hashes * BASE + codes[i:i + count]
    return hashes


def tiles(item: Sequence[int], text: Sequence[int], seeds: list[tuple[int, int]],
          min_match: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (item position, text position, length) of every tile.

    ``seeds`` are the (item, text) positions where runs begin: ``min_match`` words agree by
    hash, and the words before them differ.
    """
    runs = []
    for a, b in seeds:
        size = 0
        while a + size < len(item) and b + size < len(text) and item[a + size] == text[b + size]:
            size += 1
        if size >= min_match:
            runs.append((-size, a, b))
    heapq.heapify(runs)
    item_used, text_used = bytearray(len(item)), bytearray(len(text))
    found = []
    while runs:
        size, a, b = heapq.heappop(runs)
        size = -size
        taken = [item_used[a + i] or text_used[b + i] for i in range(size)]
        if not any(taken):
            item_used[a:a + size] = text_used[b:b + size] = b"\x01" * size
            found.append((a, b, size))
            continue
        begin = None
        for i, used in enumerate([*taken, True]):
            if not used and begin is None:
                begin = i
            elif used and begin is not None:
                if i - begin >= min_match:
                    heapq.heappush(runs, (begin - i, a + begin, b + begin))
                begin = None
    return found


class Benchmark:
    """Items as word codes, with an index from seed hashes to their positions.

    Positions are grouped by the word before them. A text's seed is paired only with those
    after another word, where a run begins; the words of a repetitive text then don't meet
    every repetition of an item.
    """

    def __init__(self, items: Sequence[tuple[object, str | None]], min_match: int) -> None:
        self.min_match = min_match
        self.codes: dict[str, int] = {}
        self.items: list[tuple[object, np.ndarray]] = []
        self.index: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(dict)
        for item_id, text in items:
            words = [self.codes.setdefault(word, len(self.codes) + 1) for word in words_of(text)]
            codes = np.array(words, dtype=np.uint64)
            for at, seed in enumerate(window_hashes(codes, min_match).tolist()):
                before = words[at - 1] if at else START
                self.index[seed].setdefault(before, []).append((len(self.items), at))
            self.items.append((item_id, codes))
        self.seeds = np.array(sorted(self.index), dtype=np.uint64)

    def coverage(self, text: str | None) -> list[tuple[object, float]]:
        """(item id, covered share of its words) for every item that shares a seed."""
        words = words_of(text)
        codes = np.array(list(map(self.codes.get, words, repeat(UNKNOWN))), dtype=np.uint64)
        hashes = window_hashes(codes, self.min_match)
        if not len(hashes) or not len(self.seeds):
            return []
        near = self.seeds[np.minimum(np.searchsorted(self.seeds, hashes), len(self.seeds) - 1)]
        shared = defaultdict(list)
        for at in np.flatnonzero(near == hashes).tolist():
            here = int(codes[at - 1]) if at else UNKNOWN
            for before, places in self.index[int(hashes[at])].items():
                if before != here:
                    for item, position in places:
                        shared[item].append((position, at))
        if not shared:
            return []
        text_codes = codes.tolist()
        found = []
        for item, seeds in shared.items():
            item_id, item_codes = self.items[item]
            covered = sum(size for _, _, size in
                          tiles(item_codes.tolist(), text_codes, seeds, self.min_match))
            if covered:
                found.append((item_id, covered / len(item_codes)))
        return found


def benchmark_blocks(benchmark: DataFrame, block_chars: int, item_id_col: str,
                     item_text_col: str) -> list[Broadcast]:
    """The distinct items as broadcast lists of (id, text), about ``block_chars`` characters each."""
    items = benchmark.select(F.col(item_id_col).alias("item"),
                             F.col(item_text_col).cast("string").alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast([tuple(row) for row in items.filter(block == i).collect()])
            for i in range(blocks)]


def contamination(docs: DataFrame, benchmark: DataFrame, min_match: int = 5,
                  min_coverage: float = 0.5, block_chars: int = BLOCK_CHARS,
                  id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """One row per document: id, ``contaminated``, ``coverage`` (of the most covered item)
    and ``items`` (ids of all items covered by ``min_coverage`` or more, in order)."""
    item_type = benchmark.schema[item_id_col].dataType
    hit_type = pa.list_(to_arrow_type(item_type))
    picked = docs.select(F.col(id_col).alias("id"), F.lit(0.0).alias("coverage"),
                         F.array().cast(f"array<{item_type.simpleString()}>").alias("items"),
                         F.col(text_col).cast("string").alias("text"))

    def with_block(rows: DataFrame, block: Broadcast) -> DataFrame:
        """Every row with its best coverage and items so far."""
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Benchmark(block.value, min_match)
            for batch in pieces(batches):
                found = [index.coverage(text.as_py()) for text in batch.column(3)]
                best = [max([before, *(share for _, share in one)])
                        for before, one in zip(batch.column(1).to_pylist(), found)]
                hits = [before + [item for item, share in one if share >= min_coverage]
                        for before, one in zip(batch.column(2).to_pylist(), found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(best, pa.float64()), pa.array(hits, hit_type), batch.column(3)],
                    ["id", "coverage", "items", "text"])

        return rows.mapInArrow(search, rows.schema)

    found = reduce(with_block, benchmark_blocks(benchmark, block_chars, item_id_col, item_text_col), picked)
    return found.select(F.col("id").alias(id_col), (F.size("items") > 0).alias("contaminated"),
                        "coverage", F.array_sort(F.array_distinct("items")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_match: int = 5,
                      min_coverage: float = 0.5, block_chars: int = BLOCK_CHARS,
                      text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item. Rows stay where they are."""
    at = docs.columns.index(text_col)

    def without(rows: DataFrame, block: Broadcast) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Benchmark(block.value, min_match)
            for batch in pieces(batches):
                clean = [all(share < min_coverage for _, share in index.coverage(text.as_py()))
                         for text in batch.column(at)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return rows.mapInArrow(keep, docs.schema)

    return reduce(without, benchmark_blocks(benchmark, block_chars, item_id_col, item_text_col), docs)
