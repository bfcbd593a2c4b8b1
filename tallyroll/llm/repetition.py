"""Quality rules on repetition inside a text, by suffix array.

The suffixes of a text's word sequence are sorted, many texts at a time, by
prefix doubling in numpy. The longest common prefix of neighbours in that order
gives, for every word, the longest repeated substring that starts there: the
deepest prefix interval that holds its suffix. The union of those spans is the
repeated part of the text. A text is kept unless too much of it is repeated or
one passage of it that occurs twice is too long.

Words are runs of characters other than the six ASCII blanks. Null, empty and
blank texts have no words and fail the rule on the least number of words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.storage import pieces

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WORDS_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class RepetitionRules:
    """A text fails with fewer than ``min_words`` words, more than ``max_repeated`` percent of
    its words in repeated windows of ``window`` words, more than ``max_covered`` percent of its
    characters in repeated substrings of at least ``window`` words, or a repeated substring of
    more than ``max_repeat`` words."""

    min_words: int = 10
    window: int = 5
    max_repeated: int = 20
    max_covered: int = 20
    max_repeat: int = 100


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of ``codes``, and per power of two the rank of each suffix by so many codes."""
    count = len(codes)
    _, first, sizes = np.unique(codes, return_inverse=True, return_counts=True)
    begins = np.cumsum(sizes) - sizes
    rank = begins[first].astype(np.int64)
    levels = [rank]
    active = np.flatnonzero(sizes[first] > 1)
    step = 1
    while len(active):
        after = active + step
        following = np.where(after < count, rank[np.minimum(after, count - 1)] + 1, 0)
        key = rank[active] * (count + 1) + following
        order = np.argsort(key)
        key, active = key[order], active[order]
        old = rank[active]
        at = np.arange(len(active))
        new_key = np.concatenate(([True], key[1:] != key[:-1]))
        new_old = np.concatenate(([True], old[1:] != old[:-1]))
        key_begin = np.maximum.accumulate(np.where(new_key, at, 0))
        old_begin = np.maximum.accumulate(np.where(new_old, at, 0))
        rank = rank.copy()
        rank[active] = old + key_begin - old_begin
        levels.append(rank)
        alone = new_key & np.concatenate((new_key[1:], [True]))
        active = active[~alone]
        step *= 2
    suffixes = np.empty(count, dtype=np.int64)
    suffixes[rank] = np.arange(count)
    return suffixes, levels


def longest_repeats(codes: np.ndarray) -> np.ndarray:
    """Per position, the length of the longest substring from there that occurs elsewhere too."""
    count = len(codes)
    if count < 2:
        return np.zeros(count, dtype=np.int64)
    suffixes, levels = suffix_order(codes)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(count - 1, dtype=np.int64)
    for power in range(len(levels) - 1, -1, -1):
        rank, size = levels[power], 1 << power
        inside = (left < count) & (right < count)
        same = inside & (rank[np.minimum(left, count - 1)] == rank[np.minimum(right, count - 1)])
        common += size * same
        left += size * same
        right += size * same
    longest = np.zeros(count, dtype=np.int64)
    longest[suffixes[:-1]] = common
    longest[suffixes[1:]] = np.maximum(longest[suffixes[1:]], common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, count: int) -> np.ndarray:
    """Whether each position lies in one of the spans."""
    change = np.bincount(starts, minlength=count + 1)
    change -= np.bincount(starts + lengths, minlength=count + 1)
    return np.cumsum(change[:count]) > 0


def measure(texts: Sequence[str | None], rules: RepetitionRules) -> Iterator[dict]:
    """The measures of each text, in order; texts are sorted together up to a number of words."""
    begin = size = 0
    words = []
    for i, text in enumerate(texts):
        words.append((text or "").encode().split())
        size += len(words[-1])
        if size >= WORDS_AT_ONCE or i + 1 == len(texts):
            yield from _measure_together(texts[begin:i + 1], words, rules)
            begin, size, words = i + 1, 0, []


def _measure_together(texts: Sequence[str | None], words: list[list[bytes]],
                      rules: RepetitionRules) -> Iterator[dict]:
    # Texts share no code, so no repeat spans two of them.
    codes: list[int] = []
    used = 0
    for one in words:
        seen: dict[bytes, int] = {}
        codes += [seen.setdefault(word, used + len(seen)) for word in one]
        used += len(seen)
    count = len(codes)
    longest = longest_repeats(np.array(codes, dtype=np.int64))
    starts = np.flatnonzero(longest >= rules.window)
    in_window = covered(starts, np.full(len(starts), rules.window), count)
    in_repeat = covered(starts, longest[starts], count)
    sizes = np.fromiter((len(word) for one in words for word in one), np.int64, count)
    at = 0
    for text, one in zip(texts, words):
        part = slice(at, at + len(one))
        at += len(one)
        text = text or ""
        lines = [line for line in text.split("\n") if line.strip(BLANKS)]
        n_words, n_repeat = len(one), int(in_window[part].sum())
        chars = int(sizes[part].sum())
        share = 100.0 * int(sizes[part][in_repeat[part]].sum()) / max(chars, 1)
        longest_repeat = int(longest[part].max(initial=0))
        failed = n_words < rules.min_words or 100 * n_repeat > rules.max_repeated * n_words
        yield {"n_words": n_words,
               "word_chars": len(text) - sum(map(text.count, BLANKS)),
               "n_symbols": sum(map(text.count, SYMBOLS)),
               "n_dup_lines": len(lines) - len(set(lines)),
               "n_repeat_words": n_repeat,
               "base_failed": failed,
               "kept": not (failed or share > rules.max_covered
                            or longest_repeat > rules.max_repeat),
               "repeated_percent": share,
               "longest_repeat": longest_repeat}


MEASURES = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(),
            "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(), "base_failed": pa.bool_(),
            "kept": pa.bool_(), "repeated_percent": pa.float64(), "longest_repeat": pa.int64()}
MEASURES_SQL = {pa.int64(): "bigint", pa.bool_(): "boolean", pa.float64(): "double"}


def repetition(docs: DataFrame, rules: RepetitionRules = RepetitionRules(),
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measures and whether it is ``kept``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = list(measure(batch.column(1).to_pylist(), rules))
            columns = [pa.array([row[name] for row in rows], kind)
                       for name, kind in MEASURES.items()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *MEASURES])

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    fields = [f"id {picked.schema['id'].dataType.simpleString()}",
              *(f"{name} {MEASURES_SQL[kind]}" for name, kind in MEASURES.items())]
    return picked.mapInArrow(apply, ", ".join(fields)).withColumnRenamed("id", id_col)
