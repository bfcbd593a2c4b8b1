"""Repetition measures against direct counting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from rows import documents

from tallyroll.llm.repetition import RepetitionRules, longest_repeats, measure, repetition


def common(a: list, b: list) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_longest_repeats_equal_all_pairs_of_suffixes():
    draw = random.Random(3)
    for _ in range(500):
        codes = [draw.randint(0, draw.choice([1, 3, 9])) for _ in range(draw.randint(0, 30))]
        expected = [max((common(codes[i:], codes[j:]) for j in range(len(codes)) if j != i), default=0)
                    for i in range(len(codes))]
        assert longest_repeats(np.array(codes, dtype=np.int64)).tolist() == expected


def test_repeated_windows_equal_counting_them():
    draw = random.Random(4)
    texts = [" ".join(draw.choices("abcd", k=draw.randint(0, 60))) for _ in range(300)]
    for text, found in zip(texts, measure(texts, RepetitionRules())):
        words = text.split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        held = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(5)}
        assert found["n_repeat_words"] == len(held)


def test_verdicts(spark):
    plain = " ".join(f"word{i}" for i in range(2000))
    passage = " ".join(f"p{i}" for i in range(150))
    docs = documents(spark, [plain, f"{passage}\n{plain}\n{passage}", "same line here now ok\n" * 30, "few",
                             None, "", "a b #*\n a b #*\n\n a b #*"])
    rows = {r["doc_id"]: r for r in repetition(docs).collect()}
    assert [rows[i]["kept"] for i in range(6)] == [True, False, False, False, False, False]
    assert not rows[1]["base_failed"] and rows[1]["longest_repeat"] == 150
    assert rows[2]["n_dup_lines"] == 29 and rows[2]["base_failed"]
    assert (rows[6]["n_words"], rows[6]["word_chars"], rows[6]["n_symbols"], rows[6]["n_dup_lines"]) == (6, 15, 6, 1)
    assert repetition(docs.limit(0)).count() == 0
