"""Benchmark leaks: whole, reordered and partial passages."""

from __future__ import annotations

import random
import time

from rows import documents

from tallyroll.llm.contamination import Benchmark, contamination, drop_contaminated, tiles

ITEM = ("A ferry left the northern harbour shortly before noon. Its captain had never sailed this "
        "route in winter! How many hours does the crossing take if the wind turns west?")
FIRST, SECOND, THIRD = ITEM.split(". ")[0], ITEM.split(". ")[1].split("! ")[0], ITEM.split("! ")[1]
FILLER = "nothing of this sort was ever written by anybody in our quiet town "


def test_tiles_are_greedy_and_do_not_overlap():
    # b c d e f occurs in the text; the longer run a..f wins and leaves only g h i.
    item, text = [1, 2, 3, 4, 5, 6, 7, 8, 9], [7, 8, 9, 0, 1, 2, 3, 4, 5, 6, 0, 2, 3, 4]
    seeds = [(a, b) for a in range(7) for b in range(12) if item[a:a + 3] == text[b:b + 3]
             and not (a and b and item[a - 1] == text[b - 1])]
    assert sorted(tiles(item, text, seeds, 3)) == [(0, 4, 6), (6, 0, 3)]


def test_reordered_passages_are_caught_and_clean_texts_are_not(spark):
    benchmark = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, "too short"), (3, None)],
                                      "item_id long, text string")
    docs = documents(spark, [
        FILLER + ITEM.upper() + FILLER, f"{THIRD} {FILLER} {FIRST}; {FILLER} {SECOND}",
        FILLER * 3, FIRST + " " + FILLER, None, "", "too short"])
    for block_chars in (10_000, 60):
        rows = {r["doc_id"]: r for r in contamination(docs, benchmark, block_chars=block_chars).collect()}
        assert [i for i in rows if rows[i]["contaminated"]] and sorted(
            i for i in rows if rows[i]["contaminated"]) == [0, 1]
        assert rows[0]["items"] == [1] and rows[0]["coverage"] == 1.0
        assert 0 < rows[3]["coverage"] < 0.5
        kept = drop_contaminated(docs, benchmark, block_chars=block_chars)
        assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert contamination(docs, benchmark.limit(0)).filter("contaminated").count() == 0
    assert contamination(docs.limit(0), benchmark).count() == 0


def slow_coverage(item, text, least):
    """Share of the item's words under tiles, found by comparing all positions anew for each tile."""
    item_free, text_free = [True] * len(item), [True] * len(text)
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                size = 0
                while (a + size < len(item) and b + size < len(text) and item[a + size] == text[b + size]
                       and item_free[a + size] and text_free[b + size]):
                    size += 1
                best = max(best, (size, -a, -b))
        size, a, b = best[0], -best[1], -best[2]
        if size < least:
            return item_free.count(False) / len(item)
        item_free[a:a + size] = text_free[b:b + size] = [False] * size


def test_coverage_equals_tiling_by_full_comparison():
    draw = random.Random(8)
    for _ in range(150):
        words = ["a", "b", "c", "d"][:draw.randint(1, 4)]
        item = draw.choices(words, k=draw.randint(3, 14))
        text = draw.choices([*words, "x"], k=draw.randint(0, 25))
        found = dict(Benchmark([(1, " ".join(item))], 3).coverage(" ".join(text)))
        assert found.get(1, 0.0) == slow_coverage(item, text, 3), (item, text)


def test_repetitive_texts_are_quick():
    begin = time.monotonic()
    assert Benchmark([(1, "ha " * 200)], 5).coverage("ha " * 32_000) == [(1, 1.0)]
    assert time.monotonic() - begin < 8


def test_rows_that_share_an_id_stay_apart_however_large_the_benchmark(spark):
    benchmark = spark.createDataFrame([(1, ITEM), (2, FILLER)], "item_id long, text string")
    docs = spark.createDataFrame([(None, ITEM), (None, "clean"), (5, FILLER), (5, None)], "doc_id long, text string")
    for block_chars in (10_000, 60):
        found = contamination(docs, benchmark, block_chars=block_chars).collect()
        assert sorted((r["doc_id"] or 0, r["items"]) for r in found) == [(0, []), (0, [1]), (5, []), (5, [2])]
