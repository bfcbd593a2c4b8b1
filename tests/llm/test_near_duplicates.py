"""Near-duplicate groups against all pairs of fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F
from rows import documents

from tallyroll.llm.components import components
from tallyroll.llm.near_duplicates import (
    close_links,
    drop_near_duplicates,
    near_duplicate_groups,
    signed,
    simhash,
)


def slow_groups(nodes, linked):
    """Least member of each node's component, by merging pairs."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_fingerprint_counts_every_shingle():
    words = "a B c a b c  a\tb d".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    bits = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    assert simhash("a B c a b c  a\tb d", 3) == bits
    assert simhash("One two", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash(None, 3) == simhash(" \n", 3) == 0


@pytest.mark.parametrize("max_bits", [2, 4])
def test_links_connect_what_all_pairs_connect(spark, max_bits):
    draw = random.Random(max_bits)
    prints = set()
    while len(prints) < 600:
        value = draw.choice(sorted(prints)) if prints and draw.random() < 0.8 else draw.getrandbits(64)
        for _ in range(draw.randint(1, 2 * max_bits)):
            value ^= 1 << draw.randrange(64)
        prints.add(value)
    of = dict(enumerate(sorted(prints)))
    rows = spark.createDataFrame([(i, signed(v)) for i, v in of.items()], "id long, fingerprint long")
    found = {r["node"]: r["root"] for r in components(close_links(rows, max_bits), "id", "other").collect()}
    expected = slow_groups(list(of), lambda a, b: (of[a] ^ of[b]).bit_count() <= max_bits)
    assert {i: found.get(i, i) for i in of} == expected


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, 500 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    roots = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r["root"] for r in roots} == {100, 500} and len(roots) == 60 + 49


def test_copies_and_texts_without_words(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = documents(spark, [text, "other words here entirely", text.upper(), None, " ", text])
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert groups == {0: 0, 1: 1, 2: 0, 3: 3, 4: 3, 5: 0}
    kept = drop_near_duplicates(docs.union(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3]
    assert kept.columns == docs.columns
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert drop_near_duplicates(docs.withColumn("doc_id", F.lit(None).cast("long"))).count() == 6


def test_every_group_keeps_a_document_when_an_id_has_two_texts(spark):
    one, two = (" ".join(f"{word}{i}" for i in range(40)) for word in ("river", "stone"))
    docs = spark.createDataFrame([(1, one), (5, one), (5, two), (9, two)], "doc_id long, text string")
    assert {r["text"] for r in drop_near_duplicates(docs).collect()} == {one, two}
