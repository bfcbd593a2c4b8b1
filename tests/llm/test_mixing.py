"""Mixing: expected totals meet the targets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyroll.llm.mixing import copies_of, mix, mixed

TOPICS = {"law": "court judge appeal statute verdict", "sea": "harbour vessel anchor tide captain"}
SHARED = "the of and to in was with from".split()


@pytest.fixture(scope="module")
def corpus(spark):
    """Two topics, three to one, and texts on both."""
    draw, docs, labels = random.Random(2), [], []
    for i in range(800):
        topic = "law" if i % 4 else "sea"
        words = draw.choices(SHARED, k=30) + draw.choices(TOPICS[topic].split(), k=8)
        draw.shuffle(words)
        docs.append((i, " ".join(words), "clash"))
        labels.append((i, topic))
    docs += [(900, None, ""), (901, "", None)]
    return (spark.createDataFrame(docs, "doc_id long, text string, tokens string"),
            spark.createDataFrame(labels[:400], "doc_id long, domain string"))


def test_totals_meet_targets(corpus):
    rated, domains = mix(*corpus, {"law": 1.0, "sea": 1.0}, total_tokens=20_000)
    rated = rated.cache()
    assert domains == ("law", "sea") and rated.count() == 802
    for uses in ("rate", "copies"):
        totals = rated.agg(*[F.sum(F.col("n_tokens") * F.col(uses) * F.col("membership")[i])
                             for i in (0, 1)]).first()
        assert list(totals) == pytest.approx([10_000, 10_000], rel=0.01 if uses == "rate" else 0.1)
    assert rated.filter("rate < 0").count() == 0


def test_mixed_rows_keep_their_columns(corpus):
    docs, labels = corpus
    rows = mixed(docs, labels, {"law": 1.0})
    assert rows.columns == docs.columns
    kept = {r["doc_id"] for r in rows.collect()}
    assert kept & set(range(800)) == {i for i in range(800) if i % 4}


def test_nothing_to_aim_at_uses_every_document_once(corpus):
    docs, labels = corpus
    for known, targets in ((labels, {"unknown": 1.0}), (labels.limit(0), {"law": 1.0})):
        rows = mixed(docs, known, targets)
        assert rows.count() == rows.select("doc_id").distinct().count() == 802
    assert mixed(docs.limit(0), labels, {"law": 1.0}).count() == 0


def test_targets_without_labels_are_left_out(corpus):
    docs, labels = corpus
    kept = {r["doc_id"] for r in mixed(docs, labels, {"law": 0.9, "unknown": 0.1}).collect()}
    assert kept & set(range(800)) == {i for i in range(800) if i % 4}


def test_copies_of_a_dominant_unwanted_domain_meet_its_target(spark):
    draw, docs, labels = random.Random(4), [], []
    for i in range(6000):
        topic = "sea" if i % 6 else "law"
        docs.append((i, " ".join(draw.choices(SHARED, k=12) + draw.choices(TOPICS[topic].split(), k=8))))
        labels.append((i, topic))
    rated, domains = mix(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(labels, "doc_id long, domain string"),
                         {"law": 0.9, "sea": 0.1})
    rated = rated.cache()
    assert 0 < rated.agg(F.min("rate")).first()[0] < 0.05
    for uses in ("rate", "copies"):
        law, sea = rated.agg(*[F.sum(F.col("n_tokens") * F.col(uses) * F.col("membership")[i])
                               for i in (0, 1)]).first()
        assert sea / (law + sea) == pytest.approx(0.1, rel=0.02 if uses == "rate" else 0.2)


def test_targets_out_of_reach_end_with_a_warning(spark):
    """All texts look alike, so no rates can tell the domains apart."""
    docs = spark.createDataFrame([(i, "the same words") for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, "law" if i % 3 else "sea") for i in range(60)], "doc_id long, domain string")
    with pytest.warns(UserWarning, match="off by up to"):
        rated, _ = mix(docs, labels, {"law": 0.1, "sea": 0.9})
    assert rated.select("rate").distinct().count() == 1


def test_mean_copies_equal_the_rate(spark):
    ids = spark.range(40000)
    for rate in (0.03, 0.97, 1.0, 1.04, 2.5):
        mean = ids.select(F.avg(copies_of(F.lit(rate), F.col("id")))).first()[0]
        assert mean == pytest.approx(rate, abs=0.006)
