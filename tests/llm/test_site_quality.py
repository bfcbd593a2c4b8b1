"""Quality posteriors: the text decides where it is clear, the site where it isn't."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyroll.llm.site_quality import document_quality

WORDS = "river stone house garden winter letter market bridge window morning".split()


def corpus(spark, rows: int):
    """Good prose on site a, junk on site b, and a mix on small sites. All text is made up."""
    draw, docs, labels = random.Random(9), [], []
    for i in range(rows):
        site = draw.choice("aaaabbbb") if i % 10 else f"small{i}"
        good = draw.random() < {"a": 0.95, "b": 0.1}.get(site, 0.5)
        words = [draw.choice(WORDS) + (draw.choice("abcdefgh") if good else "") for _ in range(40)]
        docs.append((i, " ".join(words) if good else "$$ ".join(word.upper() for word in words), site))
        labels.append((i, int(good)))
    docs += [(rows, None, None), (rows + 1, "", "a")]
    return (spark.createDataFrame(docs, "doc_id long, text string, source string"),
            spark.createDataFrame(labels, "doc_id long, quality int"))


def test_held_out_accuracy_and_site_rates(spark):
    docs, labels = corpus(spark, 600)
    known = labels.filter("doc_id % 2 = 0")
    found = document_quality(docs, known, F.col("source"), F.col("source")).cache()
    assert found.count() == 602
    unseen = found.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    assert unseen.filter((F.col("quality") == 1) == F.col("kept")).count() >= 0.97 * unseen.count()
    rate = {r["host"]: r["rate"] for r in found.groupBy("host").agg(F.avg("site_rate").alias("rate")).collect()}
    assert rate["a"] > 0.85 and rate["b"] < 0.25
    small = [r for host, r in rate.items() if host and host.startswith("small")]
    assert all(rate["b"] < r < rate["a"] for r in small)


def test_no_labels_and_no_rows(spark):
    docs, labels = corpus(spark, 20)
    found = document_quality(docs, labels.limit(0), F.col("source"), F.col("source"))
    assert {round(r["score"], 6) for r in found.collect()} == {0.5}
    assert document_quality(docs.limit(0), labels, F.col("source"), F.col("source")).count() == 0
