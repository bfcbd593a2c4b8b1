"""Rendezvous sharding: stable, weighted, and gapless slots."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyroll.llm.sharding import assign_shards, number_slots


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = assign_shards(assign_shards(spark.range(5000), [1.0] * 8, "id"), [1.0] * 9, "id", "grown")
    moved = rows.filter("shard != grown")
    assert {r["grown"] for r in moved.collect()} == {8}
    assert 380 < moved.count() < 740


def test_shares_follow_weights_and_zero_stays_empty(spark):
    counts = {r["shard"]: r["count"] for r in assign_shards(
        spark.range(12000), [1.0, 0.0, 3.0, 2.0], "id").groupBy("shard").count().collect()}
    assert set(counts) == {0, 2, 3}
    assert abs(counts[2] / 12000 - 1 / 2) < 0.03 and abs(counts[0] / 12000 - 1 / 6) < 0.03


def test_slots_have_no_gaps_with_nulls_and_repeated_keys(spark):
    keys = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"))
    rows = number_slots(assign_shards(keys, [1.0] * 4), "shard", "doc_id", blocks=16)
    for r in rows.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("d"),
                                       F.max("slot").alias("last"), F.min("slot").alias("first")).collect():
        assert (r["d"], r["last"], r["first"]) == (r["n"], r["n"] - 1, 0)
    assert rows.columns == ["doc_id", "shard", "slot"]
