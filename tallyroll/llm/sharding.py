"""Sharding by weighted rendezvous hashing.

Every (record key, shard) pair gets a pseudo-random score in proportion to
the shard's weight, and a record goes to the shard with the highest score. The
key and the shards alone decide, so a rerun repeats the layout, and one more
shard takes records only into itself: no other pair's score changes.

A null key is hashed as a value of its own. Rows that repeat a key share its
shard. A weight of zero keeps a shard empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# xxhash64 gives 64 signed bits; its upper 53 bits make an exact double.
HASH_SHIFT = 11
HASH_RANGE = float(1 << 53)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) that ``key`` belongs to among ``len(weights)`` shards."""
    if not any(weight > 0 for weight in weights):
        raise ValueError("at least one shard needs a positive weight")

    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), HASH_SHIFT)
        uniform = (bits.cast("double") + 0.5) / F.lit(HASH_RANGE)
        return F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("score"),
                        F.lit(-shard).alias("shard"))

    scores = [score(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return (-best["shard"]).cast("int")


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id",
                  shard_col: str = "shard") -> DataFrame:
    """``docs`` with one more column, the shard of each row. No row moves."""
    return docs.withColumn(shard_col, rendezvous_shard(F.col(key), weights))


def number_slots(rows: DataFrame, shard_col: str, key: str, slot_col: str = "slot",
                 blocks: int = 1024) -> DataFrame:
    """Number the rows of every shard from 0 without gaps, in order of (block, key).

    A shard can hold any share of the rows, so none is sorted whole: each is cut
    into ``blocks`` blocks by a hash of the key, numbered on their own and shifted
    by the sizes of the blocks before them. The table of sizes has at most
    shards times ``blocks`` rows. Rows with equal keys take neighbouring slots.
    """
    kept = [c for c in rows.columns if c != slot_col]
    block = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(blocks)).cast("int")
    placed = rows.select(F.struct(*kept).alias("row"), F.col(shard_col).alias("shard"),
                         F.col(key).alias("key"), block.alias("block"))
    sizes = (placed.groupBy(F.col("shard").alias("of_shard"), F.col("block").alias("of_block"))
             .agg(F.count("*").alias("rows")))
    earlier = (Window.partitionBy("of_shard").orderBy("of_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("of_shard", "of_block",
                          F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key")) - 1
    match = (F.col("shard") == F.col("of_shard")) & (F.col("block") == F.col("of_block"))
    return (placed.withColumn("within", within).join(F.broadcast(starts), match)
            .select("row.*", (F.col("start") + F.col("within")).cast("long").alias(slot_col)))
