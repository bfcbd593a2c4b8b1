"""New surrogate ids for rows about to be appended to a stored table.

Ids must be unique and above every stored id. A global ``row_number`` would
pull every row into one partition, so ids are built from the partition layout
instead: each partition's row count is gathered (one small row per partition),
turned into running offsets on the driver, and each row gets
``base + offset(partition) + position in partition``. The input is checkpointed
first, so partition contents and order are fixed: a lost task recomputes the
same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_POS_BITS = 33


def assign_ids(df: DataFrame, id_col: str, above: int) -> DataFrame:
    """``df`` with ``id_col`` set to dense ids ``above + 1``, ``above + 2``, ...

    ``df`` should be checkpointed by the caller (see the module docstring).
    """
    spark = df.sparkSession
    tagged = df.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_mid"), _POS_BITS))
    counts = sorted((r["_part"], r["n"]) for r in
                    tagged.groupBy("_part").agg(F.count("*").alias("n")).collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((int(part), running))
        running += int(n)
    if not offsets:
        return df.withColumn(id_col, F.lit(None).cast("long"))
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    pos = F.col("_mid") - F.shiftleft(F.col("_part"), _POS_BITS)
    with_ids = (tagged.join(F.broadcast(offset_df), "_part")
                      .withColumn(id_col, (F.lit(int(above)) + F.lit(1) + F.col("_offset")
                                           + pos).cast("long")))
    return with_ids.select(*df.columns)


def max_id(*frames: DataFrame, id_col: str) -> int:
    """The largest ``id_col`` over the given tables, 0 when all are empty."""
    best = 0
    for df in frames:
        row = df.agg(F.max(id_col).alias("m")).collect()[0]
        if row["m"] is not None:
            best = max(best, int(row["m"]))
    return best
