"""Writers for the tables a job produces.

Parquet has no transactions, so every writer follows the same discipline: the
batch is computed and checked first, then written in one action. Appends add
files; period rewrites replace only the partitions present in the batch.

Rows are rebalanced on the partition columns before a partitioned write. The
number of files then follows the size of each partition, not the number of
tasks, and adaptive execution splits a partition too large for one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a whole table, replacing whatever was at ``path``."""
    writer = _balanced(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new table and return it as read back; fail if there is something at ``path``."""
    _balanced(df, partition_by).write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add the rows of ``df`` to the table at ``path``."""
    writer = _balanced(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions that ``df`` has rows for; keep the others."""
    (_balanced(df, partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table this job may not have written yet; empty when absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def broadcast_few(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``df``, computed and stored now; a join sends it to every task if it has few rows.

    Spark can't tell beforehand how few rows a filter leaves, and would shuffle the
    large table that they are joined to.
    """
    stored = df.checkpoint()
    return F.broadcast(stored) if stored.limit(most + 1).count() <= most else stored
