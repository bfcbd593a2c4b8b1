"""Merge the files that a stream leaves in its table.

Every micro-batch adds files to each month it touches. Compaction writes the
stored rows into a new table folder with few files per month, and then records
that folder as the current one. Readers and the stream follow that record, so a
stop before it changes nothing, and the old files stay until someone clears them.

A batch that the stream has not committed yet keeps its own partition: when the
stream replays it, the replay replaces exactly those rows. Compact while the
stream is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyroll.sources import append_table, write_table
from tallyroll.streaming.ingest import (
    BATCH,
    GENERATIONS_SCHEMA,
    KeptTableSpec,
    current_table,
    generation,
    read_kept,
    read_stored,
)

MERGED = -1


def data_files(spark: SparkSession, spec: KeptTableSpec, table_path: str) -> DataFrame:
    """Number of files that hold rows of each month."""
    return (read_stored(spark, spec, table_path).select(*spec.period_cols, F.input_file_name().alias("_f"))
            .groupBy(*spec.period_cols).agg(F.count_distinct("_f").alias("files")))


def is_committed(spark: SparkSession, checkpoint: str, batch_id: int) -> bool:
    """Whether the stream has recorded ``batch_id`` as done and will never replay it."""
    try:
        return not spark.read.text(f"{checkpoint}/commits/{batch_id}").isEmpty()
    except AnalysisException:
        return False


def compact_store(spark: SparkSession, spec: KeptTableSpec, out_dir: str, checkpoint: str) -> str:
    """Merge the files of the stream table under ``out_dir``; return its new folder."""
    stored = read_stored(spark, spec, current_table(spark, out_dir))
    newest = stored.agg(F.max(BATCH)).first()[0]
    if newest is not None and (newest == MERGED or is_committed(spark, checkpoint, newest)):
        newest += 1
    number = generation(spark, out_dir) + 1
    path = f"{out_dir}/table-{number}"
    batch = F.when(F.col(BATCH) < newest, F.lit(MERGED)).otherwise(F.col(BATCH)).cast("long")
    write_table(stored.withColumn(BATCH, batch), path, [*spec.period_cols, BATCH])
    append_table(spark.createDataFrame([(number,)], GENERATIONS_SCHEMA).coalesce(1),
                 f"{out_dir}/generations")
    return path


def compaction_report(spark: SparkSession, spec: KeptTableSpec, before: DataFrame, out_dir: str
                      ) -> DataFrame:
    """Per month of attendance: rows, employees and late minutes read back from the compacted
    store, and its files before and after. ``before`` comes from :func:`data_files`."""
    path = current_table(spark, out_dir)
    rows = (spec.with_periods(read_kept(spark, spec, path)).groupBy(*spec.period_cols)
            .agg(F.count("*").alias("stored_rows"), F.count_distinct("employee_id").alias("employees"),
                 F.sum("late_minutes").cast("long").alias("late_minutes")))
    after = data_files(spark, spec, path).withColumnRenamed("files", "files_after")
    return (rows.join(before.withColumnRenamed("files", "files_before"), list(spec.period_cols))
            .join(after, list(spec.period_cols)))
