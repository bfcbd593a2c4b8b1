"""Typed scans of the pay and attendance tables.

Each table lives as ``<root>/<name>.parquet`` (a file or a folder of files).
Reads always declare the schema, so no inference pass runs over the data and
filters and column pruning reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.policy import DEFAULT_TAX_BANDS
from tallyroll.schemas import DEFAULTS, NOW, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one of the known tables with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def with_defaults(feed: DataFrame, name: str, as_of: dt.datetime) -> DataFrame:
    """``feed`` with every column of table ``name``; an omitted one holds its default.

    Columns that were delivered keep their NULLs. An omitted column without a
    default is NULL.
    """
    defaults = DEFAULTS.get(name, {})
    now = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    columns = []
    for field in SCHEMAS[name].fields:
        value = defaults.get(field.name)
        column = (F.col(field.name) if field.name in feed.columns
                  else F.lit(now).cast("timestamp_ntz") if value == NOW else F.lit(value))
        columns.append(column.cast(field.dataType).alias(field.name))
    return feed.select(*columns)


def default_tax_brackets(spark: SparkSession) -> DataFrame:
    """The built-in bands as a bracket table; a NULL maximum is unbounded.

    Each band starts one unit above the previous band's top, as a printed tax
    schedule does; lookups use only the upper bounds.
    """
    rows = []
    lower = Decimal("0.00")
    for i, (upper, rate) in enumerate(DEFAULT_TAX_BANDS, start=1):
        rows.append((i, lower, upper, Decimal(rate).quantize(Decimal("0.01")),
                     f"{rate}% band"))
        lower = (upper + 1) if upper is not None else None
    return spark.createDataFrame(rows, SCHEMAS["tax_brackets"])


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of the Parquet files arriving in ``path``, typed as ``name``.

    The schema is declared (a stream cannot infer it safely); files are taken
    oldest first, at most ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
