"""Audit jobs over the raw tables as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyroll.operators import audits as A
from tallyroll.plans.common import table, tables
from tallyroll.session import new_run_dir
from tallyroll.sources import write_table

CORE = ("departments", "employees", "salaries", "attendance", "leave_requests",
        "payroll_records", "tax_brackets")


def _core(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return tables(spark, root, *CORE)


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    return A.null_violations(_core(spark, root))


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    return A.unique_violations(_core(spark, root))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return A.domain_violations(_core(spark, root))


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    return A.range_violations(_core(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return A.foreign_key_violations(_core(spark, root))


def type_violations(spark: SparkSession, root: str) -> DataFrame:
    return A.type_violations(_core(spark, root))


def negative_net_rows(spark: SparkSession, root: str) -> DataFrame:
    return A.negative_net_rows(table(spark, root, "payroll_records"))


def data_quality_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the combined audit as a table (partitioned by kind) and read it back."""
    path = out or f"{new_run_dir(spark, 'data-quality-audit')}/audit"
    write_table(A.data_quality_audit(_core(spark, root)), path, ["kind"])
    return spark.read.parquet(path).select("kind", *A.VIOLATION_COLUMNS)
