"""Shared inputs of the jobs: typed scans and the cleaned tables most reports read.

The cleaned tables are plans, not copies: ``kept_attendance`` is the
validated, de-duplicated attendance that the batch load would store, and
``kept_ledger`` the validated ledger, so a report over them is one plan from
the raw Parquet scan to the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyroll.operators.loads import (
    kept_attendance,
    kept_ledger,
    leave_request_load,
    missing_keys,
    salary_structure_load,
    valid_salaries,
)
from tallyroll.operators.reports import payroll_summary
from tallyroll.sources import read_table, read_tables


def tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, root, *names)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def kept_attendance_of(spark: SparkSession, root: str) -> DataFrame:
    """Attendance as the batch load keeps it: valid, one row per employee and day."""
    return kept_attendance(table(spark, root, "attendance"), table(spark, root, "employees"))


def attendance_to_store(spark: SparkSession, root: str) -> DataFrame:
    """:func:`kept_attendance_of` for jobs that write all of it: it is shuffled only once."""
    attendance, employees = table(spark, root, "attendance"), table(spark, root, "employees")
    return kept_attendance(attendance, employees,
                           missing=missing_keys(attendance, employees, "employee_id"))


def kept_ledger_of(spark: SparkSession, root: str) -> DataFrame:
    """Ledger postings as the posting load keeps them: valid, one per employee-month."""
    return kept_ledger(table(spark, root, "payroll_records"), table(spark, root, "employees"))


def summary_of(spark: SparkSession, root: str) -> DataFrame:
    """The payroll summary view over the kept ledger."""
    return payroll_summary(kept_ledger_of(spark, root), table(spark, root, "employees"),
                           table(spark, root, "departments"))


def valid_salaries_of(spark: SparkSession, root: str) -> DataFrame:
    return valid_salaries(table(spark, root, "salaries"))


def kept_leave_of(spark: SparkSession, root: str) -> DataFrame:
    """Leave requests as the leave load keeps them: valid, canonical, with day counts."""
    return leave_request_load(table(spark, root, "leave_requests"),
                              table(spark, root, "employees"))[0]


def kept_salaries_of(spark: SparkSession, root: str) -> DataFrame:
    """Salary structures as the salary load keeps them: one valid row per employee."""
    return salary_structure_load(table(spark, root, "salaries"),
                                 table(spark, root, "employees"))[0]
