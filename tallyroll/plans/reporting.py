"""Report jobs over the kept ledger and kept attendance (read-only)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyroll.operators import reports as R
from tallyroll.plans.common import kept_attendance_of, kept_ledger_of, summary_of, table
from tallyroll.policy import STANDARD_AS_OF


def _dims(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, root, "employees"), table(spark, root, "departments")


def payroll_summary(spark: SparkSession, root: str) -> DataFrame:
    return summary_of(spark, root).select(*R.PAYSLIP_COLUMNS)


def department_salary_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.department_salary_summary(summary_of(spark, root))


def attendance_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.attendance_summary(kept_attendance_of(spark, root), *_dims(spark, root))


def monthly_tax_report(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_tax_report(summary_of(spark, root))


def department_ytd(spark: SparkSession, root: str,
                   as_of: dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return R.department_ytd(summary_of(spark, root), as_of)


def top_earners(spark: SparkSession, root: str,
                as_of: dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return R.top_earners(summary_of(spark, root), as_of)


def late_penalty_report(spark: SparkSession, root: str) -> DataFrame:
    return R.late_penalty_report(summary_of(spark, root))


def low_attendance_report(spark: SparkSession, root: str) -> DataFrame:
    return R.low_attendance_report(attendance_summary(spark, root))


def held_payments_report(spark: SparkSession, root: str) -> DataFrame:
    return R.held_payments_report(summary_of(spark, root))


def department_cost_share(spark: SparkSession, root: str) -> DataFrame:
    return R.department_cost_share(summary_of(spark, root))


def payroll_cost_by_location(spark: SparkSession, root: str) -> DataFrame:
    return R.payroll_cost_by_location(kept_ledger_of(spark, root), *_dims(spark, root))


def tax_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.tax_band_distribution(kept_ledger_of(spark, root))


def department_headcount(spark: SparkSession, root: str) -> DataFrame:
    return R.department_headcount(*_dims(spark, root))


def manager_consistency(spark: SparkSession, root: str) -> DataFrame:
    employees, departments = _dims(spark, root)
    return R.manager_consistency(departments, employees)


def department_attendance_trend(spark: SparkSession, root: str) -> DataFrame:
    return R.department_attendance_trend(kept_attendance_of(spark, root), *_dims(spark, root))


def late_arrival_histogram(spark: SparkSession, root: str) -> DataFrame:
    return R.late_arrival_histogram(kept_attendance_of(spark, root), *_dims(spark, root))


def hours_worked(spark: SparkSession, root: str) -> DataFrame:
    return R.hours_worked(kept_attendance_of(spark, root))


def top_earners_per_department(spark: SparkSession, root: str) -> DataFrame:
    return R.top_earners_per_department(kept_ledger_of(spark, root), *_dims(spark, root))


def top_late_per_department(spark: SparkSession, root: str) -> DataFrame:
    return R.top_late_per_department(kept_attendance_of(spark, root), *_dims(spark, root))


def pending_payment_aging(spark: SparkSession, root: str,
                          as_of: dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return R.pending_payment_aging(kept_ledger_of(spark, root), as_of)


def manager_span_of_control(spark: SparkSession, root: str) -> DataFrame:
    employees, departments = _dims(spark, root)
    return R.manager_span_of_control(departments, employees)


def absence_deduction_by_department(spark: SparkSession, root: str) -> DataFrame:
    return R.absence_deduction_by_department(summary_of(spark, root))


def payroll_ledger_variance(spark: SparkSession, root: str) -> DataFrame:
    return R.payroll_ledger_variance(kept_ledger_of(spark, root))
