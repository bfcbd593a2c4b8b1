"""Analysis jobs: attendance and leave patterns, ledger trends, tax brackets,
management lines, sketches and review scores (all read-only)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators import analytics as A
from tallyroll.operators import graph, models, sketches, tax
from tallyroll.operators.reports import staffed
from tallyroll.plans.common import (
    kept_attendance_of,
    kept_leave_of,
    kept_ledger_of,
    kept_salaries_of,
    table,
)
from tallyroll.policy import STANDARD_AS_OF


def late_minutes(spark: SparkSession, root: str) -> DataFrame:
    return A.raw_late_minutes(table(spark, root, "attendance"))


def leave_days(spark: SparkSession, root: str) -> DataFrame:
    return A.raw_leave_days(table(spark, root, "leave_requests"))


def duplicate_attendance_groups(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_attendance_groups(table(spark, root, "attendance"))


def payroll_attendance_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return A.payroll_attendance_reconciliation(kept_ledger_of(spark, root),
                                               kept_attendance_of(spark, root))


def leave_attendance_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return A.leave_attendance_conflicts(kept_attendance_of(spark, root),
                                        table(spark, root, "leave_requests"))


def leave_usage_by_type(spark: SparkSession, root: str) -> DataFrame:
    return A.leave_usage_by_type(kept_leave_of(spark, root))


def absence_streaks(spark: SparkSession, root: str) -> DataFrame:
    return A.absence_streaks(kept_attendance_of(spark, root))


def merged_leave_periods(spark: SparkSession, root: str) -> DataFrame:
    return A.merged_leave_periods(kept_leave_of(spark, root))


def net_pay_month_change(spark: SparkSession, root: str) -> DataFrame:
    return A.net_pay_month_change(kept_ledger_of(spark, root))


def employee_pay_history(spark: SparkSession, root: str) -> DataFrame:
    return A.employee_pay_history(kept_ledger_of(spark, root))


def running_ytd_net(spark: SparkSession, root: str, year: int = STANDARD_AS_OF.year
                    ) -> DataFrame:
    return A.running_ytd_net(kept_ledger_of(spark, root), year)


def overdue_leave_requests(spark: SparkSession, root: str,
                           as_of: dt.datetime = STANDARD_AS_OF) -> DataFrame:
    return A.overdue_leave_requests(kept_leave_of(spark, root), as_of)


def late_attendance_after_payroll(spark: SparkSession, root: str) -> DataFrame:
    return A.late_attendance_after_payroll(kept_attendance_of(spark, root),
                                           kept_ledger_of(spark, root))


def bracket_table_tax(spark: SparkSession, root: str) -> DataFrame:
    return tax.bracket_table_tax(kept_salaries_of(spark, root),
                                 table(spark, root, "tax_brackets"))


def bracket_vs_fixed_tax_diff(spark: SparkSession, root: str) -> DataFrame:
    return tax.bracket_vs_fixed_tax_diff(kept_salaries_of(spark, root),
                                         table(spark, root, "tax_brackets"))


def reporting_chain(spark: SparkSession, root: str) -> DataFrame:
    return graph.reporting_chain(table(spark, root, "employees"),
                                 table(spark, root, "departments"))


def approx_distinct_present_per_day(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_present_per_day(table(spark, root, "attendance"))


def approx_net_pay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_net_pay_quantiles(kept_ledger_of(spark, root))


def approx_late_minutes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    late = kept_attendance_of(spark, root).where(
        (F.col("status") == "Present") & (F.col("late_minutes") > 0)).select(
        "employee_id", "late_minutes")
    rows = staffed(late, table(spark, root, "employees"), table(spark, root, "departments"))
    return sketches.approx_late_minutes_quantiles(rows)


def frequent_badge_swipers(spark: SparkSession, root: str) -> DataFrame:
    return sketches.frequent_badge_swipers(table(spark, root, "attendance"))


def payroll_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    return models.payroll_anomaly_scores(kept_ledger_of(spark, root),
                                         table(spark, root, "employees"),
                                         table(spark, root, "salaries"))


def absence_forecast(spark: SparkSession, root: str, year: int = 2024, month: int = 7
                     ) -> DataFrame:
    """Absent days expected next month (July 2024, after the data's last month)."""
    return models.absence_forecast(kept_attendance_of(spark, root),
                                   A.approved_leave(kept_leave_of(spark, root)),
                                   table(spark, root, "employees"), year, month)
