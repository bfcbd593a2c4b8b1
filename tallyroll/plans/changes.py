"""Jobs that change stored tables: corrections, adjustments, removals, the
payslip export and its incremental refresh, and the SQL views.

Stored tables are Parquet, which is never edited in place: a change is either
a new snapshot (corrected attendance, adjusted ledger, remaining employees),
a replacement of the partitions a run covers (the payslip export), or a
change set merged on read (the payslip table refresh).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators import merges as M
from tallyroll.operators.reports import (
    PAYSLIP_COLUMNS,
    attendance_summary,
    department_salary_summary,
    payroll_summary,
)
from tallyroll.plans.common import attendance_to_store, kept_attendance_of, kept_ledger_of, table
from tallyroll.schemas import ATTENDANCE_COLUMNS, LEDGER_COLUMNS
from tallyroll.session import new_run_dir
from tallyroll.sources import overwrite_partitions, write_table
from tallyroll.sources.sinks import table_exists
from tallyroll.sources.keyed import next_version, read_keyed, upsert_keyed, write_base

PERIOD = ["pay_year", "pay_month"]


def attendance_correction_merge(spark: SparkSession, root: str, out_dir: str | None = None
                                ) -> DataFrame:
    """Corrected attendance as a new snapshot; rejected corrections quarantined."""
    out = out_dir or new_run_dir(spark, "correction-merge")
    corrected, rejected = M.attendance_correction_merge(
        attendance_to_store(spark, root), table(spark, root, "attendance_corrections"))
    write_table(corrected.withColumn("attendance_year", F.year("attendance_date"))
                         .withColumn("attendance_month", F.month("attendance_date")),
                f"{out}/attendance", ["attendance_year", "attendance_month"])
    write_table(rejected, f"{out}/corrections_quarantine")
    return spark.read.parquet(f"{out}/attendance").select(*ATTENDANCE_COLUMNS)


def payroll_adjustment_merge(spark: SparkSession, root: str, out_dir: str | None = None
                             ) -> DataFrame:
    """Adjusted ledger as a new snapshot; rejected adjustments quarantined."""
    out = out_dir or new_run_dir(spark, "adjustment-merge")
    adjusted, _, rejected = M.payroll_adjustment_merge(
        kept_ledger_of(spark, root), table(spark, root, "payroll_adjustments"))
    write_table(adjusted, f"{out}/ledger", PERIOD)
    write_table(rejected, f"{out}/adjustments_quarantine")
    return spark.read.parquet(f"{out}/ledger").select(*LEDGER_COLUMNS)


REFERENCING = (("payroll_records", "employee_id"), ("salaries", "employee_id"),
               ("attendance", "employee_id"), ("leave_requests", "employee_id"),
               ("departments", "manager_id"))


def employee_removal(spark: SparkSession, root: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Decide every removal request; write the employees that remain."""
    out = out_dir or new_run_dir(spark, "employee-removal")
    employees = table(spark, root, "employees")
    requests = table(spark, root, "removal_requests")
    refs = {name: table(spark, root, name).select(col) for name, col in REFERENCING}
    decisions = M.removal_decisions(requests, employees, refs)
    write_table(decisions, f"{out}/removal_decisions")
    stored = spark.read.parquet(f"{out}/removal_decisions")
    write_table(M.remaining_employees(employees, requests, stored), f"{out}/employees")
    return stored.select("request_id", "refused", "blocking_employees", "removed_employees")


def payslip_rows(spark: SparkSession, root: str) -> DataFrame:
    return payroll_summary(kept_ledger_of(spark, root), table(spark, root, "employees"),
                           table(spark, root, "departments")).select(*PAYSLIP_COLUMNS)


def payslip_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write payslips partitioned by pay period, replacing only the periods written."""
    path = out or f"{new_run_dir(spark, 'payslip-export')}/payslips"
    overwrite_partitions(payslip_rows(spark, root), path, PERIOD)
    return spark.read.parquet(path).select(*PAYSLIP_COLUMNS)


def payslip_table_refresh(spark: SparkSession, root: str, path: str | None = None
                          ) -> DataFrame:
    """Merge the payslips of adjusted ledger rows into the stored payslip table.

    The table starts (when ``path`` holds none) as the payslips of the kept
    ledger; the changed rows are written as one change set keyed by
    payroll_id, so unadjusted rows are not rewritten.
    """
    path = path or f"{new_run_dir(spark, 'payslip-table')}/payslips"
    employees, departments = table(spark, root, "employees"), table(spark, root, "departments")
    ledger = kept_ledger_of(spark, root)
    schema = payslip_rows(spark, root).schema
    if not table_exists(spark, f"{path}/base"):
        write_base(payroll_summary(ledger, employees, departments).select(*PAYSLIP_COLUMNS),
                   path, PERIOD)
    _, changed, _ = M.payroll_adjustment_merge(ledger, table(spark, root, "payroll_adjustments"))
    changed_slips = payroll_summary(changed, employees, departments).select(*PAYSLIP_COLUMNS)
    upsert_keyed(changed_slips, path, schema, ("payroll_id",), next_version(spark, path))
    return read_keyed(spark, path, schema, ("payroll_id",))


SUMMARY_VIEWS = ("payroll_summary", "department_salary_summary", "attendance_summary")


def register_report_views(spark: SparkSession, root: str) -> None:
    """Register the three summaries as temporary views of the session."""
    employees, departments = table(spark, root, "employees"), table(spark, root, "departments")
    summary = payroll_summary(kept_ledger_of(spark, root), employees, departments)
    summary.select(*PAYSLIP_COLUMNS).createOrReplaceTempView("payroll_summary")
    department_salary_summary(summary).createOrReplaceTempView("department_salary_summary")
    attendance_summary(kept_attendance_of(spark, root), employees, departments) \
        .createOrReplaceTempView("attendance_summary")


def report_views_registration(spark: SparkSession, root: str) -> DataFrame:
    """Register the views, then query each by name: one row per view with its row count."""
    register_report_views(spark, root)
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{v}' AS view_name, COUNT(*) AS row_count FROM {v}" for v in SUMMARY_VIEWS))
