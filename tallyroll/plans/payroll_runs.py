"""Payroll run jobs: the monthly run, the backfill, the month-end close, and the
read-only previews built from the same operators.

A run's new ledger rows are appended to a ledger folder of this library's own
(``ledger_path``, partitioned by pay year and month). The delivered
``payroll_records`` are never modified: both they and the ledger folder count
as "already processed", so a rerun on the same folder, or a restart after a
crash, only adds the employee-months still missing.

Writing follows audit-then-write: the computed batch is sorted by period and
employee, given ids in that order, and staged in the shared folder, so that a
lost executor does not recompute different ids. Staging counts the ledger
constraints that the rows break; only a batch that breaks none is appended.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators import payroll as P
from tallyroll.functions.time import month_range
from tallyroll.operators.ledger import staged
from tallyroll.operators.loads import kept_attendance, kept_ledger
from tallyroll.operators.reports import monthly_tax_report as tax_report
from tallyroll.operators.reports import payroll_summary
from tallyroll.plans.common import kept_attendance_of, kept_ledger_of, table, tables
from tallyroll.policy import DEFAULT_POLICY, PayrollPolicy
from tallyroll.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from tallyroll.sources import append_table, read_if_exists, write_table
from tallyroll.sources.ids import assign_ids, max_id
from tallyroll.sources.tables import with_defaults

PERIOD_COLUMNS = ["pay_year", "pay_month"]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger rows this library has appended at ``path`` (empty if none yet)."""
    return read_if_exists(spark, path, LEDGER_SCHEMA).select(*LEDGER_COLUMNS)


def run_periods(spark: SparkSession, root: str, ledger_path: str,
                periods: list[tuple[int, int]], as_of: dt.datetime,
                policy: PayrollPolicy = DEFAULT_POLICY) -> DataFrame:
    """Compute, number and append the missing ledger rows of ``periods``.

    A period with any negative net contributes nothing. Returns the appended
    rows (empty when nothing was missing or every period was rejected).
    """
    return _run(spark, root, ledger_path, periods, as_of, policy)[0]


def _run(spark: SparkSession, root: str, ledger_path: str, periods: list[tuple[int, int]],
         as_of: dt.datetime, policy: PayrollPolicy = DEFAULT_POLICY
         ) -> tuple[DataFrame, list[tuple[int, int]]]:
    """The appended rows and the rejected periods."""
    t = tables(spark, root, "employees", "salaries", "attendance", "payroll_records")
    rows, rejected = _missing_rows(t, read_ledger(spark, ledger_path), periods, as_of, policy)
    if not rows.isEmpty():
        append_table(rows, ledger_path, PERIOD_COLUMNS)
    return rows, rejected


def _missing_rows(t: dict[str, DataFrame], stored: DataFrame, periods: list[tuple[int, int]],
                  as_of: dt.datetime, policy: PayrollPolicy = DEFAULT_POLICY
                  ) -> tuple[DataFrame, list[tuple[int, int]]]:
    """The numbered rows that a run adds to the ledger, written nowhere, and the rejected periods."""
    payable = P.payable_employees(t["employees"], t["salaries"])
    att = kept_attendance(t["attendance"], t["employees"], policy,
                          dates=P.periods_span(periods))
    in_periods = F.lit(False)
    for year, month in periods:
        in_periods = in_periods | ((F.col("pay_year") == year) & (F.col("pay_month") == month))
    processed = P.processed_keys(t["payroll_records"].where(in_periods), stored.where(in_periods))
    # Sorted (a distributed range sort) so the new ids follow period, then employee,
    # and priced once: the periods to reject are read from the checkpointed rows
    # (at most one per requested period) and dropped with a filter, which keeps
    # the order.
    priced = (P.priced_period_rows(payable, att, processed, periods, as_of, policy)
              .orderBy("pay_year", "pay_month", "employee_id").checkpoint())
    rejected = [(r.pay_year, r.pay_month) for r in P.rejected_periods(priced).collect()]
    rows = P.without_periods(priced, rejected)
    if rows.isEmpty():
        return rows, rejected
    above = max_id(t["payroll_records"], stored, id_col="payroll_id")
    numbered = assign_ids(rows, "payroll_id", above).select(*LEDGER_COLUMNS)
    return staged(numbered, stored.where(in_periods), t["employees"]), rejected


def first_payroll(feeds: dict[str, DataFrame], tables_dir: str, ledger_path: str, year: int,
                  month: int, as_of: dt.datetime) -> DataFrame:
    """Pay a month from new feeds of employees, salaries and attendance that may lack columns.

    Omitted columns get their defaults. The completed tables are written and the rows that
    the ledger lacks are appended, unless the month is rejected.
    """
    spark = feeds["employees"].sparkSession
    t = {name: with_defaults(feed, name, as_of) for name, feed in feeds.items()}
    none = spark.createDataFrame([], LEDGER_SCHEMA)
    rows, rejected = _missing_rows({**t, "payroll_records": none}, read_ledger(spark, ledger_path),
                                   [(year, month)], as_of)
    if not rejected:
        for name in ("employees", "salaries"):
            write_table(t[name], f"{tables_dir}/{name}.parquet")
        if not rows.isEmpty():
            append_table(rows, ledger_path, PERIOD_COLUMNS)
    return rows


def monthly_payroll_run(spark: SparkSession, root: str, ledger_path: str, year: int, month: int,
                        as_of: dt.datetime) -> DataFrame:
    """Pay one month for every active, salaried, not yet processed employee."""
    return run_periods(spark, root, ledger_path, [(year, month)], as_of)


def payroll_backfill(spark: SparkSession, root: str, ledger_path: str,
                     periods: list[tuple[int, int]], as_of: dt.datetime) -> DataFrame:
    """Pay every one of ``periods`` that the ledger lacks; months stand alone."""
    return run_periods(spark, root, ledger_path, periods, as_of)


def month_end_close(spark: SparkSession, root: str, ledger_path: str, report_path: str,
                    year: int, month: int, as_of: dt.datetime) -> DataFrame:
    """Run the month, append it, then publish the tax report over the whole ledger.

    A rejected month writes nothing, neither rows nor report; the report over
    the ledger as it was is still returned.
    """
    _, rejected = _run(spark, root, ledger_path, [(year, month)], as_of)
    employees, departments = table(spark, root, "employees"), table(spark, root, "departments")
    ledger = kept_ledger(table(spark, root, "payroll_records"), employees).unionByName(
        read_ledger(spark, ledger_path))
    report = tax_report(payroll_summary(ledger, employees, departments))
    if rejected:
        return report.orderBy(*PERIOD_COLUMNS)
    write_table(report, report_path)
    return spark.read.parquet(report_path).orderBy(*PERIOD_COLUMNS)


def payable_employees(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root, "employees", "salaries")
    return P.payable_employees(t["employees"], t["salaries"]).select(
        "employee_id", "department_id", "salary_id", "basic_salary", *P.ALLOWANCES,
        "total_allowances", "gross_salary")


def unprocessed_employees(spark: SparkSession, root: str, year: int = 2024,
                          month: int = 6) -> DataFrame:
    t = tables(spark, root, "employees", "salaries", "payroll_records")
    payable = P.payable_employees(t["employees"], t["salaries"])
    return P.unprocessed_employees(payable, t["payroll_records"], year, month)


def unpaid_active_employees(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root, "employees", "salaries")
    return P.unpaid_active_employees(t["employees"], t["salaries"])


def salary_pay_preview(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root, "employees", "salaries")
    return P.salary_pay_preview(P.payable_employees(t["employees"], t["salaries"]))


def period_attendance(spark: SparkSession, root: str, year: int = 2024, month: int = 6
                      ) -> DataFrame:
    t = tables(spark, root, "attendance", "employees")
    kept = kept_attendance(t["attendance"], t["employees"], dates=month_range(year, month))
    return P.period_attendance(kept, year, month)


SWEEP_SETTINGS: list[tuple[int, Decimal]] = [
    (wd, Decimal(p)) for wd in (20, 21, 22) for p in ("2.50", "5.00")
]


def payroll_policy_sweep(spark: SparkSession, root: str, year: int = 2024, month: int = 6,
                         settings: list[tuple[int, Decimal]] | None = None) -> DataFrame:
    """Preview one month's totals under alternative settings; writes nothing."""
    t = tables(spark, root, "employees", "salaries", "payroll_records")
    payable = P.payable_employees(t["employees"], t["salaries"])
    processed = P.processed_keys(t["payroll_records"])
    kept = kept_attendance(table(spark, root, "attendance"), t["employees"],
                           dates=month_range(year, month))
    return P.policy_sweep(payable, kept, processed, year, month, settings or SWEEP_SETTINGS)


def payroll_restatement_diff(spark: SparkSession, root: str) -> DataFrame:
    return P.restatement_diff(kept_ledger_of(spark, root), table(spark, root, "salaries"),
                              kept_attendance_of(spark, root))

