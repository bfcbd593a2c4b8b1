"""Jobs that look back: a year's pay by the salaries of the time, absence by work schedule,
the ledger's past states, and departments that were entered twice.

Each writes its tables into a new folder and leaves the delivered tables as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators import history as H
from tallyroll.operators import organisation
from tallyroll.operators import payroll as P
from tallyroll.operators.ledger import staged
from tallyroll.operators.loads import kept_attendance
from tallyroll.plans.common import kept_ledger_of, table, tables
from tallyroll.policy import DEFAULT_POLICY, STANDARD_AS_OF
from tallyroll.schemas import LEDGER_COLUMNS
from tallyroll.session import new_run_dir
from tallyroll.sources.ids import assign_ids, max_id
from tallyroll.sources.sinks import create_table

PERIOD = ["pay_year", "pay_month"]


def year_up_to(day: dt.datetime) -> list[tuple[int, int]]:
    """The twelve months that end with that of ``day``, as (year, month)."""
    last = day.year * 12 + day.month - 1
    return [(month // 12, month % 12 + 1) for month in range(last - 11, last + 1)]


def payroll_year_rebuild(spark: SparkSession, root: str, out_dir: str | None = None,
                         as_of: dt.datetime = STANDARD_AS_OF) -> DataFrame:
    """Pay twelve months anew from attendance, each from the salary structure in force then.

    Writes ``<out_dir>/ledger`` and ``<out_dir>/rejected_months``, the months left out because
    a net was negative. Returns the new rows beside the net that was posted.
    """
    out = out_dir or new_run_dir(spark, "year-rebuild")
    periods = year_up_to(as_of)
    t = tables(spark, root, "employees", "salary_history", "attendance", "payroll_records")
    active = t["employees"].where("is_active").select("employee_id")
    todo = H.structures_in_force(t["salary_history"], periods).join(active, "employee_id", "left_semi")
    attendance = kept_attendance(t["attendance"], t["employees"], dates=P.periods_span(periods))
    # Sorted and stored before they are numbered, so that the ids hold if an executor is lost.
    priced = (P.ledger_rows(todo, attendance, periods, as_of, DEFAULT_POLICY, DEFAULT_POLICY.working_days,
                            DEFAULT_POLICY.late_penalty_per_minute)
              .select(*LEDGER_COLUMNS, "structure_id").orderBy(*PERIOD, "employee_id").checkpoint())
    rejected = create_table(P.rejected_periods(priced), f"{out}/rejected_months")
    rows = P.without_periods(priced, [tuple(month) for month in rejected.collect()])
    numbered = assign_ids(rows, "payroll_id", max_id(t["payroll_records"], id_col="payroll_id"))
    ledger = create_table(staged(numbered, numbered.limit(0), t["employees"]), f"{out}/ledger", PERIOD)
    posted = kept_ledger_of(spark, root).select(*H.EMPLOYEE_MONTH, F.col("net_salary").alias("posted_net"))
    return ledger.join(posted, H.EMPLOYEE_MONTH, "left").select(
        "payroll_id", *H.EMPLOYEE_MONTH, "structure_id", *LEDGER_COLUMNS[4:], "posted_net")


def scheduled_absence_deductions(spark: SparkSession, root: str, as_of: dt.datetime = STANDARD_AS_OF) -> DataFrame:
    """Per employee and month of the last twelve: days planned, absent and without a record,
    and what absence costs as a share of the days planned."""
    start, end = P.periods_span(year_up_to(as_of))
    t = tables(spark, root, "employees", "salaries", "attendance", "work_schedules", "company_holidays")
    return H.scheduled_absence(P.payable_employees(t["employees"], t["salaries"]),
                               kept_attendance(t["attendance"], t["employees"], dates=(start, end)),
                               t["work_schedules"], t["company_holidays"], start, end)


def ledger_version_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write ``<out_dir>/versions``: every state that adjustments gave a ledger row, and when it held."""
    out = out_dir or new_run_dir(spark, "ledger-versions")
    return create_table(H.ledger_versions(kept_ledger_of(spark, root), table(spark, root, "payroll_adjustments")),
                        f"{out}/versions")


def department_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge departments of one name: write ``<out_dir>/departments`` and, with the remaining
    department's id, all ``<out_dir>/employees``."""
    out = out_dir or new_run_dir(spark, "department-merge")
    merged = organisation.merged_departments(table(spark, root, "departments"))
    employees = create_table(organisation.with_remaining_department(table(spark, root, "employees"), merged),
                             f"{out}/employees.parquet")
    return create_table(organisation.remaining_departments(merged, employees), f"{out}/departments.parquet")
