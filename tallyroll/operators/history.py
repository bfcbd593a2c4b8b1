"""Pay and absence by what was in force at the time.

Salary structures and work schedules change. A month is priced from the structure that
was in force then, an absence is charged against the days its employee was planned to
work, and a ledger row keeps every state that adjustments gave it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions import absence_deduction, money
from tallyroll.functions.time import month_range
from tallyroll.operators.loads import KEPT_LEDGER_SQL, with_ledger_totals
from tallyroll.operators.merges import adjustment_checks
from tallyroll.operators.payroll import (
    ALLOWANCES,
    BACKFILL_PERIODS_SQL,
    MONTH_COUNTS_SQL,
    PAYABLE_SQL,
    RUN_ROWS_OF_TODO_SQL,
    total_allowances,
)

EMPLOYEE_MONTH = ["employee_id", "pay_year", "pay_month"]


# ---------------------------------------------------------------- salary structures

def structures_in_force(history: DataFrame, periods: Sequence[tuple[int, int]]) -> DataFrame:
    """Per employee and period, the structure in force on the period's last day, with its pay.

    That is the valid one (basic salary of at least 0, a date) that took effect last; of two
    with the same date, the one entered with the larger id. Periods before an employee's
    first structure have no row.
    """
    days = F.array(*[F.struct(F.lit(year).alias("pay_year"), F.lit(month).alias("pay_month"),
                              F.lit(month_range(year, month)[1]).alias("end")) for year, month in periods])
    valid = history.where("basic_salary >= 0 AND effective_date IS NOT NULL AND employee_id IS NOT NULL")
    begun = valid.withColumn("period", F.explode(F.filter(days, lambda day: day["end"] > F.col("effective_date"))))
    newest = F.struct("effective_date", "structure_id")
    pay = ("structure_id", "basic_salary", *ALLOWANCES)
    return (begun.groupBy("employee_id", "period.pay_year", "period.pay_month")
            .agg(*[F.max_by(column, newest).alias(column) for column in pay])
            .withColumn("total_allowances", total_allowances())
            .withColumn("gross_salary", money(F.col("basic_salary") + F.col("total_allowances"))))


# ---------------------------------------------------------------- work schedules

def bit(position: Column) -> Column:
    """A number of which only the bit at ``position`` (from 1) is set."""
    return F.call_function("shiftleft", F.lit(1), position - 1)


def scheduled_days(schedules: DataFrame, holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per employee and month, the days planned for work from ``start`` up to before ``end``.

    ``scheduled`` has the bits of these days. Where schedules overlap, the one that began last
    counts for a day, even if it leaves the day free. Holidays are free.
    """
    last = F.lit(end - dt.timedelta(days=1))
    covering = schedules.where("employee_id IS NOT NULL").select(
        "employee_id", "valid_from", "schedule_id",
        # The weekdays as bits; other numbers and NULLs name no day.
        F.aggregate(F.coalesce("weekdays", F.array().cast("array<int>")), F.lit(0), lambda bits, day: F.when(
            day.between(1, 7), bits.bitwiseOR(bit(day))).otherwise(bits))
        .alias("weekdays"),
        F.greatest("valid_from", F.lit(start)).alias("first"),
        F.least("valid_to", last).alias("last"))
    # A row per month, not per day, goes to the shuffle.
    months = covering.where("valid_from IS NOT NULL AND first <= last").withColumn(
        "month", F.explode(F.sequence(F.trunc("first", "month"), "last", F.expr("INTERVAL 1 MONTH")))).withColumn(
        "days", F.sequence(F.dayofmonth(F.greatest("first", "month")),
                           F.dayofmonth(F.least("last", F.last_day("month")))))

    def bits_of_days(planned: Column | None = None) -> Column:
        days = F.col("days") if planned is None else F.filter("days", lambda day: F.getbit(
            planned, (F.weekday("month") + day - 1) % 7) == 1)
        return F.aggregate(days, F.lit(0), lambda bits, day: bits.bitwiseOR(bit(day)))

    began_later = (Window.partitionBy("employee_id", "month").orderBy(F.desc("valid_from"), F.desc("schedule_id"))
                   .rowsBetween(Window.unboundedPreceding, -1))
    free = holidays.groupBy(F.trunc("holiday_date", "month").alias("month")).agg(
        F.bit_or(bit(F.dayofmonth("holiday_date"))).alias("free"))
    planned = (months.select("employee_id", "month", "valid_from", "schedule_id", bits_of_days().alias("covered"),
                             bits_of_days(F.col("weekdays")).alias("planned"))
               .withColumn("taken", F.coalesce(F.bit_or("covered").over(began_later), F.lit(0)))
               .groupBy("employee_id", "month")
               .agg(F.bit_or(F.col("planned").bitwiseAND(F.bitwise_not("taken"))).alias("planned"))
               .join(F.broadcast(free), "month", "left"))
    return planned.select(
        "employee_id", F.year("month").alias("pay_year"), F.month("month").alias("pay_month"),
        F.col("planned").bitwiseAND(F.bitwise_not(F.coalesce("free", F.lit(0)))).alias("scheduled")
    ).where("scheduled != 0")


def scheduled_absence(payable: DataFrame, kept_attendance: DataFrame, schedules: DataFrame,
                      holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """What absence costs each payable employee per month: a scheduled day's share of the basic salary.

    Absence on days that weren't scheduled costs nothing, and so do scheduled days without a
    record, which are counted. Schedules and attendance meet as one row of bits per month.
    """
    day = bit(F.dayofmonth("attendance_date"))
    recorded = (kept_attendance.where((F.col("attendance_date") >= F.lit(start))
                                      & (F.col("attendance_date") < F.lit(end)))
                .groupBy("employee_id", F.year("attendance_date").alias("pay_year"),
                         F.month("attendance_date").alias("pay_month"))
                .agg(F.bit_or(day).alias("recorded"),
                     F.bit_or(F.when(F.col("status") == "Absent", day).otherwise(0)).alias("absent")))
    months = (payable.select("employee_id", "basic_salary")
              .join(scheduled_days(schedules, holidays, start, end), "employee_id")
              .join(recorded, EMPLOYEE_MONTH, "left"))

    def scheduled_and(bits: str) -> Column:
        return F.bit_count(F.col("scheduled").bitwiseAND(F.coalesce(bits, F.lit(0)))).cast("long")

    return (months.withColumn("scheduled_days", F.bit_count("scheduled").cast("long"))
            .withColumn("absent_days", scheduled_and("absent"))
            .withColumn("unrecorded_days", F.col("scheduled_days") - scheduled_and("recorded"))
            .select(*EMPLOYEE_MONTH, "scheduled_days", "absent_days", "unrecorded_days",
                    absence_deduction("basic_salary", "absent_days", F.col("scheduled_days")).alias("absence_deduction")))


# ---------------------------------------------------------------- ledger versions

def ledger_versions(ledger: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Every state of each ledger row, with the time from and up to which it held.

    Version 1 is the row as posted. Each accepted adjustment that changes other deductions or
    the payment status gives the next one. Only rows with adjustments are sorted; one row's
    adjustments come together in a task, which spills them if need be.
    """
    posted = ledger.select("payroll_id", "processed_on", F.col("other_deductions").alias("_other"),
                           F.col("payment_status").alias("_status"))
    accepted = adjustment_checks(ledger, adjustments).where("rule IS NULL").join(posted, "payroll_id")
    in_order = Window.partitionBy("payroll_id").orderBy("adjusted_at", "adjustment_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    changed = F.lit(False)
    for column, first in (("other_deductions", "_other"), ("payment_status", "_status")):
        was = F.coalesce(F.last(column, ignorenulls=True).over(before), F.col(first))
        accepted = accepted.withColumn(f"_was_{column}", was)
        changed = changed | (F.col(column).isNotNull() & ~F.col(column).eqNullSafe(F.col(f"_was_{column}")))
    since = F.greatest("processed_on", "adjusted_at")
    changes = accepted.where(changed).select(
        "payroll_id", (F.row_number().over(in_order) + 1).alias("version"),
        since.alias("valid_from"), F.lead(since).over(in_order).alias("valid_to"),
        F.coalesce("other_deductions", "_was_other_deductions").alias("_new_other"),
        F.coalesce("payment_status", "_was_payment_status").alias("_new_status"))
    ends = changes.where("version = 2").select("payroll_id", F.col("valid_from").alias("valid_to"))
    first = ledger.join(ends, "payroll_id", "left").withColumn("version", F.lit(1)).withColumn(
        "valid_from", F.col("processed_on"))
    later = with_ledger_totals(ledger.join(changes, "payroll_id")
                               .withColumn("other_deductions", F.col("_new_other"))
                               .withColumn("payment_status", F.col("_new_status")))
    columns = ["payroll_id", "version", "valid_from", "valid_to", "other_deductions", "total_deductions",
               "net_salary", "payment_status"]
    return first.select(*columns).unionByName(later.select(*columns))


# ---------------------------------------------------------------- reference SQL

YEAR_REBUILD_SQL = f"""WITH {KEPT_LEDGER_SQL}, {MONTH_COUNTS_SQL},
periods AS (SELECT * FROM (VALUES {BACKFILL_PERIODS_SQL}) p(pay_year, pay_month)),
todo AS (
  SELECT h.employee_id, p.pay_year, p.pay_month, h.structure_id, h.basic_salary,
         CAST(house_allowance + transport_allowance + medical_allowance + other_allowance
              AS DECIMAL(12,2)) AS total_allowances,
         CAST(h.basic_salary + house_allowance + transport_allowance + medical_allowance
              + other_allowance AS DECIMAL(12,2)) AS gross_salary
  FROM salary_history h JOIN employees e ON e.employee_id = h.employee_id AND e.is_active
  JOIN periods p ON h.effective_date <= last_day(make_date(p.pay_year, p.pay_month, 1))
  WHERE h.basic_salary >= 0
  QUALIFY row_number() OVER (PARTITION BY h.employee_id, p.pay_year, p.pay_month
                             ORDER BY h.effective_date DESC, h.structure_id DESC) = 1),
{RUN_ROWS_OF_TODO_SQL}
SELECT r.*, t.structure_id, l.net_salary AS posted_net
FROM run_rows r JOIN todo t USING (employee_id, pay_year, pay_month)
LEFT JOIN kept_ledger l USING (employee_id, pay_year, pay_month)"""

SCHEDULED_ABSENCE_SQL = f"""WITH {PAYABLE_SQL}, {MONTH_COUNTS_SQL},
days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2023-07-01', DATE '2024-07-01', INTERVAL 1 DAY)),
planned AS (
  SELECT s.employee_id, d.day, s.weekdays FROM work_schedules s
  JOIN days d ON d.day >= s.valid_from AND (s.valid_to IS NULL OR d.day <= s.valid_to)
  QUALIFY row_number() OVER (PARTITION BY s.employee_id, d.day
                             ORDER BY s.valid_from DESC, s.schedule_id DESC) = 1),
counted AS (
  SELECT p.employee_id, CAST(year(day) AS INTEGER) AS pay_year, CAST(month(day) AS INTEGER) AS pay_month,
         count(*) AS scheduled_days, count(*) FILTER (WHERE a.status = 'Absent') AS absent_days,
         count(*) FILTER (WHERE a.attendance_id IS NULL) AS unrecorded_days
  FROM planned p LEFT JOIN kept_attendance a ON a.employee_id = p.employee_id AND a.attendance_date = p.day
  WHERE list_contains(weekdays, isodow(day)) AND day NOT IN (SELECT holiday_date FROM company_holidays)
  GROUP BY ALL)
SELECT employee_id, pay_year, pay_month, scheduled_days, absent_days, unrecorded_days,
       CAST(CAST((2 * CAST(basic_salary * 100 AS HUGEINT) * absent_days + scheduled_days)
                 // (2 * scheduled_days) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS absence_deduction
FROM counted JOIN payable USING (employee_id)"""
