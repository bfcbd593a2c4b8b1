"""Attendance, leave and ledger analytics beyond the standard reports.

Grain is the guide for scale: every window here is partitioned by one
employee (at most one kept attendance row per day, about a dozen ledger rows a
year, a few leave requests), so no window ever holds a department or the
shared clock-in badge's raw rows. Anything coarser is a grouped aggregate,
which Spark combines partially on the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions import canonical, clean, late_minutes
from tallyroll.operators.loads import (
    KEPT_ATTENDANCE_SQL,
    KEPT_LEAVE_SQL,
    KEPT_LEDGER_SQL,
    TRIM_SQL,
    leave_days_expr,
    repeated_keys,
    rows_of_keys,
)
from tallyroll.operators.payroll import attendance_rollup
from tallyroll.schemas import ATTENDANCE_STATUSES, LEAVE_TYPES, MONEY_SUM
from tallyroll.sources.sinks import broadcast_few


def raw_late_minutes(attendance: DataFrame) -> DataFrame:
    """Late minutes of every distinct raw row, next to the device's own value.

    No validation and no per-day de-duplication; copies of an id count once.
    The status is matched trimmed and case-blind, the check-in is used as given.
    """
    rows = attendance.distinct()
    status = canonical("status", ATTENDANCE_STATUSES)
    return rows.select("attendance_id", "employee_id", "attendance_date", "status",
                       "check_in", F.col("late_minutes").alias("device_late_minutes"),
                       late_minutes(status, "check_in").alias("late_minutes"))


def raw_leave_days(leave_requests: DataFrame) -> DataFrame:
    """Inclusive day count of every request as given; date order is not checked."""
    return leave_requests.select("leave_id", "employee_id", "start_date", "end_date",
                                 leave_days_expr().alias("total_days"))


def duplicate_attendance_groups(attendance: DataFrame) -> DataFrame:
    """Employee-days held by two or more distinct attendance ids.

    Most days hold one id. Two numbers per day find the others, and only their rows are
    compared further.
    """
    keys = ["employee_id", "attendance_date"]
    rows = (attendance.where(F.col("employee_id").isNotNull())
                      .select("attendance_id", *keys, "status"))
    repeated = broadcast_few(repeated_keys(rows, keys, "attendance_id"))
    return (rows_of_keys(rows, repeated, keys).drop("_kept_id").distinct()
                .groupBy(*keys)
                .agg(F.count("*").alias("records"),
                     F.min("attendance_id").alias("first_id"),
                     F.max("attendance_id").alias("last_id"),
                     F.count_distinct(clean("status")).alias("statuses")))


def payroll_attendance_reconciliation(ledger: DataFrame, kept_attendance: DataFrame
                                      ) -> DataFrame:
    """Ledger rows whose day counts differ from the month's kept attendance."""
    att = attendance_rollup(kept_attendance).select(
        "employee_id", F.col("pay_year").cast("int").alias("pay_year"),
        F.col("pay_month").cast("int").alias("pay_month"),
        F.col("days_worked").alias("attendance_days_worked"),
        F.col("days_absent").alias("attendance_days_absent"))
    rows = (ledger.select("payroll_id", "employee_id", "pay_year", "pay_month",
                          F.col("days_worked").alias("ledger_days_worked"),
                          F.col("days_absent").alias("ledger_days_absent"))
                  .join(att, ["employee_id", "pay_year", "pay_month"], "left")
                  .withColumn("attendance_days_worked",
                              F.coalesce("attendance_days_worked", F.lit(0)).cast("long"))
                  .withColumn("attendance_days_absent",
                              F.coalesce("attendance_days_absent", F.lit(0)).cast("long")))
    differs = (F.col("ledger_days_worked").isNull() | F.col("ledger_days_absent").isNull()
               | (F.col("ledger_days_worked") != F.col("attendance_days_worked"))
               | (F.col("ledger_days_absent") != F.col("attendance_days_absent")))
    return rows.where(differs).select(
        "payroll_id", "employee_id", "pay_year", "pay_month", "ledger_days_worked",
        "ledger_days_absent", "attendance_days_worked", "attendance_days_absent")


def approved_leave(leave_requests: DataFrame) -> DataFrame:
    """Approved requests with both dates set and the end not before the start.

    ``leave_type`` is canonical when it is one of the known types, else as given.
    """
    ok = ((canonical("status", ("Approved",)) == F.lit("Approved"))
          & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
          & (F.col("end_date") >= F.col("start_date")))
    return (leave_requests.where(ok)
                          .withColumn("leave_type",
                                      F.coalesce(canonical("leave_type", LEAVE_TYPES),
                                                 F.col("leave_type"))))


def leave_attendance_conflicts(kept_attendance: DataFrame, leave_requests: DataFrame
                               ) -> DataFrame:
    """Present or Half-Day records on a date an approved leave request covers.

    An equi-join on the employee with the date range as a join condition: an
    employee has a few requests, so each attendance row meets only those.
    """
    att = kept_attendance.where(F.col("status").isin("Present", "Half-Day")).select(
        "attendance_id", "employee_id", "attendance_date", "status")
    lv = approved_leave(leave_requests).select(
        F.col("employee_id").alias("_emp"), "leave_id", "leave_type", "start_date", "end_date")
    cond = ((att["employee_id"] == lv["_emp"])
            & att["attendance_date"].between(lv["start_date"], lv["end_date"]))
    return att.join(lv, cond).select("attendance_id", "employee_id", "attendance_date",
                                     "status", "leave_id", "leave_type")


def leave_usage_by_type(kept_leave: DataFrame) -> DataFrame:
    """Approved requests and their inclusive days per employee, type and start year."""
    return (kept_leave.where(F.col("status") == "Approved")
                      .groupBy("employee_id", "leave_type",
                               F.year("start_date").alias("leave_year"))
                      .agg(F.count("*").alias("requests"),
                           F.sum("total_days").cast("long").alias("total_days")))


def absence_streaks(kept_attendance: DataFrame) -> DataFrame:
    """Each employee's longest run of consecutive Absent records (gaps and islands).

    Rows are numbered per employee by date, and again per employee among Absent
    rows; within a run of Absent rows the difference of the two numbers is
    constant, so it labels the run. Days without a record neither break nor
    extend a run; any other status breaks it.
    """
    rows = kept_attendance.select("employee_id", "attendance_date",
                                  (F.col("status") == "Absent").alias("_absent"))
    by_emp = Window.partitionBy("employee_id").orderBy("attendance_date")
    by_emp_status = Window.partitionBy("employee_id", "_is_abs").orderBy("attendance_date")
    labelled = (rows.withColumn("_is_abs", F.coalesce("_absent", F.lit(False)))
                    .withColumn("_run", F.row_number().over(by_emp)
                                - F.row_number().over(by_emp_status))
                    .where(F.col("_is_abs")))
    runs = (labelled.groupBy("employee_id", "_run")
                    .agg(F.count("*").alias("length"),
                         F.min("attendance_date").alias("start"),
                         F.max("attendance_date").alias("end")))
    best = F.min(F.struct((-F.col("length")).alias("neg_len"), "start", "end"))
    return (runs.groupBy("employee_id")
                .agg(best.alias("_best"), F.sum("length").cast("long").alias("absent_rows"))
                .select("employee_id", (-F.col("_best.neg_len")).cast("long")
                        .alias("longest_streak"),
                        F.col("_best.start").alias("streak_start"),
                        F.col("_best.end").alias("streak_end"), "absent_rows"))


def merged_leave_periods(kept_leave: DataFrame) -> DataFrame:
    """Approved leave per employee merged into maximal periods.

    Requests are ordered by start; a request opens a new period when it starts
    more than one day after the latest end seen so far for that employee.

    Requests of one employee that start on the same day always share a period,
    so they are first reduced to one row per employee and start date (latest
    end, request count) by a partial aggregate on the map side. The window
    then holds at most one row per calendar day for an employee, however many
    requests that employee files.
    """
    lv = (kept_leave.where((F.col("status") == "Approved")
                           & (F.col("end_date") >= F.col("start_date")))
                    .groupBy("employee_id", "start_date")
                    .agg(F.max("end_date").alias("end_date"), F.count("*").alias("_n")))
    order = Window.partitionBy("employee_id").orderBy("start_date")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    opened = (lv.withColumn("_reach", F.max("end_date").over(before))
                .withColumn("_new", F.when(F.col("_reach").isNull()
                                           | (F.col("start_date") > F.date_add("_reach", 1)), 1)
                                     .otherwise(0))
                .withColumn("_period", F.sum("_new").over(
                    order.rowsBetween(Window.unboundedPreceding, 0))))
    return (opened.groupBy("employee_id", "_period")
                  .agg(F.min("start_date").alias("period_start"),
                       F.max("end_date").alias("period_end"),
                       F.sum("_n").cast("long").alias("requests"))
                  .select("employee_id", "period_start", "period_end",
                          (F.datediff("period_end", "period_start") + 1).cast("int")
                          .alias("days"), "requests"))


def net_pay_month_change(ledger: DataFrame) -> DataFrame:
    """Change in each employee's net pay from the previous ledger period."""
    rows = ledger.where(F.col("pay_month").between(1, 12)).select(
        "employee_id", "pay_year", "pay_month", "net_salary")
    w = Window.partitionBy("employee_id").orderBy("pay_year", "pay_month")
    paired = (rows.withColumn("prev_year", F.lag("pay_year").over(w))
                  .withColumn("prev_month", F.lag("pay_month").over(w))
                  .withColumn("prev_net", F.lag("net_salary").over(w))
                  .where(F.col("prev_year").isNotNull() & F.col("prev_net").isNotNull()
                         & F.col("net_salary").isNotNull()))
    change = (F.col("net_salary") - F.col("prev_net")).cast("decimal(13,2)")
    return paired.select(
        "employee_id", "pay_year", "pay_month", "prev_year", "prev_month", "prev_net",
        "net_salary", change.alias("net_change"),
        F.when(F.col("prev_net") != 0,
               change.cast("double") / F.col("prev_net").cast("double") * F.lit(100.0))
         .alias("change_pct"))


def employee_pay_history(ledger: DataFrame) -> DataFrame:
    """Every employee-period with the change in basic, gross and net from the one before.

    The first period of an employee has no previous period, so its previous
    period and changes are NULL; a change is NULL when either side is NULL.
    The window runs per employee over kept ledger rows, one per employee and
    period, so no window partition is larger than the number of pay periods.
    """
    rows = ledger.where(F.col("pay_month").between(1, 12)).select(
        "employee_id", "pay_year", "pay_month", "basic_salary", "gross_salary", "net_salary")
    w = Window.partitionBy("employee_id").orderBy("pay_year", "pay_month")
    prev = {c: F.lag(c).over(w) for c in ("pay_year", "pay_month", "basic_salary",
                                          "gross_salary", "net_salary")}
    return rows.select(
        "employee_id", "pay_year", "pay_month", "basic_salary", "gross_salary", "net_salary",
        prev["pay_year"].alias("prev_year"), prev["pay_month"].alias("prev_month"),
        *[(F.col(c) - prev[c]).cast("decimal(13,2)").alias(f"{c.split('_')[0]}_change")
          for c in ("basic_salary", "gross_salary", "net_salary")])


def running_ytd_net(ledger: DataFrame, year: int) -> DataFrame:
    """Cumulative net and gross per employee through each month of ``year``."""
    rows = ledger.where((F.col("pay_year") == year) & F.col("pay_month").between(1, 12))
    w = (Window.partitionBy("employee_id").orderBy("pay_month")
               .rangeBetween(Window.unboundedPreceding, 0))
    return rows.select("employee_id", "pay_year", "pay_month", "net_salary",
                       F.sum("net_salary").over(w).cast(MONEY_SUM).alias("ytd_net"),
                       F.sum("gross_salary").over(w).cast(MONEY_SUM).alias("ytd_gross"))


def overdue_leave_requests(kept_leave: DataFrame, as_of: dt.datetime,
                           threshold_days: int = 14) -> DataFrame:
    """Pending requests made more than ``threshold_days`` full days before ``as_of``."""
    as_of_ts = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    cutoff = F.lit((as_of - dt.timedelta(days=threshold_days))
                   .strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    as_of_date = F.to_date(as_of_ts)
    return (kept_leave.where((F.col("status") == "Pending") & (F.col("requested_on") < cutoff))
                      .select("leave_id", "employee_id", "leave_type", "requested_on",
                              F.datediff(as_of_date, F.to_date("requested_on")).cast("int")
                               .alias("age_days"),
                              F.datediff("start_date", as_of_date).cast("int")
                               .alias("starts_in_days"))
                      .orderBy("requested_on", "leave_id"))


def late_attendance_after_payroll(kept_attendance: DataFrame, ledger: DataFrame) -> DataFrame:
    """Kept attendance recorded after its month's ledger row was processed."""
    att = kept_attendance.select(
        "attendance_id", "employee_id", "attendance_date", "status", "recorded_at",
        F.year("attendance_date").alias("pay_year"),
        F.month("attendance_date").alias("pay_month"))
    led = ledger.select("employee_id", "pay_year", "pay_month", "payroll_id", "processed_on")
    return (att.join(led, ["employee_id", "pay_year", "pay_month"])
               .where(F.col("recorded_at") > F.col("processed_on"))
               .select("attendance_id", "employee_id", "attendance_date", "status",
                       "recorded_at", "payroll_id", "processed_on"))


def present_flag(status: Column | str) -> Column:
    """True for a Present or Half-Day status, matched trimmed and case-blind."""
    return canonical(status, ATTENDANCE_STATUSES).isin("Present", "Half-Day")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the analyses over the raw tables.

LATE_MINUTES_SQL = f"""
WITH rows AS (
  SELECT * FROM attendance QUALIFY row_number() OVER (PARTITION BY attendance_id) = 1)
SELECT attendance_id, employee_id, attendance_date, status, check_in,
       late_minutes AS device_late_minutes,
       CAST(CASE WHEN lower(trim(status, {TRIM_SQL})) = 'present' AND check_in > 32400
                 THEN check_in // 60 - 540 ELSE 0 END AS INTEGER) AS late_minutes
FROM rows"""

LEAVE_DAYS_SQL = """
SELECT leave_id, employee_id, start_date, end_date,
       CAST(end_date - start_date + 1 AS INTEGER) AS total_days
FROM leave_requests"""

DUPLICATE_ATTENDANCE_GROUPS_SQL = f"""
WITH rows AS (
  SELECT * FROM attendance WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY attendance_id) = 1)
SELECT employee_id, attendance_date, count(*) AS records, min(attendance_id) AS first_id,
       max(attendance_id) AS last_id,
       count(DISTINCT lower(trim(status, {TRIM_SQL}))) AS statuses
FROM rows GROUP BY employee_id, attendance_date HAVING count(*) > 1"""

PAYROLL_ATTENDANCE_RECONCILIATION_SQL = f"""WITH {KEPT_LEDGER_SQL}, {KEPT_ATTENDANCE_SQL},
counts AS (
  SELECT employee_id, year(attendance_date) AS pay_year, month(attendance_date) AS pay_month,
         count(*) FILTER (WHERE status IN ('Present', 'Half-Day')) AS worked,
         count(*) FILTER (WHERE status = 'Absent') AS absent
  FROM kept_attendance GROUP BY ALL),
joined AS (
  SELECT l.payroll_id, l.employee_id, l.pay_year, l.pay_month,
         l.days_worked AS ledger_days_worked, l.days_absent AS ledger_days_absent,
         coalesce(c.worked, 0) AS attendance_days_worked,
         coalesce(c.absent, 0) AS attendance_days_absent
  FROM kept_ledger l LEFT JOIN counts c USING (employee_id, pay_year, pay_month))
SELECT * FROM joined
WHERE ledger_days_worked IS NULL OR ledger_days_absent IS NULL
   OR ledger_days_worked <> attendance_days_worked
   OR ledger_days_absent <> attendance_days_absent"""

APPROVED_LEAVE_SQL = f"""
approved_leave AS (
  SELECT leave_id, employee_id, start_date, end_date,
         coalesce(CASE lower(trim(leave_type, {TRIM_SQL}))
                    WHEN 'annual' THEN 'Annual' WHEN 'sick' THEN 'Sick'
                    WHEN 'maternity' THEN 'Maternity' WHEN 'paternity' THEN 'Paternity'
                    WHEN 'unpaid' THEN 'Unpaid' END, leave_type) AS leave_type
  FROM leave_requests
  WHERE lower(trim(status, {TRIM_SQL})) = 'approved' AND start_date IS NOT NULL
    AND end_date IS NOT NULL AND end_date >= start_date)"""

LEAVE_ATTENDANCE_CONFLICTS_SQL = f"""WITH {KEPT_ATTENDANCE_SQL}, {APPROVED_LEAVE_SQL}
SELECT a.attendance_id, a.employee_id, a.attendance_date, a.status, l.leave_id, l.leave_type
FROM kept_attendance a JOIN approved_leave l
  ON a.employee_id = l.employee_id
 AND a.attendance_date BETWEEN l.start_date AND l.end_date
WHERE a.status IN ('Present', 'Half-Day')"""

LEAVE_USAGE_BY_TYPE_SQL = f"""WITH {KEPT_LEAVE_SQL}
SELECT employee_id, leave_type, CAST(year(start_date) AS INTEGER) AS leave_year,
       count(*) AS requests, CAST(sum(total_days) AS BIGINT) AS total_days
FROM kept_leave WHERE status = 'Approved' GROUP BY ALL"""

ABSENCE_STREAKS_SQL = f"""WITH {KEPT_ATTENDANCE_SQL},
numbered AS (
  SELECT employee_id, attendance_date, coalesce(status = 'Absent', false) AS is_absent,
         row_number() OVER (PARTITION BY employee_id ORDER BY attendance_date)
         - row_number() OVER (PARTITION BY employee_id, coalesce(status = 'Absent', false)
                              ORDER BY attendance_date) AS run
  FROM kept_attendance),
runs AS (
  SELECT employee_id, run, count(*) AS len, min(attendance_date) AS s, max(attendance_date) AS e
  FROM numbered WHERE is_absent GROUP BY employee_id, run)
SELECT employee_id, max(len) AS longest_streak,
       arg_min(s, (-len, s)) AS streak_start, arg_min(e, (-len, s)) AS streak_end,
       CAST(sum(len) AS BIGINT) AS absent_rows
FROM runs GROUP BY employee_id"""

MERGED_LEAVE_PERIODS_SQL = f"""WITH {KEPT_LEAVE_SQL},
approved AS (SELECT * FROM kept_leave WHERE status = 'Approved' AND end_date >= start_date),
marked AS (
  SELECT *, CASE WHEN max(end_date) OVER (PARTITION BY employee_id
                     ORDER BY start_date, end_date, leave_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                   OR start_date > max(end_date) OVER (PARTITION BY employee_id
                     ORDER BY start_date, end_date, leave_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1
                 THEN 1 ELSE 0 END AS opens
  FROM approved),
grouped AS (
  SELECT *, sum(opens) OVER (PARTITION BY employee_id ORDER BY start_date, end_date, leave_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM marked)
SELECT employee_id, min(start_date) AS period_start, max(end_date) AS period_end,
       CAST(max(end_date) - min(start_date) + 1 AS INTEGER) AS days, count(*) AS requests
FROM grouped GROUP BY employee_id, period"""

NET_PAY_MONTH_CHANGE_SQL = f"""WITH {KEPT_LEDGER_SQL},
paired AS (
  SELECT employee_id, pay_year, pay_month, net_salary,
         lag(pay_year) OVER w AS prev_year, lag(pay_month) OVER w AS prev_month,
         lag(net_salary) OVER w AS prev_net
  FROM kept_ledger WHERE pay_month BETWEEN 1 AND 12
  WINDOW w AS (PARTITION BY employee_id ORDER BY pay_year, pay_month))
SELECT employee_id, pay_year, pay_month, prev_year, prev_month, prev_net, net_salary,
       CAST(net_salary - prev_net AS DECIMAL(13,2)) AS net_change,
       CASE WHEN prev_net <> 0 THEN CAST(net_salary - prev_net AS DOUBLE)
                                    / CAST(prev_net AS DOUBLE) * 100.0 END AS change_pct
FROM paired
WHERE prev_year IS NOT NULL AND prev_net IS NOT NULL AND net_salary IS NOT NULL"""

EMPLOYEE_PAY_HISTORY_SQL = f"""WITH {KEPT_LEDGER_SQL}
SELECT employee_id, pay_year, pay_month, basic_salary, gross_salary, net_salary,
       lag(pay_year) OVER w AS prev_year, lag(pay_month) OVER w AS prev_month,
       CAST(basic_salary - lag(basic_salary) OVER w AS DECIMAL(13,2)) AS basic_change,
       CAST(gross_salary - lag(gross_salary) OVER w AS DECIMAL(13,2)) AS gross_change,
       CAST(net_salary - lag(net_salary) OVER w AS DECIMAL(13,2)) AS net_change
FROM kept_ledger WHERE pay_month BETWEEN 1 AND 12
WINDOW w AS (PARTITION BY employee_id ORDER BY pay_year, pay_month)"""

RUNNING_YTD_NET_SQL = f"""WITH {KEPT_LEDGER_SQL}
SELECT employee_id, pay_year, pay_month, net_salary,
       CAST(sum(net_salary) OVER w AS DECIMAL(22,2)) AS ytd_net,
       CAST(sum(gross_salary) OVER w AS DECIMAL(22,2)) AS ytd_gross
FROM kept_ledger WHERE pay_year = 2024 AND pay_month BETWEEN 1 AND 12
WINDOW w AS (PARTITION BY employee_id ORDER BY pay_month
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

OVERDUE_LEAVE_REQUESTS_SQL = f"""WITH {KEPT_LEAVE_SQL}
SELECT leave_id, employee_id, leave_type, requested_on,
       CAST(DATE '2024-06-30' - CAST(requested_on AS DATE) AS INTEGER) AS age_days,
       CAST(start_date - DATE '2024-06-30' AS INTEGER) AS starts_in_days
FROM kept_leave
WHERE status = 'Pending' AND requested_on < TIMESTAMP '2024-06-16 00:00:00'
ORDER BY requested_on, leave_id"""

LATE_ATTENDANCE_AFTER_PAYROLL_SQL = f"""WITH {KEPT_ATTENDANCE_SQL}, {KEPT_LEDGER_SQL}
SELECT a.attendance_id, a.employee_id, a.attendance_date, a.status, a.recorded_at,
       l.payroll_id, l.processed_on
FROM kept_attendance a JOIN kept_ledger l
  ON a.employee_id = l.employee_id AND l.pay_year = year(a.attendance_date)
 AND l.pay_month = month(a.attendance_date)
WHERE a.recorded_at > l.processed_on"""

FREQUENT_BADGE_SWIPERS_SQL = """
WITH counts AS (
  SELECT employee_id, count(*) AS approx_rows FROM attendance
  WHERE employee_id IS NOT NULL GROUP BY employee_id),
total AS (SELECT sum(approx_rows) AS n FROM counts)
SELECT employee_id, approx_rows, CAST(approx_rows AS DOUBLE) / n AS share
FROM counts, total WHERE approx_rows > n * 0.01"""
