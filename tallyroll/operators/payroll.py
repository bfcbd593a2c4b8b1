"""The monthly payroll run and the operators it is built from.

A run pays every active employee with a valid salary structure who has no
ledger row yet for the period. Attendance is rolled up per employee and month
first (a partial aggregate, so a hot badge is reduced on the map side) and then
left-joined, so an employee without attendance is paid in full.

Several periods are computed in one plan: payable employees are fanned out over
the requested periods with ``explode`` (a fixed, small factor), attendance is
scanned once for the span, and a period that produces any negative net is
dropped whole: the run reads the few such periods and filters them out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions import (
    absence_deduction,
    attendance_hold,
    late_deduction,
    money,
    provident_fund,
    tax_band,
    tax_for_rate,
)
from tallyroll.functions.time import month_range
from tallyroll.operators.loads import KEPT_ATTENDANCE_SQL, KEPT_LEDGER_SQL, valid_salaries
from tallyroll.policy import DEFAULT_POLICY, PayrollPolicy
from tallyroll.schemas import LEDGER_COLUMNS

ALLOWANCES = ("house_allowance", "transport_allowance", "medical_allowance", "other_allowance")


def total_allowances() -> Column:
    """Sum of the four allowances; one NULL allowance makes it NULL."""
    return money(F.col(ALLOWANCES[0]) + F.col(ALLOWANCES[1]) + F.col(ALLOWANCES[2])
                 + F.col(ALLOWANCES[3]))


def payable_employees(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Active employees joined to their one valid salary structure.

    ``is_active`` false or NULL drops the employee, as does the lack of a salary
    row with basic >= 0 and an effective date; the smallest such salary_id wins.
    """
    active = employees.where(F.col("is_active")).select("employee_id", "department_id")
    sal = valid_salaries(salaries).select("employee_id", "salary_id", "basic_salary",
                                          *ALLOWANCES)
    return (active.join(sal, "employee_id")
                  .withColumn("total_allowances", total_allowances())
                  .withColumn("gross_salary",
                              money(F.col("basic_salary") + F.col("total_allowances"))))


def unpaid_active_employees(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    """Active employees a run would skip because no salary row is valid."""
    counts = (salaries.where(F.col("employee_id").isNotNull()).groupBy("employee_id")
                      .agg(F.count("*").alias("salary_rows"),
                           F.count_if((F.col("basic_salary") >= 0)
                                      & F.col("effective_date").isNotNull()).alias("_valid")))
    return (employees.where(F.col("is_active"))
                     .join(counts, "employee_id", "left")
                     .where(F.coalesce(F.col("_valid"), F.lit(0)) == 0)
                     .select("employee_id", "department_id", "hire_date",
                             F.coalesce(F.col("salary_rows"), F.lit(0)).cast("long")
                              .alias("salary_rows")))


def attendance_rollup(kept_attendance: DataFrame, by_period: bool = True) -> DataFrame:
    """Days worked (Present or Half-Day), days absent and late minutes.

    Grouped per employee, and per calendar month of the attendance date when
    ``by_period``; Leave, Holiday and NULL statuses count in neither day total.
    """
    keys = ["employee_id"]
    df = kept_attendance
    if by_period:
        df = df.withColumn("pay_year", F.year("attendance_date")).withColumn(
            "pay_month", F.month("attendance_date"))
        keys += ["pay_year", "pay_month"]
    return df.groupBy(*keys).agg(
        F.count_if(F.col("status").isin("Present", "Half-Day")).alias("days_worked"),
        F.count_if(F.col("status") == "Absent").alias("days_absent"),
        F.coalesce(F.sum("late_minutes"), F.lit(0)).cast("long").alias("total_late_minutes"),
    )


def period_attendance(kept_attendance: DataFrame, year: int, month: int) -> DataFrame:
    """One month's rollup per employee with at least one kept row that month."""
    start, end = month_range(year, month)
    month_rows = kept_attendance.where((F.col("attendance_date") >= F.lit(start))
                                       & (F.col("attendance_date") < F.lit(end)))
    return attendance_rollup(month_rows, by_period=False)


def periods_span(periods: Sequence[tuple[int, int]]) -> tuple[dt.date, dt.date]:
    starts = [month_range(y, m) for y, m in periods]
    return min(s for s, _ in starts), max(e for _, e in starts)


def priced_rows(df: DataFrame, working_days: int | Column, penalty: Decimal | Column,
                policy: PayrollPolicy = DEFAULT_POLICY,
                other_deductions: Column | None = None) -> DataFrame:
    """Price rows holding basic, allowances, gross and the attendance counts.

    Adds tax, provident fund, late and absence deductions (each rounded to
    cents), total deductions and net.
    """
    other = other_deductions if other_deductions is not None else F.lit(Decimal("0.00"))
    return (df.withColumn("tax_deduction", tax_for_rate("gross_salary",
                                                        tax_band("gross_salary", policy)))
              .withColumn("provident_fund", provident_fund("basic_salary", policy))
              .withColumn("late_deduction", late_deduction("total_late_minutes", penalty))
              .withColumn("absence_deduction",
                          absence_deduction("basic_salary", "days_absent", working_days))
              .withColumn("other_deductions", money(other))
              .withColumn("total_deductions",
                          money(F.col("tax_deduction") + F.col("provident_fund")
                                + F.col("late_deduction") + F.col("absence_deduction")
                                + F.col("other_deductions")))
              .withColumn("net_salary", money(F.col("gross_salary") - F.col("total_deductions"))))


def priced_period_rows(payable: DataFrame, kept_attendance: DataFrame, processed: DataFrame,
                       periods: Sequence[tuple[int, int]], as_of: dt.datetime,
                       policy: PayrollPolicy = DEFAULT_POLICY,
                       working_days: int | None = None,
                       penalty: Decimal | None = None) -> DataFrame:
    """Every missing employee-period of ``periods``, priced, before any period is rejected.

    ``processed`` holds (employee_id, pay_year, pay_month) of every stored ledger
    row, valid or not; such employee-periods are skipped so a rerun adds only
    what is missing.
    """
    wd = policy.working_days if working_days is None else working_days
    pen = policy.late_penalty_per_minute if penalty is None else penalty
    period_structs = F.array(*[F.struct(F.lit(y).alias("pay_year"), F.lit(m).alias("pay_month"))
                               for y, m in periods])
    fanned = (payable.withColumn("_p", F.explode(period_structs))
                     .select("*", "_p.pay_year", "_p.pay_month").drop("_p"))
    todo = fanned.join(processed.select("employee_id", "pay_year", "pay_month"),
                       ["employee_id", "pay_year", "pay_month"], "left_anti")
    return ledger_rows(todo, kept_attendance, periods, as_of, policy, wd, pen).select(*LEDGER_COLUMNS)


def ledger_rows(todo: DataFrame, kept_attendance: DataFrame, periods: Sequence[tuple[int, int]],
                as_of: dt.datetime, policy: PayrollPolicy, working_days: int,
                penalty: Decimal) -> DataFrame:
    """``todo``, one row per employee and period with basic, allowances and gross, priced with
    the attendance of its period. Adds every column of a ledger row; the id is NULL."""
    start, end = periods_span(periods)
    att = attendance_rollup(kept_attendance.where((F.col("attendance_date") >= F.lit(start))
                                                  & (F.col("attendance_date") < F.lit(end))))
    rows = todo.join(att, ["employee_id", "pay_year", "pay_month"], "left")
    for c in ("days_worked", "days_absent", "total_late_minutes"):
        rows = rows.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    rows = priced_rows(rows, working_days, penalty, policy)
    return (rows.withColumn("days_worked", F.col("days_worked").cast("int"))
            .withColumn("days_absent", F.col("days_absent").cast("int"))
            .withColumn("processed_on", timestamp_literal(as_of))
            .withColumn("payment_status",
                        F.when(attendance_hold("days_worked", "days_absent", policy),
                               F.lit("On-Hold")).otherwise(F.lit("Pending")))
            .withColumn("payroll_id", F.lit(None).cast("long")))


def rejected_periods(rows: DataFrame) -> DataFrame:
    """(pay_year, pay_month) of the periods holding a negative net; at most one per period."""
    return rows.where(F.col("net_salary") < 0).select("pay_year", "pay_month").distinct()


def without_periods(rows: DataFrame, periods: Sequence[tuple[int, int]]) -> DataFrame:
    """``rows`` minus the given periods, as a filter, so the row order is kept."""
    drop = F.lit(False)
    for y, m in periods:
        drop = drop | ((F.col("pay_year") == y) & (F.col("pay_month") == m))
    return rows.where(~drop)


def timestamp_literal(ts: dt.datetime) -> Column:
    """A zone-free timestamp literal, independent of the session time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def processed_keys(*ledgers: DataFrame) -> DataFrame:
    """(employee_id, pay_year, pay_month) of every stored ledger row, any validity."""
    out = None
    for df in ledgers:
        k = df.select("employee_id", "pay_year", "pay_month")
        out = k if out is None else out.unionByName(k)
    return out.where(F.col("employee_id").isNotNull()).distinct()


def unprocessed_employees(payable: DataFrame, ledger: DataFrame, year: int, month: int
                          ) -> DataFrame:
    """Payable employees with no ledger row (whatever its status) for the period."""
    done = ledger.where((F.col("pay_year") == year) & (F.col("pay_month") == month)) \
                 .select("employee_id")
    return payable.join(done, "employee_id", "left_anti").select(
        "employee_id", "department_id", "salary_id")


def salary_pay_preview(payable: DataFrame, policy: PayrollPolicy = DEFAULT_POLICY
                       ) -> DataFrame:
    """Allowances, gross, band, tax and provident fund before attendance is known."""
    rate = tax_band("gross_salary", policy)
    return payable.select(
        "employee_id", "basic_salary", "total_allowances", "gross_salary",
        rate.cast("int").alias("tax_rate"),
        tax_for_rate("gross_salary", rate).alias("tax_deduction"),
        provident_fund("basic_salary", policy).alias("provident_fund"),
    )


def policy_sweep(payable: DataFrame, kept_attendance: DataFrame, processed: DataFrame,
                 year: int, month: int, settings: Sequence[tuple[int, Decimal]],
                 policy: PayrollPolicy = DEFAULT_POLICY) -> DataFrame:
    """Totals of one month's run under alternative working days and penalties.

    Every setting prices the same rows (fanned out with ``explode``); a setting
    with a negative net is reported as rejected with NULL totals and zero counts.
    Nothing is written.
    """
    att = period_attendance(kept_attendance, year, month)
    todo = payable.join(processed.where((F.col("pay_year") == year)
                                        & (F.col("pay_month") == month))
                        .select("employee_id"), "employee_id", "left_anti")
    rows = todo.join(att, "employee_id", "left")
    for c in ("days_worked", "days_absent", "total_late_minutes"):
        rows = rows.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    setting_structs = F.array(*[
        F.struct(F.lit(int(wd)).alias("working_days"),
                 F.lit(Decimal(p)).cast("decimal(8,4)").alias("penalty_per_minute"))
        for wd, p in settings])
    rows = (rows.withColumn("_s", F.explode(setting_structs))
                .select("*", "_s.working_days", "_s.penalty_per_minute").drop("_s"))
    rows = priced_rows(rows, F.col("working_days"), F.col("penalty_per_minute"), policy)
    held = attendance_hold("days_worked", "days_absent", policy)
    agg = rows.groupBy("working_days", "penalty_per_minute").agg(
        F.count_if(F.col("net_salary") < 0).alias("_negatives"),
        F.count("*").alias("_rows"),
        F.count_if(held).alias("_held"),
        F.sum("net_salary").alias("_net"),
        F.sum("total_deductions").alias("_ded"),
    )
    spark = payable.sparkSession
    grid = spark.createDataFrame(
        [(int(wd), Decimal(p)) for wd, p in settings],
        "working_days int, penalty_per_minute decimal(8,4)")
    out = grid.join(agg, ["working_days", "penalty_per_minute"], "left")
    rejected = F.coalesce(F.col("_negatives"), F.lit(0)) > 0
    return out.select(
        "working_days", "penalty_per_minute",
        rejected.alias("rejected"),
        F.when(rejected, F.lit(0)).otherwise(F.coalesce(F.col("_rows"), F.lit(0)))
         .cast("long").alias("employees"),
        F.when(rejected, F.lit(0)).otherwise(F.coalesce(F.col("_held"), F.lit(0)))
         .cast("long").alias("held"),
        F.when(rejected, F.lit(None)).otherwise(F.col("_net")).cast("decimal(22,2)")
         .alias("total_net"),
        F.when(rejected, F.lit(None)).otherwise(F.col("_ded")).cast("decimal(22,2)")
         .alias("total_deductions"),
    )


def restatement_diff(ledger: DataFrame, salaries: DataFrame, kept_attendance: DataFrame,
                     policy: PayrollPolicy = DEFAULT_POLICY) -> DataFrame:
    """How each processed month's net would change if recomputed from today's data.

    Uses the current valid salary and that month's kept attendance, keeping the
    row's own other deductions; ignores the active flag and the skip of
    processed employees. Lists rows whose net differs or where one side is NULL.
    """
    sal = valid_salaries(salaries).select("employee_id", "basic_salary", *ALLOWANCES)
    sal = (sal.withColumn("total_allowances", total_allowances())
              .withColumn("gross_salary", money(F.col("basic_salary") + F.col("total_allowances")))
              .select("employee_id", "basic_salary", "total_allowances", "gross_salary"))
    led = ledger.where(F.col("pay_month").between(1, 12)).select(
        "payroll_id", "employee_id", "pay_year", "pay_month", "net_salary",
        F.col("other_deductions").alias("_other"))
    att = attendance_rollup(kept_attendance)
    rows = led.join(sal, "employee_id").join(att, ["employee_id", "pay_year", "pay_month"],
                                             "left")
    for c in ("days_worked", "days_absent", "total_late_minutes"):
        rows = rows.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    priced = priced_rows(rows.withColumnRenamed("net_salary", "_stored_net"),
                         policy.working_days, policy.late_penalty_per_minute, policy,
                         other_deductions=F.col("_other"))
    stored, recomputed = F.col("_stored_net"), F.col("net_salary")
    return (priced.where(~stored.eqNullSafe(recomputed))
                  .select("payroll_id", "employee_id", "pay_year", "pay_month",
                          stored.alias("net_salary"), recomputed.alias("recomputed_net"),
                          (recomputed - stored).cast("decimal(13,2)").alias("difference")))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the payroll run and its previews. Rates are decimal
# multipliers and the absence deduction is rounded on integer cents, so the
# statements never pass money through a double. New ledger ids follow pay
# period, then employee, above the largest stored id.

PAYABLE_SQL = """
valid_salaries AS (
  SELECT * FROM salaries
  WHERE basic_salary >= 0 AND effective_date IS NOT NULL AND employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY salary_id) = 1),
payable AS (
  SELECT e.employee_id, e.department_id, s.salary_id, s.basic_salary, s.house_allowance,
         s.transport_allowance, s.medical_allowance, s.other_allowance,
         CAST(s.house_allowance + s.transport_allowance + s.medical_allowance
              + s.other_allowance AS DECIMAL(12,2)) AS total_allowances,
         CAST(s.basic_salary + s.house_allowance + s.transport_allowance
              + s.medical_allowance + s.other_allowance AS DECIMAL(12,2)) AS gross_salary
  FROM employees e JOIN valid_salaries s USING (employee_id)
  WHERE e.is_active)"""

TAX_RATE_SQL = """CASE WHEN gross_salary <= 25000 THEN 0 WHEN gross_salary <= 50000 THEN 5
     WHEN gross_salary <= 100000 THEN 10 WHEN gross_salary <= 200000 THEN 20
     WHEN gross_salary IS NOT NULL THEN 30 END"""

TAX_MULTIPLIER_SQL = """CASE WHEN gross_salary <= 25000 THEN 0.00 WHEN gross_salary <= 50000 THEN 0.05
     WHEN gross_salary <= 100000 THEN 0.10 WHEN gross_salary <= 200000 THEN 0.20
     ELSE 0.30 END"""

PAYABLE_EMPLOYEES_SQL = f"WITH {PAYABLE_SQL}\nSELECT * FROM payable"

SALARY_PAY_PREVIEW_SQL = f"""WITH {PAYABLE_SQL}
SELECT employee_id, basic_salary, total_allowances, gross_salary,
       CAST({TAX_RATE_SQL} AS INTEGER) AS tax_rate,
       CAST(gross_salary * {TAX_MULTIPLIER_SQL} AS DECIMAL(12,2)) AS tax_deduction,
       CAST(basic_salary * 0.05 AS DECIMAL(12,2)) AS provident_fund
FROM payable"""

UNPROCESSED_EMPLOYEES_SQL = f"""WITH {PAYABLE_SQL}
SELECT employee_id, department_id, salary_id FROM payable p
WHERE NOT EXISTS (SELECT 1 FROM payroll_records r WHERE r.employee_id = p.employee_id
                  AND r.pay_month = 6 AND r.pay_year = 2024)"""

UNPAID_ACTIVE_EMPLOYEES_SQL = """
SELECT e.employee_id, e.department_id, e.hire_date,
       (SELECT count(*) FROM salaries s WHERE s.employee_id = e.employee_id) AS salary_rows
FROM employees e
WHERE e.is_active AND NOT EXISTS (
  SELECT 1 FROM salaries s WHERE s.employee_id = e.employee_id
  AND s.basic_salary >= 0 AND s.effective_date IS NOT NULL)"""


def _monthly_counts_sql() -> str:
    return f"""{KEPT_ATTENDANCE_SQL},
month_counts AS (
  SELECT employee_id, CAST(year(attendance_date) AS INTEGER) AS pay_year,
         CAST(month(attendance_date) AS INTEGER) AS pay_month,
         count(*) FILTER (WHERE status IN ('Present', 'Half-Day')) AS days_worked,
         count(*) FILTER (WHERE status = 'Absent') AS days_absent,
         CAST(coalesce(sum(late_minutes), 0) AS BIGINT) AS total_late_minutes
  FROM kept_attendance GROUP BY ALL)"""


MONTH_COUNTS_SQL = _monthly_counts_sql()

PERIOD_ATTENDANCE_SQL = f"""WITH {MONTH_COUNTS_SQL}
SELECT employee_id, days_worked, days_absent, total_late_minutes
FROM month_counts WHERE pay_year = 2024 AND pay_month = 6"""


def run_rows_sql(periods: str) -> str:
    """Common table expressions ending in ``run_rows``: the new ledger rows of
    the periods in ``periods`` (a VALUES list of (pay_year, pay_month))."""
    return f"""{PAYABLE_SQL}, {MONTH_COUNTS_SQL},
periods AS (SELECT * FROM (VALUES {periods}) p(pay_year, pay_month)),
todo AS (
  SELECT p.*, per.pay_year, per.pay_month FROM payable p CROSS JOIN periods per
  WHERE NOT EXISTS (SELECT 1 FROM payroll_records r WHERE r.employee_id = p.employee_id
                    AND r.pay_year = per.pay_year AND r.pay_month = per.pay_month)),
{RUN_ROWS_OF_TODO_SQL}"""


RUN_ROWS_OF_TODO_SQL = f"""counted AS (
  SELECT t.*, coalesce(c.days_worked, 0) AS worked, coalesce(c.days_absent, 0) AS absent,
         coalesce(c.total_late_minutes, 0) AS late
  FROM todo t LEFT JOIN month_counts c USING (employee_id, pay_year, pay_month)),
parts AS (
  SELECT *, CAST(gross_salary * {TAX_MULTIPLIER_SQL} AS DECIMAL(12,2)) AS tax_deduction,
         CAST(basic_salary * 0.05 AS DECIMAL(12,2)) AS provident_fund,
         CAST(late * 5.00 AS DECIMAL(12,2)) AS late_deduction,
         CAST(CAST((2 * CAST(basic_salary * 100 AS HUGEINT) * absent + 22) // 44
                   AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS absence_deduction,
         CAST(0 AS DECIMAL(12,2)) AS other_deductions
  FROM counted),
totals AS (
  SELECT *, CAST(tax_deduction + provident_fund + late_deduction + absence_deduction
                 + other_deductions AS DECIMAL(12,2)) AS total_deductions
  FROM parts),
priced AS (
  SELECT *, CAST(gross_salary - total_deductions AS DECIMAL(12,2)) AS net_salary FROM totals),
run_rows AS (
  SELECT (SELECT coalesce(max(payroll_id), 0) FROM payroll_records)
           + row_number() OVER (ORDER BY pay_year, pay_month, employee_id) AS payroll_id,
         employee_id, pay_month, pay_year, basic_salary, total_allowances, gross_salary,
         tax_deduction, provident_fund, late_deduction, absence_deduction, other_deductions,
         total_deductions, net_salary, CAST(worked AS INTEGER) AS days_worked,
         CAST(absent AS INTEGER) AS days_absent,
         TIMESTAMP '2024-06-30 00:00:00' AS processed_on,
         CASE WHEN absent > worked THEN 'On-Hold' ELSE 'Pending' END AS payment_status
  FROM priced p
  WHERE NOT EXISTS (SELECT 1 FROM priced n WHERE n.net_salary < 0
                    AND n.pay_year = p.pay_year AND n.pay_month = p.pay_month))"""


MONTHLY_PAYROLL_RUN_SQL = f"WITH {run_rows_sql('(2024, 6)')}\nSELECT * FROM run_rows"

BACKFILL_PERIODS_SQL = ", ".join(
    [f"(2023, {m})" for m in range(7, 13)] + [f"(2024, {m})" for m in range(1, 7)])

PAYROLL_BACKFILL_SQL = f"WITH {run_rows_sql(BACKFILL_PERIODS_SQL)}\nSELECT * FROM run_rows"


def _month_end_close_sql() -> str:
    return f"""WITH {KEPT_LEDGER_SQL}, {run_rows_sql('(2024, 6)')},
ledger AS (SELECT * FROM kept_ledger UNION ALL SELECT * FROM run_rows),
summary AS (
  SELECT l.* FROM ledger l JOIN employees e USING (employee_id)
  JOIN departments d ON e.department_id = d.department_id)
SELECT pay_year, pay_month,
       CAST(sum(tax_deduction) AS DECIMAL(22,2)) AS total_tax,
       CAST(sum(provident_fund) AS DECIMAL(22,2)) AS total_provident_fund,
       CAST(sum(net_salary) AS DECIMAL(22,2)) AS total_net_paid,
       count(DISTINCT employee_id) AS employee_count
FROM summary GROUP BY pay_year, pay_month ORDER BY pay_year, pay_month"""


MONTH_END_CLOSE_SQL = _month_end_close_sql()

SWEEP_SETTINGS_SQL = "(20, 2.50), (20, 5.00), (21, 2.50), (21, 5.00), (22, 2.50), (22, 5.00)"


def _policy_sweep_sql() -> str:
    return f"""WITH {PAYABLE_SQL}, {MONTH_COUNTS_SQL},
settings AS (
  SELECT CAST(wd AS INTEGER) AS working_days, CAST(pen AS DECIMAL(8,4)) AS penalty_per_minute
  FROM (VALUES {SWEEP_SETTINGS_SQL}) s(wd, pen)),
todo AS (
  SELECT p.*, coalesce(c.days_worked, 0) AS worked, coalesce(c.days_absent, 0) AS absent,
         coalesce(c.total_late_minutes, 0) AS late
  FROM payable p LEFT JOIN month_counts c
    ON c.employee_id = p.employee_id AND c.pay_year = 2024 AND c.pay_month = 6
  WHERE NOT EXISTS (SELECT 1 FROM payroll_records r WHERE r.employee_id = p.employee_id
                    AND r.pay_year = 2024 AND r.pay_month = 6)),
priced AS (
  SELECT s.working_days, s.penalty_per_minute, t.worked, t.absent, t.gross_salary,
         CAST(CAST(t.gross_salary * {TAX_MULTIPLIER_SQL.replace('gross_salary', 't.gross_salary')}
                   AS DECIMAL(12,2))
              + CAST(t.basic_salary * 0.05 AS DECIMAL(12,2))
              + CAST(t.late * s.penalty_per_minute AS DECIMAL(12,2))
              + CAST(CAST((2 * CAST(t.basic_salary * 100 AS HUGEINT) * t.absent
                           + s.working_days) // (2 * s.working_days) AS DECIMAL(18,0)) * 0.01
                     AS DECIMAL(12,2)) AS DECIMAL(12,2)) AS total_deductions
  FROM todo t CROSS JOIN settings s),
netted AS (SELECT *, CAST(gross_salary - total_deductions AS DECIMAL(12,2)) AS net_salary
           FROM priced),
agg AS (
  SELECT working_days, penalty_per_minute, count(*) FILTER (WHERE net_salary < 0) AS negatives,
         count(*) AS n, count(*) FILTER (WHERE absent > worked) AS held,
         sum(net_salary) AS net, sum(total_deductions) AS ded
  FROM netted GROUP BY working_days, penalty_per_minute)
SELECT s.working_days, s.penalty_per_minute, coalesce(a.negatives, 0) > 0 AS rejected,
       CASE WHEN coalesce(a.negatives, 0) > 0 THEN 0 ELSE coalesce(a.n, 0) END AS employees,
       CASE WHEN coalesce(a.negatives, 0) > 0 THEN 0 ELSE coalesce(a.held, 0) END AS held,
       CAST(CASE WHEN coalesce(a.negatives, 0) > 0 THEN NULL ELSE a.net END
            AS DECIMAL(22,2)) AS total_net,
       CAST(CASE WHEN coalesce(a.negatives, 0) > 0 THEN NULL ELSE a.ded END
            AS DECIMAL(22,2)) AS total_deductions
FROM settings s LEFT JOIN agg a USING (working_days, penalty_per_minute)"""


PAYROLL_POLICY_SWEEP_SQL = _policy_sweep_sql()


def _restatement_sql() -> str:
    return f"""WITH {KEPT_LEDGER_SQL}, {PAYABLE_SQL}, {MONTH_COUNTS_SQL},
current_pay AS (
  SELECT employee_id, basic_salary,
         CAST(basic_salary + house_allowance + transport_allowance + medical_allowance
              + other_allowance AS DECIMAL(12,2)) AS gross_salary
  FROM valid_salaries),
rows AS (
  SELECT l.payroll_id, l.employee_id, l.pay_year, l.pay_month, l.net_salary,
         l.other_deductions AS other, c.basic_salary, c.gross_salary,
         coalesce(m.days_absent, 0) AS absent, coalesce(m.total_late_minutes, 0) AS late
  FROM kept_ledger l JOIN current_pay c USING (employee_id)
  LEFT JOIN month_counts m USING (employee_id, pay_year, pay_month)
  WHERE l.pay_month BETWEEN 1 AND 12),
recomputed AS (
  SELECT *, CAST(gross_salary - CAST(
           CAST(gross_salary * {TAX_MULTIPLIER_SQL} AS DECIMAL(12,2))
           + CAST(basic_salary * 0.05 AS DECIMAL(12,2))
           + CAST(late * 5.00 AS DECIMAL(12,2))
           + CAST(CAST((2 * CAST(basic_salary * 100 AS HUGEINT) * absent + 22) // 44
                       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2))
           + other AS DECIMAL(12,2)) AS DECIMAL(12,2)) AS recomputed_net
  FROM rows)
SELECT payroll_id, employee_id, pay_year, pay_month, net_salary, recomputed_net,
       CAST(recomputed_net - net_salary AS DECIMAL(13,2)) AS difference
FROM recomputed WHERE net_salary IS DISTINCT FROM recomputed_net"""


PAYROLL_RESTATEMENT_DIFF_SQL = _restatement_sql()
