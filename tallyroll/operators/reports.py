"""Pay and attendance reports over the kept ledger and kept attendance.

Every report is one lazy plan. Two rules keep them cheap at scale:

* Facts are aggregated to the grain of the report *before* they meet the
  employee and department dimensions, so the joins see the reduced rows and a
  hot employee (a shared badge) is collapsed by the partial aggregate on the
  map side.
* Joins carry no broadcast hints. Adaptive execution measures each side at run
  time and broadcasts only what is below ``spark.sql.autoBroadcastJoinThreshold``;
  anything larger stays a sort-merge join, with skewed partitions split.

Reports that rank within a group (top three per department) filter on
``row_number() <= k``, which Spark plans with a partial ``WindowGroupLimit``:
each map task keeps only its local top k per group before the shuffle, so no
task ever receives a whole department.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions import canonical, percent_2dp, tax_band, tax_for_rate
from tallyroll.operators.loads import KEPT_ATTENDANCE_SQL, KEPT_LEDGER_SQL
from tallyroll.policy import DEFAULT_POLICY, PayrollPolicy
from tallyroll.schemas import EMPLOYMENT_TYPES, LEDGER_COLUMNS, MONEY_SUM


def _sum_money(c: str) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def employee_name() -> Column:
    """first_name, one space, last_name, as given."""
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


def staffed(df: DataFrame, employees: DataFrame, departments: DataFrame,
            employee_cols: tuple[str, ...] = (), department_cols: tuple[str, ...] = ()
            ) -> DataFrame:
    """Inner-join rows to their employee and the employee's current department.

    Rows whose employee is unknown, or whose department id names no department,
    drop out. ``employee_cols`` and ``department_cols`` are carried along.
    """
    emp = employees.select("employee_id", "department_id", *employee_cols)
    dep = departments.select("department_id", *department_cols)
    out = df.join(emp, "employee_id")
    return out.join(dep, "department_id")


# ---------------------------------------------------------------- views

PAYSLIP_COLUMNS: list[str] = [*LEDGER_COLUMNS, "employee_name", "department_name", "job_title"]


def payroll_summary(ledger: DataFrame, employees: DataFrame, departments: DataFrame
                    ) -> DataFrame:
    """Every ledger row with employee name, current department name and job title.

    The rows also carry the employee's ``department_id``, which the department
    reports group on; :data:`PAYSLIP_COLUMNS` is the published column list.
    """
    rows = staffed(ledger, employees, departments,
                   ("first_name", "last_name", "job_title"), ("department_name",))
    return rows.select(*LEDGER_COLUMNS, employee_name().alias("employee_name"),
                       "department_name", "job_title", "department_id")


def department_salary_summary(summary: DataFrame) -> DataFrame:
    """Per department and pay period: head count, mean basic, pay totals.

    ``summary`` is :func:`payroll_summary` (or any rows with its columns that
    carry ``department_id``). The kept ledger holds one row per employee and
    period, so within a department and period the row count *is* the distinct
    employee count; counting rows avoids the extra shuffle of a distinct count.
    """
    return (summary.groupBy("department_id", "department_name", "pay_month", "pay_year")
                   .agg(F.count("*").alias("total_employees"),
                        F.avg("basic_salary").cast("decimal(16,6)").alias("avg_basic_salary"),
                        _sum_money("gross_salary").alias("total_gross_salary"),
                        _sum_money("total_deductions").alias("total_deductions"),
                        _sum_money("net_salary").alias("total_net_salary"),
                        _sum_money("tax_deduction").alias("total_tax_collected")))


def attendance_counts(kept_attendance: DataFrame) -> DataFrame:
    """Per employee and calendar month: record and status counts, late minutes."""
    st = F.col("status")
    return (kept_attendance
            .withColumn("attendance_year", F.year("attendance_date"))
            .withColumn("attendance_month", F.month("attendance_date"))
            .groupBy("employee_id", "attendance_year", "attendance_month")
            .agg(F.count("*").alias("total_records"),
                 F.count_if(st == "Present").alias("days_present"),
                 F.count_if(st == "Absent").alias("days_absent"),
                 F.count_if(st == "Half-Day").alias("half_days"),
                 F.count_if(st == "Leave").alias("leave_days"),
                 F.coalesce(F.sum("late_minutes"), F.lit(0)).cast("long")
                  .alias("total_late_minutes")))


def attendance_summary(kept_attendance: DataFrame, employees: DataFrame,
                       departments: DataFrame) -> DataFrame:
    """Monthly attendance statistics per employee, with the Present percentage.

    The percentage is Present over all records (leave, holidays and half days
    lower it), rounded half up to two places. Aggregated before the joins.
    """
    counts = attendance_counts(kept_attendance)
    rows = staffed(counts, employees, departments, ("first_name", "last_name"),
                   ("department_name",))
    return rows.select(
        "employee_id", employee_name().alias("employee_name"), "department_name",
        F.col("attendance_month").cast("int"), F.col("attendance_year").cast("int"),
        "total_records", "days_present", "days_absent", "half_days", "leave_days",
        "total_late_minutes",
        percent_2dp("days_present", "total_records").alias("attendance_pct"))


# ---------------------------------------------------------------- period reports

def monthly_tax_report(summary: DataFrame) -> DataFrame:
    """Per pay period, earliest first: tax, provident fund, net and head count.

    Held and pending rows count in the net total. One ledger row per employee
    and period makes the row count the distinct employee count.
    """
    return (summary.groupBy("pay_year", "pay_month")
                   .agg(_sum_money("tax_deduction").alias("total_tax"),
                        _sum_money("provident_fund").alias("total_provident_fund"),
                        _sum_money("net_salary").alias("total_net_paid"),
                        F.count("*").alias("employee_count"))
                   .orderBy("pay_year", "pay_month"))


def department_ytd(summary: DataFrame, as_of: dt.datetime | dt.date) -> DataFrame:
    """Per department name, the calendar year of ``as_of``: totals and head count.

    The whole year counts, months after ``as_of`` included. Highest net first,
    NULL last, ties by name.
    """
    year = as_of.year
    return (summary.where(F.col("pay_year") == F.lit(year))
                   .groupBy("department_name")
                   .agg(_sum_money("gross_salary").alias("ytd_gross_salary"),
                        _sum_money("net_salary").alias("ytd_net_salary"),
                        _sum_money("tax_deduction").alias("ytd_tax_deducted"),
                        F.count_distinct("employee_id").alias("head_count"))
                   .orderBy(F.col("ytd_net_salary").desc_nulls_last(), "department_name"))


def top_earners(summary: DataFrame, as_of: dt.datetime | dt.date, n: int = 5) -> DataFrame:
    """The ``n`` highest net pays of the month of ``as_of``; ties by employee id.

    Planned as ``TakeOrderedAndProject``: each task keeps its local top n.
    """
    return (summary.where((F.col("pay_year") == as_of.year)
                          & (F.col("pay_month") == as_of.month)
                          & F.col("net_salary").isNotNull())
                   .orderBy(F.col("net_salary").desc(), "employee_id")
                   .limit(n)
                   .select("employee_id", "employee_name", "department_name", "job_title",
                           "gross_salary", "total_deductions", "net_salary"))


def late_penalty_report(summary: DataFrame, threshold: Decimal = Decimal("500.00")
                        ) -> DataFrame:
    """Ledger rows of any period with a late deduction strictly above ``threshold``."""
    return (summary.where(F.col("late_deduction") > F.lit(threshold))
                   .orderBy(F.col("late_deduction").desc(), "payroll_id")
                   .select("payroll_id", "employee_id", "employee_name", "department_name",
                           "pay_month", "pay_year", "late_deduction", "net_salary"))


def low_attendance_report(att_summary: DataFrame, threshold: Decimal = Decimal("75.00")
                          ) -> DataFrame:
    """Employee-months whose rounded Present percentage is strictly below ``threshold``."""
    return (att_summary.where(F.col("attendance_pct") < F.lit(threshold))
                       .orderBy("attendance_pct", "employee_id", "attendance_year",
                                "attendance_month")
                       .select("employee_id", "employee_name", "department_name",
                               "attendance_month", "attendance_year", "days_present",
                               "days_absent", "attendance_pct"))


def held_payments_report(summary: DataFrame) -> DataFrame:
    """Per period and department with holds: held rows, employees and net held back.

    At ledger grain an employee has one row per period, so held employees equal
    held rows and need no distinct count.
    """
    held = F.col("payment_status") == "On-Hold"
    return (summary.groupBy("pay_year", "pay_month", "department_id")
                   .agg(F.count_if(held).alias("held_rows"),
                        F.count_if(held).alias("held_employees"),
                        F.sum(F.when(held, F.col("net_salary"))).cast(MONEY_SUM)
                         .alias("held_net"),
                        F.count("*").alias("all_rows"))
                   .where(F.col("held_rows") > 0))


def department_cost_share(summary: DataFrame) -> DataFrame:
    """Each department's share of the company's gross pay per period.

    The company total is a window over the already aggregated (department,
    period) rows, a table of departments x periods, never over ledger rows.
    """
    per_dept = (summary.where(F.col("gross_salary").isNotNull())
                       .groupBy("department_id", "pay_year", "pay_month")
                       .agg(_sum_money("gross_salary").alias("department_gross")))
    period = Window.partitionBy("pay_year", "pay_month")
    company = F.sum("department_gross").over(period).cast(MONEY_SUM)
    return (per_dept.withColumn("company_gross", company)
                    .withColumn("share",
                                F.when(F.col("company_gross") != 0,
                                       F.col("department_gross").cast("double")
                                       / F.col("company_gross").cast("double"))))


def payroll_cost_by_location(ledger: DataFrame, employees: DataFrame,
                             departments: DataFrame) -> DataFrame:
    """Gross and net per department location and period; NULL locations group."""
    rows = staffed(ledger, employees, departments, (), ("location",))
    return (rows.groupBy("location", "pay_year", "pay_month")
                .agg(F.count_distinct("department_id").alias("departments"),
                     F.count("*").alias("employees"),
                     _sum_money("gross_salary").alias("gross"),
                     _sum_money("net_salary").alias("net")))


def tax_band_distribution(ledger: DataFrame, policy: PayrollPolicy = DEFAULT_POLICY
                          ) -> DataFrame:
    """Per period and built-in band of gross: rows, tax, and rows taxed off-band."""
    band = tax_band("gross_salary", policy)
    rows = ledger.where(F.col("gross_salary").isNotNull()).withColumn("band", band)
    expected = tax_for_rate("gross_salary", "band")
    return (rows.groupBy("pay_year", "pay_month", "band")
                .agg(F.count("*").alias("row_count"),
                     _sum_money("tax_deduction").alias("tax"),
                     F.count_if(~F.col("tax_deduction").eqNullSafe(expected))
                      .alias("mismatched"))
                .select("pay_year", "pay_month", F.col("band").cast("int"), "row_count",
                        "tax", "mismatched"))


# ---------------------------------------------------------------- people

def department_headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees per department id and employment type by active flag.

    Types outside Full-Time, Part-Time, Contract (NULL included) group as Other.
    """
    etype = F.coalesce(canonical("employment_type", EMPLOYMENT_TYPES), F.lit("Other"))
    counts = (employees.withColumn("employment_type", etype)
                       .groupBy("department_id", "employment_type")
                       .agg(F.count_if(F.col("is_active")).alias("active"),
                            F.count_if(~F.col("is_active")).alias("inactive"),
                            F.count_if(F.col("is_active").isNull()).alias("unknown")))
    known = departments.select("department_id").distinct().withColumn("_k", F.lit(True))
    return (counts.join(known, "department_id", "left")
                  .select("department_id", "employment_type",
                          F.coalesce(F.col("_k"), F.lit(False)).alias("known_department"),
                          "active", "inactive", "unknown"))


def manager_consistency(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Departments whose manager is missing, not active, or in another department."""
    mgr = employees.select(F.col("employee_id").alias("manager_id"),
                           F.col("department_id").alias("manager_department_id"),
                           F.col("is_active").alias("_active"),
                           F.lit(True).alias("_exists"))
    d = departments.where(F.col("manager_id").isNotNull()).select("department_id",
                                                                  "manager_id")
    j = d.join(mgr, "manager_id", "left")
    issue = (F.when(F.col("_exists").isNull(), F.lit("missing"))
              .when(~F.coalesce(F.col("_active"), F.lit(False)), F.lit("inactive"))
              .when(~F.col("manager_department_id").eqNullSafe(F.col("department_id")),
                    F.lit("other_department")))
    return (j.withColumn("issue", issue).where(F.col("issue").isNotNull())
             .select("department_id", "manager_id", "issue", "manager_department_id"))


def months_between_periods(later: Column, earlier: Column) -> Column:
    """Calendar months from the month of ``earlier`` to the month of ``later``."""
    return ((F.year(later) * 12 + F.month(later))
            - (F.year(earlier) * 12 + F.month(earlier)))


def pending_payment_aging(ledger: DataFrame, as_of: dt.datetime | dt.date) -> DataFrame:
    """Unpaid ledger rows (Pending or On-Hold) by status and months waited since processing.

    ``months_waiting`` counts calendar months from the month a row was
    processed to the month of ``as_of``. The report is a grouped aggregate,
    partially combined on the map side, so a long-unpaid backlog never
    gathers in one task.
    """
    as_of_ts = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    unpaid = ledger.where(F.col("payment_status").isin("Pending", "On-Hold"))
    return (unpaid.withColumn("months_waiting",
                              months_between_periods(as_of_ts, F.col("processed_on")))
                  .groupBy("payment_status", "months_waiting")
                  .agg(F.count("*").alias("rows"),
                       F.count_distinct("employee_id").alias("employees"),
                       F.min(F.struct("pay_year", "pay_month")).alias("_oldest"),
                       _sum_money("net_salary").alias("net_waiting"))
                  .select("payment_status", "months_waiting", "rows", "employees",
                          F.col("_oldest.pay_year").alias("oldest_pay_year"),
                          F.col("_oldest.pay_month").alias("oldest_pay_month"),
                          "net_waiting"))


def manager_span_of_control(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Per department manager: departments managed and active employees in them.

    Active employees are counted per department first (a partial aggregate
    over the employees), so the join to departments and the grouping by
    manager see one row per department. Departments without a manager are
    left out; a manager absent from the employees keeps a NULL name.
    """
    active = (employees.where(F.col("is_active"))
                       .groupBy("department_id").agg(F.count("*").alias("_active")))
    managed = (departments.where(F.col("manager_id").isNotNull())
                          .select("department_id", "manager_id")
                          .join(active, "department_id", "left"))
    per_manager = (managed.groupBy("manager_id")
                          .agg(F.count("*").alias("departments_managed"),
                               F.sum(F.coalesce(F.col("_active"), F.lit(0)))
                                .cast("long").alias("active_employees")))
    names = employees.select(F.col("employee_id").alias("manager_id"),
                             employee_name().alias("manager_name"))
    return (per_manager.join(names, "manager_id", "left")
                       .select("manager_id", "manager_name", "departments_managed",
                               "active_employees"))


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0,
                  F.col(part).cast("double") / F.col(whole).cast("double"))


def absence_deduction_by_department(summary: DataFrame) -> DataFrame:
    """Per department and pay period: absence and late deductions and their share of gross.

    Sums skip NULL parts; a share is NULL when the period's gross is zero or NULL.
    """
    per_dept = (summary.groupBy("department_id", "department_name", "pay_year", "pay_month")
                       .agg(F.count("*").alias("rows"),
                            _sum_money("absence_deduction").alias("total_absence_deduction"),
                            _sum_money("late_deduction").alias("total_late_deduction"),
                            _sum_money("gross_salary").alias("total_gross")))
    return per_dept.select(
        "department_id", "department_name", "pay_year", "pay_month", "rows",
        "total_absence_deduction", "total_late_deduction", "total_gross",
        _share("total_absence_deduction", "total_gross").alias("absence_share"),
        _share("total_late_deduction", "total_gross").alias("late_share"))


def _money_change(a: str, b: str) -> Column:
    return (F.col(a) - F.col(b)).cast(MONEY_SUM)


def payroll_ledger_variance(ledger: DataFrame) -> DataFrame:
    """Per pay period: company gross, net and head count, and their change from the month before.

    The previous period is the previous calendar month; when the ledger has no
    rows for it, the previous figures and the changes are NULL. Periods are
    matched with an equi-join on a month index over the per-period totals (one
    row per period), so no window ever gathers all periods into one task.
    """
    index = F.col("pay_year") * 12 + F.col("pay_month") - 1
    totals = (ledger.where(F.col("pay_month").between(1, 12))
                    .groupBy("pay_year", "pay_month")
                    .agg(_sum_money("gross_salary").alias("total_gross"),
                         _sum_money("net_salary").alias("total_net"),
                         F.count_distinct("employee_id").alias("employees"))
                    .withColumn("_index", index))
    prev = totals.select((F.col("_index") + 1).alias("_index"),
                         F.col("total_gross").alias("prev_gross"),
                         F.col("total_net").alias("prev_net"),
                         F.col("employees").alias("prev_employees"))
    return (totals.join(prev, "_index", "left")
                  .select("pay_year", "pay_month", "total_gross", "total_net", "employees",
                          "prev_gross", "prev_net", "prev_employees",
                          _money_change("total_gross", "prev_gross").alias("gross_change"),
                          _money_change("total_net", "prev_net").alias("net_change"),
                          (F.col("employees") - F.col("prev_employees"))
                           .alias("employee_change")))


# ---------------------------------------------------------------- attendance by department

def _with_month(df: DataFrame) -> DataFrame:
    return (df.withColumn("attendance_year", F.year("attendance_date"))
              .withColumn("attendance_month", F.month("attendance_date")))


def _to_departments(per_employee: DataFrame, employees: DataFrame,
                    departments: DataFrame) -> DataFrame:
    return staffed(per_employee, employees, departments)


def department_attendance_trend(kept_attendance: DataFrame, employees: DataFrame,
                                departments: DataFrame) -> DataFrame:
    """Monthly Present rate per department over all its employees' records.

    Two-stage: counts per employee and month first (the hot badge collapses on
    the map side), then per department, where each employee-month is one row,
    so the distinct employee count is a plain count.
    """
    counts = attendance_counts(kept_attendance)
    rows = _to_departments(counts, employees, departments)
    out = (rows.groupBy("department_id", "attendance_year", "attendance_month")
               .agg(F.count("*").alias("employees"),
                    F.sum("total_records").cast("long").alias("records"),
                    F.sum("days_present").cast("long").alias("present"),
                    F.sum("days_absent").cast("long").alias("absent")))
    return out.select("department_id", F.col("attendance_year").cast("int"),
                      F.col("attendance_month").cast("int"), "employees", "records",
                      "present", "absent",
                      percent_2dp("present", "records").alias("attendance_pct"))


LATENESS_BUCKETS: tuple[tuple[str, int, int | None], ...] = (
    ("0", 0, 0), ("1-15", 1, 15), ("16-30", 16, 30), ("31-60", 31, 60), ("61+", 61, None),
)


def lateness_bucket(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for name, lo, hi in LATENESS_BUCKETS:
        cond = col >= lo if hi is None else col.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def late_arrival_histogram(kept_attendance: DataFrame, employees: DataFrame,
                           departments: DataFrame) -> DataFrame:
    """Per department, month and lateness bucket: Present days and their minutes."""
    per_emp = (_with_month(kept_attendance.where(F.col("status") == "Present"))
               .withColumn("bucket", lateness_bucket("late_minutes"))
               .groupBy("employee_id", "attendance_year", "attendance_month", "bucket")
               .agg(F.count("*").alias("days"),
                    F.coalesce(F.sum("late_minutes"), F.lit(0)).alias("minutes")))
    rows = _to_departments(per_emp, employees, departments)
    return (rows.groupBy("department_id", "attendance_year", "attendance_month", "bucket")
                .agg(F.sum("days").cast("long").alias("days"),
                     F.sum("minutes").cast("long").alias("minutes"))
                .select("department_id", F.col("attendance_year").cast("int"),
                        F.col("attendance_month").cast("int"), "bucket", "days", "minutes"))


def hours_worked(kept_attendance: DataFrame) -> DataFrame:
    """Per employee and month: timed shifts, their seconds, and untimed shifts."""
    rows = _with_month(kept_attendance.where(F.col("status").isin("Present", "Half-Day")))
    timed = (F.col("check_in").isNotNull() & F.col("check_out").isNotNull()
             & (F.col("check_out") >= F.col("check_in")))
    return (rows.groupBy("employee_id", "attendance_year", "attendance_month")
                .agg(F.count_if(timed).alias("shifts"),
                     F.coalesce(F.sum(F.when(timed, (F.col("check_out") - F.col("check_in"))
                                             .cast("long"))), F.lit(0)).cast("long")
                      .alias("worked_seconds"),
                     F.count_if(~timed).alias("untimed"))
                .select("employee_id", F.col("attendance_year").cast("int"),
                        F.col("attendance_month").cast("int"), "shifts", "worked_seconds",
                        "untimed"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int
                    ) -> DataFrame:
    """Rows ranked 1..k within each group (``rank`` column), by ``order``.

    The ``row_number() <= k`` filter is planned with a partial WindowGroupLimit,
    so a huge group is cut to k rows per task before it is shuffled.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_earners_per_department(ledger: DataFrame, employees: DataFrame,
                               departments: DataFrame, k: int = 3) -> DataFrame:
    """Per department and period, the ``k`` highest net pays; ties by employee id."""
    rows = staffed(ledger.where(F.col("net_salary").isNotNull()), employees, departments)
    ranked = top_k_per_group(rows, ["department_id", "pay_year", "pay_month"],
                             [F.col("net_salary").desc(), F.col("employee_id")], k)
    return ranked.select("department_id", "pay_year", "pay_month",
                         F.col("rank").cast("int"), "employee_id", "net_salary")


def top_late_per_department(kept_attendance: DataFrame, employees: DataFrame,
                            departments: DataFrame, k: int = 3) -> DataFrame:
    """Per department and month, the ``k`` employees with the most late minutes."""
    per_emp = (_with_month(kept_attendance)
               .groupBy("employee_id", "attendance_year", "attendance_month")
               .agg(F.coalesce(F.sum("late_minutes"), F.lit(0)).cast("long")
                     .alias("total_late_minutes"))
               .where(F.col("total_late_minutes") > 0))
    rows = _to_departments(per_emp, employees, departments)
    ranked = top_k_per_group(rows, ["department_id", "attendance_year", "attendance_month"],
                             [F.col("total_late_minutes").desc(), F.col("employee_id")], k)
    return ranked.select("department_id", F.col("attendance_year").cast("int"),
                         F.col("attendance_month").cast("int"), F.col("rank").cast("int"),
                         "employee_id", "total_late_minutes")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the reports over the raw tables, built on the loaders'
# common table expressions. Sums are cast to decimal(22,2) and rounded figures
# are computed on integers (hundredths, millionths), exactly as the reports
# round them.

SUMMARY_ROWS_SQL = f"""{KEPT_LEDGER_SQL},
summary AS (
  SELECT l.*, e.first_name || ' ' || e.last_name AS employee_name, d.department_name,
         e.job_title, e.department_id
  FROM kept_ledger l JOIN employees e USING (employee_id)
  JOIN departments d ON e.department_id = d.department_id)"""

PAYROLL_SUMMARY_SQL = f"""WITH {SUMMARY_ROWS_SQL}
SELECT * EXCLUDE (department_id) FROM summary"""

DEPARTMENT_SALARY_SUMMARY_SQL = f"""WITH {SUMMARY_ROWS_SQL}
SELECT department_id, department_name, pay_month, pay_year,
       count(DISTINCT employee_id) AS total_employees,
       CAST(CAST((2 * sum(CAST(basic_salary * 100 AS HUGEINT)) * 10000 + count(basic_salary))
                 // (2 * count(basic_salary)) AS DECIMAL(30,0)) * 0.000001
            AS DECIMAL(16,6)) AS avg_basic_salary,
       CAST(sum(gross_salary) AS DECIMAL(22,2)) AS total_gross_salary,
       CAST(sum(total_deductions) AS DECIMAL(22,2)) AS total_deductions,
       CAST(sum(net_salary) AS DECIMAL(22,2)) AS total_net_salary,
       CAST(sum(tax_deduction) AS DECIMAL(22,2)) AS total_tax_collected
FROM summary GROUP BY department_id, department_name, pay_month, pay_year"""

ATTENDANCE_ROWS_SQL = f"""{KEPT_ATTENDANCE_SQL},
att_summary AS (
  SELECT a.employee_id, e.first_name || ' ' || e.last_name AS employee_name,
         d.department_name, CAST(month(a.attendance_date) AS INTEGER) AS attendance_month,
         CAST(year(a.attendance_date) AS INTEGER) AS attendance_year,
         count(*) AS total_records,
         count(*) FILTER (WHERE a.status = 'Present') AS days_present,
         count(*) FILTER (WHERE a.status = 'Absent') AS days_absent,
         count(*) FILTER (WHERE a.status = 'Half-Day') AS half_days,
         count(*) FILTER (WHERE a.status = 'Leave') AS leave_days,
         CAST(coalesce(sum(a.late_minutes), 0) AS BIGINT) AS total_late_minutes,
         CAST(CAST((2 * count(*) FILTER (WHERE a.status = 'Present') * 10000 + count(*))
                   // (2 * count(*)) AS DECIMAL(9,0)) * 0.01 AS DECIMAL(5,2)) AS attendance_pct
  FROM kept_attendance a JOIN employees e USING (employee_id)
  JOIN departments d ON e.department_id = d.department_id
  GROUP BY a.employee_id, e.first_name, e.last_name, d.department_name,
           month(a.attendance_date), year(a.attendance_date))"""

ATTENDANCE_SUMMARY_SQL = f"WITH {ATTENDANCE_ROWS_SQL}\nSELECT * FROM att_summary"

MONTHLY_TAX_REPORT_SQL = f"""WITH {SUMMARY_ROWS_SQL}
SELECT pay_year, pay_month,
       CAST(sum(tax_deduction) AS DECIMAL(22,2)) AS total_tax,
       CAST(sum(provident_fund) AS DECIMAL(22,2)) AS total_provident_fund,
       CAST(sum(net_salary) AS DECIMAL(22,2)) AS total_net_paid,
       count(DISTINCT employee_id) AS employee_count
FROM summary GROUP BY pay_year, pay_month ORDER BY pay_year, pay_month"""

DEPARTMENT_YTD_SQL = f"""WITH {SUMMARY_ROWS_SQL}
SELECT department_name,
       CAST(sum(gross_salary) AS DECIMAL(22,2)) AS ytd_gross_salary,
       CAST(sum(net_salary) AS DECIMAL(22,2)) AS ytd_net_salary,
       CAST(sum(tax_deduction) AS DECIMAL(22,2)) AS ytd_tax_deducted,
       count(DISTINCT employee_id) AS head_count
FROM summary WHERE pay_year = 2024 GROUP BY department_name
ORDER BY ytd_net_salary DESC NULLS LAST, department_name"""

TOP_EARNERS_SQL = f"""WITH {SUMMARY_ROWS_SQL}
SELECT employee_id, employee_name, department_name, job_title, gross_salary,
       total_deductions, net_salary
FROM summary WHERE pay_year = 2024 AND pay_month = 6 AND net_salary IS NOT NULL
ORDER BY net_salary DESC, employee_id LIMIT 5"""

LATE_PENALTY_REPORT_SQL = f"""WITH {SUMMARY_ROWS_SQL}
SELECT payroll_id, employee_id, employee_name, department_name, pay_month, pay_year,
       late_deduction, net_salary
FROM summary WHERE late_deduction > 500 ORDER BY late_deduction DESC, payroll_id"""

LOW_ATTENDANCE_REPORT_SQL = f"""WITH {ATTENDANCE_ROWS_SQL}
SELECT employee_id, employee_name, department_name, attendance_month, attendance_year,
       days_present, days_absent, attendance_pct
FROM att_summary WHERE attendance_pct < 75
ORDER BY attendance_pct, employee_id, attendance_year, attendance_month"""

HELD_PAYMENTS_REPORT_SQL = f"""WITH {SUMMARY_ROWS_SQL}
SELECT pay_year, pay_month, department_id,
       count(*) FILTER (WHERE payment_status = 'On-Hold') AS held_rows,
       count(DISTINCT employee_id) FILTER (WHERE payment_status = 'On-Hold') AS held_employees,
       CAST(sum(net_salary) FILTER (WHERE payment_status = 'On-Hold') AS DECIMAL(22,2))
         AS held_net,
       count(*) AS all_rows
FROM summary GROUP BY pay_year, pay_month, department_id
HAVING count(*) FILTER (WHERE payment_status = 'On-Hold') > 0"""

DEPARTMENT_COST_SHARE_SQL = f"""WITH {SUMMARY_ROWS_SQL},
per_dept AS (
  SELECT department_id, pay_year, pay_month,
         CAST(sum(gross_salary) AS DECIMAL(22,2)) AS department_gross
  FROM summary WHERE gross_salary IS NOT NULL
  GROUP BY department_id, pay_year, pay_month)
SELECT *, CAST(sum(department_gross) OVER (PARTITION BY pay_year, pay_month)
               AS DECIMAL(22,2)) AS company_gross,
       CAST(department_gross AS DOUBLE)
         / nullif(CAST(sum(department_gross) OVER (PARTITION BY pay_year, pay_month)
                       AS DOUBLE), 0) AS share
FROM per_dept"""

PAYROLL_COST_BY_LOCATION_SQL = f"""WITH {SUMMARY_ROWS_SQL},
located AS (SELECT s.*, d.location FROM summary s JOIN departments d USING (department_id))
SELECT location, pay_year, pay_month, count(DISTINCT department_id) AS departments,
       count(DISTINCT employee_id) AS employees,
       CAST(sum(gross_salary) AS DECIMAL(22,2)) AS gross,
       CAST(sum(net_salary) AS DECIMAL(22,2)) AS net
FROM located GROUP BY location, pay_year, pay_month"""

TAX_BAND_DISTRIBUTION_SQL = f"""WITH {KEPT_LEDGER_SQL},
banded AS (
  SELECT *, CASE WHEN gross_salary <= 25000 THEN 0 WHEN gross_salary <= 50000 THEN 5
                 WHEN gross_salary <= 100000 THEN 10 WHEN gross_salary <= 200000 THEN 20
                 ELSE 30 END AS band
  FROM kept_ledger WHERE gross_salary IS NOT NULL)
SELECT pay_year, pay_month, band, count(*) AS row_count,
       CAST(sum(tax_deduction) AS DECIMAL(22,2)) AS tax,
       count(*) FILTER (WHERE tax_deduction IS DISTINCT FROM
                        CAST(gross_salary * band / 100 AS DECIMAL(12,2))) AS mismatched
FROM banded GROUP BY pay_year, pay_month, band"""

DEPARTMENT_HEADCOUNT_SQL = """
SELECT department_id,
       coalesce(CASE lower(trim(employment_type, ' ' || chr(9) || chr(10) || chr(11)
                                 || chr(12) || chr(13)))
                  WHEN 'full-time' THEN 'Full-Time' WHEN 'part-time' THEN 'Part-Time'
                  WHEN 'contract' THEN 'Contract' END, 'Other') AS employment_type,
       department_id IN (SELECT department_id FROM departments) AS known_department,
       count(*) FILTER (WHERE is_active) AS active,
       count(*) FILTER (WHERE NOT is_active) AS inactive,
       count(*) FILTER (WHERE is_active IS NULL) AS unknown
FROM employees GROUP BY ALL"""

MANAGER_CONSISTENCY_SQL = """
SELECT d.department_id, d.manager_id,
       CASE WHEN e.employee_id IS NULL THEN 'missing'
            WHEN e.is_active IS NOT TRUE THEN 'inactive'
            ELSE 'other_department' END AS issue,
       e.department_id AS manager_department_id
FROM departments d LEFT JOIN employees e ON e.employee_id = d.manager_id
WHERE d.manager_id IS NOT NULL
  AND (e.employee_id IS NULL OR e.is_active IS NOT TRUE
       OR e.department_id IS DISTINCT FROM d.department_id)"""

DEPARTMENT_ATTENDANCE_TREND_SQL = f"""WITH {KEPT_ATTENDANCE_SQL}
SELECT e.department_id, CAST(year(a.attendance_date) AS INTEGER) AS attendance_year,
       CAST(month(a.attendance_date) AS INTEGER) AS attendance_month,
       count(DISTINCT a.employee_id) AS employees, count(*) AS records,
       count(*) FILTER (WHERE a.status = 'Present') AS present,
       count(*) FILTER (WHERE a.status = 'Absent') AS absent,
       CAST(CAST((2 * count(*) FILTER (WHERE a.status = 'Present') * 10000 + count(*))
                 // (2 * count(*)) AS DECIMAL(9,0)) * 0.01 AS DECIMAL(5,2)) AS attendance_pct
FROM kept_attendance a JOIN employees e USING (employee_id)
JOIN departments d ON e.department_id = d.department_id
GROUP BY ALL"""

LATE_ARRIVAL_HISTOGRAM_SQL = f"""WITH {KEPT_ATTENDANCE_SQL}
SELECT e.department_id, CAST(year(a.attendance_date) AS INTEGER) AS attendance_year,
       CAST(month(a.attendance_date) AS INTEGER) AS attendance_month,
       CASE WHEN a.late_minutes = 0 THEN '0' WHEN a.late_minutes <= 15 THEN '1-15'
            WHEN a.late_minutes <= 30 THEN '16-30' WHEN a.late_minutes <= 60 THEN '31-60'
            ELSE '61+' END AS bucket,
       count(*) AS days, CAST(sum(a.late_minutes) AS BIGINT) AS minutes
FROM kept_attendance a JOIN employees e USING (employee_id)
JOIN departments d ON e.department_id = d.department_id
WHERE a.status = 'Present'
GROUP BY ALL"""

HOURS_WORKED_SQL = f"""WITH {KEPT_ATTENDANCE_SQL}
SELECT employee_id, CAST(year(attendance_date) AS INTEGER) AS attendance_year,
       CAST(month(attendance_date) AS INTEGER) AS attendance_month,
       count(*) FILTER (WHERE check_in IS NOT NULL AND check_out IS NOT NULL
                        AND check_out >= check_in) AS shifts,
       CAST(coalesce(sum(check_out - check_in) FILTER (
              WHERE check_in IS NOT NULL AND check_out IS NOT NULL
                AND check_out >= check_in), 0) AS BIGINT) AS worked_seconds,
       count(*) FILTER (WHERE NOT (check_in IS NOT NULL AND check_out IS NOT NULL
                                   AND check_out >= check_in)) AS untimed
FROM kept_attendance WHERE status IN ('Present', 'Half-Day')
GROUP BY ALL"""

TOP_EARNERS_PER_DEPARTMENT_SQL = f"""WITH {SUMMARY_ROWS_SQL}
SELECT department_id, pay_year, pay_month,
       CAST(row_number() OVER (PARTITION BY department_id, pay_year, pay_month
                               ORDER BY net_salary DESC, employee_id) AS INTEGER) AS rank,
       employee_id, net_salary
FROM summary WHERE net_salary IS NOT NULL
QUALIFY rank <= 3"""

TOP_LATE_PER_DEPARTMENT_SQL = f"""WITH {KEPT_ATTENDANCE_SQL},
per_emp AS (
  SELECT employee_id, CAST(year(attendance_date) AS INTEGER) AS attendance_year,
         CAST(month(attendance_date) AS INTEGER) AS attendance_month,
         CAST(sum(late_minutes) AS BIGINT) AS total_late_minutes
  FROM kept_attendance GROUP BY ALL HAVING sum(late_minutes) > 0)
SELECT e.department_id, attendance_year, attendance_month,
       CAST(row_number() OVER (PARTITION BY e.department_id, attendance_year, attendance_month
                               ORDER BY total_late_minutes DESC, p.employee_id) AS INTEGER)
         AS rank,
       p.employee_id, total_late_minutes
FROM per_emp p JOIN employees e USING (employee_id)
JOIN departments d ON e.department_id = d.department_id
QUALIFY rank <= 3"""

PENDING_PAYMENT_AGING_SQL = f"""WITH {KEPT_LEDGER_SQL},
aged AS (
  SELECT *, (2024 * 12 + 6) - (year(processed_on) * 12 + month(processed_on))
              AS months_waiting
  FROM kept_ledger WHERE payment_status IN ('Pending', 'On-Hold'))
SELECT payment_status, months_waiting, count(*) AS rows,
       count(DISTINCT employee_id) AS employees,
       min(pay_year * 100 + pay_month) // 100 AS oldest_pay_year,
       min(pay_year * 100 + pay_month) % 100 AS oldest_pay_month,
       CAST(sum(net_salary) AS DECIMAL(22,2)) AS net_waiting
FROM aged GROUP BY payment_status, months_waiting"""

MANAGER_SPAN_OF_CONTROL_SQL = """
SELECT d.manager_id, any_value(m.first_name || ' ' || m.last_name) AS manager_name,
       count(DISTINCT d.department_id) AS departments_managed,
       count(e.employee_id) AS active_employees
FROM departments d
LEFT JOIN employees e ON e.department_id = d.department_id AND e.is_active
LEFT JOIN employees m ON m.employee_id = d.manager_id
WHERE d.manager_id IS NOT NULL
GROUP BY d.manager_id"""

ABSENCE_DEDUCTION_BY_DEPARTMENT_SQL = f"""WITH {SUMMARY_ROWS_SQL},
per_dept AS (
  SELECT department_id, department_name, pay_year, pay_month, count(*) AS rows,
         CAST(sum(absence_deduction) AS DECIMAL(22,2)) AS total_absence_deduction,
         CAST(sum(late_deduction) AS DECIMAL(22,2)) AS total_late_deduction,
         CAST(sum(gross_salary) AS DECIMAL(22,2)) AS total_gross
  FROM summary GROUP BY department_id, department_name, pay_year, pay_month)
SELECT *, CAST(total_absence_deduction AS DOUBLE) / nullif(CAST(total_gross AS DOUBLE), 0)
            AS absence_share,
          CAST(total_late_deduction AS DOUBLE) / nullif(CAST(total_gross AS DOUBLE), 0)
            AS late_share
FROM per_dept"""

PAYROLL_LEDGER_VARIANCE_SQL = f"""WITH {KEPT_LEDGER_SQL},
totals AS (
  SELECT pay_year, pay_month, CAST(sum(gross_salary) AS DECIMAL(22,2)) AS total_gross,
         CAST(sum(net_salary) AS DECIMAL(22,2)) AS total_net,
         count(DISTINCT employee_id) AS employees, pay_year * 12 + pay_month - 1 AS idx
  FROM kept_ledger WHERE pay_month BETWEEN 1 AND 12 GROUP BY pay_year, pay_month)
SELECT t.pay_year, t.pay_month, t.total_gross, t.total_net, t.employees,
       p.total_gross AS prev_gross, p.total_net AS prev_net, p.employees AS prev_employees,
       CAST(t.total_gross - p.total_gross AS DECIMAL(22,2)) AS gross_change,
       CAST(t.total_net - p.total_net AS DECIMAL(22,2)) AS net_change,
       t.employees - p.employees AS employee_change
FROM totals t LEFT JOIN totals p ON p.idx = t.idx - 1"""
