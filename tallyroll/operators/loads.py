"""Validating loaders: raw feed rows in, (kept, rejected) DataFrames out.

A loader never drops a row silently: every input row either lands in ``kept``
or in ``rejected`` with the first rule it broke. Exact re-deliveries (copies of
one id) count once and are neither kept twice nor rejected.

Keeping "the smallest id per natural key" is one hash aggregate, never a window
over the key. It runs on the raw feed, partially on the map side, before any
join: a hot key (a shared badge holding a large share of all rows) is reduced to
one row per map task and day before the first shuffle, and the employee join
that follows sees one row per key. Rules on the row itself are applied first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions import (
    attendance_hold,
    canonical,
    clean,
    code_of,
    late_minutes,
    money,
    value_of,
)
from tallyroll.policy import DEFAULT_POLICY, PayrollPolicy
from tallyroll.schemas import (
    ATTENDANCE_COLUMNS,
    ATTENDANCE_STATUSES,
    EMPLOYMENT_TYPES,
    LEAVE_STATUSES,
    LEAVE_TYPES,
    LEDGER_COLUMNS,
    PAYMENT_STATUSES,
    SECONDS_PER_DAY,
)
from tallyroll.sources.sinks import broadcast_few

KNOWN = "_known"
LEDGER_KEYS = ["employee_id", "pay_month", "pay_year"]


def first_rule(*checks: tuple[Column, str]) -> Column:
    """The name of the first failing check, or NULL when all pass.

    Each check is (condition that must hold, rule name); a NULL condition fails.
    """
    out = None
    for ok, name in checks:
        bad = ~F.coalesce(ok, F.lit(False))
        out = F.when(bad, F.lit(name)) if out is None else out.when(bad, F.lit(name))
    return out


def with_known(df: DataFrame, parents: DataFrame, key: str, parent_key: str | None = None,
               flag: str = KNOWN) -> DataFrame:
    """Add a boolean ``flag``: does ``df[key]`` name a row of ``parents``?

    ``parents`` is reduced to its distinct keys first, so the left join never
    multiplies rows even if the parent table repeats a key.
    """
    pk = parent_key or key
    ids = parents.select(F.col(pk).alias(key)).where(F.col(key).isNotNull()).distinct()
    return df.join(ids.withColumn(flag, F.lit(True)), key, "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


def missing_keys(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """The values of ``df[key]`` that name no row of ``parents``, each once, ready to be joined."""
    return broadcast_few(df.select(key).where(F.col(key).isNotNull()).distinct()
                         .join(parents.select(key), key, "left_anti"))


def with_known_few_missing(df: DataFrame, parents: DataFrame, key: str,
                           missing: DataFrame | None = None) -> DataFrame:
    """:func:`with_known` for a large feed of which few keys have no parent.

    The feed's distinct keys are compared with the parents, and only the keys
    without one are joined back, so the feed isn't shuffled by a skewed key.
    ``missing`` gives these keys if :func:`missing_keys` has found them before.
    """
    if missing is None:
        missing = missing_keys(df, parents, key)
    return (df.join(missing.withColumn("_missing", F.lit(True)), key, "left")
            .withColumn(KNOWN, F.col(key).isNotNull() & F.col("_missing").isNull())
            .drop("_missing"))


def keep_first(valid: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Rows of ``valid`` holding the smallest ``id_col`` of their ``keys`` group.

    Copies of one id are identical rows, so it doesn't matter which one a column
    is taken from. Spark hashes the groups if all other columns are of fixed
    width; callers turn enumerations into codes first.
    """
    rest = [c for c in valid.columns if c not in keys and c != id_col]
    return (valid.groupBy(*keys)
            .agg(F.min(id_col).alias(id_col), *[F.min_by(c, id_col).alias(c) for c in rest])
            .select(*valid.columns))


def repeated_keys(valid: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Keys that hold several ids, with the smallest of these as ``_kept_id``."""
    ends = valid.groupBy(*keys).agg(F.min(id_col).alias("_kept_id"), F.max(id_col).alias("_last"))
    return ends.where(F.col("_kept_id") < F.col("_last")).drop("_last")


def rows_of_keys(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``keys`` are among the unique ``wanted`` ones, NULLs too, with their other columns."""
    renamed = wanted.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return rows.join(renamed, on, "inner").drop(*[f"_r_{k}" for k in keys])


def later_rows(valid: DataFrame, repeated: DataFrame, parents: DataFrame, keys: Sequence[str],
               id_col: str, rule: str = "repeated_key") -> DataFrame:
    """Rows that :func:`keep_first` leaves out, tagged with ``rule``; copies once.

    Only the ``repeated`` keys (see :func:`repeated_keys`) are joined back to the feed.
    Keys whose employee isn't among ``parents`` are left to the rule on employees.
    """
    return (rows_of_keys(valid, repeated, keys)
                 .where(F.col(id_col) != F.col("_kept_id"))
                 .join(parents.select("employee_id"), "employee_id", "left_semi")
                 .select(*valid.columns).distinct()
                 .withColumn("rule", F.lit(rule)))


def _time_ok(c: str) -> Column:
    return F.col(c).isNull() | F.col(c).between(0, SECONDS_PER_DAY - 1)


# ---------------------------------------------------------------- attendance

def _attendance_rules() -> list[tuple[Column, str]]:
    """The rules that a row of attendance meets or breaks by itself."""
    return [
        (F.col("status").isNull()
         | canonical("status", ATTENDANCE_STATUSES).isNotNull(), "status"),
        (_time_ok("check_in"), "check_in"),
        (_time_ok("check_out"), "check_out"),
    ]


def _passing(rows: DataFrame, rules: list[tuple[Column, str]]) -> DataFrame:
    """Rows that name an employee and break none of ``rules``."""
    return rows.where(F.col("employee_id").isNotNull() & first_rule(*rules).isNull())


def attendance_checks(rows: DataFrame, employees: DataFrame,
                      missing: DataFrame | None = None) -> DataFrame:
    """Attendance rows with ``rule``, the first check they fail (NULL when valid).

    Copies of one id are identical, so they get the same verdict; they are
    merged later, on the (much smaller) kept and rejected outputs.
    """
    checked = with_known_few_missing(rows.select(*ATTENDANCE_COLUMNS), employees, "employee_id",
                                     missing)
    return checked.withColumn("rule", first_rule(
        (F.col(KNOWN), "employee_id"), *_attendance_rules())).drop(KNOWN)


def _finish_attendance(df: DataFrame, policy: PayrollPolicy) -> DataFrame:
    status = canonical("status", ATTENDANCE_STATUSES)
    return (df.withColumn("status", status)
              .withColumn("late_minutes", late_minutes("status", "check_in", policy)))


def attendance_batch_load(attendance: DataFrame, employees: DataFrame,
                          policy: PayrollPolicy = DEFAULT_POLICY
                          ) -> tuple[DataFrame, DataFrame]:
    """Validate raw attendance; keep the smallest valid id per employee and day.

    Kept rows carry the canonical status and late minutes recomputed from the
    check-in (the clock device's value is never trusted). Rejected rows carry
    the rule they broke: employee_id, status, check_in, check_out or
    repeated_key.
    """
    passing = _passing(attendance.select(*ATTENDANCE_COLUMNS), _attendance_rules())
    keys = ["employee_id", "attendance_date"]
    repeated = broadcast_few(repeated_keys(passing, keys, "attendance_id"))
    later = later_rows(passing, repeated, employees, keys, "attendance_id")
    missing = missing_keys(attendance, employees, "employee_id")
    broken = (attendance_checks(attendance, employees, missing)
              .where(F.col("rule").isNotNull()).distinct())
    return (kept_attendance(attendance, employees, policy, missing=missing),
            broken.unionByName(later))


def kept_attendance(attendance: DataFrame, employees: DataFrame,
                    policy: PayrollPolicy = DEFAULT_POLICY,
                    dates: tuple[dt.date, dt.date] | None = None,
                    missing: DataFrame | None = None) -> DataFrame:
    """Only the kept rows of :func:`attendance_batch_load`.

    ``dates`` (start inclusive, end exclusive) restricts the result to those
    attendance dates. The rule keeps one row per employee and *date*, so the
    window can be applied to the raw rows first: the smallest-id aggregation
    then sees only the window, and the date filter is pushed into the Parquet
    reader. With the :func:`missing_keys` of the feed in ``missing``, the rows
    aren't shuffled again to find out which employees exist.
    """
    if dates is not None:
        attendance = attendance.where((F.col("attendance_date") >= F.lit(dates[0]))
                                      & (F.col("attendance_date") < F.lit(dates[1])))
    passing = _passing(attendance.select(*ATTENDANCE_COLUMNS), _attendance_rules())
    coded = passing.withColumn("status", code_of("status", ATTENDANCE_STATUSES))
    first = keep_first(coded, ["employee_id", "attendance_date"], "attendance_id")
    if missing is None:
        known = first.join(employees.select("employee_id"), "employee_id", "left_semi")
    else:
        known = first.join(missing, "employee_id", "left_anti")
    return _finish_attendance(
        known.withColumn("status", value_of("status", ATTENDANCE_STATUSES)), policy
    ).select(*ATTENDANCE_COLUMNS)


# ---------------------------------------------------------------- ledger

def with_ledger_totals(df: DataFrame) -> DataFrame:
    """gross = basic + allowances; deductions = five parts; net = gross - deductions.

    Any NULL part makes its sums NULL, as in the stored ledger.
    """
    gross = money(F.col("basic_salary") + F.col("total_allowances"))
    deductions = money(F.col("tax_deduction") + F.col("provident_fund")
                       + F.col("late_deduction") + F.col("absence_deduction")
                       + F.col("other_deductions"))
    return (df.withColumn("gross_salary", gross)
              .withColumn("total_deductions", deductions)
              .withColumn("net_salary", money(F.col("gross_salary") - F.col("total_deductions"))))


def _posting_rules() -> list[tuple[Column, str]]:
    """The rules that a posting with its totals meets or breaks by itself."""
    return [
        (F.col("pay_month").between(1, 12), "pay_month"),
        (F.col("pay_year").isNotNull(), "pay_year"),
        (F.col("basic_salary").isNotNull(), "basic_salary"),
        (F.col("payment_status").isNull()
         | canonical("payment_status", PAYMENT_STATUSES).isNotNull(), "payment_status"),
        (F.col("net_salary").isNull() | (F.col("net_salary") >= 0), "net_salary"),
    ]


def posting_checks(postings: DataFrame, employees: DataFrame) -> DataFrame:
    """Ledger postings with derived totals and ``rule`` (NULL when valid).

    Copies of one id get the same verdict and are merged on the outputs.
    """
    checked = with_known_few_missing(with_ledger_totals(postings), employees, "employee_id")
    return checked.withColumn("rule", first_rule(
        (F.col(KNOWN), "employee_id"), *_posting_rules())).drop(KNOWN)


def _finish_postings(df: DataFrame, policy: PayrollPolicy) -> DataFrame:
    status = canonical("payment_status", PAYMENT_STATUSES)
    held = attendance_hold("days_worked", "days_absent", policy)
    return df.withColumn("payment_status", F.when(held, F.lit("On-Hold")).otherwise(status))


def payroll_posting_load(postings: DataFrame, employees: DataFrame,
                         policy: PayrollPolicy = DEFAULT_POLICY
                         ) -> tuple[DataFrame, DataFrame]:
    """Validate raw ledger postings; keep the first per employee and pay period.

    Kept rows get their totals derived, status canonical, and the attendance
    hold applied. Rejected rows carry the rule they broke.
    """
    passing = _passing(with_ledger_totals(postings), _posting_rules())
    repeated = broadcast_few(repeated_keys(passing, LEDGER_KEYS, "payroll_id"))
    later = later_rows(passing, repeated, employees, LEDGER_KEYS, "payroll_id")
    broken = posting_checks(postings, employees).where(F.col("rule").isNotNull()).distinct()
    return kept_ledger(postings, employees, policy), broken.unionByName(later)


def kept_ledger(postings: DataFrame, employees: DataFrame,
                policy: PayrollPolicy = DEFAULT_POLICY) -> DataFrame:
    """Only the kept rows of :func:`payroll_posting_load`."""
    passing = _passing(with_ledger_totals(postings), _posting_rules())
    coded = passing.withColumn("payment_status", code_of("payment_status", PAYMENT_STATUSES))
    first = keep_first(coded, LEDGER_KEYS, "payroll_id")
    known = first.join(employees.select("employee_id"), "employee_id", "left_semi")
    return _finish_postings(
        known.withColumn("payment_status", value_of("payment_status", PAYMENT_STATUSES)), policy
    ).select(*LEDGER_COLUMNS)


# ---------------------------------------------------------------- directory

def _len_ok(c: str, n: int) -> Column:
    return F.col(c).isNull() | (F.length(c) <= n)


def employee_directory_load(departments: DataFrame, employees: DataFrame
                            ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Validate departments and employees together.

    Returns (kept departments, kept employees, rejected departments, rejected
    employees). Names and emails compare trimmed and case-blind; the smallest
    id holding a name or email keeps it.
    """
    d = with_known(departments, employees, "manager_id", "employee_id")
    d = d.withColumn("_name_key", clean("department_name"))
    first_name_id = (d.where(F.col("_name_key").isNotNull())
                      .groupBy("_name_key").agg(F.min("department_id").alias("_first_id")))
    d = d.join(first_name_id, "_name_key", "left")
    d = d.withColumn("rule", first_rule(
        (F.col("department_name").isNotNull(), "department_name"),
        (F.length("department_name") <= 100, "department_name_length"),
        (_len_ok("location", 100), "location_length"),
        (F.col("manager_id").isNull() | F.col(KNOWN), "manager_id"),
        (F.col("department_id") == F.col("_first_id"), "repeated_department_name"),
    )).drop(KNOWN, "_name_key", "_first_id")
    dept_cols = departments.columns
    kept_d = d.where(F.col("rule").isNull()).select(*dept_cols)
    rej_d = d.where(F.col("rule").isNotNull()).select(*dept_cols, "rule")

    e = with_known(employees, kept_d, "department_id")
    e = e.withColumn("_email_key", clean("email"))
    first_email_id = (e.where(F.col("_email_key").isNotNull())
                       .groupBy("_email_key").agg(F.min("employee_id").alias("_first_id")))
    e = e.join(first_email_id, "_email_key", "left")
    e = e.withColumn("rule", first_rule(
        (F.col("first_name").isNotNull(), "first_name"),
        (F.length("first_name") <= 50, "first_name_length"),
        (F.col("last_name").isNotNull(), "last_name"),
        (F.length("last_name") <= 50, "last_name_length"),
        (F.col("email").isNotNull(), "email"),
        (F.length("email") <= 100, "email_length"),
        (F.col("employee_id") == F.col("_first_id"), "repeated_email"),
        (_len_ok("phone", 20), "phone_length"),
        (_len_ok("job_title", 100), "job_title_length"),
        (F.col("hire_date").isNotNull(), "hire_date"),
        (F.col(KNOWN), "department_id"),
        (F.col("employment_type").isNull()
         | canonical("employment_type", EMPLOYMENT_TYPES).isNotNull(), "employment_type"),
    )).drop(KNOWN, "_email_key", "_first_id")
    emp_cols = employees.columns
    kept_e = (e.where(F.col("rule").isNull())
               .withColumn("employment_type", canonical("employment_type", EMPLOYMENT_TYPES))
               .select(*emp_cols))
    rej_e = e.where(F.col("rule").isNotNull()).select(*emp_cols, "rule")
    return kept_d, kept_e, rej_d, rej_e


# ---------------------------------------------------------------- salaries

def salary_structure_load(salaries: DataFrame, employees: DataFrame
                          ) -> tuple[DataFrame, DataFrame]:
    """Validate salary structures and keep the smallest valid salary_id per employee."""
    cols = salaries.columns
    s = with_known(salaries, employees, "employee_id")
    s = s.withColumn("rule", first_rule(
        (F.col(KNOWN), "employee_id"),
        (F.col("basic_salary").isNotNull(), "basic_salary"),
        (F.col("basic_salary") >= 0, "negative_basic_salary"),
        (F.col("effective_date").isNotNull(), "effective_date"),
    )).drop(KNOWN)
    valid = s.where(F.col("rule").isNull()).drop("rule")
    kept = keep_first(valid, ["employee_id"], "salary_id")
    later = later_rows(valid, repeated_keys(valid, ["employee_id"], "salary_id"), employees,
                       ["employee_id"], "salary_id")
    rejected = s.where(F.col("rule").isNotNull()).unionByName(later)
    return kept.select(*cols), rejected.select(*cols, "rule")


def valid_salaries(salaries: DataFrame) -> DataFrame:
    """Per employee, the smallest salary_id with basic >= 0 and an effective date.

    This is the salary a payroll run pays; it does not look at the employee row.
    """
    ok = salaries.where((F.col("basic_salary") >= 0) & F.col("effective_date").isNotNull()
                        & F.col("employee_id").isNotNull())
    return keep_first(ok, ["employee_id"], "salary_id")


# ---------------------------------------------------------------- leave

def leave_request_load(leave_requests: DataFrame, employees: DataFrame
                       ) -> tuple[DataFrame, DataFrame]:
    """Validate leave requests, canonicalise enumerations, derive inclusive days."""
    cols = leave_requests.columns
    lr = with_known(leave_requests, employees, "employee_id")
    lr = lr.withColumn("rule", first_rule(
        (F.col(KNOWN), "employee_id"),
        (canonical("leave_type", LEAVE_TYPES).isNotNull(), "leave_type"),
        (F.col("start_date").isNotNull(), "start_date"),
        (F.col("end_date").isNotNull(), "end_date"),
        (F.col("status").isNull() | canonical("status", LEAVE_STATUSES).isNotNull(), "status"),
    )).drop(KNOWN)
    out_cols = ["leave_id", "employee_id", "leave_type", "start_date", "end_date",
                "total_days", "status", "approved_by", "requested_on"]
    kept = (lr.where(F.col("rule").isNull())
              .withColumn("leave_type", canonical("leave_type", LEAVE_TYPES))
              .withColumn("status", canonical("status", LEAVE_STATUSES))
              .withColumn("total_days", leave_days_expr())
              .select(*out_cols))
    rejected = lr.where(F.col("rule").isNotNull()).select(*cols, "rule")
    return kept, rejected


def leave_days_expr() -> Column:
    """Inclusive calendar days from start to end; order is not checked."""
    return (F.datediff("end_date", "start_date") + F.lit(1)).cast("int")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the loaders keep, over the raw tables registered
# as views under their names. Each constant is a list of common table
# expressions that the reference SQL of the reports builds on. Money stays in
# exact decimals; divisions are done on integers so nothing passes through a
# double.

TRIM_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

KEPT_ATTENDANCE_SQL = f"""
att_raw AS (
  SELECT * FROM attendance QUALIFY row_number() OVER (PARTITION BY attendance_id) = 1),
att_valid AS (
  SELECT *, CASE lower(trim(status, {TRIM_SQL}))
      WHEN 'present' THEN 'Present' WHEN 'absent' THEN 'Absent'
      WHEN 'half-day' THEN 'Half-Day' WHEN 'leave' THEN 'Leave'
      WHEN 'holiday' THEN 'Holiday' END AS canonical_status
  FROM att_raw
  WHERE employee_id IN (SELECT employee_id FROM employees)
    AND (status IS NULL OR lower(trim(status, {TRIM_SQL}))
         IN ('present', 'absent', 'half-day', 'leave', 'holiday'))
    AND (check_in IS NULL OR check_in BETWEEN 0 AND 86399)
    AND (check_out IS NULL OR check_out BETWEEN 0 AND 86399)),
kept_attendance AS (
  SELECT attendance_id, employee_id, attendance_date, check_in, check_out,
         canonical_status AS status,
         CAST(CASE WHEN canonical_status = 'Present' AND check_in > 32400
                   THEN check_in // 60 - 540 ELSE 0 END AS INTEGER) AS late_minutes,
         recorded_at
  FROM att_valid
  QUALIFY row_number() OVER (PARTITION BY employee_id, attendance_date
                             ORDER BY attendance_id) = 1)"""

KEPT_LEDGER_SQL = f"""
led_raw AS (
  SELECT * FROM payroll_records QUALIFY row_number() OVER (PARTITION BY payroll_id) = 1),
led_totals AS (
  SELECT *, CAST(basic_salary + total_allowances AS DECIMAL(12,2)) AS gross_salary,
         CAST(tax_deduction + provident_fund + late_deduction + absence_deduction
              + other_deductions AS DECIMAL(12,2)) AS total_deductions
  FROM led_raw),
led_valid AS (
  SELECT *, CAST(gross_salary - total_deductions AS DECIMAL(12,2)) AS net_salary
  FROM led_totals
  WHERE employee_id IN (SELECT employee_id FROM employees)
    AND pay_month BETWEEN 1 AND 12 AND pay_year IS NOT NULL AND basic_salary IS NOT NULL
    AND (payment_status IS NULL OR lower(trim(payment_status, {TRIM_SQL}))
         IN ('pending', 'paid', 'on-hold'))
    AND (gross_salary - total_deductions IS NULL OR gross_salary - total_deductions >= 0)),
kept_ledger AS (
  SELECT payroll_id, employee_id, pay_month, pay_year, basic_salary, total_allowances,
         gross_salary, tax_deduction, provident_fund, late_deduction, absence_deduction,
         other_deductions, total_deductions, net_salary, days_worked, days_absent,
         processed_on,
         CASE WHEN days_worked IS NOT NULL AND days_absent IS NOT NULL
                   AND days_absent > days_worked THEN 'On-Hold'
              ELSE CASE lower(trim(payment_status, {TRIM_SQL}))
                     WHEN 'pending' THEN 'Pending' WHEN 'paid' THEN 'Paid'
                     WHEN 'on-hold' THEN 'On-Hold' END END AS payment_status
  FROM led_valid
  QUALIFY row_number() OVER (PARTITION BY employee_id, pay_month, pay_year
                             ORDER BY payroll_id) = 1)"""

KEPT_SALARIES_SQL = """
kept_salaries AS (
  SELECT * FROM salaries
  WHERE employee_id IN (SELECT employee_id FROM employees)
    AND basic_salary >= 0 AND effective_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY salary_id) = 1)"""

KEPT_LEAVE_SQL = f"""
kept_leave AS (
  SELECT leave_id, employee_id,
         CASE lower(trim(leave_type, {TRIM_SQL}))
           WHEN 'annual' THEN 'Annual' WHEN 'sick' THEN 'Sick'
           WHEN 'maternity' THEN 'Maternity' WHEN 'paternity' THEN 'Paternity'
           WHEN 'unpaid' THEN 'Unpaid' END AS leave_type,
         start_date, end_date, CAST(end_date - start_date + 1 AS INTEGER) AS total_days,
         CASE lower(trim(status, {TRIM_SQL}))
           WHEN 'pending' THEN 'Pending' WHEN 'approved' THEN 'Approved'
           WHEN 'rejected' THEN 'Rejected' END AS status,
         approved_by, requested_on
  FROM leave_requests
  WHERE employee_id IN (SELECT employee_id FROM employees)
    AND lower(trim(leave_type, {TRIM_SQL}))
        IN ('annual', 'sick', 'maternity', 'paternity', 'unpaid')
    AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND (status IS NULL OR lower(trim(status, {TRIM_SQL}))
         IN ('pending', 'approved', 'rejected')))"""

ATTENDANCE_BATCH_LOAD_SQL = f"WITH {KEPT_ATTENDANCE_SQL}\nSELECT * FROM kept_attendance"
PAYROLL_POSTING_LOAD_SQL = f"WITH {KEPT_LEDGER_SQL}\nSELECT * FROM kept_ledger"
SALARY_STRUCTURE_LOAD_SQL = f"WITH {KEPT_SALARIES_SQL}\nSELECT * FROM kept_salaries"
LEAVE_REQUEST_LOAD_SQL = f"WITH {KEPT_LEAVE_SQL}\nSELECT * FROM kept_leave"

EMPLOYEE_DIRECTORY_LOAD_SQL = f"""
WITH kept_departments AS (
  SELECT * FROM departments d
  WHERE department_name IS NOT NULL AND length(department_name) <= 100
    AND (location IS NULL OR length(location) <= 100)
    AND (manager_id IS NULL OR manager_id IN (SELECT employee_id FROM employees))
    AND NOT EXISTS (
      SELECT 1 FROM departments o
      WHERE lower(trim(o.department_name, {TRIM_SQL}))
            = lower(trim(d.department_name, {TRIM_SQL}))
        AND o.department_id < d.department_id))
SELECT employee_id, first_name, last_name, email, phone, hire_date, department_id, job_title,
       CASE lower(trim(employment_type, {TRIM_SQL}))
         WHEN 'full-time' THEN 'Full-Time' WHEN 'part-time' THEN 'Part-Time'
         WHEN 'contract' THEN 'Contract' END AS employment_type,
       is_active, created_at
FROM employees e
WHERE first_name IS NOT NULL AND length(first_name) <= 50
  AND last_name IS NOT NULL AND length(last_name) <= 50
  AND email IS NOT NULL AND length(email) <= 100
  AND NOT EXISTS (
    SELECT 1 FROM employees o
    WHERE lower(trim(o.email, {TRIM_SQL})) = lower(trim(e.email, {TRIM_SQL}))
      AND o.employee_id < e.employee_id)
  AND (phone IS NULL OR length(phone) <= 20)
  AND (job_title IS NULL OR length(job_title) <= 100)
  AND hire_date IS NOT NULL
  AND department_id IN (SELECT department_id FROM kept_departments)
  AND (employment_type IS NULL OR lower(trim(employment_type, {TRIM_SQL}))
       IN ('full-time', 'part-time', 'contract'))"""
