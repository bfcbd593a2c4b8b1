"""Outputs kept up to date by the ingest streams, as per-batch deltas.

Each hook turns the rows one micro-batch stored (and the rows it displaced)
into a delta of its output, written as partition ``batch_id=N`` so a replay
rewrites it. Readers add the deltas up. Because a kept attendance row is one
employee-day, counts of rows per employee and day are already distinct-employee
counts, and every delta is a plain sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyroll.operators.absence import absence_cases
from tallyroll.operators.loads import KEPT_ATTENDANCE_SQL
from tallyroll.operators.reports import staffed
from tallyroll.schemas import MONEY_SUM
from tallyroll.sources.sinks import read_if_exists
from tallyroll.streaming.ingest import BATCH, BatchHook


def _write_delta(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH).parquet(path))


def _signed(kept: DataFrame, displaced: DataFrame) -> DataFrame:
    """Stored rows with weight +1, displaced rows with weight -1."""
    return (kept.withColumn("_w", F.lit(1))
                .unionByName(displaced.withColumn("_w", F.lit(-1))))


# ---------------------------------------------------------------- attendance

PERIOD_TOTALS_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("attendance_year", T.IntegerType()),
    T.StructField("attendance_month", T.IntegerType()), T.StructField("days_worked", T.LongType()),
    T.StructField("days_absent", T.LongType()), T.StructField("total_late_minutes", T.LongType()),
    T.StructField("kept_rows", T.LongType()), T.StructField(BATCH, T.LongType()),
])


def period_totals_hook(path: str) -> BatchHook:
    """Per employee and month: days worked and absent, late minutes."""
    def hook(spark: SparkSession, kept: DataFrame, displaced: DataFrame, batch_id: int) -> None:
        rows = _signed(kept, displaced)
        w = F.col("_w")
        delta = (rows.groupBy("employee_id",
                              F.year("attendance_date").alias("attendance_year"),
                              F.month("attendance_date").alias("attendance_month"))
                     .agg(F.sum(F.when(F.col("status").isin("Present", "Half-Day"), w)
                                 .otherwise(0)).cast("long").alias("days_worked"),
                          F.sum(F.when(F.col("status") == "Absent", w).otherwise(0))
                           .cast("long").alias("days_absent"),
                          F.sum(F.coalesce("late_minutes", F.lit(0)) * w).cast("long")
                           .alias("total_late_minutes"),
                          F.sum(w).cast("long").alias("kept_rows")))
        _write_delta(delta, path, batch_id)
    return hook


def read_period_totals(spark: SparkSession, path: str) -> DataFrame:
    deltas = read_if_exists(spark, path, PERIOD_TOTALS_SCHEMA)
    return (deltas.groupBy("employee_id", "attendance_year", "attendance_month")
                  .agg(F.sum("days_worked").cast("long").alias("days_worked"),
                       F.sum("days_absent").cast("long").alias("days_absent"),
                       F.sum("total_late_minutes").cast("long").alias("total_late_minutes"),
                       F.sum("kept_rows").alias("_rows"))
                  .where(F.col("_rows") > 0).drop("_rows"))


ALERT_COLUMNS = ["attendance_id", "employee_id", "attendance_date", "check_in",
                 "late_minutes", "recorded_at"]
ALERT_SCHEMA = T.StructType([
    T.StructField("attendance_id", T.LongType()), T.StructField("employee_id", T.LongType()),
    T.StructField("attendance_date", T.DateType()), T.StructField("check_in", T.IntegerType()),
    T.StructField("late_minutes", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampNTZType()), T.StructField("withdrawn", T.BooleanType()),
    T.StructField(BATCH, T.LongType()),
])


def late_alert_hook(path: str, min_late: int = 60) -> BatchHook:
    """An alert per stored Present row more than ``min_late`` minutes late.

    A displaced row's alert is withdrawn by a marker row in the same batch.
    """
    def hook(spark: SparkSession, kept: DataFrame, displaced: DataFrame, batch_id: int) -> None:
        late = (F.col("status") == "Present") & (F.col("late_minutes") > min_late)
        new = kept.where(late).select(*ALERT_COLUMNS).withColumn("withdrawn", F.lit(False))
        gone = displaced.where(late).select(*ALERT_COLUMNS).withColumn("withdrawn", F.lit(True))
        _write_delta(new.unionByName(gone), path, batch_id)
    return hook


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    rows = read_if_exists(spark, path, ALERT_SCHEMA)
    withdrawn = rows.where(F.col("withdrawn")).select("attendance_id")
    return (rows.where(~F.col("withdrawn")).join(withdrawn, "attendance_id", "left_anti")
                .dropDuplicates(["attendance_id"]).select(*ALERT_COLUMNS))


PRESENCE_SCHEMA = T.StructType([
    T.StructField("department_id", T.LongType()), T.StructField("attendance_date", T.DateType()),
    T.StructField("present_rows", T.LongType()), T.StructField(BATCH, T.LongType()),
])


def presence_hook(path: str, employees: DataFrame, departments: DataFrame) -> BatchHook:
    """Per department and day: present employees (one kept row per employee-day)."""
    def hook(spark: SparkSession, kept: DataFrame, displaced: DataFrame, batch_id: int) -> None:
        rows = _signed(kept, displaced).where(F.col("status").isin("Present", "Half-Day"))
        per_emp = rows.groupBy("employee_id", "attendance_date").agg(F.sum("_w").alias("_w"))
        delta = (staffed(per_emp, employees, departments)
                 .groupBy("department_id", "attendance_date")
                 .agg(F.sum("_w").cast("long").alias("present_rows")))
        _write_delta(delta, path, batch_id)
    return hook


def read_presence(spark: SparkSession, path: str) -> DataFrame:
    deltas = read_if_exists(spark, path, PRESENCE_SCHEMA)
    return (deltas.groupBy("department_id", "attendance_date")
                  .agg(F.sum("present_rows").cast("long").alias("present_rows"))
                  .where(F.col("present_rows") > 0)
                  .select("department_id", "attendance_date",
                          F.col("present_rows").alias("present_employees"), "present_rows"))


ABSENT_DAYS_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("attendance_date", T.DateType()),
    T.StructField("_w", T.IntegerType()), T.StructField(BATCH, T.LongType()),
])
CASES_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("first_day", T.DateType()),
    T.StructField("last_day", T.DateType()), T.StructField("absent_days", T.LongType()),
    T.StructField(BATCH, T.LongType()),
])


def absence_case_hook(path: str) -> BatchHook:
    """Absence cases of the employees whose absences a batch changes.

    Their cases are joined anew from all their absent days, as one late day can lengthen a
    case or join two, and a displaced one can split it. Other employees are left alone.
    """
    def hook(spark: SparkSession, kept: DataFrame, displaced: DataFrame, batch_id: int) -> None:
        changes = (_signed(kept, displaced).where(F.col("status") == "Absent")
                   .select("employee_id", "attendance_date", "_w"))
        _write_delta(changes.hint("rebalance"), f"{path}/days", batch_id)
        stored = read_if_exists(spark, f"{path}/days", ABSENT_DAYS_SCHEMA)
        touched = stored.where(F.col(BATCH) == batch_id).select("employee_id").distinct()
        days = (stored.where(F.col(BATCH) <= batch_id)
                .join(touched, "employee_id", "left_semi").groupBy("employee_id", "attendance_date")
                .agg(F.sum("_w").alias("_w")).where(F.col("_w") > 0))
        # An employee without any case left gets a row without days.
        _write_delta(touched.join(absence_cases(days), "employee_id", "left"), f"{path}/cases", batch_id)
    return hook


def read_absence_cases(spark: SparkSession, path: str) -> DataFrame:
    """Each employee's cases as of the last batch that changed them."""
    cases = read_if_exists(spark, f"{path}/cases", CASES_SCHEMA)
    latest = cases.groupBy("employee_id").agg(F.max(BATCH).alias(BATCH))
    return (cases.join(latest, ["employee_id", BATCH], "left_semi").where(F.col("first_day").isNotNull())
            .drop(BATCH))


# ---------------------------------------------------------------- ledger

# Each sum comes with the number of values in it, so that a sum whose values
# were all displaced is NULL again, not zero.
_SUMS = ("basic_salary", "gross_salary", "total_deductions", "net_salary", "tax_deduction")
SALARY_SUMMARY_SCHEMA = T.StructType([
    T.StructField("department_id", T.LongType()), T.StructField("department_name", T.StringType()),
    T.StructField("pay_month", T.IntegerType()), T.StructField("pay_year", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    *[T.StructField(f"{c}_n", T.LongType()) for c in _SUMS],
    *[T.StructField(f"{c}_sum", MONEY_SUM) for c in _SUMS],
    T.StructField(BATCH, T.LongType()),
])


def salary_summary_hook(path: str, employees: DataFrame, departments: DataFrame) -> BatchHook:
    """Per department and pay period: rows, basic pay and the four pay sums."""
    def hook(spark: SparkSession, kept: DataFrame, displaced: DataFrame, batch_id: int) -> None:
        rows = staffed(_signed(kept, displaced), employees, departments, (),
                       ("department_name",))
        w = F.col("_w")

        def signed_sum(c: str):
            return F.sum(F.col(c) * w).cast(MONEY_SUM)

        delta = (rows.groupBy("department_id", "department_name", "pay_month", "pay_year")
                     .agg(F.sum(w).cast("long").alias("rows"),
                          *[F.sum(F.when(F.col(c).isNotNull(), w)).cast("long").alias(f"{c}_n")
                            for c in _SUMS],
                          *[signed_sum(c).alias(f"{c}_sum") for c in _SUMS]))
        _write_delta(delta, path, batch_id)
    return hook


def read_salary_summary(spark: SparkSession, path: str) -> DataFrame:
    """Department salary summary from the deltas; the mean is rounded as ``avg`` does."""
    deltas = read_if_exists(spark, path, SALARY_SUMMARY_SCHEMA)
    agg = (deltas.groupBy("department_id", "department_name", "pay_month", "pay_year")
                 .agg(F.sum("rows").alias("total_employees"),
                      F.sum("basic_salary_n").alias("_bn"),
                      *[F.when(F.sum(f"{c}_n") > 0, F.sum(f"{c}_sum")).cast(MONEY_SUM).alias(c)
                        for c in _SUMS])
                 .where(F.col("total_employees") > 0))
    mean = (F.col("basic_salary") / F.col("_bn").cast("decimal(20,0)")).cast("decimal(16,6)")
    return agg.select("department_id", "department_name", "pay_month", "pay_year",
                      F.col("total_employees").cast("long"),
                      F.when(F.col("_bn") > 0, mean).alias("avg_basic_salary"),
                      F.col("gross_salary").alias("total_gross_salary"),
                      F.col("total_deductions").alias("total_deductions"),
                      F.col("net_salary").alias("total_net_salary"),
                      F.col("tax_deduction").alias("total_tax_collected"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the stream outputs hold once the whole feed has
# arrived: the same figures computed in one pass over the kept attendance.

STREAMING_PERIOD_ATTENDANCE_SQL = f"""WITH {KEPT_ATTENDANCE_SQL}
SELECT employee_id, CAST(year(attendance_date) AS INTEGER) AS attendance_year,
       CAST(month(attendance_date) AS INTEGER) AS attendance_month,
       count(*) FILTER (WHERE status IN ('Present', 'Half-Day')) AS days_worked,
       count(*) FILTER (WHERE status = 'Absent') AS days_absent,
       CAST(coalesce(sum(late_minutes), 0) AS BIGINT) AS total_late_minutes
FROM kept_attendance GROUP BY ALL"""

LATE_ARRIVAL_ALERT_STREAM_SQL = f"""WITH {KEPT_ATTENDANCE_SQL}
SELECT attendance_id, employee_id, attendance_date, check_in, late_minutes, recorded_at
FROM kept_attendance WHERE status = 'Present' AND late_minutes > 60"""

DAILY_DEPARTMENT_PRESENCE_STREAM_SQL = f"""WITH {KEPT_ATTENDANCE_SQL}
SELECT e.department_id, a.attendance_date, count(DISTINCT a.employee_id) AS present_employees,
       count(*) AS present_rows
FROM kept_attendance a JOIN employees e USING (employee_id)
JOIN departments d ON e.department_id = d.department_id
WHERE a.status IN ('Present', 'Half-Day')
GROUP BY e.department_id, a.attendance_date"""
