"""Absence over time: cases of absences close together, and lasting changes of the rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.operators.loads import KEPT_ATTENDANCE_SQL

CASE_GAP_DAYS = 7
FEWEST_ROWS = 20
LEAST_CHANGE_PERCENT = 20


def absence_cases(absences: DataFrame, gap_days: int = CASE_GAP_DAYS) -> DataFrame:
    """Join an employee's absent dates that are at most ``gap_days`` apart into cases.

    ``absences`` holds one row per employee and absent ``attendance_date``.
    """
    by_day = Window.partitionBy("employee_id").orderBy("attendance_date")
    apart = F.datediff("attendance_date", F.lag("attendance_date").over(by_day)) > gap_days
    case = F.sum(F.when(F.col("_apart"), 1).otherwise(0)).over(by_day)
    return (absences.withColumn("_apart", apart).withColumn("_case", case)
            .groupBy("employee_id", "_case")
            .agg(F.min("attendance_date").alias("first_day"), F.max("attendance_date").alias("last_day"),
                 F.count("*").alias("absent_days")).drop("_case"))


def change_points(kept_attendance: DataFrame) -> DataFrame:
    """Per employee, the day since when the absence rate has changed most, if by 20 points.

    Every split of an employee's days into before and after is rated by how far the two
    rates lie apart and how many days they rest on. Running totals give all splits in one
    pass over the employee's days, of which there is one row per date. Strengths are
    fractions of whole numbers and are compared in decimals fine enough to tell any two apart.
    """
    day = Window.partitionBy("employee_id").orderBy("attendance_date").rowsBetween(
        Window.unboundedPreceding, -1)
    everyone = Window.partitionBy("employee_id")
    absent = F.when(F.col("status") == "Absent", 1).otherwise(0)
    rows = (kept_attendance.where(F.col("status").isin("Present", "Half-Day", "Absent"))
            .select("employee_id", "attendance_date", absent.alias("absent"))
            .select("*", F.count("*").over(day).alias("k"), F.coalesce(F.sum("absent").over(day), F.lit(0)).alias("a"),
                    F.count("*").over(everyone).alias("n"), F.sum("absent").over(everyone).alias("t"))
            .where((F.col("k") >= FEWEST_ROWS) & (F.col("n") - F.col("k") >= FEWEST_ROWS)))
    apart = F.col("k") * F.col("t") - F.col("n") * F.col("a")
    pairs = F.col("k") * (F.col("n") - F.col("k"))
    strength = ((apart * apart).cast("decimal(19,0)") / pairs.cast("decimal(18,0)")).cast("decimal(38,18)")
    best = rows.select("*", apart.alias("apart"), pairs.alias("pairs"), strength.alias("strength")).groupBy(
        "employee_id").agg(F.max_by(F.struct("*"), F.struct("strength", -F.col("k"))).alias("best"))
    return (best.select("best.*").where(F.abs("apart") * 100 >= F.col("pairs") * LEAST_CHANGE_PERCENT)
            .select("employee_id", F.col("attendance_date").alias("change_date"),
                    (F.col("a") / F.col("k")).alias("rate_before"),
                    ((F.col("t") - F.col("a")) / (F.col("n") - F.col("k"))).alias("rate_after")))


# ---------------------------------------------------------------- reference SQL

ABSENCE_CASES_SQL = f"""WITH {KEPT_ATTENDANCE_SQL},
gaps AS (
  SELECT employee_id, attendance_date,
         CASE WHEN attendance_date - lag(attendance_date) OVER e > 7 THEN 1 ELSE 0 END AS fresh
  FROM kept_attendance WHERE status = 'Absent'
  WINDOW e AS (PARTITION BY employee_id ORDER BY attendance_date)),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY employee_id ORDER BY attendance_date) AS number FROM gaps)
SELECT employee_id, min(attendance_date) AS first_day, max(attendance_date) AS last_day,
       count(*) AS absent_days
FROM numbered GROUP BY employee_id, number"""

CHANGE_POINTS_SQL = f"""WITH {KEPT_ATTENDANCE_SQL},
days AS (
  SELECT employee_id, attendance_date, CAST(status = 'Absent' AS INTEGER) AS absent,
         row_number() OVER (PARTITION BY employee_id ORDER BY attendance_date) - 1 AS k,
         count(*) OVER (PARTITION BY employee_id) AS n
  FROM kept_attendance WHERE status IN ('Present', 'Half-Day', 'Absent')),
splits AS (
  SELECT x.employee_id, x.attendance_date AS change_date, x.k, x.n,
         sum(y.absent) FILTER (WHERE y.k < x.k) AS a, sum(y.absent) AS t
  FROM days x JOIN days y USING (employee_id)
  WHERE x.k >= 20 AND x.n - x.k >= 20 GROUP BY ALL),
best AS (
  SELECT * FROM splits
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY
    CAST((k * t - n * a) * (k * t - n * a) AS DECIMAL(18,0)) * 1000000000000 // (k * (n - k)) DESC, k) = 1)
SELECT employee_id, change_date, a / k AS rate_before, (t - a) / (n - k) AS rate_after
FROM best WHERE abs(k * t - n * a) * 5 >= k * (n - k)"""
