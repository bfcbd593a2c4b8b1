"""Approximate answers from mergeable sketches.

Each estimate is a Spark built-in aggregate whose partial state is a small
fixed-size sketch (HyperLogLog++ registers, a Greenwald-Khanna quantile
summary), merged across tasks; no group is ever collected into one task, so a
department or day holding a third of all rows costs what any other does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.operators.analytics import present_flag

# HyperLogLog++ relative standard deviation: 1% leaves a 5% bound at 5 sigma,
# and the sparse encoding is exact-to-one for small counts.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy (0.01% of n).
QUANTILE_ACCURACY = 10_000


def approx_distinct_present_per_day(attendance: DataFrame) -> DataFrame:
    """Per day, the approximate number of distinct employees present.

    Raw rows, no validation; Present or Half-Day after trimming and case-folding.
    """
    rows = attendance.where(F.col("employee_id").isNotNull() & present_flag("status"))
    return (rows.groupBy("attendance_date")
                .agg(F.approx_count_distinct("employee_id", DISTINCT_RSD)
                      .alias("approx_employees")))


def approx_net_pay_quantiles(ledger: DataFrame) -> DataFrame:
    """10th, 50th and 90th percentile of net pay per pay period (values of the set)."""
    rows = ledger.where(F.col("net_salary").isNotNull())
    q = F.percentile_approx("net_salary", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.groupBy("pay_year", "pay_month")
                .agg(F.count("*").alias("n_rows"), q.alias("_q"))
                .select("pay_year", "pay_month", "n_rows",
                        F.col("_q")[0].cast("decimal(12,2)").alias("p10"),
                        F.col("_q")[1].cast("decimal(12,2)").alias("p50"),
                        F.col("_q")[2].cast("decimal(12,2)").alias("p90")))


def approx_late_minutes_quantiles(late_rows: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of late minutes per department.

    ``late_rows`` holds (department_id, late_minutes) of late Present records.
    """
    q = F.percentile_approx("late_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (late_rows.groupBy("department_id")
                     .agg(F.count("*").alias("n_rows"), q.alias("_q"))
                     .select("department_id", "n_rows",
                             F.col("_q")[0].cast("int").alias("p50"),
                             F.col("_q")[1].cast("int").alias("p90"),
                             F.col("_q")[2].cast("int").alias("p99")))


def frequent_badge_swipers(attendance: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Employee ids holding more than ``min_share`` of all raw attendance rows.

    Counts per id are exact: the group-by combines partially on the map side,
    so the hottest badge is a single running count per task. The grand total
    is one row, attached to every id's count by a broadcast hash join on a
    constant key (the build side is that single row).
    """
    rows = attendance.where(F.col("employee_id").isNotNull()).select("employee_id")
    counts = (rows.groupBy("employee_id").agg(F.count("*").alias("approx_rows"))
                  .withColumn("_k", F.lit(1)))
    total = counts.agg(F.sum("approx_rows").alias("_n")).withColumn("_k", F.lit(1))
    return (counts.join(F.broadcast(total), "_k")
                  .where(F.col("approx_rows") > F.col("_n") * F.lit(min_share))
                  .select("employee_id", "approx_rows",
                          (F.col("approx_rows") / F.col("_n")).cast("double").alias("share")))
