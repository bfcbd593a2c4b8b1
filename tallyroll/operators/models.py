"""Scores and forecasts for review queues: unusual pay and expected absence.

Both are built from grouped statistics joined back to the rows they describe.
Statistics per employee cover about a dozen months; statistics per department
and period are partially aggregated sums (count, sum, sum of squares), so a
very large department is reduced on the map side and never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions.time import month_range

# Rows whose score exceeds this many standard deviations are flagged.
ANOMALY_Z = 3.0
# A statistic needs this many other observations before it scores a row.
MIN_HISTORY = 3
MIN_PEERS = 5
# Pay that never changed has no spread of its own; it counts as this share of the mean, so
# that an ordinary raise isn't flagged but a wild month is.
LEAST_SPREAD = 0.1


def _std(n: Column, s: Column, ss: Column) -> Column:
    """Sample standard deviation from count, sum and sum of squares."""
    var = (ss - s * s / n) / (n - F.lit(1.0))
    return F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0))))


def _score(x: Column, mean: Column, spread: Column) -> Column:
    """Distance from the mean in standard deviations, with the least spread."""
    return (x - mean) / F.greatest(spread, F.abs(mean) * LEAST_SPREAD, F.lit(0.01))


def payroll_anomaly_scores(ledger: DataFrame, employees: DataFrame, salaries: DataFrame
                           ) -> DataFrame:
    """Score each ledger row's net pay against the employee's other months and
    against its department's rows of the same period.

    ``employee_z`` compares the net with the mean of the employee's *other*
    ledger rows (leave-one-out, so a single bad month cannot hide itself);
    ``peer_z`` with the department's rows that period. ``salary_gap`` is the
    row's gross minus the gross of the employee's current salary structure.
    ``score`` is the larger absolute z; ``flagged`` when above
    :data:`ANOMALY_Z`. Every ledger row gets a row; one without a net pay, or with
    too little to compare with, has NULL scores and isn't flagged.
    """
    rows = (ledger.select("payroll_id", "employee_id", "pay_year", "pay_month",
                          "gross_salary", "net_salary",
                          F.col("net_salary").cast("double").alias("_x")))
    rows = rows.join(employees.select("employee_id", "department_id"), "employee_id", "left")
    emp = (rows.groupBy("employee_id")
               .agg(F.count("_x").cast("double").alias("_en"), F.sum("_x").alias("_es"),
                    F.sum(F.col("_x") * F.col("_x")).alias("_ess")))
    peer = (rows.where(F.col("department_id").isNotNull())
                .groupBy("department_id", "pay_year", "pay_month")
                .agg(F.count("_x").cast("double").alias("_pn"), F.sum("_x").alias("_ps"),
                     F.sum(F.col("_x") * F.col("_x")).alias("_pss")))
    sal = (salaries.where((F.col("basic_salary") >= 0) & F.col("effective_date").isNotNull())
                   .groupBy("employee_id")
                   .agg(F.min_by(F.col("basic_salary") + F.col("house_allowance")
                                 + F.col("transport_allowance") + F.col("medical_allowance")
                                 + F.col("other_allowance"), "salary_id").alias("_sal_gross")))
    j = (rows.join(emp, "employee_id", "left")
             .join(peer, ["department_id", "pay_year", "pay_month"], "left")
             .join(sal, "employee_id", "left"))
    x = F.col("_x")
    # Leave-one-out moments of the employee's other rows.
    en, es, ess = F.col("_en") - 1, F.col("_es") - x, F.col("_ess") - x * x
    e_mean, e_std = es / en, _std(en, es, ess)
    e_z = F.when(en >= MIN_HISTORY, _score(x, e_mean, e_std))
    pn, ps, pss = F.col("_pn"), F.col("_ps"), F.col("_pss")
    p_mean, p_std = ps / pn, _std(pn, ps, pss)
    p_z = F.when(pn >= MIN_PEERS, _score(x, p_mean, p_std))
    score = F.greatest(F.abs(e_z), F.abs(p_z))
    return (j.select("payroll_id", "employee_id", "department_id", "pay_year", "pay_month",
                     "net_salary",
                     F.when(en > 0, e_mean).alias("employee_mean_net"),
                     e_z.alias("employee_z"), p_mean.alias("peer_mean_net"),
                     p_z.alias("peer_z"),
                     (F.col("gross_salary") - F.col("_sal_gross")).cast("decimal(13,2)")
                      .alias("salary_gap"),
                     score.alias("score"))
             .withColumn("flagged", F.coalesce(F.col("score") > ANOMALY_Z, F.lit(False))))


# Weight of a month in the absence forecast halves with each month of age.
FORECAST_DECAY = 0.5


def absence_forecast(kept_attendance: DataFrame, approved_leave: DataFrame, employees: DataFrame,
                     year: int, month: int) -> DataFrame:
    """Predicted absent days in ``year``-``month``, one row per active employee.

    An employee's absence rate (absent records over recorded days) and recorded
    days per month are means over all months before the target, weighted so that
    old months fade. Someone without a record gets those of their department, or
    of the company if the department has none. Weekdays of approved leave in the
    target month count as leave, not absence.
    """
    start, end = month_range(year, month)
    target_index = year * 12 + month - 1
    active = employees.where("is_active").select("employee_id", "department_id")
    monthly = (kept_attendance.where(F.col("attendance_date") < F.lit(start))
                              .groupBy("employee_id",
                                       F.year("attendance_date").alias("pay_year"),
                                       F.month("attendance_date").alias("pay_month"))
                              .agg(F.count_if(F.col("status") == "Absent").alias("days_absent"),
                                   F.count("*").alias("recorded_days")))
    age = F.lit(target_index) - (F.col("pay_year") * 12 + F.col("pay_month") - 1)
    w = F.pow(F.lit(FORECAST_DECAY), age - 1)
    own = (monthly.groupBy("employee_id")
                  .agg(F.count("*").alias("history_months"),
                       F.sum(w * F.col("days_absent")).alias("_wa"),
                       F.sum(w * F.col("recorded_days")).alias("_wr"),
                       F.sum(w).alias("_w")))
    history = active.join(own, "employee_id", "left")
    department = (history.groupBy("department_id")
                         .agg(*[F.sum(c).alias(f"_d{c}") for c in ("_wa", "_wr", "_w")]))
    company = department.agg(*[F.sum(f"_d{c}").alias(f"_c{c}") for c in ("_wa", "_wr", "_w")])
    per_emp = (history.join(department.withColumnRenamed("department_id", "_of"),
                            F.col("department_id").eqNullSafe(F.col("_of")), "left")
                      .join(F.broadcast(company), how="left"))
    month_end = F.date_sub(F.lit(end), 1)
    overlap_start = F.greatest(F.col("start_date"), F.lit(start))
    overlap_end = F.least(F.col("end_date"), month_end)
    overlap = F.greatest(F.datediff(overlap_end, overlap_start) + 1, F.lit(0))
    leave = (approved_leave.where((F.col("start_date") <= month_end)
                                  & (F.col("end_date") >= F.lit(start)))
                           .groupBy("employee_id")
                           .agg(F.sum(overlap * F.lit(5.0 / 7.0)).alias("leave_weekdays")))

    def mean(total: str, count: str) -> Column:
        """The employee's own mean, else the department's, else the company's, else zero."""
        return F.coalesce(*[F.col(f"{level}{total}") / F.nullif(F.col(f"{level}{count}"), F.lit(0.0))
                            for level in ("", "_d", "_c")], F.lit(0.0))

    rate, expected = mean("_wa", "_wr"), mean("_wr", "_w")
    leave_days = F.coalesce(F.col("leave_weekdays"), F.lit(0.0))
    return (per_emp.join(leave, "employee_id", "left")
                   .select("employee_id", F.lit(year).alias("forecast_year"),
                           F.lit(month).alias("forecast_month"),
                           F.coalesce("history_months", F.lit(0)).alias("history_months"),
                           rate.alias("absence_rate"), expected.alias("expected_days"),
                           leave_days.alias("leave_weekdays"),
                           (rate * F.greatest(expected - leave_days, F.lit(0.0)))
                            .alias("predicted_absent_days")))
