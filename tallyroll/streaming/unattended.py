"""Alerts for pay posted to someone of whom no attendance arrives for that month.

Two streams run side by side: postings go into the kept ledger, and of attendance only the
first arrival per employee and month is remembered, so the state doesn't grow with the
days worked. A ledger row is judged once attendance has been seen up to its deadline.
Neither the cut into batches nor which stream is ahead changes the alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyroll.operators.loads import KEPT_ATTENDANCE_SQL, KEPT_LEDGER_SQL, attendance_checks
from tallyroll.sources import append_table
from tallyroll.sources.sinks import read_if_exists
from tallyroll.streaming.ingest import BATCH, LEDGER_SPEC, current_table, read_kept
from tallyroll.streaming.outputs import _write_delta

GRACE = dt.timedelta(days=7)
MONTH = ["employee_id", "pay_year", "pay_month"]
ARRIVALS_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("pay_year", T.IntegerType()),
    T.StructField("pay_month", T.IntegerType()), T.StructField("first_arrival", T.TimestampNTZType()),
    T.StructField("last_arrival", T.TimestampNTZType()), T.StructField(BATCH, T.LongType()),
])
ALERTS_SCHEMA = ("payroll_id long, employee_id long, pay_year int, pay_month int, net_salary decimal(12,2), "
                 "processed_on timestamp_ntz")


def start_arrivals(stream: DataFrame, *, employees: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Keep the first and last arrival of valid attendance per employee and month at ``path``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        valid = attendance_checks(batch, employees).where(F.col("rule").isNull())
        arrivals = valid.groupBy("employee_id", F.year("attendance_date").alias("pay_year"),
                                 F.month("attendance_date").alias("pay_month")).agg(
            F.min("recorded_at").alias("first_arrival"), F.max("recorded_at").alias("last_arrival"))
        _write_delta(arrivals, path, batch_id)

    return (stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def raise_alerts(spark: SparkSession, out_dir: str, arrivals_path: str, feeds_complete: bool) -> DataFrame:
    """Write an alert for every ledger row whose deadline has passed without attendance.

    A deadline has passed once later attendance was seen, or when both feeds are complete.
    An alert is written once and isn't withdrawn by attendance that arrives later, only
    when the ledger drops the row for an earlier posting of the same month.
    """
    ledger = read_kept(spark, LEDGER_SPEC, current_table(spark, out_dir))
    arrivals = read_if_exists(spark, arrivals_path, ARRIVALS_SCHEMA)
    first = arrivals.groupBy(*MONTH).agg(F.min("first_arrival").alias("first_arrival"))
    seen = F.lit(arrivals.agg(F.max("last_arrival")).first()[0]).cast("timestamp_ntz")
    deadline = F.col("processed_on") + F.lit(GRACE)
    passed = F.lit(True) if feeds_complete else F.coalesce(deadline < seen, F.lit(False))
    backed = F.coalesce(F.col("first_arrival") <= deadline, F.lit(False))
    raised = read_if_exists(spark, f"{out_dir}/alerts", ALERTS_SCHEMA)
    new = (ledger.where(passed).join(first, MONTH, "left").where(~backed)
           .join(raised.select("payroll_id"), "payroll_id", "left_anti").select(*raised.columns))
    append_table(new.checkpoint(), f"{out_dir}/alerts")
    return read_if_exists(spark, f"{out_dir}/alerts", ALERTS_SCHEMA).join(
        ledger.select("payroll_id"), "payroll_id", "left_semi")


# ---------------------------------------------------------------- reference SQL

UNATTENDED_PAY_SQL = f"""WITH {KEPT_LEDGER_SQL}, {KEPT_ATTENDANCE_SQL}
SELECT payroll_id, employee_id, pay_year, pay_month, net_salary, processed_on
FROM kept_ledger l
WHERE NOT EXISTS (
  SELECT 1 FROM att_valid a
  WHERE a.employee_id = l.employee_id AND year(a.attendance_date) = l.pay_year
    AND month(a.attendance_date) = l.pay_month AND a.recorded_at <= l.processed_on + INTERVAL 7 DAY)"""
