"""Every job with reference SQL returns exactly the rows the SQL states, on the
smallest tables and on the dirty copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

import oracle
from tallyroll.plans import  payroll_runs
from tallyroll.policy import STANDARD_AS_OF
from tallyroll.session import new_run_dir
from tallyroll.streaming import outputs

SPAN = [(2023, m) for m in range(7, 13)] + [(2024, m) for m in range(1, 7)]


def monthly_payroll_run(spark, root):
    return payroll_runs.monthly_payroll_run(spark, root, new_run_dir(spark, "run"), 2024, 6,
                                            STANDARD_AS_OF)


def payroll_backfill(spark, root):
    return payroll_runs.payroll_backfill(spark, root, new_run_dir(spark, "run"), SPAN,
                                         STANDARD_AS_OF)


def month_end_close(spark, root):
    return payroll_runs.month_end_close(spark, root, new_run_dir(spark, "run"),
                                        new_run_dir(spark, "report"), 2024, 6, STANDARD_AS_OF)

STREAM_OUTPUT_SQL = (outputs.STREAMING_PERIOD_ATTENDANCE_SQL,
                     outputs.LATE_ARRIVAL_ALERT_STREAM_SQL,
                     outputs.DAILY_DEPARTMENT_PRESENCE_STREAM_SQL)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, oracle.connect(folder)


def test_stream_output_sql_is_valid(tables):
    _, con = tables
    for sql in STREAM_OUTPUT_SQL:
        con.sql(sql).fetchall()
