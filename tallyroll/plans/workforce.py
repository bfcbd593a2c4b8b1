"""Jobs for human resources and budget owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.operators import absence, ledger, offers, organisation
from tallyroll.operators.loads import _finish_postings
from tallyroll.operators.payroll import payable_employees
from tallyroll.plans.common import kept_attendance_of, kept_ledger_of, summary_of, table
from tallyroll.policy import DEFAULT_POLICY
from tallyroll.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from tallyroll.session import new_run_dir
from tallyroll.sources import append_table, read_if_exists, write_table


def audited_ledger_append(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append postings to ``<out_dir>/ledger`` in batches, one per minute of processing.

    A batch with a posting that breaks a constraint, also against rows stored before, is
    refused whole, and its broken postings are reported with their rule. After a stop, the
    next run adds only what is missing.
    """
    out = out_dir or new_run_dir(spark, "append")
    stored = read_if_exists(spark, f"{out}/ledger", LEDGER_SCHEMA)
    judged = ledger.judged_in_order(table(spark, root, "payroll_records"), table(spark, root, "employees"),
                                    stored).checkpoint()
    refused = judged.where(F.col("rule").isNotNull())
    accepted = (judged.join(refused.select("batch").distinct(), "batch", "left_anti")
                .join(stored.select("payroll_id"), "payroll_id", "left_anti").checkpoint())
    append_table(_finish_postings(accepted, DEFAULT_POLICY).select(*LEDGER_COLUMNS), f"{out}/ledger",
                 ["pay_year", "pay_month"])
    write_table(refused, f"{out}/broken_postings", ["rule"])
    return ledger.batch_report(judged)


def paid_headcount_rollup(spark: SparkSession, root: str) -> DataFrame:
    return organisation.paid_headcount(summary_of(spark, root))


def organisation_payroll_cost(spark: SparkSession, root: str) -> DataFrame:
    return organisation.organisation_cost(kept_ledger_of(spark, root), table(spark, root, "employees"),
                                          table(spark, root, "departments"))


def duplicate_employee_candidates(spark: SparkSession, root: str) -> DataFrame:
    return organisation.duplicate_candidates(table(spark, root, "employees"))


def net_raise_offers(spark: SparkSession, root: str) -> DataFrame:
    return offers.net_raise_offers(payable_employees(table(spark, root, "employees"),
                                                     table(spark, root, "salaries")))


def department_bonus_split(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    return offers.bonus_split(summary_of(spark, root), year)


def attendance_change_points(spark: SparkSession, root: str) -> DataFrame:
    return absence.change_points(kept_attendance_of(spark, root))
