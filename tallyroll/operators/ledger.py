"""Constraints of the ledger, checked before any row is appended.

A batch is staged first: its rows are computed once into the shared folder, and the
constraints they break are counted on the way. Only a batch without any is appended.

For many batches in order of time, a batch also stands or falls with the batches before it:
an employee's month that an accepted batch has stored can't be posted again. These
decisions are made for all batches at once, in as many rounds as the longest chain of
batches that contend for the same months, not batch by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyroll.operators.loads import (
    LEDGER_KEYS,
    _posting_rules,
    first_rule,
    posting_checks,
    with_known,
)

STORED, REPEATED, REPEATED_ID = "stored_key", "repeated_key", "repeated_id"
FIRST_MINUTE = "0001-01-01 00:00:00"


def repeated(rows: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """The ``keys`` that several rows share, with a true ``flag``."""
    return rows.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1").select(
        *keys, F.lit(True).alias(flag))


class LedgerConstraintError(ValueError):
    """A batch breaks constraints of the ledger; nothing of it was appended."""


def staged(rows: DataFrame, stored: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute the ledger rows of a batch once into the shared folder, ready to be appended.

    Raise :class:`LedgerConstraintError` if one of them lacks a required value, has a value
    that isn't allowed, names no employee, has a negative net, or if its id or its employee's
    month occurs twice or is ``stored`` already.
    """
    known = with_known(rows, employees, "employee_id", flag="_employee")
    for keys, flag in ((LEDGER_KEYS, "_month"), (["payroll_id"], "_id")):
        taken = repeated(rows.select(*keys).unionByName(stored.select(*keys)), keys, flag)
        known = known.join(taken, keys, "left")
    rule = first_rule((F.col("_employee"), "employee_id"), *_posting_rules(),
                      (F.col("_month").isNull(), REPEATED), (F.col("_id").isNull(), REPEATED_ID))
    broken = Observation("ledger constraints")
    counts = F.count_if(rule.isNotNull()).alias("rows"), F.min(rule).alias("rule")
    done = known.observe(broken, *counts).select(*rows.columns).checkpoint()
    if broken.get["rows"]:
        raise LedgerConstraintError(f"{broken.get['rows']} rows break {broken.get['rule']} or other constraints")
    return done


def minute_of(moment: str) -> Column:
    """The clock minute that a moment lies in."""
    return F.col(moment) - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), F.col(moment)))


def judged_by_minute(postings: DataFrame, employees: DataFrame, stored: DataFrame) -> DataFrame:
    """Postings, copies once, with their ``batch`` (minute of processing) and ``rule``: the
    constraint they break by themselves, within their batch, or against ``stored`` rows.

    Stored rows that came from these very postings don't count. Postings without a time
    come first.
    """
    batch = F.coalesce(minute_of("processed_on"), F.lit(FIRST_MINUTE).cast("timestamp_ntz"))
    checked = posting_checks(postings, employees).distinct().withColumn("batch", batch)
    others = (stored.join(postings.select("payroll_id"), "payroll_id", "left_anti")
              .select(*LEDGER_KEYS, F.lit(True).alias("_stored")).distinct())
    rule = F.coalesce("rule", F.when(F.col("_crowded"), REPEATED), F.when(F.col("_stored"), STORED))
    return (checked.join(repeated(checked, ["batch", *LEDGER_KEYS], "_crowded"), ["batch", *LEDGER_KEYS], "left")
            .join(others, LEDGER_KEYS, "left").withColumn("rule", rule).drop("_crowded", "_stored"))


def accepted_claims(judged: DataFrame) -> DataFrame:
    """(employee and month, ``taken``): the accepted batch that stores each month.

    Batches without a broken posting contend for months that several of them bring. The
    earliest undecided batch of each month is decided in every round.
    """
    broken = judged.where(F.col("rule").isNotNull()).select("batch").distinct()
    sound = judged.join(broken, "batch", "left_anti").select("batch", *LEDGER_KEYS)
    shared = (sound.groupBy(*LEDGER_KEYS).agg(F.min("batch").alias("_first"), F.max("batch").alias("_last"))
              .where("_first < _last").select(*LEDGER_KEYS))
    claims = sound.join(shared, LEDGER_KEYS, "left_semi").checkpoint()
    batches = claims.select("batch", F.lit(None).cast("boolean").alias("accepted")).distinct()
    while True:
        state = claims.join(batches, "batch")
        accepted, open_ = F.col("accepted"), F.col("accepted").isNull()
        ahead = state.groupBy(*LEDGER_KEYS).agg(F.min(F.when(accepted, F.col("batch"))).alias("taken"),
                                                F.min(F.when(open_, F.col("batch"))).alias("waiting"))
        verdicts = state.where(open_).join(ahead, LEDGER_KEYS).groupBy("batch").agg(
            F.max(F.coalesce(F.col("taken") < F.col("batch"), F.lit(False))).alias("refused"),
            F.max(F.col("waiting") < F.col("batch")).alias("waits"))
        verdict = F.when(F.col("refused"), False).when(~F.col("waits"), True)
        batches = batches.join(verdicts, "batch", "left").select(
            "batch", F.coalesce("accepted", verdict).alias("accepted")).checkpoint()
        if batches.where("accepted is null").isEmpty():
            return sound.join(batches.where("not accepted"), "batch", "left_anti").select(
                *LEDGER_KEYS, F.col("batch").alias("taken"))


def judged_in_order(postings: DataFrame, employees: DataFrame, stored: DataFrame) -> DataFrame:
    """:func:`judged_by_minute` with the rule ``stored_key`` also for months that an accepted
    earlier batch stores. A batch is accepted when none of its postings has a rule."""
    judged = judged_by_minute(postings, employees, stored).checkpoint()
    late = F.when(F.col("taken") < F.col("batch"), STORED)
    return (judged.join(accepted_claims(judged), LEDGER_KEYS, "left")
            .withColumn("rule", F.coalesce("rule", late)).drop("taken"))


def batch_report(judged: DataFrame) -> DataFrame:
    """Per batch its minute, postings, broken ones, and whether it is accepted."""
    broken = F.count("rule")
    minute = F.nullif("batch", F.lit(FIRST_MINUTE).cast("timestamp_ntz")).alias("batch_minute")
    return (judged.groupBy("batch").agg(F.count("*").alias("postings"), broken.alias("broken_postings"))
            .select(minute, "postings", "broken_postings", (F.col("broken_postings") == 0).alias("accepted")))
