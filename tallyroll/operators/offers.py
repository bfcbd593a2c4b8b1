"""Amounts found backwards: the basic salary for a wanted net pay, and shares of a pool."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions import money, provident_fund, tax_band, tax_for_rate
from tallyroll.operators.reports import SUMMARY_ROWS_SQL
from tallyroll.policy import DEFAULT_POLICY, PayrollPolicy
from tallyroll.schemas import MONEY_SUM
from tallyroll.sources.ids import assign_ids

# Rounding tax and fund moves the net by at most one cent, and a cent of basic salary moves
# it by far more than a third of a cent on average: all solutions lie this close.
NEAR = 3


def cents(amount: Column | str) -> Column:
    return ((F.col(amount) if isinstance(amount, str) else amount) * 100).cast("long")


def basic_for_net(wanted: Column, allowances: Column, policy: PayrollPolicy = DEFAULT_POLICY) -> Column:
    """The smallest basic salary, in cents, whose net pay is exactly ``wanted`` cents, or null.

    Tax is one rate on all of gross, so net pay is nearly a straight line within each band
    and jumps between bands. Each band is solved by itself, and the few amounts around its
    solution are tried exactly.
    """
    def fits(lowest: Decimal | None, top: Decimal | None, rate: int) -> Callable[[Column], Column]:
        def exact(basic: Column) -> Column:
            gross = basic + allowances
            tax = F.floor((gross * rate + 50) / 100)
            fund = F.floor((basic * policy.provident_fund_percent + 50) / 100)
            above = F.lit(True) if lowest is None else gross > int(lowest * 100)
            below = F.lit(True) if top is None else gross <= int(top * 100)
            return (basic >= 0) & above & below & (gross - tax - fund == wanted)
        return exact

    found, lowest = [], None
    for top, rate in policy.tax_bands:
        kept = 100 - rate - policy.provident_fund_percent
        guess = F.round((wanted * 100 - allowances * (100 - rate)) / F.lit(kept)).cast("long")
        found.append(F.array_min(F.filter(F.sequence(guess - NEAR, guess + NEAR), fits(lowest, top, rate))))
        lowest = top
    return F.least(*found)


def net_raise_offers(payable: DataFrame, raise_percent: int = 5, policy: PayrollPolicy = DEFAULT_POLICY
                     ) -> DataFrame:
    """Per payable employee: net pay today, the net after the raise, and the basic salary
    that gives it exactly; null if none does or an allowance is unknown."""
    gross = F.col("gross_salary")
    net = money(gross - tax_for_rate(gross, tax_band(gross, policy)) - provident_fund("basic_salary", policy))
    wanted = money(F.col("current_net") * (100 + raise_percent) / 100)
    rows = payable.withColumn("current_net", net).withColumn("wanted_net", wanted)
    basic = basic_for_net(cents("wanted_net"), cents("total_allowances"), policy)
    return rows.select("employee_id", "basic_salary", "current_net", "wanted_net",
                       (basic.cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("offered_basic"))


def bonus_split(summary: DataFrame, year: int, pool_percent: int = 1) -> DataFrame:
    """Split a share of each department's yearly net pay among its people, to the cent.

    Shares are cut to whole cents; the cents left go one each to the largest cut-off
    fractions, ties to the smaller id. People are ranked by a sort over all departments, so
    a large one is spread over tasks.
    """
    weights = (summary.where(F.col("pay_year") == year).groupBy("department_id", "employee_id")
               .agg(F.coalesce(cents(F.sum("net_salary")), F.lit(0)).cast("decimal(19,0)").alias("weight")))
    totals = weights.groupBy("department_id").agg(F.sum("weight").cast("decimal(19,0)").alias("total"))
    totals = totals.withColumn("pool", (F.col("total") * pool_percent / 100).cast("decimal(19,0)"))
    product = F.col("pool") * F.col("weight")
    rest = F.when(F.col("total") > 0, product % F.col("total")).otherwise(F.lit(0)).cast("decimal(19,0)")
    whole = F.when(F.col("total") > 0, (product - F.col("rest")) / F.col("total")).otherwise(F.lit(0))
    shares = (weights.join(totals, "department_id").withColumn("rest", rest)
              .withColumn("share", whole.cast("decimal(19,0)")).withColumn("place", F.lit(0).cast("long"))
              .select("department_id", "employee_id", "pool", "rest", "share", "place")
              .orderBy("department_id", F.desc("rest"), "employee_id").checkpoint())
    ranked = assign_ids(shares, "place", above=-1)
    left = ranked.groupBy("department_id").agg(F.min("place").alias("first"),
                                               (F.first("pool") - F.sum("share")).alias("left"))
    extra = F.when(F.col("place") - F.col("first") < F.col("left"), 1).otherwise(0)
    return ranked.join(left, "department_id").select(
        "department_id", "employee_id", ((F.col("share") + extra) / 100).cast(MONEY_SUM).alias("bonus"))


# ---------------------------------------------------------------- reference SQL

BONUS_SPLIT_SQL = f"""WITH {SUMMARY_ROWS_SQL},
weights AS (
  SELECT department_id, employee_id, CAST(coalesce(sum(net_salary), 0) * 100 AS HUGEINT) AS weight
  FROM summary WHERE pay_year = 2024 GROUP BY ALL),
pools AS (
  SELECT *, sum(weight) OVER d AS total, (sum(weight) OVER d + 50) // 100 AS pool
  FROM weights WINDOW d AS (PARTITION BY department_id)),
shares AS (
  SELECT *, CASE WHEN total > 0 THEN CAST(pool AS HUGEINT) * weight // CAST(total AS HUGEINT) ELSE 0 END AS share,
         CASE WHEN total > 0 THEN CAST(pool AS HUGEINT) * weight % CAST(total AS HUGEINT) ELSE 0 END AS rest
  FROM pools),
ranked AS (
  SELECT *, pool - sum(share) OVER (PARTITION BY department_id) AS left_over,
         row_number() OVER (PARTITION BY department_id ORDER BY rest DESC, employee_id) AS place
  FROM shares)
SELECT department_id, employee_id,
       CAST((share + CASE WHEN place <= left_over THEN 1 ELSE 0 END) AS DECIMAL(20,0)) * 0.01 AS bonus
FROM ranked"""
