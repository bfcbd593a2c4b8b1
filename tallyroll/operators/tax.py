"""Tax from a bracket table instead of the built-in bands.

A bracket covers gross pay above the previous bracket's ``max_income`` (minus
infinity for the first) up to its own ``max_income`` inclusive; a NULL maximum
is unbounded. ``min_income`` is ignored, so the one-unit gaps a printed
schedule leaves between bands (30,000.00 to 30,001.00) cannot lose a gross of
30,000.50. The rate applies to the whole gross, rounded once to cents.

A tax schedule is a handful of rows. Its size is checked with a count before
it is broadcast to the range join. A table beyond :data:`MAX_BRACKETS` is not
broadcast: gross pay and brackets are both placed in value bins, each bracket
expanded to the bins its range covers, and the two sides are equi-joined on
the bin (a sort-merge join), with the exact bounds checked in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyroll.functions import money, tax_band, tax_for_rate
from tallyroll.operators.loads import KEPT_SALARIES_SQL
from tallyroll.operators.payroll import total_allowances
from tallyroll.sources.ids import assign_ids

MAX_BRACKETS = 10_000


def bracket_bounds(brackets: DataFrame) -> DataFrame:
    """Brackets with the exclusive lower bound ``lower`` taken from the band below.

    The window has no partition, so it is only applied to tables already
    checked to hold at most :data:`MAX_BRACKETS` rows; larger tables use
    :func:`_ranked_bounds`.
    """
    order = Window.orderBy("min_income", "tax_bracket_id")
    return brackets.select("tax_bracket_id", "tax_rate", "max_income",
                           F.lag("max_income").over(order).alias("lower"),
                           F.row_number().over(order).alias("_pos"))


def _in_bracket(g: Column, b: DataFrame) -> Column:
    above_lower = (b["_pos"] == 1) | (g > b["lower"])
    below_upper = b["max_income"].isNull() | (g <= b["max_income"])
    return g.isNotNull() & above_lower & below_upper


def with_bracket_tax(df: DataFrame, brackets: DataFrame, gross: str = "gross_salary",
                     max_broadcast: int = MAX_BRACKETS) -> DataFrame:
    """Add ``tax_bracket_id``, ``tax_rate`` and ``tax_deduction`` from ``brackets``.

    A NULL gross gets NULL bracket, rate and tax (a left join keeps the row).
    Up to ``max_broadcast`` brackets are broadcast; a larger table is joined
    through value bins without a broadcast.
    """
    n = brackets.count()
    if n > max_broadcast:
        joined = _binned_bracket_join(df, brackets, gross, n)
    else:
        b = F.broadcast(bracket_bounds(brackets))
        joined = df.join(b, _in_bracket(df[gross], b), "left")
    return (joined.drop("max_income", "lower", "_pos")
                  .withColumn("tax_deduction", tax_for_rate(gross, "tax_rate")))


def _ranked_bounds(brackets: DataFrame) -> DataFrame:
    """:func:`bracket_bounds` for a large table, without a window over all rows.

    The brackets are range-sorted across tasks and checkpointed, numbered
    densely in that order, and each takes its lower bound from the bracket
    numbered one below through an equi-join.
    """
    ordered = (brackets.select("tax_bracket_id", "tax_rate", "max_income", "min_income",
                               F.lit(None).cast("long").alias("_pos"))
                       .orderBy("min_income", "tax_bracket_id").checkpoint())
    ranked = assign_ids(ordered, "_pos", 0)
    below = ranked.select((F.col("_pos") + 1).alias("_pos"), F.col("max_income").alias("lower"))
    return ranked.join(below, "_pos", "left").select(
        "tax_bracket_id", "tax_rate", "max_income", "lower", "_pos")


def _binned_bracket_join(df: DataFrame, brackets: DataFrame, gross: str, n: int
                         ) -> DataFrame:
    """Left range join of ``df`` to a large bracket table through value bins.

    Gross values between the smallest and largest gross are cut into ``n``
    equal bins; each bracket is expanded to the bins its range covers (about
    two rows per bracket for a schedule whose ranges do not overlap). Binning
    is monotonic, so a gross always falls in a bin its bracket covers; the
    exact decimal bounds are then checked in the join condition.
    """
    lo, hi = df.agg(F.min(gross).cast("double"), F.max(gross).cast("double")).first()
    bounds = _ranked_bounds(brackets)
    if lo is None:
        empty = bounds.where(F.lit(False))
        return df.join(empty, F.lit(False), "left")
    width = (hi - lo) / n if hi > lo else 1.0

    def bin_of(c):
        raw = F.floor((c.cast("double") - F.lit(lo)) / F.lit(width))
        return F.least(F.greatest(raw, F.lit(0)), F.lit(n - 1)).cast("long")

    first_bin = F.when(F.col("_pos") == 1, F.lit(0)).otherwise(bin_of(F.col("lower")))
    last_bin = F.when(F.col("max_income").isNull(), F.lit(n - 1)).otherwise(
        bin_of(F.col("max_income")))
    bins = F.when(first_bin <= last_bin, F.sequence(first_bin, last_bin)).otherwise(
        F.array().cast("array<long>"))
    b = bounds.withColumn("_bin", F.explode(bins))
    keyed = df.withColumn("_gross_bin", bin_of(F.col(gross)))
    joined = keyed.join(b, (keyed["_gross_bin"] == b["_bin"]) & _in_bracket(keyed[gross], b),
                        "left")
    return joined.drop("_gross_bin", "_bin")


def salary_gross(kept_salaries: DataFrame) -> DataFrame:
    """employee_id and gross (basic plus the four allowances, NULL if any is NULL)."""
    return kept_salaries.select(
        "employee_id",
        money(F.col("basic_salary") + total_allowances()).alias("gross_salary"))


def bracket_table_tax(kept_salaries: DataFrame, brackets: DataFrame) -> DataFrame:
    """Each kept salary's monthly tax from the bracket table."""
    return with_bracket_tax(salary_gross(kept_salaries), brackets).select(
        "employee_id", "gross_salary", "tax_bracket_id", "tax_rate", "tax_deduction")


def bracket_vs_fixed_tax_diff(kept_salaries: DataFrame, brackets: DataFrame) -> DataFrame:
    """Tax under the built-in bands next to tax under the bracket table."""
    gross = salary_gross(kept_salaries).where(F.col("gross_salary").isNotNull())
    fixed = gross.withColumn("fixed_tax",
                             tax_for_rate("gross_salary", tax_band("gross_salary")))
    both = with_bracket_tax(fixed, brackets)
    return both.select("employee_id", "gross_salary", "fixed_tax",
                       F.col("tax_deduction").alias("bracket_tax"),
                       (F.col("tax_deduction") - F.col("fixed_tax")).cast("decimal(13,2)")
                        .alias("difference"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the bracket lookups over the raw tables.

BRACKET_TAX_SQL = f"""{KEPT_SALARIES_SQL},
gross AS (
  SELECT employee_id, CAST(basic_salary + house_allowance + transport_allowance
                           + medical_allowance + other_allowance AS DECIMAL(12,2)) AS gross_salary
  FROM kept_salaries),
bands AS (
  SELECT tax_bracket_id, tax_rate, max_income,
         lag(max_income) OVER (ORDER BY min_income, tax_bracket_id) AS lower,
         row_number() OVER (ORDER BY min_income, tax_bracket_id) AS pos
  FROM tax_brackets),
taxed AS (
  SELECT g.employee_id, g.gross_salary, b.tax_bracket_id, b.tax_rate,
         CAST(g.gross_salary * b.tax_rate * 0.01 AS DECIMAL(12,2)) AS tax_deduction
  FROM gross g LEFT JOIN bands b
    ON g.gross_salary IS NOT NULL AND (b.pos = 1 OR g.gross_salary > b.lower)
   AND (b.max_income IS NULL OR g.gross_salary <= b.max_income))"""

BRACKET_TABLE_TAX_SQL = f"WITH {BRACKET_TAX_SQL}\nSELECT * FROM taxed"

BRACKET_VS_FIXED_TAX_DIFF_SQL = f"""WITH {BRACKET_TAX_SQL}
SELECT employee_id, gross_salary,
       CAST(gross_salary * CASE WHEN gross_salary <= 25000 THEN 0.00
                                WHEN gross_salary <= 50000 THEN 0.05
                                WHEN gross_salary <= 100000 THEN 0.10
                                WHEN gross_salary <= 200000 THEN 0.20 ELSE 0.30 END
            AS DECIMAL(12,2)) AS fixed_tax,
       tax_deduction AS bracket_tax,
       CAST(tax_deduction - CAST(gross_salary * CASE WHEN gross_salary <= 25000 THEN 0.00
                                WHEN gross_salary <= 50000 THEN 0.05
                                WHEN gross_salary <= 100000 THEN 0.10
                                WHEN gross_salary <= 200000 THEN 0.20 ELSE 0.30 END
            AS DECIMAL(12,2)) AS DECIMAL(13,2)) AS difference
FROM taxed WHERE gross_salary IS NOT NULL"""
