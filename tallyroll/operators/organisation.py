"""Head counts, cost of organisations, and people who were entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions import clean
from tallyroll.operators.graph import first_steps
from tallyroll.operators.loads import TRIM_SQL
from tallyroll.operators.reports import SUMMARY_ROWS_SQL
from tallyroll.schemas import MONEY_SUM

NAME_EDITS_PER_LENGTH = 6


def paid_headcount(summary: DataFrame) -> DataFrame:
    """Distinct employees paid, and their ledger rows, per month, quarter and year, for each
    department and, with a null department, for the whole company.

    ``summary`` has one row per employee and month. An employee's months of a year become
    the bits of one number, so a quarter or year counts whoever has a bit in it, and each
    employee is shuffled once per year.
    """
    months = (summary.groupBy("employee_id", "department_id", "pay_year")
              .agg(F.bit_or(F.expr("shiftleft(1, pay_month - 1)")).alias("months")))
    periods = [("month", m, 1 << m - 1) for m in range(1, 13)]
    periods += [("quarter", q, 0b111 << 3 * (q - 1)) for q in range(1, 5)] + [("year", 0, 0xFFF)]
    period = F.explode(F.array(*[F.struct(
        F.lit(kind).alias("period_type"), F.lit(number).alias("period_number"),
        F.bit_count(F.col("months").bitwiseAND(bits)).alias("rows")) for kind, number, bits in periods]))
    paid = months.select("department_id", "pay_year", period.alias("p")).where("p.rows > 0")
    keys = ["period_type", "pay_year", "period_number"]
    departments = (paid.select("department_id", "pay_year", "p.*").groupBy(*keys, "department_id")
                   .agg(F.count("*").alias("employees"), F.sum("rows").alias("postings")))
    # Everyone belongs to one department, so the company is the sum of its departments.
    company = departments.groupBy(*keys).agg(F.lit(None).cast("long").alias("department_id"),
                                             F.sum("employees").alias("employees"),
                                             F.sum("postings").alias("postings"))
    return departments.unionByName(company)


def managers_above(steps: DataFrame) -> DataFrame:
    """(employee_id, manager_id) for every manager and each manager reached upward from it,
    itself included. Distances double in every round, and cycles close by themselves."""
    managers = steps.select(F.col("next_id").alias("employee_id")).where("employee_id is not null").distinct()
    up = steps.where("next_id is not null").join(managers, "employee_id", "left_semi")
    pairs = (up.select("employee_id", F.col("next_id").alias("manager_id"))
             .unionByName(managers.withColumn("manager_id", F.col("employee_id"))).distinct().checkpoint())
    found, before = pairs.count(), 0
    while found > before:
        onward = pairs.select(F.col("employee_id").alias("manager_id"), F.col("manager_id").alias("top"))
        pairs = pairs.join(onward, "manager_id").select("employee_id", F.col("top").alias("manager_id")
                                                        ).distinct().checkpoint()
        found, before = pairs.count(), found
    return pairs


def organisation_cost(ledger: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Per manager and pay period: people paid and their pay, over the manager and everyone
    below at any depth.

    ``ledger`` has one row per employee and month. Pay is first added up per team (a manager
    with all direct reports who manage nobody), and only these sums go up the hierarchy.
    """
    steps = first_steps(employees, departments).checkpoint()
    above = managers_above(steps)
    heads = above.select("employee_id", F.lit(True).alias("_head")).distinct()
    team = F.when(F.col("_head"), F.col("employee_id")).otherwise(F.col("next_id"))
    teams = steps.join(heads, "employee_id", "left").select("employee_id", team.alias("team")).where("team is not null")
    periods = ["pay_year", "pay_month"]
    pay = (F.sum("gross_salary").cast(MONEY_SUM).alias("gross_salary"),
           F.sum("net_salary").cast(MONEY_SUM).alias("net_salary"))
    by_team = ledger.join(teams, "employee_id").groupBy("team", *periods).agg(F.count("*").alias("people"), *pay)
    return (by_team.join(above, F.col("team") == F.col("employee_id")).groupBy("manager_id", *periods)
            .agg(F.sum("people").alias("people"), *pay))


def name_key() -> Column:
    """First and last name in lower case, with single spaces."""
    spaced = F.regexp_replace(F.concat_ws(" ", "first_name", "last_name"), r"(?U)\s+", " ")
    return F.trim(F.lower(spaced))


def segments(own: Column, edits: Column, own_length: Column, other_length: Column) -> Column:
    """The ``edits + 1`` nearly even parts of a name, each with its number and both lengths."""
    def part(number: Column) -> Column:
        start = F.floor(number * own_length / (edits + 1)).cast("int")
        end = F.floor((number + 1) * own_length / (edits + 1)).cast("int")
        return F.struct(other_length.alias("longer"), own_length.alias("shorter"), number.alias("number"),
                        F.substring(own, start + 1, end - start).alias("part"))
    return F.transform(F.sequence(F.lit(0), edits), part)


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different ``name`` whose edits are at most a sixth of the longer one's length.

    A name that few edits turn into a longer one shares one of its parts with it, moved by no
    more than the edits allow. Only names that share such a part are compared.
    """
    sized = names.select("name", F.length("name").alias("length"))
    longest = F.floor(F.col("length") * NAME_EDITS_PER_LENGTH / (NAME_EDITS_PER_LENGTH - 1)).cast("int")
    # A shorter name is cut once for each length that the longer one may have.
    shorter = sized.withColumn("longer", F.explode(F.sequence(F.col("length"), F.greatest("length", longest))))
    edits = F.floor(F.col("longer") / NAME_EDITS_PER_LENGTH).cast("int")
    cut = shorter.where(F.col("longer") - F.col("length") <= edits).select(
        F.col("name").alias("short_name"),
        F.inline(segments(F.col("name"), edits, F.col("length"), F.col("longer"))))
    edits = F.floor(F.col("length") / NAME_EDITS_PER_LENGTH).cast("int")
    probes = (sized.withColumn("edits", edits)
              .withColumn("shorter", F.explode(F.sequence(F.greatest(F.lit(0), F.col("length") - F.col("edits")), "length")))
              .withColumn("number", F.explode(F.sequence(F.lit(0), "edits"))))
    gap = F.col("length") - F.col("shorter")
    start = F.floor(F.col("number") * F.col("shorter") / (F.col("edits") + 1)).cast("int")
    size = F.floor((F.col("number") + 1) * F.col("shorter") / (F.col("edits") + 1)).cast("int") - start
    least = -F.floor((F.col("edits") - gap) / 2).cast("int")
    most = F.floor((F.col("edits") + gap) / 2).cast("int")
    probes = (probes.withColumn("start", start).withColumn("size", size)
              .withColumn("at", F.explode(F.sequence(F.col("start") + least, F.col("start") + most)))
              .where("at >= 0 and at + size <= length")
              .select("name", "shorter", "number", F.col("length").alias("longer"),
                      F.substring("name", F.col("at") + 1, F.col("size")).alias("part")))
    same_length = F.col("longer") == F.col("shorter")
    pairs = (probes.join(cut, ["longer", "shorter", "number", "part"])
             .where((F.col("name") != F.col("short_name")) & (~same_length | (F.col("name") > F.col("short_name"))))
             .select("name", "short_name", F.floor(F.col("longer") / NAME_EDITS_PER_LENGTH).cast("int").alias("edits"))
             .distinct())
    return pairs.where(F.levenshtein("name", "short_name") <= F.col("edits")).select("name", "short_name")


def duplicate_candidates(employees: DataFrame) -> DataFrame:
    """Pairs of employees with similar names or the same e-mail address, and what they share.

    Null and blank addresses, phones and dates are equal to nothing.
    """
    def shared(column: str) -> Column:
        return F.nullif(clean(column), F.lit(""))

    people = employees.select("employee_id", name_key().alias("name"), shared("email").alias("email"),
                              shared("phone").alias("phone"), "hire_date")
    ids = people.select("employee_id", "name")
    close = similar_names(ids.select("name").distinct())
    by_name = (close.join(ids, "name").select("short_name", F.col("employee_id").alias("a"))
               .join(ids.select(F.col("name").alias("short_name"), F.col("employee_id").alias("b")), "short_name")
               .select("a", "b"))
    other = people.select(F.col("employee_id").alias("b"), *[F.col(c).alias(f"_{c}") for c in ("name", "email")])
    equal = [people.join(other, F.col(c) == F.col(f"_{c}")).where("employee_id < b").select(
        F.col("employee_id").alias("a"), "b") for c in ("name", "email")]
    pairs = by_name.unionByName(equal[0]).unionByName(equal[1]).select(
        F.least("a", "b").alias("employee_id"), F.greatest("a", "b").alias("other_employee_id")).distinct()
    other = people.select(*[F.col(c).alias(f"other_{c}") for c in people.columns])
    same = [F.coalesce(F.col(c) == F.col(f"other_{c}"), F.lit(False)).alias(f"same_{c}")
            for c in ("email", "phone", "hire_date")]
    return (pairs.join(people, "employee_id").join(other, "other_employee_id")
            .select("employee_id", "other_employee_id", F.levenshtein("name", "other_name").alias("name_edits"), *same))


def merged_departments(departments: DataFrame) -> DataFrame:
    """Each department with the ``remaining_id`` that it merges into: the least id among those
    whose names are equal up to case and surrounding white space. One without a name stays."""
    name = F.coalesce(clean("department_name"), F.concat(F.lit("\x00"), F.col("department_id")))
    named = departments.withColumn("_name", name)
    first = named.groupBy("_name").agg(F.min("department_id").alias("remaining_id"))
    return named.join(first, "_name").drop("_name")


def with_remaining_department(employees: DataFrame, merged: DataFrame) -> DataFrame:
    """``employees`` with the department that theirs merged into; unknown ids stay as they are."""
    moved = merged.select("department_id", "remaining_id").distinct()
    return employees.join(moved, "department_id", "left").withColumn(
        "department_id", F.coalesce("remaining_id", "department_id")).select(*employees.columns)


def remaining_departments(merged: DataFrame, moved_employees: DataFrame) -> DataFrame:
    """One row per department that remains, with the first known manager and location of those
    merged into it, their number, and the employees of all of them."""
    def first_known(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("department_id"))).alias(column)

    own = [F.min_by(column, "department_id").alias(column) for column in ("department_name", "created_at")]
    people = moved_employees.groupBy("department_id").agg(F.count("*").alias("employees"))
    return (merged.groupBy("remaining_id")
            .agg(*own, first_known("manager_id"), first_known("location"),
                 F.countDistinct("department_id").alias("merged_departments"))
            .withColumnRenamed("remaining_id", "department_id").join(people, "department_id", "left")
            .select("department_id", "department_name", "manager_id", "location", "created_at",
                    "merged_departments", F.coalesce("employees", F.lit(0)).alias("employees")))


# ---------------------------------------------------------------- reference SQL

DEPARTMENT_MERGE_SQL = f"""WITH grouped AS (
  SELECT *, min(department_id) OVER (PARTITION BY lower(trim(department_name, {TRIM_SQL}))) AS remaining_id
  FROM departments)
SELECT remaining_id AS department_id, arg_min(department_name, department_id) AS department_name,
       arg_min(manager_id, department_id) FILTER (WHERE manager_id IS NOT NULL) AS manager_id,
       arg_min(location, department_id) FILTER (WHERE location IS NOT NULL) AS location,
       arg_min(created_at, department_id) AS created_at, count(*) AS merged_departments,
       (SELECT count(*) FROM employees e JOIN grouped m USING (department_id)
        WHERE m.remaining_id = g.remaining_id) AS employees
FROM grouped g GROUP BY remaining_id"""

PAID_HEADCOUNT_SQL = f"""WITH {SUMMARY_ROWS_SQL},
periods AS (
  SELECT 'month' AS period_type, pay_year, pay_month AS period_number, * EXCLUDE (pay_year) FROM summary
  UNION ALL SELECT 'quarter', pay_year, (pay_month + 2) // 3, * EXCLUDE (pay_year) FROM summary
  UNION ALL SELECT 'year', pay_year, 0, * EXCLUDE (pay_year) FROM summary)
SELECT period_type, pay_year, period_number, department_id, count(DISTINCT employee_id) AS employees,
       count(*) AS postings
FROM periods
GROUP BY GROUPING SETS ((period_type, pay_year, period_number, department_id),
                        (period_type, pay_year, period_number))"""
