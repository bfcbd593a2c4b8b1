"""Table audits: the schema's rules, listed as violations.

Each audit returns ``(table_name, rule, row_id, ...)`` rows, one per table,
rule and row id, where ``row_id`` is the row's first column. An empty audit
means the tables obey the rule. The rules themselves live as data in
:mod:`tallyroll.schemas`, so a new column or key is one line there.

Every audit is a set of scans unioned together; none needs a window:

* Key uniqueness groups by the key (partially aggregated, so a hot key is
  reduced on the map side) and semi-joins the repeated keys back.
* Foreign keys first reduce the child column to its distinct values, find the
  missing ones with an anti-join against the parent keys, and only then pick
  the child rows holding them, so the large child table only ever meets the
  small set of missing ids.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.functions import canonical, clean
from tallyroll.operators.loads import TRIM_SQL, with_ledger_totals
from tallyroll.schemas import (
    DOMAINS,
    FOREIGN_KEYS,
    MAX_LENGTHS,
    REQUIRED,
    SECONDS_PER_DAY,
    SCHEMAS,
    UNIQUE_KEYS,
)

VIOLATION_COLUMNS = ["table_name", "rule", "row_id"]


def _id_col(name: str) -> str:
    return SCHEMAS[name].fieldNames()[0]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _flagged(df: DataFrame, name: str, checks: list[tuple[str, Column]]) -> DataFrame:
    """One scan of ``df``: a row per (rule, row) whose check column is true.

    Rows passing every check are dropped before any array is built.
    """
    rid = _id_col(name)
    any_bad = F.lit(False)
    for _, bad in checks:
        any_bad = any_bad | F.coalesce(bad, F.lit(False))
    verdicts = F.array(*[F.when(bad, F.lit(rule)) for rule, bad in checks])
    return (df.where(any_bad)
              .select(F.col(rid).cast("long").alias("row_id"),
                      F.explode(verdicts).alias("rule"))
              .where(F.col("rule").isNotNull())
              .select(F.lit(name).alias("table_name"), "rule", "row_id"))


def _null_checks(name: str) -> list[tuple[str, Column]]:
    return [(c, F.col(c).isNull()) for c in REQUIRED.get(name, ())]


def _range_checks(name: str) -> list[tuple[str, Column]]:
    if name == "salaries":
        return [("basic_salary", F.col("basic_salary") < 0)]
    if name == "payroll_records":
        return [("pay_month", ~F.col("pay_month").between(1, 12))]
    return []


def _domain_checks(name: str) -> list[tuple[str, Column]]:
    return [(c, F.col(c).isNotNull() & canonical(c, allowed).isNull())
            for c, allowed in DOMAINS.get(name, ())]


def _type_checks(name: str) -> list[tuple[str, Column]]:
    checks = [(c, F.length(c) > n) for c, n in MAX_LENGTHS.get(name, ())]
    if name == "attendance":
        checks += [(c, ~F.col(c).between(0, SECONDS_PER_DAY - 1))
                   for c in ("check_in", "check_out")]
    return checks


ROW_CHECKS = {"null": _null_checks, "domain": _domain_checks, "range": _range_checks,
              "type": _type_checks}


def row_level_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The null, domain, range and type audits with one scan per table.

    Every rule that looks at one row at a time is evaluated in the same
    scan, so each table is read once however many rules it has. Rows that pass
    every rule are filtered out first; only the few that fail one are
    expanded into their failed (kind, rule) pairs.
    """
    parts = []
    for name, df in tables.items():
        checks = [(kind, rule, bad) for kind, fn in ROW_CHECKS.items() for rule, bad in fn(name)]
        if not checks:
            continue
        verdicts = F.array(*[F.when(bad, F.struct(F.lit(kind).alias("kind"),
                                                  F.lit(rule).alias("rule")))
                             for kind, rule, bad in checks])
        any_bad = F.lit(False)
        for _, _, bad in checks:
            any_bad = any_bad | F.coalesce(bad, F.lit(False))
        parts.append(df.where(any_bad)
                       .select(F.col(_id_col(name)).cast("long").alias("row_id"),
                               F.explode(verdicts).alias("_f"))
                       .where(F.col("_f").isNotNull())
                       .select(F.col("_f.kind").alias("kind"), F.lit(name).alias("table_name"),
                               F.col("_f.rule").alias("rule"), "row_id"))
    return _union(parts)


def null_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Required columns holding NULL. Repeated rows give one result row."""
    parts = [_flagged(tables[name], name, _null_checks(name))
             for name in REQUIRED if name in tables]
    return _union(parts).distinct()


def _key_expr(c: str, df: DataFrame) -> Column:
    dtype = dict(df.dtypes)[c]
    return clean(c) if dtype == "string" else F.col(c)


def unique_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows sharing a primary or unique key value with another row, copies included.

    Text keys compare trimmed and case-blind; a NULL in the key skips the row.
    """
    parts = []
    for name, keys in UNIQUE_KEYS.items():
        if name not in tables:
            continue
        df = tables[name]
        rid = _id_col(name)
        for key in keys:
            names = [f"_k{i}" for i in range(len(key))]
            keyed = df.select(F.col(rid).cast("long").alias("row_id"),
                              *[_key_expr(c, df).alias(n) for c, n in zip(key, names)])
            not_null = F.lit(True)
            for n in names:
                not_null = not_null & F.col(n).isNotNull()
            keyed = keyed.where(not_null)
            repeated = (keyed.groupBy(*names).agg(F.count("*").alias("_n"))
                             .where(F.col("_n") > 1).select(*names))
            # A repeated row id is itself the answer; other keys are joined back to their rows.
            rows = (repeated.select(F.col(names[0]).cast("long").alias("row_id")) if key == (rid,)
                    else keyed.join(repeated, names, "left_semi"))
            parts.append(rows.select(F.lit(name).alias("table_name"),
                                     F.lit(",".join(key)).alias("rule"), "row_id"))
    return _union(parts).distinct()


def domain_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Enumeration values outside their allowed set (padding and case ignored)."""
    parts = []
    for name in DOMAINS:
        if name not in tables:
            continue
        df = tables[name]
        rid = _id_col(name)
        for c, bad in _domain_checks(name):
            parts.append(df.where(bad)
                           .select(F.lit(name).alias("table_name"), F.lit(c).alias("rule"),
                                   F.col(rid).cast("long").alias("row_id"),
                                   F.col(c).alias("value")))
    return _union(parts).distinct()


def range_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Negative basic salaries; pay months outside 1 to 12. NULL passes."""
    parts = [_flagged(tables[name], name, _range_checks(name))
             for name in ("salaries", "payroll_records") if name in tables]
    return _union(parts).distinct()


def foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL references naming no parent row, judged on the tables as given."""
    parts = []
    for child, col, parent, pkey in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        df = tables[child]
        rid = _id_col(child)
        refs = df.select(F.col(col).alias("missing_id")).where(
            F.col("missing_id").isNotNull()).distinct()
        parent_keys = tables[parent].select(F.col(pkey).alias("missing_id"))
        missing = refs.join(parent_keys, "missing_id", "left_anti")
        rows = (df.select(F.col(rid).cast("long").alias("row_id"),
                          F.col(col).alias("missing_id"))
                  .join(missing, "missing_id", "left_semi"))
        parts.append(rows.select(F.lit(child).alias("table_name"), F.lit(col).alias("rule"),
                                 "row_id", "missing_id"))
    return _union(parts).distinct()


def type_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Strings longer than declared (in characters) and times of day outside a day."""
    parts = [_flagged(tables[name], name, _type_checks(name))
             for name in MAX_LENGTHS if name in tables]
    return _union(parts).distinct()


def negative_net_rows(payroll_records: DataFrame) -> DataFrame:
    """Postings whose derived net is below 0.00; 0.00 and NULL pass.

    One such row would reject a whole insert of postings.
    """
    rows = with_ledger_totals(payroll_records.distinct())
    return (rows.where(F.col("net_salary") < 0)
                .select("payroll_id", "employee_id", "pay_month", "pay_year", "net_salary"))


def data_quality_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every audit in one table, tagged with its kind, for a quality dashboard."""
    def tag(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), *VIOLATION_COLUMNS)

    parts = [
        row_level_violations(tables).select("kind", *VIOLATION_COLUMNS),
        tag(unique_violations(tables), "unique"),
        tag(foreign_key_violations(tables), "foreign_key"),
    ]
    if "payroll_records" in tables:
        neg = negative_net_rows(tables["payroll_records"])
        parts.append(neg.select(F.lit("negative_net").alias("kind"),
                                F.lit("payroll_records").alias("table_name"),
                                F.lit("net_salary").alias("rule"),
                                F.col("payroll_id").alias("row_id")))
    return _union(parts).distinct()


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the audits over the raw tables.


def _null_sql() -> str:
    parts = []
    for name, cols in REQUIRED.items():
        rid = _id_col(name)
        for c in cols:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS rule, "
                         f"CAST({rid} AS BIGINT) AS row_id FROM {name} WHERE {c} IS NULL")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(parts) + ")"


def _key_sql(name: str, c: str) -> str:
    dtype = dict((f.name, f.dataType.simpleString()) for f in SCHEMAS[name].fields)[c]
    return f"lower(trim({c}, {TRIM_SQL}))" if dtype == "string" else c


def _unique_sql() -> str:
    parts = []
    for name, keys in UNIQUE_KEYS.items():
        rid = _id_col(name)
        for key in keys:
            exprs = [_key_sql(name, c) for c in key]
            cols = ", ".join(f"{e} AS k{i}" for i, e in enumerate(exprs))
            nn = " AND ".join(f"{e} IS NOT NULL" for e in exprs)
            parts.append(
                f"SELECT '{name}' AS table_name, '{','.join(key)}' AS rule, row_id FROM ("
                f"SELECT CAST({rid} AS BIGINT) AS row_id, {cols}, "
                f"count(*) OVER (PARTITION BY {', '.join(exprs)}) AS n "
                f"FROM {name} WHERE {nn}) WHERE n > 1")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(parts) + ")"


def _domain_sql() -> str:
    parts = []
    for name, domains in DOMAINS.items():
        rid = _id_col(name)
        for c, allowed in domains:
            values = ", ".join(f"'{v.lower()}'" for v in allowed)
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS rule, "
                         f"CAST({rid} AS BIGINT) AS row_id, {c} AS value FROM {name} "
                         f"WHERE {c} IS NOT NULL AND lower(trim({c}, {TRIM_SQL})) NOT IN ({values})")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(parts) + ")"


RANGE_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'salaries' AS table_name, 'basic_salary' AS rule, salary_id AS row_id
  FROM salaries WHERE basic_salary < 0
  UNION ALL
  SELECT 'payroll_records', 'pay_month', payroll_id FROM payroll_records
  WHERE pay_month < 1 OR pay_month > 12)"""


def _fk_sql() -> str:
    parts = []
    for child, col, parent, pkey in FOREIGN_KEYS:
        rid = _id_col(child)
        parts.append(f"SELECT '{child}' AS table_name, '{col}' AS rule, "
                     f"CAST({rid} AS BIGINT) AS row_id, {col} AS missing_id FROM {child} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pkey} FROM {parent} "
                     f"WHERE {pkey} IS NOT NULL)")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(parts) + ")"


def _type_sql() -> str:
    parts = []
    for name, limits in MAX_LENGTHS.items():
        rid = _id_col(name)
        for c, n in limits:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS rule, "
                         f"CAST({rid} AS BIGINT) AS row_id FROM {name} WHERE length({c}) > {n}")
    for c in ("check_in", "check_out"):
        parts.append(f"SELECT 'attendance', '{c}', attendance_id FROM attendance "
                     f"WHERE {c} < 0 OR {c} > {SECONDS_PER_DAY - 1}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(parts) + ")"


NULL_VIOLATIONS_SQL = _null_sql()
UNIQUE_VIOLATIONS_SQL = _unique_sql()
DOMAIN_VIOLATIONS_SQL = _domain_sql()
FOREIGN_KEY_VIOLATIONS_SQL = _fk_sql()
TYPE_VIOLATIONS_SQL = _type_sql()

NEGATIVE_NET_ROWS_SQL = """
WITH rows AS (
  SELECT * FROM payroll_records QUALIFY row_number() OVER (PARTITION BY payroll_id) = 1)
SELECT payroll_id, employee_id, pay_month, pay_year,
       CAST(CAST(basic_salary + total_allowances AS DECIMAL(12,2))
            - CAST(tax_deduction + provident_fund + late_deduction + absence_deduction
                   + other_deductions AS DECIMAL(12,2)) AS DECIMAL(12,2)) AS net_salary
FROM rows
WHERE CAST(basic_salary + total_allowances AS DECIMAL(12,2))
      - CAST(tax_deduction + provident_fund + late_deduction + absence_deduction
             + other_deductions AS DECIMAL(12,2)) < 0"""

DATA_QUALITY_AUDIT_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'null' AS kind, table_name, rule, row_id FROM ({NULL_VIOLATIONS_SQL})
  UNION ALL SELECT 'unique', table_name, rule, row_id FROM ({UNIQUE_VIOLATIONS_SQL})
  UNION ALL SELECT 'domain', table_name, rule, row_id FROM ({DOMAIN_VIOLATIONS_SQL})
  UNION ALL SELECT 'range', table_name, rule, row_id FROM ({RANGE_VIOLATIONS_SQL})
  UNION ALL SELECT 'foreign_key', table_name, rule, row_id FROM ({FOREIGN_KEY_VIOLATIONS_SQL})
  UNION ALL SELECT 'type', table_name, rule, row_id FROM ({TYPE_VIOLATIONS_SQL})
  UNION ALL SELECT 'negative_net', 'payroll_records', 'net_salary', payroll_id
            FROM ({NEGATIVE_NET_ROWS_SQL}))"""
