"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("departments", "employees", "salaries", "attendance", "attendance_corrections",
          "leave_requests", "payroll_records", "payroll_adjustments", "removal_requests",
          "tax_brackets", "salary_history", "work_schedules", "company_holidays")


def connect(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_sql(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def rows_of_df(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _key(row: tuple):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when the multisets of rows agree; else a short description."""
    got = sorted(rows_of_df(df), key=_key)
    want = sorted(rows_of_sql(con, sql, df.columns), key=_key)
    if got == want:
        return None
    gs, ws = set(got), set(want)
    return (f"spark {len(got)} rows, sql {len(want)} rows; only spark: "
            f"{sorted(gs - ws, key=_key)[:limit]}; only sql: {sorted(ws - gs, key=_key)[:limit]}")
