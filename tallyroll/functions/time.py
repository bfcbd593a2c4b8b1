"""Calendar helpers. Period filters are written as half-open date ranges so
that Parquet predicate pushdown applies (``month(d) = m`` is not pushed)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_range(year: int, month: int) -> tuple[dt.date, dt.date]:
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1-12, got {month}")
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def period_filter(date_col: str, year: int, month: int) -> Column:
    start, end = month_range(year, month)
    return (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end))
