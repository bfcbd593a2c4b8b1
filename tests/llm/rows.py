"""Small tables for the tests of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents 0, 1, ... with the given texts, and a column that means nothing here."""
    rows = [(i, text, "en", f"site{i % 3}", len(text or ""), "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, id string")
