"""The corpus pipeline on a few made-up documents, odd rows and clashing columns included."""

from __future__ import annotations

import pytest

import corpus_pipeline

ITEM = "the ferry left the northern harbour before noon and nobody on the quay waved at its captain"
TEXTS = {
    1: " ".join(f"river{i} stone" for i in range(30)), 2: " ".join(f"river{i} stone" for i in range(30)),
    3: f"some words first {ITEM} and some after", 4: None, 5: "", 6: "12 34 !!",
    7: " ".join(f"garden{i} wall" for i in range(30)), 8: "one",
}
EXTRA = ["_id", "count", "component_id", "row", "domain", "labelled", "shard", "id", "tokens"]


def tables(spark, root: str, texts: dict) -> None:
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = [(i, text, "en" if i % 2 else None, None, None) for i, text in texts.items()]
    spark.createDataFrame(docs, columns).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, ITEM)] if texts else [], "item_id long, text string") \
        .write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(7, 1, 0), (8, None, None)] if texts else [],
                          "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")


@pytest.fixture()
def root(spark, tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("corpus"))


def test_each_stage_takes_effect(spark, root):
    tables(spark, root, TEXTS)
    rows = corpus_pipeline.run(spark, root).collect()
    assert sorted(r["doc_id"] for r in rows) == [1, 7, 8]
    assert all(0 <= r["shard"] < 8 for r in rows)


def test_documents_without_any_language_label_stay(spark, root):
    tables(spark, root, TEXTS)
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr(
        "doc_id", "text", "CAST(NULL AS string) AS lang")
    kept = corpus_pipeline.identify_language(spark, docs, root)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 7, 8]


def test_empty_tables(spark, root):
    tables(spark, root, {})
    assert corpus_pipeline.run(spark, root).count() == 0


def test_clashing_columns_pass_through(spark, root):
    tables(spark, root, TEXTS)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name in EXTRA:
        docs = docs.selectExpr("*", f"'kept' AS `{name}`")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns[5:] == EXTRA
    assert {tuple(r)[5:] for r in docs.collect()} == {("kept",) * len(EXTRA)}
