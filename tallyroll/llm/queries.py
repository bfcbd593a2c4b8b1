"""The corpus operators applied to the tables of a folder.

Each function takes (spark, root), reads ``<root>/documents.parquet`` or
another whole table, applies one operator with production settings and
returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm import (
    contamination,
    conversations,
    language,
    main_text,
    mixing,
    near_duplicates,
    personal_data,
    repetition,
    secrets,
    sharding,
    site_quality,
    token_files,
    whitening,
)
from tallyroll.llm.storage import read
from tallyroll.session import new_run_dir

SHARDS = 8
# Shares of tokens in the training mix.
DOMAIN_TARGETS = {"good": 0.93, "poor": 0.05, "toxic": 0.02}


def id_hash(key: str = "doc_id") -> Column:
    return F.crc32(F.col(key).cast("string"))


def base_digest(spans: Column, kinds: list[str]) -> Column:
    """SHA-256 of the spans of ``kinds`` as comma-joined ``kind:start:end``."""
    return F.sha2(secrets.span_text(F.filter(spans, lambda s: s["kind"].isin(kinds))), 256)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Assigned passwords and tokens, access keys, long hex strings and other secrets
    of every document: counts, a digest of the first three kinds, and all spans."""
    kinds = ["assign", "access", "hex"]
    found = secrets.find_secrets(read(spark, root, "documents"))
    spans = F.col("secrets")
    return found.select("doc_id", *[count_kind(spans, kind).alias(f"n_{kind}") for kind in kinds],
                        base_digest(spans, kinds).alias("base_sha256"),
                        secrets.span_text(spans).alias("spans"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document among eight equal shards, and the shard it
    would have among nine. Law ``key``: the id and the number of shards decide."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    sharded = sharding.assign_shards(docs, [1.0] * SHARDS)
    slotted = sharding.number_slots(sharded, "shard", "doc_id")
    return sharding.assign_shards(slotted, [1.0] * (SHARDS + 1), shard_col="grown_shard")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled documents of four of
    five hash classes of the id; the fifth class is held out."""
    docs = read(spark, root, "documents")
    held_out = id_hash() % 5 == 0
    model = language.train(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"),
                                                 "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document over three-word shingles, and the group it
    forms with the documents it reaches through steps of two bits or fewer."""
    return near_duplicates.near_duplicate_groups(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Whether every document holds most of a benchmark item, in whatever order."""
    return contamination.contamination(read(spark, root, "documents"),
                                       read(spark, root, "benchmark"))


def personal_data_scan(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, cards and phone numbers of every document, and the words
    that give them away: counts, a digest of the identifiers, all spans, and what to put there."""
    found = personal_data.find_personal_data(read(spark, root, "documents"))
    spans, kinds = F.col("spans"), list(personal_data.KINDS)
    return found.select("doc_id", *[count_kind(spans, kind).alias(f"n_{kind}") for kind in kinds],
                        base_digest(spans, kinds).alias("base_sha256"),
                        secrets.span_text(spans).alias("spans"),
                        F.col("spans.replacement").alias("replacements"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page, without what surrounds it."""
    pages = read(spark, root, "pages").withColumn("page", F.struct("page_id", "url"))
    return main_text.extract_main_text(pages, "page").select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept."""
    return repetition.repetition(read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its text, its source as the host, and the language
    section of that source as the path."""
    return site_quality.document_quality(
        read(spark, root, "documents"), read(spark, root, "labels"), F.col("source"),
        F.concat_ws("/", "source", "lang"))


def domain_labels(labels: DataFrame) -> DataFrame:
    """doc_id and domain: ``toxic``, else ``good`` or ``poor`` by quality, else null."""
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good")
              .when(F.col("quality") == 0, "poor"))
    return labels.select("doc_id", domain.alias("domain"))


def domain_mix(spark: SparkSession, root: str) -> DataFrame:
    """Tokens, domain probabilities, rate and number of uses of every document in a mix
    with set shares of good, poor and toxic tokens."""
    rated, domains = mixing.mix(read(spark, root, "documents"),
                                domain_labels(read(spark, root, "labels")), DOMAIN_TARGETS)
    return rated.select("row.doc_id", "n_tokens",
                        *[F.col("membership")[i].alias(f"p_{d}") for i, d in enumerate(domains)],
                        "rate", "copies")


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Whitened coordinates of every complete embedding on the eight components that
    vary most, computed on entries as whole 1024ths."""
    vectors = read(spark, root, "embeddings").select("vec_id", whitening.fixed_point(
        F.col("embedding"), scale=1024, offset=100000).alias("vector"))
    return whitening.whitened(vectors, "vec_id", "vector", components=8).withColumn(
        "deviation", F.col("deviation").cast("long"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's token ids stand in the corpus's token files, and their
    checksum, read back from the files. The tokenizer drops white space; id 1 ends a document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = read(spark, root, "documents")
    files = token_files.write_token_files(docs, "doc_id", "text", tokenizer, new_run_dir(spark, "tokens"),
                                          end_id=1, by_word=True)
    return token_files.read_documents(spark, files, dict(docs.dtypes)["doc_id"]).withColumnRenamed(
        "key", "doc_id")


def repaired_conversations(turns: DataFrame, conversation_ids: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of each conversation in
    ``conversation_ids``, which may name some without turns."""
    report, repaired = conversations.repair_conversations(turns, "conv_id", "turn", "role", "text")
    line = F.struct("position", F.concat("role", F.lit(":"), "text").alias("line"))
    talk = repaired.groupBy(F.col("conv_id").alias("id")).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(line)), lambda turn: turn["line"]), "\n").alias("talk"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (conversation_ids.select(F.col("conv_id").alias("asked")).distinct()
            .join(report, F.col("asked").eqNullSafe(F.col("conv_id")), "left")
            .join(talk, F.col("asked").eqNullSafe(F.col("id")), "left")
            .select(F.col("asked").alias("conv_id"),
                    *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.sha2(F.coalesce("talk", F.lit("")), 256).alias("repaired_sha256")))
