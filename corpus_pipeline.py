"""From raw documents to a sharded training mix.

``STAGES`` lists the stages in order. Each takes (spark, docs, root): the
documents that the stage before it kept, and the folder of the input tables.
``run`` writes what each stage returns and hands it to the next, so a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyroll.llm import contamination, language, mixing, near_duplicates, sharding
from tallyroll.llm.queries import DOMAIN_TARGETS, SHARDS, domain_labels
from tallyroll.llm.storage import read
from tallyroll.session import new_run_dir


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give documents without a language the one that their text is in, and drop those in none."""
    return language.keep_identified(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.drop_contaminated(docs, read(spark, root, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that token shares meet the targets."""
    return mixing.mixed(docs, domain_labels(read(spark, root, "labels")), DOMAIN_TARGETS)


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.assign_shards(docs, [1.0] * SHARDS)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("domain mix", mix_domains),
    ("shards", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``."""
    folder = new_run_dir(spark, "corpus")
    docs = read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
