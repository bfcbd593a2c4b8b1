"""Document quality by hierarchical empirical Bayes.

Three sources of evidence meet in one posterior per document: a classifier on
what the text looks like, the record of its host, and the record of its path on
that host. The classifier's probabilities are summed per path and per host. A
host's rate of good documents is shrunk towards the global rate, and a path's
rate towards its host's, each by a weight that the spread between hosts (or
paths) itself determines: sparse sites follow their parent, large ones speak for
themselves. A document's own probability is left out of the rates it is judged
by.

The classifier is a logistic regression fitted on at most ``max_labels``
labelled documents; everything else covers all rows. Null hosts and paths form
sites of their own. Null and empty texts are judged by their measures like any
other text. Without labels of both kinds the classifier says nothing and every
posterior is the prior.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.storage import checkpointed, pieces

UPPER, LOWER = slice(65, 91), slice(97, 123)
DIGITS = slice(48, 58)
SYMBOLS = np.frombuffer(b"#*$%&|<>!{}[]=_~^\\", dtype=np.uint8)
MEASURES = ("log words", "mean word length", "symbols", "capitals", "digits", "distinct words",
            "words equal to the one before", "repeated lines")


def measures(text: str | None) -> list[float]:
    """What a text looks like: its size, and shares of characters, words and lines."""
    data = (text or "").encode()
    words = data.split()
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    letters = max(int(counts[UPPER].sum() + counts[LOWER].sum()), 1)
    chars, n_words = max(len(data), 1), max(len(words), 1)
    lines = data.split(b"\n")
    return [float(np.log1p(len(words))), min(len(data) / n_words, 50.0) / 10,
            float(counts[SYMBOLS].sum()) / chars, float(counts[UPPER].sum()) / letters,
            float(counts[DIGITS].sum()) / chars, len(set(words)) / n_words,
            sum(map(operator.eq, words, words[1:])) / n_words,
            1 - len(set(lines)) / len(lines)]


def measured(docs: DataFrame, keep: dict[str, Column], text_col: str) -> DataFrame:
    """The columns of ``keep`` and ``measures``, an array, for every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values = pa.array([measures(text.as_py()) for text in batch.column(1)],
                              pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["kept", "measures"])

    picked = docs.select(F.struct(*[column.alias(name) for name, column in keep.items()])
                         .alias("kept"), F.col(text_col).cast("string").alias("text"))
    kind = picked.schema["kept"].dataType.simpleString()
    return (picked.mapInArrow(measure, f"kept {kind}, measures array<double>")
            .select("kept.*", "measures"))


def fit_logistic(rows: np.ndarray, good: np.ndarray, ridge: float = 1.0,
                 steps: int = 25) -> np.ndarray:
    """Intercept and weights of a ridge logistic regression, by Newton's method."""
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    scaled = np.column_stack([np.ones(len(rows)), (rows - mean) / spread])
    weights = np.zeros(scaled.shape[1])
    penalty = np.diag([1e-6, *[ridge] * rows.shape[1]])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(scaled @ weights, -30, 30)))
        slope = scaled.T @ (good - chance) - penalty @ weights
        curve = (scaled * (chance * (1 - chance))[:, None]).T @ scaled + penalty
        weights += np.linalg.solve(curve, slope)
    plain = weights[1:] / spread
    return np.concatenate([[weights[0] - plain @ mean], plain])


def logit(chance: Column) -> Column:
    clipped = F.greatest(F.least(chance, F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log(clipped / (1 - clipped))


def logistic(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def shrink_weight(groups: DataFrame, parent_rate: Column) -> float:
    """How many documents the parent's rate is worth, by the method of moments.

    ``groups`` has n, total and squares of the documents' probabilities. Groups
    that differ no more than chance explains give a very large weight.
    """
    mean = F.col("total") / F.col("n")
    within = F.greatest(F.col("squares") - F.col("n") * mean * mean, F.lit(0.0))
    row = groups.filter("n > 1").agg(
        F.sum(within).alias("within"), F.sum(F.col("n") - 1).alias("free"),
        F.sum(F.col("n") * (mean - parent_rate) ** 2).alias("between"),
        F.count("*").alias("groups"), F.sum("n").alias("n")).first()
    if not row["free"] or not row["n"]:
        return 1.0
    noise = row["within"] / row["free"]
    spread = (row["between"] - row["groups"] * noise) / row["n"]
    return float(min(max(noise / spread if spread > 0 else 1e6, 1.0), 1e6))


def document_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column,
                     id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                     keep_from: float = 0.5, max_labels: int = 20_000) -> DataFrame:
    """One row per document: id, host, path, ``text_score`` (classifier alone), ``site_rate``
    (what its path and host suggest), ``score`` (posterior) and ``kept``."""
    looks = checkpointed(measured(docs, {"id": F.col(id_col), "host": host, "path": path}, text_col))
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("good"))
             .filter("good IS NOT NULL").distinct())
    share = min(1.0, max_labels / max(known.count(), 1))
    draw = F.pmod(F.xxhash64("id", F.lit("labels")), F.lit(1 << 20))
    sample = (looks.join(known.filter(draw < int(share * (1 << 20))), "id")
              .select("measures", "good").toPandas())
    good = sample["good"].to_numpy()
    prior = float(good.mean()) if len(good) else 0.5
    weights = np.zeros(len(MEASURES) + 1)
    if len(set(good)) == 2:
        weights = fit_logistic(np.array(sample["measures"].tolist()), good)
    odds = F.lit(float(weights[0]))
    for i, weight in enumerate(weights[1:].tolist()):
        odds = odds + F.lit(weight) * F.col("measures")[i]
    scored = looks.select("id", "host", "path", logistic(odds).alias("text_score"))

    def sums(*keys: str) -> DataFrame:
        return scored.groupBy(*keys).agg(
            F.count("*").alias("n"), F.sum("text_score").alias("total"),
            F.sum(F.col("text_score") ** 2).alias("squares"))

    paths = checkpointed(sums("host", "path"))
    hosts = paths.groupBy("host").agg(*[F.sum(name).alias(name) for name in ("n", "total", "squares")])
    rate = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    rate = prior if rate is None else rate
    host_weight = shrink_weight(hosts, F.lit(rate))
    rates = hosts.select(F.col("host").alias("of_host"), F.col("n").alias("host_n"),
                         F.col("total").alias("host_total"))
    sites = checkpointed(paths.join(rates, F.col("host").eqNullSafe(F.col("of_host")))
                         .select("of_host", F.col("path").alias("of_path"), "n", "total", "squares",
                                 "host_n", "host_total"))
    path_weight = shrink_weight(sites, F.col("host_total") / F.col("host_n"))

    # The document itself is taken out of both rates.
    own = F.col("text_score")
    host_rate = ((F.col("host_total") - own + host_weight * rate)
                 / (F.col("host_n") - 1 + host_weight))
    site_rate = ((F.col("total") - own + path_weight * host_rate)
                 / (F.col("n") - 1 + path_weight))
    same = (F.col("host").eqNullSafe(F.col("of_host"))
            & F.col("path").eqNullSafe(F.col("of_path")))
    joined = scored.join(sites, same).withColumn("site_rate", site_rate)
    score = logistic(logit(own) - logit(F.lit(rate)) + logit(F.col("site_rate")))
    return (joined.withColumn("score", score)
            .select(F.col("id").alias(id_col), "host", "path", "text_score", "site_rate", "score",
                    (F.col("score") >= keep_from).alias("kept")))
