"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts into a fixed number of buckets
per language. Only the small matrix of log-probabilities reaches the workers,
which score whole texts in numpy, many at a time.

The model is fitted on at most about ``rows_per_language`` texts per language,
chosen by a hash of their id; every text is scored. A null text and a text
without a letter have no language: they get ``und`` and score 0, as does every
text when nothing was learned.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.storage import pieces

UNDETERMINED = "und"
BUCKETS = 1 << 14
GRAMS = (1, 2, 3)
# Odd constants that spread code points over the hash range.
MIX = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))
CHARS_AT_ONCE = 1 << 18


def gram_buckets(texts: Sequence[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Bucket of the n-gram that starts at each character, per n, and each text's first character.

    Texts are lower-cased and padded with a blank on both sides; n-grams that
    would reach into the next text fall into the spare last bucket.
    """
    padded = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), dtype=np.uint32)
    ends = np.cumsum([len(text) for text in padded])
    hashed = np.zeros(len(codes), dtype=np.uint32)
    grams = []
    for n in range(max(GRAMS)):
        shifted = np.zeros_like(codes)
        shifted[:len(codes) - n] = codes[n:]
        hashed = (hashed ^ shifted) * MIX[n]
        hashed ^= hashed >> np.uint32(15)
        if n + 1 in GRAMS:
            buckets = (hashed % np.uint32(BUCKETS)).astype(np.int64)
            for back in range(1, n + 1):
                buckets[ends - back] = BUCKETS
            grams.append(buckets)
    return grams, np.concatenate(([0], ends[:-1]))


def slices(texts: Sequence[str]) -> Iterator[slice]:
    """Cut a list of texts into runs of about ``CHARS_AT_ONCE`` characters."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """``weights[i]`` holds the log-probability of each bucket in ``languages[i]``."""

    languages: tuple[str, ...]
    priors: np.ndarray
    weights: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior probability."""
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        known = [i for i, text in enumerate(texts) if self.languages and has_letter(text)]
        chosen = [texts[i] for i in known]
        for part in slices(chosen):
            grams, starts = gram_buckets(chosen[part])
            logs = np.array([sum(np.add.reduceat(row[buckets], starts) for buckets in grams)
                             for row in self.weights]) + self.priors[:, None]
            posterior = np.exp(logs - logs.max(axis=0))
            posterior /= posterior.sum(axis=0)
            for i, best, score in zip(known[part], logs.argmax(axis=0), posterior.max(axis=0)):
                names[i], scores[i] = self.languages[best], float(score)
        return names, scores


def train(labelled: DataFrame, rows_per_language: int = 4000, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit the model on ``labelled``; rows with a null text or language are ignored.

    Every language is learned, from about ``rows_per_language`` of its texts. The model
    takes 64 KB per language, far more than the row per language that is sent along with it.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).filter("lang IS NOT NULL")
    sizes = (rows.groupBy("lang").agg(F.count("*").alias("rows"))
             .orderBy("lang").collect())
    languages = tuple(row["lang"] for row in sizes)
    if not languages:
        return LanguageModel((), np.zeros(0), np.zeros((0, BUCKETS + 1)))
    scale = 1 << 20
    shares = labelled.sparkSession.createDataFrame(
        [(row["lang"], int(min(1.0, rows_per_language / row["rows"]) * scale)) for row in sizes],
        "lang string, share int")
    chosen = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(scale)) < F.col("share")
    number = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS + 1))
        for batch in pieces(batches):
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, same in texts.items():
                for part in slices(same):
                    for buckets in gram_buckets(same[part])[0]:
                        counts[number[lang]] += np.bincount(buckets, minlength=BUCKETS + 1)
        lang, bucket = counts.nonzero()
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang.astype(np.int32)), pa.array(bucket.astype(np.int32)),
             pa.array(counts[lang, bucket])], ["lang", "bucket", "seen"])

    counted = (rows.filter("text IS NOT NULL").join(F.broadcast(shares), "lang").filter(chosen).select("lang", "text")
               .mapInArrow(count, "lang int, bucket int, seen double")
               .groupBy("lang", "bucket").agg(F.sum("seen").alias("seen")).toPandas())
    counts = np.ones((len(languages), BUCKETS + 1))
    counts[counted["lang"], counted["bucket"]] += counted["seen"]
    counts[:, BUCKETS] = 0
    weights = np.zeros(counts.shape, dtype=np.float32)
    weights[:, :BUCKETS] = np.log(counts[:, :BUCKETS]
                                  / counts[:, :BUCKETS].sum(axis=1, keepdims=True))
    rows_of = {row["lang"]: row["rows"] for row in sizes}
    priors = np.log(np.array([rows_of[lang] for lang in languages]) / sum(rows_of.values()))
    return LanguageModel(languages, priors, weights)


def _broadcast(docs: DataFrame, model: LanguageModel) -> Broadcast:
    """The model's parts, as plain arrays that a worker can read without this library."""
    return docs.sparkSession.sparkContext.broadcast((model.languages, model.priors, model.weights))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score`` (0 to 1)."""
    shared = _broadcast(docs, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in pieces(batches):
            names, scores = known.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["id", "lang_pred", "score"])

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    return (picked.mapInArrow(score, f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))


def keep_identified(docs: DataFrame, model: LanguageModel, languages: Collection[str] | None = None,
                    text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` whose predicted language is one of ``languages``, by default any.

    Where the language column is null it gets the prediction. A model that has learned no
    language can't tell, so every text with a letter stays. Rows stay where they are.
    """
    shared = _broadcast(docs, model)
    text_at, lang_at = docs.columns.index(text_col), docs.columns.index(lang_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in pieces(batches):
            texts = batch.column(text_at).to_pylist()
            if not known.languages:
                yield batch.filter(pa.array(map(has_letter, texts), pa.bool_()))
                continue
            names = known.predict(texts)[0]
            given = batch.column(lang_at)
            filled = pc.coalesce(given, pa.array(names, given.type))
            kept = [name != UNDETERMINED and (languages is None or name in languages) for name in names]
            yield batch.set_column(lang_at, batch.schema.field(lang_at), filled).filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
