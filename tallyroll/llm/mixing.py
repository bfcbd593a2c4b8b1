"""Mix a corpus to target shares of tokens per domain, with soft membership.

No document belongs to one domain outright. A classifier learned from a table of
labelled documents gives each document a probability per domain, and a domain
holds the expected tokens of all documents. Each document then gets a rate, the
expected number of times it is used, such that the domains' expected totals
match the targets.

The rates solve a least-squares problem, on the relative error of every domain,
with rates of zero or more. Projected gradient descent starts from one use of
each document. A step is one aggregate over the corpus, and moves a document's
rate by a weighted sum of its probabilities only, so documents with equal
probabilities share a rate. They are rounded to a grid and grouped into cells
first, and every step reads the cells. A document's rate is then a plain
expression of its own row: the text is never shuffled.

Classifier: naive Bayes over which of the most telling tokens (words, and runs
of signs) a text holds. It is fitted on at most about ``rows_per_domain``
labelled documents per domain; totals and rates cover every document.

Null and empty texts have no tokens, and are judged by that alone. A target for a
domain that no label names can't be measured and is left out. Without any label, or
any token in a target domain, every document is used once.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.storage import checkpointed

TOKEN = r"\p{L}+|[^\p{L}\s]+"
# Stands for a text that says the same few words over and over; no text holds it.
REPETITIVE = "\x00repetitive"
SCALE = 1 << 20
# A domain's rate of a token starts from the overall rate, worth this many texts.
SMOOTHING = 10.0
# Least G-test statistic of a token: chance alone does not reach it among many thousand tokens.
LEAST_G = 30.0
# Least ratio of a token's rate in some domain to its overall rate. Words that most texts share
# fall away; they follow the length of a text more than its domain.
LEAST_LIFT = 2.0
# Relative error at which a domain's total counts as met.
TOLERANCE = 0.002
# The descent ends when a step lowers the squared errors by less than this share.
LEAST_PROGRESS = 0.001


@dataclass(frozen=True)
class DomainModel:
    """``odds`` has, per token, the log-odds to occur in a text of each domain, and ``without``
    the log-probability per domain of a text that holds none of these tokens."""

    domains: tuple[str, ...]
    without: tuple[float, ...]
    odds: dict[str, list[float]]


def with_tokens(docs: DataFrame, text_col: str) -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_tokens`` and the distinct ``tokens`` of its text."""
    text = F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return (docs.select(F.struct("*").alias("row"),
                        F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)).alias("all"))
            .select("row", F.size("all").cast("long").alias("n_tokens"),
                    F.array_distinct("all").alias("tokens"))
            .withColumn("tokens", F.when(F.size("tokens") * 4 < F.col("n_tokens"),
                                         F.array_append("tokens", F.lit(REPETITIVE)))
                        .otherwise(F.col("tokens"))))


def learn_domains(docs: DataFrame, labelled: DataFrame, rows_per_domain: int = 4000,
                  max_tokens: int = 1000, min_docs: int = 8, id_col: str = "doc_id",
                  text_col: str = "text", domain_col: str = "domain") -> DomainModel:
    """Fit the classifier. ``labelled`` has an id and a domain per row; null domains are ignored."""
    labels = labelled.select(F.col(id_col).alias("labelled"), F.col(domain_col).alias("domain"))
    labels = labels.filter("domain IS NOT NULL AND labelled IS NOT NULL").distinct()
    sizes = {row["domain"]: row["count"] for row in labels.groupBy("domain").count().collect()}
    if not sizes:
        return DomainModel((), (), {})
    domains = tuple(sorted(sizes))
    draw = F.pmod(F.xxhash64("labelled", F.lit("domain")), F.lit(SCALE))
    wanted = F.lit(False)
    for domain, size in sizes.items():
        share = min(1.0, rows_per_domain / size)
        wanted = wanted | ((F.col("domain") == domain) & (draw < int(share * SCALE)))
    texts_of = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts_of.join(F.broadcast(labels.filter(wanted)), F.col("id") == F.col("labelled"))
    tokens = with_tokens(sample.select("domain", "text"), "text")
    # The blank token counts the texts themselves.
    held = tokens.select("row.domain", F.explode(F.array_append("tokens", F.lit(""))).alias("token"))
    seen = held.groupBy("token").agg(
        *[F.count_if(F.col("domain") == domain).alias(f"n{i}") for i, domain in enumerate(domains)],
        F.count("*").alias("n"))
    texts = seen.filter("token = ''").first()
    totals = [texts[f"n{i}"] if texts else 0 for i in range(len(domains))]
    overall = (F.col("n") + 1) / (sum(totals) + 2)
    rates = [(F.col(f"n{i}") + SMOOTHING * overall) / (total + SMOOTHING)
             for i, total in enumerate(totals)]
    telling = sum((F.col(f"n{i}") * F.log(rate / overall) for i, rate in enumerate(rates)), F.lit(0.0))
    chosen = (seen.filter((F.col("n") >= min_docs) & (F.col("token") != ""))
              .select("token", F.array(*rates).alias("rates"),
                      telling.alias("telling"))
              .filter((2 * F.col("telling") >= LEAST_G)
                      & (F.greatest(F.lit(0.0), *rates) >= LEAST_LIFT * overall))
              .orderBy(F.desc("telling"), "token").limit(max_tokens).collect())
    labels_in_all = sum(sizes.values())
    without = [math.log(sizes[domain] / labels_in_all)
               + sum(math.log1p(-row["rates"][i]) for row in chosen)
               for i, domain in enumerate(domains)]
    return DomainModel(domains, tuple(without),
                       {row["token"]: [math.log(rate / (1 - rate)) for rate in row["rates"]]
                        for row in chosen})


def with_membership(docs: DataFrame, model: DomainModel, text_col: str = "text",
                    grid: int = 50) -> DataFrame:
    """``row``, ``n_tokens`` and ``membership``: a probability per domain, in steps of 1/``grid``."""
    tokens = with_tokens(docs, text_col)
    if not model.domains:
        return tokens.select("row", "n_tokens", F.array().cast("array<double>").alias("membership"))
    width = range(len(model.domains))
    without = F.array(*[F.lit(float(x)) for x in model.without])
    logs = without
    if model.odds:
        odds = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x))
                              for pair in model.odds.items() for x in pair])
        held = F.filter("tokens", lambda token: token.isin(list(model.odds)))
        logs = F.aggregate(held, without, lambda total, token: F.zip_with(
            total, F.element_at(odds, token), lambda a, b: a + b))
    scored = tokens.select("row", "n_tokens", logs.alias("logs"))
    weights = scored.select("row", "n_tokens", F.transform(
        "logs", lambda x: F.exp(x - F.array_max("logs"))).alias("weights"))
    total = sum((F.col("weights")[i] for i in width), F.lit(0.0))
    return weights.select("row", "n_tokens", F.transform(
        "weights", lambda x: F.round(x / total * grid) / grid).alias("membership"))


def rate_of(membership: Column, steps: list[list[float]]) -> Column:
    """Replay the descent: each step lowers the rate by its product with the membership."""
    rate = F.lit(1.0)
    for step in steps:
        change = sum((F.lit(x) * membership[i] for i, x in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - change)
    return rate


def fit_rates(members: DataFrame, model: DomainModel, targets: Mapping[str, float],
              total_tokens: float | None = None, tolerance: float = TOLERANCE,
              most_steps: int = 60) -> list[list[float]]:
    """The steps of the descent that bring the domains' totals to their targets.

    ``targets`` are relative weights. ``total_tokens`` is the size of the mix; by default
    the domain with the largest weight is used once, and the others follow.

    If no rates meet the targets, the descent ends where the squared errors stop falling, or
    fall too slowly to matter within ``most_steps``; a warning then tells how far the totals
    are off. Each step is part of the expression of every rate.
    """
    width = range(len(model.domains))
    known = sum(targets.get(domain, 0.0) for domain in model.domains)
    if not known:
        return []
    shares = [targets.get(domain, 0.0) / known for domain in model.domains]
    cells = checkpointed(members.groupBy("membership").agg(F.sum("n_tokens").alias("n_tokens")))

    def totals(steps: list[list[float]]) -> list[float]:
        used = cells.select("membership", (F.col("n_tokens") * rate_of(F.col("membership"), steps))
                            .alias("used"))
        row = used.agg(*[F.sum(F.col("used") * F.col("membership")[i]) for i in width]).first()
        return [float(x or 0.0) for x in row]

    have = totals([])
    present = [i for i in width if shares[i] > 0 and have[i] > 0]
    if not present:
        return []
    if total_tokens is None:
        largest = max(present, key=lambda i: shares[i])
        total_tokens = have[largest] / shares[largest]
    wanted = [share * total_tokens for share in shares]
    steps: list[list[float]] = []
    now = have
    # With errors relative to what a domain holds, a step of one never overshoots.
    squares = math.inf
    while True:
        error = [(now[i] - wanted[i]) / have[i] if have[i] else 0.0 for i in width]
        worst, before, squares = max(map(abs, error)), squares, sum(x * x for x in error)
        if worst <= tolerance:
            return steps
        if squares > before * (1 - LEAST_PROGRESS) or len(steps) == most_steps:
            warnings.warn(f"no rates meet the targets: domain totals are off by up to {worst:.1%}", stacklevel=2)
            return steps
        steps.append(error)
        now = totals(steps)


def copies_of(rate: Column, key: Column) -> Column:
    """A whole number of uses whose mean is ``rate``, drawn by a hash of ``key``.

    A rate as close to a whole number as the fit is exact counts as that number, so that
    documents wanted as they are aren't thinned by its last errors.
    """
    draw = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(SCALE)) / F.lit(float(SCALE))
    return (F.when((F.round(rate) > 0) & (F.abs(rate - F.round(rate)) <= TOLERANCE), F.round(rate))
            .otherwise(F.floor(rate + draw))).cast("int")


def mix(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float],
        total_tokens: float | None = None, id_col: str = "doc_id", text_col: str = "text",
        domain_col: str = "domain") -> tuple[DataFrame, tuple[str, ...]]:
    """``row``, ``n_tokens``, ``membership``, ``rate`` and ``copies`` of every document,
    and the domains in the order of ``membership``."""
    model = learn_domains(docs, labelled, id_col=id_col, text_col=text_col, domain_col=domain_col)
    members = with_membership(docs, model, text_col)
    steps = fit_rates(members, model, targets, total_tokens)
    rated = members.withColumn("rate", rate_of(F.col("membership"), steps))
    return rated.withColumn("copies", copies_of(F.col("rate"), F.col(f"row.{id_col}"))), model.domains


def mixed(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix uses it, or left out."""
    rated, _ = mix(docs, labelled, targets, **options)
    # An outer explode and a filter on what it makes: a filter on ``copies`` itself would be
    # pushed below the classifier's steps, and evaluate them anew for every use of their result.
    uses = F.explode_outer(F.array_repeat(F.lit(1), F.col("copies"))).alias("use")
    return rated.select("row", uses).filter("use IS NOT NULL").select("row.*")
