"""Near-duplicate documents by SimHash, with pigeonring filtering.

A document's fingerprint holds, per bit, what most of its word shingles' hashes
hold. Two documents are linked if their fingerprints differ in at most
``max_bits`` bits; groups are the connected components of the links.

To find the links, the fingerprint's bits are cut into a ring of
``2 * max_bits + 1`` segments. If two fingerprints differ in at most
``max_bits`` bits, some chain of consecutive segments exists whose first l
segments together differ in at most ``l * max_bits / segments`` bits, for every
l. That budget is below one for the first two segments, so a pair agrees on
two neighbouring segments, and fingerprints that share no such pair of segments
with another are dropped at once.

The rest never meets as all pairs of a crowded chain. Two fingerprints within
``max_bits`` bits have a value halfway between them, so each candidate is sent to all
values within half of ``max_bits`` of it, and is paired with the least document there.
A pair must then keep the budgets of its chain's longer prefixes, which leaves it to one
or few chains, and pass the full Hamming check. A pair without a link of its own is still
connected: through the lesser document that both met, at this chain or another.

Words are runs of characters other than the six ASCII blanks, with A-Z in lower
case. A text with fewer words than a shingle is one shingle; null texts and
texts without words have fingerprint zero, and are linked like any other. Exact
copies share a fingerprint and are linked through one representative.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.components import components
from tallyroll.llm.storage import checkpointed, pieces

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    total = len(words) - size + 1
    set_bits = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, SHINGLES_AT_ONCE):
        until = min(at + SHINGLES_AT_ONCE, total)
        hashes = np.array([digest(line[a:b - 1], HASH_SEED) for a, b in
                           zip(starts[at:until], ends[at + size - 1:until + size - 1])],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, fingerprint as a signed 64-bit integer) of every row."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values = np.array([simhash(text.as_py(), shingle_words) for text in batch.column(1)],
                              dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             ["id", "fingerprint"])

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(fingerprint, f"id {kind}, fingerprint bigint")


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def mask_of(bits: Iterable[int]) -> int:
    """The bits as a signed 64-bit integer."""
    return signed(sum(1 << bit for bit in bits))


def ring_chains(max_bits: int) -> list[tuple[list[int], list[int]]]:
    """Per chain: the masks of its first 1, 2, ... segments, and every change of at most
    ``max_bits / 2`` bits outside the first two."""
    segments = 2 * max_bits + 1
    bounds = [round(i * BITS / segments) for i in range(segments + 1)]
    chains = []
    for first in range(segments):
        ring = [range(bounds[i % segments], bounds[i % segments + 1]) for i in range(first, first + segments)]
        prefixes = [mask_of(chain.from_iterable(ring[:size])) for size in range(1, segments + 1)]
        changes = [mask_of(bits) for r in range(max_bits // 2 + 1)
                   for bits in combinations(sorted(chain.from_iterable(ring[2:])), r)]
        chains.append((prefixes, changes))
    return chains


def close_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (id, other) that connect all rows whose fingerprints are within ``max_bits``.

    ``distinct`` has columns id and fingerprint, no fingerprint twice. Rows without an id are
    left out.
    """
    if max_bits < 2 or max_bits % 2:
        raise ValueError("max_bits must be an even number from 2")
    prefixes, changes = zip(*ring_chains(max_bits))

    def of_chain(values: Iterable) -> Column:
        return F.element_at(F.lit(list(values)), F.col("chain") + 1)

    chains = distinct.filter("id IS NOT NULL").select("id", "fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(masks[1])) for masks in prefixes])).alias("chain", "lead"))
    shared = chains.groupBy("chain", "lead").count().filter("count > 1").drop("count")
    candidates = chains.join(shared, ["chain", "lead"], "left_semi")
    between = candidates.select("id", "fingerprint", "chain", F.explode(of_chain(changes)).alias("change")).select(
        "chain", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("value"), F.struct("id", "fingerprint").alias("one"))
    # Few distinct fingerprints lie within half of max_bits of a value, however many documents there are.
    met = (between.groupBy("chain", "value").agg(F.array_sort(F.collect_list("one")).alias("all"))
           .filter(F.size("all") > 1))
    pairs = met.select("chain", F.col("all")[0].alias("least"), F.explode("all").alias("one")).select(
        "chain", F.col("least.id").alias("id"), F.col("one.id").alias("other"),
        F.col("least.fingerprint").bitwiseXOR(F.col("one.fingerprint")).alias("differing"))
    segments = len(prefixes)
    within_budgets = F.lit(True)
    for size in range(3, segments):
        differing = F.bit_count(F.col("differing").bitwiseAND(of_chain(masks[size - 1] for masks in prefixes)))
        within_budgets &= differing <= size * max_bits // segments
    return (pairs.filter("id != other").filter(within_budgets)
            .filter(F.bit_count("differing") <= max_bits).select("id", "other").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``,
    the least id in its group (its own if it has no near duplicate).

    A row with a null id belongs to the group of its fingerprint but never names it.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    roots = components(close_links(distinct, max_bits), "id", "other")
    groups = checkpointed(distinct.join(roots.withColumnRenamed("node", "id"), "id", "left")
                          .select("fingerprint", F.coalesce("root", "id").alias("component_id")))
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group, the one with the least id.

    Rows that repeat an id count as one document. Rows with a null id can't be
    told apart by id, and stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id_col, text_col)
    ids = checkpointed(groups.filter(F.col(id_col).isNotNull())
                       .groupBy(F.col(id_col).alias("_id"), "component_id").count())

    def split(rows: DataFrame, listed: DataFrame, how: str) -> DataFrame:
        return rows.join(listed, rows[id_col] == listed["_id"], how)

    # An id with two texts may lead one group and follow in another: its rows stay.
    leaders = ids.filter("_id = component_id").select("_id")
    kept = split(docs, ids.filter("_id != component_id").join(leaders, "_id", "left_anti"), "left_anti")
    repeated = ids.filter("_id = component_id AND count > 1")
    if repeated.isEmpty():
        return kept
    return split(kept, repeated, "left_anti").union(
        split(kept, repeated, "left_semi").dropDuplicates([id_col]))
