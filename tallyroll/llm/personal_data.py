"""Personal data: find identifiers, and the words beside them that give them away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. Removing them is not enough if other words of the text name their owner.
What a term leaves unknown about an identifier is, in bits,

    -log2 P(a text holds the identifier | it holds the term)

estimated over all texts of the corpus, with or without identifiers. A word in common use
leaves much unknown, a name that stands only beside one address nothing, and texts
without either change neither. Smoothing adds to it for terms seen in few texts, and texts
that repeat word for word count once. Terms that leave ``missing_bits`` or less are
generalised to their first letter, or removed where the letter alone says as much, wherever
they stand in a text that holds the identifier.

Everything is built from Spark's own functions. Null and empty texts hold
nothing. A null id keeps its identifiers but gets no terms.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.storage import checkpointed

# Cuts a text around its matches. Where a text holds this character itself,
# another control character of equal length stands in.
MARK, STAND_IN = "\x01", "\x02"
BLOCK = 256
SPAN = "struct<kind:string,start:bigint,end:bigint,value:string>"
OCTET = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the check digit of a string of digits fits."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(value, F.length(value) - at, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(at % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(value) - 1), F.lit(0), add) % 10 == 0


def card(value: Column) -> Column:
    return F.when(F.length(digits(value)).between(13, 19), passes_luhn(digits(value))).otherwise(False)


# Per kind: pattern, and what a match must satisfy. A pattern only starts at the
# beginning of a run of its characters, or where the last match ended, which finds
# the same matches as trying every character and stays linear in long runs.
KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              lambda value: F.lit(True)),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
           lambda value: value.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$")),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: F.length(digits(value)).between(9, 15)),
}
TERM = r"\p{L}[\p{L}\p{N}]*+"
# Each term is taken to stand in this many more texts, which lack the identifier.
SMOOTHING = 0.5


def offsets(sizes: Column) -> Column:
    """Sum of all sizes before each item, built in blocks so that long arrays stay cheap."""
    def running(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), lambda sums, size: F.array_append(
            sums, F.element_at(sums, -1) + size))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int")),
                         lambda block: running(F.slice(sizes, block * BLOCK + 1, BLOCK)))
    # zip_with pads the shorter side; the one entry too many has no block.
    shifted = F.zip_with(blocks, running(F.transform(blocks, lambda sums: F.element_at(sums, -1))),
                         lambda sums, start: F.transform(F.slice(sums, 1, F.size(sums) - 1),
                                                         lambda size: size + start))
    return F.flatten(F.filter(shifted, lambda sums: sums.isNotNull()))


def with_matches(rows: DataFrame, name: str, text: Column, pattern: str, kind: Column,
                 valid: Callable[[Column], Column]) -> DataFrame:
    """Add ``name``: (kind, start, end, value) of every match of ``pattern`` that is ``valid``.

    Matches are leftmost and don't overlap; offsets count code points, end exclusive.
    """
    marked = F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK)
    rows = rows.withColumn("_pieces", marked)
    rows = rows.withColumn("_starts", F.when(F.size("_pieces") > 1, offsets(
        F.transform("_pieces", F.length))).otherwise(F.array().cast("array<int>")))
    spans = F.zip_with("_pieces", "_starts", lambda value, start: F.struct(
        kind.alias("kind"), start.cast("long").alias("start"),
        (start + F.length(value)).cast("long").alias("end"), value.alias("value")))
    found = F.filter(spans, lambda span, at: (at % 2 == 1) & valid(span["value"]))
    return rows.withColumn(name, F.when(F.size("_pieces") > 1, found)
                           .otherwise(F.array().cast(f"array<{SPAN}>"))).drop("_pieces", "_starts")


def readable(text_col: str) -> Column:
    """The text without nulls and marks."""
    return F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), MARK, STAND_IN)


def identifiers(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, text and ``identifiers``: the valid matches of all kinds, by kind, then start."""
    rows = docs.select(F.col(id_col).alias("id"), readable(text_col).alias("text"))
    for kind, (pattern, valid) in KINDS.items():
        rows = with_matches(rows, kind, F.col("text"), pattern, F.lit(kind), valid)
    return rows.select("id", "text", F.concat(*KINDS).alias("identifiers"))


def mentions(found: DataFrame) -> DataFrame:
    """Per document with identifiers: id, ``key`` of its text, ``entities`` and all ``words``."""
    def entity(one: Column) -> Column:
        value = F.when(one["kind"] == "email", F.lower(one["value"])).when(
            one["kind"] == "ip", one["value"]).otherwise(digits(one["value"]))
        return F.xxhash64(one["kind"], value)

    rows = found.filter(F.size("identifiers") > 0).select(
        "id", "text", F.xxhash64("text").alias("key"),
        F.array_distinct(F.transform("identifiers", entity)).alias("entities"))
    rows = with_matches(rows, "words", F.col("text"), TERM, F.lit("term"), lambda value: F.lit(True))
    return rows.select("id", "key", "entities", F.transform("words", lambda word: F.struct(
        F.lower(word["value"]).alias("term"), word["start"].alias("start"),
        word["end"].alias("end"))).alias("words"))


def general(term: Column) -> Column:
    """What a term is generalised to. No term has a full stop."""
    return F.concat(F.substring(term, 1, 1), F.lit("."))


def judged_forms(terms: Column) -> Column:
    """The distinct terms, and what they are generalised to."""
    distinct = F.array_distinct(terms)
    return F.concat(distinct, F.array_distinct(F.transform(distinct, general)))


def circles_of(holders: DataFrame) -> DataFrame:
    """(key, circle, with_entity): the identifiers of each text, and in how many texts they are.

    Those in exactly the same texts are one circle. They have equal counts with every term, so
    a long list of addresses costs no more than one.
    """
    held = holders.select("key", F.explode("entities").alias("entity")).distinct()
    of_entity = held.groupBy("entity").agg(F.bit_xor("key").alias("circle"),
                                           F.count("*").alias("with_entity"))
    return held.join(of_entity, "entity").select("key", "circle", "with_entity").distinct()


def telling_terms(texts: DataFrame, holders: DataFrame, missing_bits: float) -> DataFrame:
    """(key, term, replacement) of the terms that disclose an identifier of their text.

    ``texts`` has every text once. Terms in too many texts for any identifier beside them go
    before terms meet identifiers, so few words of a text are paired with its identifiers.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), F.lower)
    # Stored, so that both sides of the join come from a shuffle and Spark can split common words.
    in_texts = checkpointed(texts.select(F.explode(judged_forms(words)).alias("term"))
                            .groupBy("term").agg(F.count("*").alias("with_term")))
    circles = checkpointed(circles_of(holders))
    most = circles.groupBy("key").agg(F.max("with_entity").alias("most"))
    beside = (holders.select("key", F.transform("words", lambda word: word["term"]).alias("terms"))
              .dropDuplicates(["key"]).join(most, "key")
              .select("key", "most", F.explode(judged_forms(F.col("terms"))).alias("term")))
    needed = 2.0 ** -missing_bits * (F.col("with_term") + SMOOTHING)
    rare = checkpointed(beside.join(in_texts, "term").where(F.col("most") >= needed)
                        .select("key", "term", "with_term"))
    # A term of one text says the same of all identifiers there.
    single = rare.where("with_term = 1").where(needed <= 1)
    pairs = rare.where("with_term > 1").join(circles, "key").where(F.col("with_entity") >= needed)
    together = (pairs.groupBy("circle", "term", "with_term").agg(F.count("*").alias("together"))
                .where(F.col("together") >= needed))
    telling = checkpointed(single.select("key", "term").union(
        pairs.join(together, ["circle", "term"], "left_semi").select("key", "term").distinct()))
    letters = telling.where(F.col("term").endswith(".")).select(
        "key", F.col("term").alias("letter"), F.lit("").alias("removed"))
    return checkpointed(telling.where(~F.col("term").endswith("."))
                        .withColumn("letter", general(F.col("term")))
                        .join(letters, ["key", "letter"], "left")
                        .select("key", "term", F.coalesce("removed", "letter").alias("replacement")))


def find_personal_data(docs: DataFrame, missing_bits: float = 1.0, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: id and ``spans`` (kind, start, end, replacement), by kind, then start.

    Kinds are those of ``KINDS``, whose replacement is their name, and ``term``.
    """
    found = identifiers(docs, id_col, text_col)
    # Of the texts, only the words of those with identifiers are stored.
    holders = checkpointed(mentions(found))
    replaced = telling_terms(docs.select(readable(text_col).alias("text")).distinct(), holders, missing_bits)
    terms = (holders.select("id", "key", F.explode("words").alias("one")).select("id", "key", "one.*")
             .join(replaced, ["key", "term"])
             .groupBy(F.col("id").alias("of"), F.col("key").alias("text_key"))
             .agg(F.array_sort(F.collect_set(F.struct(
                 F.lit("term").alias("kind"), "start", "end", "replacement"))).alias("terms")))
    plain = found.select("id", F.xxhash64("text").alias("key"), F.transform("identifiers", lambda one: F.struct(
        one["kind"].alias("kind"), one["start"].alias("start"), one["end"].alias("end"),
        F.concat(F.lit("<"), one["kind"], F.lit(">")).alias("replacement"))).alias("spans"))
    # Parts of identifiers are no terms.
    apart = F.filter("terms", lambda term: ~F.exists("spans", lambda one: (
        (one["start"] < term["end"]) & (one["end"] > term["start"]))))
    return plain.join(terms, (F.col("id") == F.col("of")) & (F.col("key") == F.col("text_key")), "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", apart))
        .alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced; of overlapping spans the earliest, longest one counts."""
    ordered = F.array_sort(F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), (-span["end"]).alias("back"),
        span["replacement"].alias("replacement"))))

    def replace(done: Column, span: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"),
                              F.greatest(span["start"] - done["at"], F.lit(0)).cast("int"))
        return F.when(span["start"] < done["at"], F.struct(
            done["text"].alias("text"), F.greatest(done["at"], -span["back"]).alias("at"))).otherwise(
            F.struct(F.concat(done["text"], between, span["replacement"]).alias("text"),
                     (-span["back"]).alias("at")))

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(ordered, start, replace, lambda done: F.concat(
        done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
