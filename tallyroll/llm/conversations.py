"""Conversation structure: faults of turns, and the cheapest repair of each conversation.

Turns are sorted over the whole table, not within conversations, so a conversation of any
length is spread over tasks. Only one letter per turn is brought together to parse its
roles, and repaired turns are then joined to their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.role_parser import Turn, cheapest_repair, repaired_roles
from tallyroll.llm.storage import checkpointed
from tallyroll.sources.ids import assign_ids

LETTERS_AT_ONCE = 4096
LEGAL_PAIRS = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}
# The letter of a turn is its role's initial (o for other roles), upper case if the text
# lacks its end; or the same followed by ! if the turn has to go.
BLANKS = " \t\n\x0b\x0c\r"


def ordered_turns(turns: DataFrame, key_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns in order with their fault: ``blank``, ``duplicate``, ``truncated`` or null.

    Ordered by key and turn, null turns first, ties by role and text. A null role or text
    counts as one space. ``at`` numbers all turns of the table.
    """
    rows = turns.select(F.col(key_col).alias("key"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit(" ")).alias("role"),
                        F.coalesce(text_col, F.lit(" ")).alias("text"), F.lit(0).cast("long").alias("at"))
    rows = checkpointed(rows.orderBy("key", F.col("turn").asc_nulls_first(), "role", "text"))
    rows = assign_ids(rows, "at", above=-1)
    said = F.btrim("text", F.lit(BLANKS))
    firsts = (rows.groupBy("key", "role", "text").agg(F.min("at").alias("at"))
              .select("at", F.lit(True).alias("first")))
    fault = (F.when(said == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return checkpointed(rows.join(firsts, "at", "left").select("at", "key", "turn", "role", "text",
                                                               fault.alias("fault")))


def letter(role: Column, fault: Column) -> Column:
    initial = F.substring(role, 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (F.when(fault.isin("blank", "duplicate"), F.concat(initial, F.lit("!")))
            .when(fault == "truncated", F.upper(initial)).otherwise(initial))


def read_letters(letters: str) -> list[Turn]:
    return [Turn(initial.lower(), letters[at + 1:at + 2] == "!", initial.isupper())
            for at, initial in enumerate(letters) if initial != "!"]


def conversation_letters(turns: DataFrame) -> DataFrame:
    """Per conversation: its letters in order, and the number of its first turn."""
    by_number = F.array_sort(F.collect_list(F.struct("at", "letters")))
    joined = F.array_join(F.transform(by_number, lambda part: part["letters"]), "").alias("letters")
    first = F.min("at").alias("at")
    pieces = (turns.select("key", "at", letter(F.col("role"), F.col("fault")).alias("letters"))
              .groupBy("key", F.floor(F.col("at") / LETTERS_AT_ONCE)).agg(first, joined))
    return pieces.groupBy("key").agg(first, joined).select("key", "at", "letters")


def parse(conversations: DataFrame) -> DataFrame:
    """Add ``illegal`` (pairs of neighbours whose roles can't follow), ``cost`` and ``audit``."""
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            results = []
            for letters in batch.column("letters").to_pylist():
                if letters not in known:
                    turns = read_letters(letters)
                    illegal = sum(a.role + b.role not in LEGAL_PAIRS for a, b in zip(turns, turns[1:]))
                    result = (illegal, *cheapest_repair(turns))
                    if len(letters) > 100 or len(known) > 100_000:
                        results.append(result)
                        continue
                    known[letters] = result
                results.append(known[letters])
            illegal, cost, audit = zip(*results) if results else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
                [*batch.schema.names, "illegal", "cost", "audit"])

    types = dict(conversations.dtypes)
    return conversations.mapInArrow(parsed, f"key {types['key']}, at long, letters string, "
                                            "illegal long, cost long, audit string")


def repaired_turns(parsed: DataFrame, turns: DataFrame) -> DataFrame:
    """Turns of the repaired conversations: key, ``position`` from 0, role and text.

    Inserted turns have an empty text.
    """
    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at, letters, audit = (batch.column(name)[row].as_py() for name in ("at", "letters", "audit"))
                turns = read_letters(letters)
                edits, sources, read = [], [], 0
                for edit in audit:
                    if edit != "D":
                        edits.append(edit)
                        sources.append(None if edit == "I" else at + read)
                    read += edit != "I"
                first = sources[0] if sources else None
                roles = repaired_roles(audit, "" if first is None else turns[first - at].role)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("key")[row].as_py()] * len(edits), batch.schema.field("key").type),
                     pa.array(range(len(edits)), pa.int64()), pa.array(sources, pa.int64()),
                     pa.array([None if e == "K" else ROLES[r] for e, r in zip(edits, roles)], pa.string())],
                    ["key", "position", "at", "new_role"])

    edits = parsed.mapInArrow(edited, f"key {dict(parsed.dtypes)['key']}, position long, at long, new_role string")
    return edits.join(turns.select("at", "role", "text"), "at", "left").select(
        "key", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame, key_col: str, turn_col: str, role_col: str, text_col: str
                         ) -> tuple[DataFrame, DataFrame]:
    """Find the faults of all conversations and repair them.

    A turn is blank, or else a duplicate of an earlier one of its conversation, or else
    truncated if it ends in none of ``.!?``. Blank and duplicate turns are deleted. The
    rest is edited at least cost until it reads as pairs of user and assistant after at
    most one system turn; see ``role_parser``. Rows with a null key form one conversation.
    Other columns are ignored; an empty table gives empty results.

    Returns a report (key, ``gaps`` in the numbering of turns, counts of faults, ``illegal``
    neighbours, ``cost``, ``audit``) and the repaired turns.
    """
    rows = ordered_turns(turns, key_col, turn_col, role_col, text_col)
    parsed = checkpointed(parse(conversation_letters(rows)))
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = rows.groupBy("key").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    report = (counts.join(parsed.select(F.col("key").alias("parsed_key"), "illegal", "cost", "audit"),
                          F.col("key").eqNullSafe(F.col("parsed_key"))).drop("parsed_key")
              .withColumnRenamed("key", key_col))
    return report, repaired_turns(parsed, rows).withColumnRenamed("key", key_col)
