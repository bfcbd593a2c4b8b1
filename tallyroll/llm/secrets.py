"""Secret scan: every rule in one pass over the bytes of a text.

The rules are compiled into one minimal deterministic automaton that reports
each byte at which some rule's match can end. Per rule, a backward automaton
then finds where the leftmost match began and a forward one how far it
reaches, so the spans are those of a leftmost, longest, non-overlapping
search for each rule, in time linear in the text.

A rule may also set a least length for the whole match or for its last run of
value characters; a match that falls short is dropped and its characters stay
consumed.

Null and empty texts have no secrets. Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyroll.llm.automata import Automaton, compile_trees, parse, reverse
from tallyroll.llm.storage import pieces

VALUE = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")


@dataclass(frozen=True)
class SecretRule:
    """``min_value`` counts the characters after the separator and its optional quote."""

    kind: str
    pattern: str
    min_length: int = 0
    min_value: int = 0


RULES = (
    SecretRule("assign",
               r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
               min_value=6),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----"),
    SecretRule("platform_token", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
)

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class SecretScanner:
    """The compiled automata of a set of rules, sent to the executors as tables."""

    rules: tuple[SecretRule, ...]

    @cached_property
    def trees(self) -> list[tuple]:
        return [parse(rule.pattern) for rule in self.rules]

    @cached_property
    def combined(self) -> Automaton:
        return compile_trees(self.trees, anywhere=True)

    @cached_property
    def single(self) -> list[tuple[Automaton, Automaton, Automaton]]:
        """Per rule: from a start forwards, from an end backwards, and from anywhere."""
        return [(compile_trees([tree], False), compile_trees([reverse(tree)], False),
                 compile_trees([tree], True)) for tree in self.trees]

    def compiled(self) -> SecretScanner:
        """Build the tables now, so that workers receive them instead of building their own."""
        return self if self.combined and self.single else self

    def ends(self, data: bytes) -> list[tuple[int, int]]:
        """(position, state) of each byte at which a match of some rule can end."""
        automaton = self.combined
        rows, accepting, state = automaton.rows, automaton.accepting, automaton.start
        found = []
        for i, byte in enumerate(data):
            state = rows[state][byte]
            if state >= accepting:
                found.append((i, state))
        return found

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of every kept match, in bytes, in order."""
        done = [0] * len(self.rules)
        resume = [0] * len(self.rules)
        found = []
        for i, state in self.ends(data):
            for rule in self.combined.labels[state]:
                if i < resume[rule]:
                    continue
                forward, backward, anywhere = self.single[rule]
                start = _furthest(backward, data, range(i, done[rule] - 1, -1))
                if start is None:
                    # The match began inside the previous one; wait for the next that didn't.
                    resume[rule] = _first_end(anywhere, data, done[rule])
                    continue
                end = _furthest(forward, data, range(start, len(data))) + 1
                done[rule] = resume[rule] = end
                if self._long_enough(self.rules[rule], data, start, end):
                    found.append((start, rule, end))
        return sorted(found)

    def _long_enough(self, rule: SecretRule, data: bytes, start: int, end: int) -> bool:
        if rule.min_value:
            separator = min(p for p in (data.find(b":", start, end), data.find(b"=", start, end))
                            if p >= 0)
            value = data[separator + 1:end].lstrip(b" ")
            return len(value) - (value[:1] in (b'"', b"'")) >= rule.min_value
        return end - start >= rule.min_length

    def spans(self, text: str | None) -> list[dict]:
        """Kept matches of ``text`` with code point offsets, end exclusive."""
        data = (text or "").encode()
        found = self.scan(data)
        if not found:
            return []
        offset, at, points = {}, 0, 0
        for cut in sorted({cut for start, _, end in found for cut in (start, end)}):
            points += len(data[at:cut].decode())
            at = cut
            offset[cut] = points
        return [{"kind": self.rules[rule].kind, "start": offset[start], "end": offset[end]}
                for start, rule, end in found]


def _furthest(automaton: Automaton, data: bytes, positions: range) -> int | None:
    """The last of ``positions`` at which the automaton accepts, read in that order."""
    state, last = automaton.start, None
    for i in positions:
        state = automaton.rows[state][data[i]]
        if state == automaton.dead:
            break
        if state >= automaton.accepting:
            last = i
    return last


def _first_end(automaton: Automaton, data: bytes, begin: int) -> int:
    state = automaton.start
    for i in range(begin, len(data)):
        state = automaton.rows[state][data[i]]
        if state >= automaton.accepting:
            return i
    return len(data)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """One row per document: its id and ``secrets``, an array of (kind, start, end)."""
    scanner = SecretScanner(rules).compiled()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()),
                                   ("end", pa.int64())]))
        for batch in pieces(batches):
            secrets = pa.array([scanner.spans(text.as_py()) for text in batch.column(1)], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), secrets], ["id", "secrets"])

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {picked.schema['id'].dataType.simpleString()}, secrets {SPANS}"
    return picked.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
