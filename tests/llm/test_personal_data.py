"""Personal data against Python's own regular expressions. All persons and numbers are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from rows import documents

from tallyroll.llm.personal_data import find_personal_data, sanitised

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = ["a@b.com", "@", ".", "x", "é", "+1 (555) 123-4567", "4111 1111 1111 1111", "4111111111111111", " ",
         "-", "1.2.3.4", "300", "12", "+", "_", "0", "\x01", "\n", "com", "5", "𝒳", "%", "192.168.0.1"]


def luhn(value: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(value))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def test_identifiers_equal_a_leftmost_search_per_kind(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 12))) for _ in range(1500)]
    texts += [None, "", "1 " * 30_000 + "a@b.com", "a" * 100_000 + "@", "7 a@b.com " * 300]
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] != "term"]
             for r in find_personal_data(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert found[i] == [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
                            for m in re.finditer(pattern, text or "") if valid(kind, m[0])], text


@pytest.fixture(scope="module")
def letters(spark):
    """One address always stands near a rare name, others near common words."""
    texts = []
    for i in range(12):
        texts.append(f"note {i} from Zebulon the gardener at zeb@example.com about item{i}")
        texts.append(f"note {i} from somebody the gardener at p{i % 4}@example.org about item{i}")
    return documents(spark, texts)


def test_terms_that_give_an_identifier_away_are_replaced(letters):
    found = find_personal_data(letters).join(letters, "doc_id")
    texts = {r["doc_id"]: r["t"] for r in
             found.select("doc_id", sanitised(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert "Zebulon" not in texts[0] and "zeb@" not in texts[0]
    assert texts[0].startswith("note 0 from ") and "the gardener at <email> about" in texts[0]
    assert texts[1] == "note 0 from somebody the gardener at <email> about item0"


def replaced_terms(docs):
    """Per document, the words that are replaced."""
    terms = F.filter("spans", lambda span: span["kind"] == "term")
    rows = find_personal_data(docs).join(docs, "doc_id").select("doc_id", "text", terms.alias("terms"))
    return {r["doc_id"]: [r["text"][s["start"]:s["end"]] for s in r["terms"]] for r in rows.collect()}


def test_copies_count_once(spark):
    text = "ask Zebulon at zeb@example.com today"
    others = [f"ask person{i} at p{i}@example.com today" for i in range(9)]
    once = replaced_terms(documents(spark, [*others, text]))
    often = replaced_terms(documents(spark, [*others, *[text] * 20]))
    assert once[9] == ["Zebulon"]
    assert often == once | {i: once[9] for i in range(9, 29)}
    assert find_personal_data(documents(spark, [text]).limit(0)).count() == 0


def test_identifiers_seen_once_are_judged(spark):
    common = "the gardener came to water the roses today"
    texts = [f"{common} and see Zebulon at zeb@example.com", f"{common} and see visitor at info@example.com"]
    found = replaced_terms(documents(spark, texts + [f"{common} and see visitor at {i}" for i in range(60)]))
    assert found == {0: ["Zebulon"]} | {i: [] for i in range(1, 62)}


def test_names_are_replaced_in_the_whole_text(spark):
    filler = "the gardener came to water the roses today. " * 20
    texts = [f"Zebulon wrote. {filler} Mail zeb@example.com. {filler} Yours, Zebulon"]
    found = replaced_terms(documents(spark, texts + [f"{filler} Mail visitor {i}. Yours, wrote" for i in range(60)]))
    assert found[0] == ["Zebulon", "Zebulon"]


def test_unrelated_texts_change_no_verdict(spark):
    """A word of several texts stays, however large the corpus around them is."""
    texts = ["ask Zebulon at zeb@example.com today"] + [f"ask the keeper{i % 3} today" for i in range(9)]
    texts += ["ask keeper1 at k@example.com today"]
    small = replaced_terms(documents(spark, texts))
    large = replaced_terms(documents(spark, texts + [f"nothing{i} of interest{i}" for i in range(3000)]))
    assert small[0] == ["Zebulon"] and small[10] == []
    assert {i: large[i] for i in small} == small


def test_rows_of_one_id_keep_their_own_positions(spark):
    rows = [(1, "ask Zebulon at zeb@example.com today"), (1, "today you ask at info@example.com for Quentin")]
    docs = spark.createDataFrame(rows + [(i, "today you ask at the gate for nobody") for i in range(2, 30)],
                                 "doc_id long, text string")
    found = find_personal_data(docs).where("doc_id = 1").collect()
    assert sorted([(s["start"], s["end"]) for s in r["spans"]] for r in found) == [[(15, 30), (4, 11)], [(17, 33), (38, 45)]]
