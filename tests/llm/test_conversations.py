"""Conversation repair against a search over all edits. All turns here are made up for the test."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from tallyroll.llm import conversations
from tallyroll.llm.conversations import repair_conversations
from tallyroll.llm.role_parser import Turn, cheapest_repair

COST = {"D": 4, "I": 3, "K": 0, "R": 3}


def slow_repair(turns):
    """Least (cost, audit) by trying edits in order of cost, checked with the regular expression."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, audit, read, roles = heapq.heappop(waiting)
        if read == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(waiting, (cost + 3, audit + "I", read, roles + role))
        if read < len(turns):
            turn = turns[read]
            heapq.heappush(waiting, (cost + 4, audit + "D", read + 1, roles))
            if not turn.doomed:
                more = 3 * turn.truncated
                heapq.heappush(waiting, (cost + more, audit + "K", read + 1, roles + turn.role))
                for role in "ua":
                    heapq.heappush(waiting, (cost + 3 + more, audit + "R", read + 1, roles + role))


def test_parser_finds_the_cheapest_edits():
    draw = random.Random(11)
    for _ in range(400):
        turns = [Turn(draw.choice("suuaao"), draw.random() < 0.15, draw.random() < 0.2)
                 for _ in range(draw.randint(0, 6))]
        assert cheapest_repair(turns) == slow_repair(turns), turns


def test_long_conversation_takes_linear_time():
    turns = [Turn("u", False, False), Turn("u", False, False), Turn("a", False, False)] * 30000
    cost, audit = cheapest_repair(turns)
    assert cost == 90000 and len(audit) == 120000


@pytest.mark.parametrize("letters_at_once", [3, 4096])
def test_repaired_turns(spark, monkeypatch, letters_at_once):
    monkeypatch.setattr(conversations, "LETTERS_AT_ONCE", letters_at_once)
    rows = [
        (1, 0, "system", "Rule."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes"),
        (1, 5, "user", " \n"), (1, 6, "user", "More?"),
        (2, None, None, "Who?"), (2, 3, "assistant", None),
        (3, 0, "user", None), (None, 0, "user", "a."), (None, 1, "assistant", "b!"),
    ]
    df = spark.createDataFrame([(*row, "x") for row in rows], "conv long, turn long, role string, text string, cost string")
    report, repaired = repair_conversations(df.repartition(4), "conv", "turn", "role", "text")
    found = {row["conv"]: tuple(row)[1:] for row in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (2, 1, 1, 1, 2, 14, "KKDKDKI"), 2: (0, 1, 0, 0, 1, 8, "DD"),
                     3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    talk = {}
    for row in repaired.orderBy("conv", "position").collect():
        talk.setdefault(row["conv"], []).append((row["role"], row["text"]))
    assert talk == {1: [("system", "Rule."), ("user", "Hi."), ("assistant", "Yes"), ("user", "More?"), ("assistant", "")],
                    None: [("user", "a."), ("assistant", "b!")]}
    empty = repair_conversations(df.limit(0), "conv", "turn", "role", "text")
    assert [part.count() for part in empty] == [0, 0]
