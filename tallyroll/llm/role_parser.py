"""Cheapest repair of a sequence of speaker roles: a generalised LR parser with edits.

The grammar is turned into an LR automaton. The parser follows all its possible stacks at
once. Besides shifting the next turn's role, each stack may delete the turn, give it
another role, or shift a role that isn't there. Stacks share what lies below, and stacks
with equal tops are merged into the one of least (cost, audit): in this grammar, what may
follow depends on the top alone.

An audit names the edits in order: D delete, I insert, K keep, R rerole. Of equally cheap
repairs the one whose audit sorts first wins.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

# s(ystem), u(ser) and a(ssistant): an optional system turn, then pairs of user and assistant.
GRAMMAR = (("start", ("talk",)), ("talk", ()), ("talk", ("pairs",)), ("talk", ("s", "pairs")),
           ("pairs", ("u", "a")), ("pairs", ("pairs", "u", "a")))
GIVEN_ROLES = ("u", "a")
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3


class Turn(NamedTuple):
    """What matters of a turn: its role's initial, and whether it has to go or lacks its end."""

    role: str
    doomed: bool
    truncated: bool


State = frozenset[tuple[int, int]]
Stack = tuple[State, ...]


def closed(items: set[tuple[int, int]]) -> State:
    """The rules under way, as (rule, symbols read), with all rules they may begin."""
    waiting = list(items)
    while waiting:
        rule, read = waiting.pop()
        for number, (symbol, _) in enumerate(GRAMMAR):
            if GRAMMAR[rule][1][read:read + 1] == (symbol,) and (number, 0) not in items:
                items.add((number, 0))
                waiting.append((number, 0))
    return frozenset(items)


@cache
def after(state: State, symbol: str) -> State:
    return closed({(rule, read + 1) for rule, read in state if GRAMMAR[rule][1][read:read + 1] == (symbol,)})


@cache
def reduced(stack: Stack) -> tuple[Stack, ...]:
    """The stack, and every stack that finishing rules turns it into."""
    found = [stack]
    for current in found:
        for rule, read in current[-1]:
            symbol, parts = GRAMMAR[rule]
            if rule and read == len(parts):
                below = current[:len(current) - read]
                found.append((*below, after(below[-1], symbol)))
    return tuple(found)


@cache
def shifted(stack: Stack, role: str) -> tuple[Stack, ...]:
    return tuple((*each, after(each[-1], role)) for each in reduced(stack) if after(each[-1], role))


def keep_least(stacks: dict, stack: Stack, price: tuple) -> bool:
    """Merge a stack into those with the same top; tell whether it is the cheapest of them."""
    if stack[-1] in stacks and stacks[stack[-1]][0] <= price:
        return False
    stacks[stack[-1]] = (price, stack)
    return True


@cache
def with_inserts(stack: Stack) -> tuple[tuple[int, Stack], ...]:
    """(number of inserted turns, stack) for every top that insertions lead to."""
    stacks = {}
    waiting = [(0, stack)]
    for inserted, current in waiting:
        if keep_least(stacks, current, (inserted,)):
            waiting += [(inserted + 1, each) for role in GIVEN_ROLES for each in shifted(current, role)]
    return tuple((price[0], each) for price, each in stacks.values())


@cache
def moves(stack: Stack, turn: Turn) -> tuple[tuple[int, str, Stack], ...]:
    """(cost, edits, stack) for every top that reading one turn leads to."""
    stacks = {}
    for inserted, current in with_inserts(stack):
        cost, edits = inserted * INSERT, "I" * inserted
        keep_least(stacks, current, (cost + DELETE, edits + "D"))
        if not turn.doomed:
            cost += TRUNCATED * turn.truncated
            for each in shifted(current, turn.role):
                keep_least(stacks, each, (cost, edits + "K"))
            for role in GIVEN_ROLES:
                for each in shifted(current, role):
                    keep_least(stacks, each, (cost + REROLE, edits + "R"))
    return tuple((*price, each) for price, each in stacks.values())


@cache
def inserts_to_end(stack: Stack) -> int | None:
    """How many inserted turns complete the conversation; None if none do."""
    return min((inserted for inserted, current in with_inserts(stack)
                if any((0, 1) in each[-1] for each in reduced(current))), default=None)


def cheapest_repair(turns: list[Turn]) -> tuple[int, str]:
    """Least cost and audit of the edits that make ``turns`` follow the grammar.

    Takes time and memory in proportion to the number of turns: audits are kept as their
    rank among the stacks alive and the edits added since, and spelled out at the end.
    """
    tops = [(0, 0, (closed({(0, 0)}),))]  # cost, rank of the audit, stack
    history = []
    for turn in turns:
        stacks = {}
        for number, (cost, rank, stack) in enumerate(tops):
            for more, edits, each in moves(stack, turn):
                keep_least(stacks, each, (cost + more, rank, edits, number))
        prices = sorted(stacks.values(), key=lambda found: found[0][1:3])
        history.append([(edits, number) for (_, _, edits, number), _ in prices])
        tops, rank = [], -1
        for at, ((cost, *audit, _), stack) in enumerate(prices):
            rank += not at or audit != list(prices[at - 1][0][1:3])
            tops.append((cost, rank, stack))
    ends = [(cost + INSERT * left, rank, "I" * left, number) for number, (cost, rank, stack) in enumerate(tops)
            if (left := inserts_to_end(stack)) is not None]
    cost, _, edits, number = min(ends)
    audit = [edits]
    for step in reversed(history):
        edits, number = step[number]
        audit.append(edits)
    return cost, "".join(reversed(audit))


def repaired_roles(audit: str, first_kept: str) -> list[str]:
    """Roles of the turns that ``audit`` leaves; ``first_kept`` is the initial of the first turn
    that isn't deleted."""
    left = audit.replace("D", "")
    system = left[:1] == "K" and first_kept == "s"
    return ["s"] * system + [GIVEN_ROLES[i % 2] for i in range(len(left) - system)]
