"""Repair chat conversations: find faulty turns and edit them into a legal order of roles at least cost.

A legal conversation is empty, or may begin with one system turn and then
alternates between user and assistant, ending with the assistant. Turns are
kept, given another role, deleted or inserted. The cheapest edits are found by
a depth-first branch-and-bound search. Its lower bounds, the least that the rest
of a conversation can cost, are computed from the last turn backwards; a table
of the cheapest prefix that reached each turn and role drops worse ones. Both
keep the search linear in the number of turns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
#: What a conversation may have seen so far: nothing, the system turn, a user turn last, an assistant turn last.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The user or assistant turn that may come next, for turns inserted or given another role.
NEXT_SPEAKER = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired array<struct<role: string, text: string>>"
)
_REPAIRED = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def first_faults(turns: list[tuple[str, str]]) -> list[str]:
    """``blank``, ``duplicate``, ``truncated`` or nothing for each (role, text)."""
    seen, faults = set(), []
    for turn in turns:
        words = turn[1].rstrip(SPACES)
        faults.append("blank" if not words else "duplicate" if turn in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def least_costs(initials: list[str], faults: list[str]) -> list[list[int]]:
    """The least cost of finishing a conversation from each turn on, for each state before it."""
    after = [0, 2 * INSERT, INSERT, 0]
    bounds = [after]
    for initial, fault in zip(reversed(initials), reversed(faults), strict=True):
        now = [DELETE + cost for cost in after]
        if fault in ("", "truncated"):
            extra = TRUNCATED if fault else 0
            for state in range(4):
                now[state] = min(now[state], extra + REROLE + after[NEXT_SPEAKER[state]])
                if initial in FOLLOWS[state]:
                    now[state] = min(now[state], extra + after[FOLLOWS[state][initial]])
        one = [min(now[state], INSERT + now[NEXT_SPEAKER[state]]) for state in range(4)]
        after = [min(one[state], INSERT + one[NEXT_SPEAKER[state]]) for state in range(4)]
        bounds.append(after)
    return bounds[::-1]


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair; of equally cheap ones the ASCII-least audit.

    The audit has one letter an edit, in order: D (delete), I (insert), K (keep)
    and R (another role).
    """
    n, bounds = len(initials), least_costs(initials, faults)
    best = (DELETE * n, "D" * n)  # an empty conversation is legal
    reached = [[best[0] + 1] * 4 for _ in range(n + 1)]
    path: list[str] = []
    stack = [(0, "", 0, START, 0)]  # edits before, edit, turns used, state, cost
    while stack:
        depth, letter, i, state, cost = stack.pop()
        if cost + bounds[i][state] > best[0] or reached[i][state] <= cost:
            continue  # too dear, or a cheaper or ASCII-less prefix has been here
        reached[i][state] = cost
        path[depth:] = letter
        if i == n and state in (START, ASSISTANT):
            best = min(best, (cost, "".join(path)))
        moves = [("I", i, NEXT_SPEAKER[state], cost + INSERT)]
        if i < n:
            moves.append(("D", i + 1, state, cost + DELETE))
            if faults[i] in ("", "truncated"):
                paid = cost + (TRUNCATED if faults[i] else 0)
                moves.append(("R", i + 1, NEXT_SPEAKER[state], paid + REROLE))
                if initials[i] in FOLLOWS[state]:
                    moves.append(("K", i + 1, FOLLOWS[state][initials[i]], paid))
        moves.sort(key=lambda m: (m[3] + bounds[m[1]][m[2]], m[0]), reverse=True)  # the most promising is popped first
        stack += [(len(path), *move) for move in moves]
    return best


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns after the edits; inserted ones have an empty text."""
    rows, state, out = iter(turns), START, []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        state = FOLLOWS[state][role[:1]] if letter == "K" else NEXT_SPEAKER[state]
        out.append({"role": role if letter == "K" else ROLE_NAMES[state], "text": text})
    return out


def repair(rows: Iterable[tuple]) -> tuple:
    """The values of ``REPORT`` for one conversation's (turn, role, text) in order."""
    rows = [r for r in rows if r[1] is not None or r[2] is not None]
    numbers = {r[0] for r in rows} - {None}
    turns = [(" " if role is None else role, " " if text is None else text) for _, role, text in rows]
    faults, initials = first_faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(initials, faults)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials[:-1], initials[1:], strict=True)),
        cost, audit, apply_edits(turns, audit),
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): faults, edits, repaired turns.

    ``gaps`` counts turn numbers missing between the first and the last. Each
    turn counts for its first fault: ``blank`` (white space only), ``duplicate``
    (role and text seen earlier) or ``truncated`` (no full stop, exclamation or
    question mark at its end). ``illegal`` counts neighbouring roles that don't
    follow each other legally. Faulty order, blank and duplicate turns are
    repaired; ``cost`` and ``audit`` describe the edits and ``repaired`` holds the
    turns after them.

    Turns are taken by number (NULL first), then role and text. A NULL role or
    text counts as one space. A row without either is no turn: it only keeps its
    conversation in the result, with zeros and nothing repaired. Rows with a NULL
    ``conv_id`` form one conversation. An empty table gives no rows; other columns
    are not read. A repaired conversation is one row, so it must fit in one.
    """

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out, size = [], 0
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            out.append((conversation, *repair(row[1:] for row in own)))
            size += 1000 + sum(len(turn["text"]) for turn in out[-1][-1])
            if size > 4 << 20:
                yield as_batch(out)
                out, size = [], 0
        if out:
            yield as_batch(out)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.string(), _REPAIRED]
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    columns = [F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.col("role").cast("string"), F.col("text").cast("string")]
    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(repair_all, f"conv_id bigint, {REPORT}")
