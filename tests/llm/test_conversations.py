"""Repaired conversations against an exhaustive search, on turns made up for the test."""

from __future__ import annotations

import heapq
import random
import re

from portlens.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, audit string"


def exhaustive(initials, faults):
    """The least (cost, audit) of all edits, tried in order of cost and audit."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, i, made = heapq.heappop(queue)
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", made):
            return cost, audit
        options = [(2, "I", i, r) for r in "ua"]
        if i < len(initials):
            options.append((3, "D", i + 1, ""))
            if faults[i] in ("", "truncated"):
                extra = int(bool(faults[i]))
                options += [(extra, "K", i + 1, initials[i] or "?"), *((2 + extra, "R", i + 1, r) for r in "ua")]
        for price, letter, at, role in options:
            if re.fullmatch("s?(ua)*u?", made + role):
                heapq.heappush(queue, (cost + price, audit + letter, at, made + role))


def test_edits_are_the_cheapest_and_ascii_least():
    draw = random.Random(4)
    for _ in range(200):
        n = draw.randint(0, 6)
        initials = draw.choices(["u", "a", "s", "t", ""], [5, 5, 2, 1, 0.3], k=n)
        faults = draw.choices(["", "truncated", "blank", "duplicate"], [6, 2, 1, 1], k=n)
        assert conversations.cheapest_edits(initials, faults) == exhaustive(initials, faults), (initials, faults)


def test_long_conversations_take_linear_time():
    draw = random.Random(5)
    initials, faults = draw.choices("uuaas", k=50_000), draw.choices(["", "truncated", "blank"], [8, 1, 1], k=50_000)
    cost, audit = conversations.cheapest_edits(initials, faults)
    assert cost == conversations.least_costs(initials, faults)[0][0] and len(audit) - audit.count("I") == 50_000


def test_report_of_each_conversation(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 4, "assistant", "Hi", "x"), (1, 5, "assistant", " \t", "x"),
        (2, None, None, None, None),
        (3, 2, "user", "Same.", None), (3, None, "user", "Same.", None), (3, 3, "assistant", "Yes!\n", None),
        (None, 1, None, "Who?", None), (None, 2, "tool", None, None),
    ]
    # Made-up turns: repeated, without role, blank, cut off and out of order.
    got = {r.conv_id: r for r in conversations.repair_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert got[1][1:8] == (2, 1, 0, 1, 1, 4, "KKKD")
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi")]
    assert got[2][1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert got[3][1:8] == (0, 0, 1, 0, 1, 3, "KDK")
    assert got[None][1:8] == (0, 1, 0, 0, 1, 6, "DD")
    assert conversations.repair_conversations(spark.createDataFrame([], TURNS)).count() == 0
