"""Removed repetitions against brute force, on texts that the test makes up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from portlens.llm import long_repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = bytes(gone).replace(b"\0", b" ").split()
        yield len(d), sum(gone), len(runs), bytes(c for c, g in zip(d, gone, strict=True) if not g)


@pytest.mark.parametrize("length", [64, 100, 400])
def test_removed_bytes_equal_brute_force(spark, length):
    draw = random.Random(length)
    letters = lambda n: "".join(draw.choices("abcdé \n", k=n))
    shared = letters(3 * length)
    texts = [letters(draw.randint(0, 5 * length)) for _ in range(30)]
    for _ in range(60):  # parts of one passage, often overlapping by just a little more or less than the limit
        a = draw.randint(0, 2 * length)
        part = shared[a : a + draw.choice([length - 1, length, length + 1, draw.randint(1, 3 * length)])]
        texts.append(letters(draw.randint(0, 60)) + part + letters(draw.randint(0, 60)))
    texts += [texts[3], texts[3], None, "", "x" * (length - 1), "x" * length, "y" * (length + 1), "ab" * length, "abc" * 3000, "é" * 50]
    rows = [(None if i % 9 == 0 else i // 2, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(7)
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in long_repeats.remove_long_repeats(docs, length).collect())
    assert got == Counter((r[0], *figures) for r, figures in zip(rows, brute_force(texts, length), strict=True))
    assert long_repeats.remove_long_repeats(docs.limit(0), length).count() == 0


def test_small_blocks_and_segments_change_nothing(monkeypatch):
    draw = random.Random(8)
    base = "".join(draw.choices("abcdefgh ", k=900)).encode()
    texts = [base[draw.randint(0, 300) : draw.randint(500, 900)] + bytes(draw.choices(b"xyz", k=40)) for _ in range(40)]
    seen = Counter(t[i : i + 120] for t in texts for i in range(len(t) - 119))
    found = long_repeats.repeated_starts(texts, 120)
    assert [f.tolist() for f in found] == [[seen[t[i : i + 120]] > 1 for i in range(len(t) - 119)] for t in texts]


def test_cover_reaches_every_distance():
    cover = long_repeats.COVER.tolist()
    assert {(a - b) % long_repeats.PERIOD for a in cover for b in cover} == set(range(long_repeats.PERIOD))
