"""Hard negatives against brute force, on vectors that the test makes up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from portlens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, block string"


def brute_force(rows):
    usable = [(i, np.floor(np.array(v) * 256.0).astype(int), label) for i, v, label, *_ in rows if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, a, label in usable:
        if anchor % 7:
            continue
        scores = sorted((-int(a @ v), i, other) for i, v, other in usable if i != anchor)
        for top, positive, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top][:5]
            out += [(anchor, positive, rank, i, -top, -score) for rank, (score, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_negatives_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "PACK_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "PAGE_ROWS", 7)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 12))
    rows = []
    for i in range(600):
        v = centres[i % 6] + 0.4 * draw.normal(size=12)
        rows.append((i, (v / np.linalg.norm(v)).astype(np.float32).tolist(), int(i % 6 // 2), "clash", "clash"))
    same = rows[5][1]  # ties: many equal vectors, of both labels
    rows += [(600 + i, same, i % 2, None, None) for i in range(60)]
    rows += [(700, None, 1, None, None), (707, [None] * 12, 1, None, None), (714, [float("nan")] * 12, 1, None, None), (721, [float("inf")] * 12, 1, None, None), (728, same, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 7 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(rows)
    assert len(got) > 500
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_score_bounds_hold_and_neighbours_share_curve():
    draw = np.random.default_rng(1)
    anchors, vectors = draw.normal(size=(20, 9)), draw.normal(size=(50, 9))
    least, greatest = hard_negatives.score_bounds(anchors, vectors.min(0)[None], vectors.max(0)[None])
    scores = anchors @ vectors.T
    assert (least <= scores.min(1, keepdims=True)).all() and (greatest >= scores.max(1, keepdims=True)).all()
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = cells[np.argsort([int.from_bytes(k.tobytes()) for k in hard_negatives.hilbert_keys(cells, 3)])]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()  # each cell once, one step at a time
