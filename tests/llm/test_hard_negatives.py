"""Hard negatives against plain scoring of all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from handsetiq.llm import hard_negatives as mining

ROWS = "vec_id long, embedding array<float>, label int, code string, score double"


def brute_force(rows, anchors):
    """Of (id, vector, label) rows: all results for the given anchor ids."""
    whole = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], l) for i, v, l in rows]
    found = set()
    for a, va, la in whole:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, l) for i, v, l in whole if i != a)
        for p, pid, _ in [s for s in scored if s[2] == la][:5]:
            fits = [(-n, nid) for n, nid, l in scored if l != la and -30 * p <= -100 * n <= -90 * p]
            found |= {(a, pid, r, nid, -p, n) for r, (n, nid) in enumerate(fits[:10], 1)}
    return found


@pytest.mark.parametrize("width", [3, 64, 70])
def test_matches_scoring_all_pairs(spark, width, monkeypatch):
    monkeypatch.setattr(mining, "ROW_BLOCK", 150)
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 9)
    rnd = np.random.default_rng(width)
    centres = rnd.normal(size=(6, width))
    rows = [(i, (centres[i % 6] + rnd.normal(size=width) * 0.7).tolist(), int(rnd.integers(4))) for i in range(600)]
    # A vector that very many rows share, so that ties are decided by the key.
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(200)]
    frame = spark.createDataFrame([(i, v, l, "x", None) for i, v, l in rows], ROWS)
    got = [tuple(r) for r in mining.hard_negatives(frame, F.col("vec_id") % 20 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, {i for i, _, _ in rows if i % 20 == 0})


def test_intervals_hold_every_score():
    rnd = np.random.default_rng(1)
    vectors, turned = np.floor(rnd.normal(size=(500, 20)) * 100), mining.rotation(20)
    vectors[:3] = 0
    low, high = mining.score_intervals(vectors[:50], turned, *mining.encode(vectors, turned))
    scores = vectors[:50] @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()


def test_odd_rows_take_no_part(spark):
    good = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.5, 0.5], 2), (3, [-1.0, 0.0], 2)]
    bad = [(4, None, 1), (5, [None, 1.0], 2), (6, [float("nan"), 1.0], 2), (7, [float("inf"), 1.0], 2), (8, [0.6, 0.1], None), (None, [0.6, 0.1], 2), (9, [0.6], 2), (10, [], 2)]
    frame = spark.createDataFrame([(i, v, l, None, None) for i, v, l in good + bad], ROWS)
    assert {tuple(r) for r in mining.hard_negatives(frame, F.lit(True)).collect()} == brute_force(good, {0, 1, 2, 3})
    assert mining.hard_negatives(frame.limit(0), F.lit(True)).collect() == []
    assert mining.hard_negatives(frame, F.lit(None).cast("boolean")).collect() == []
