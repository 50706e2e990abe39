"""Hard negatives against brute force, on vectors made up for these tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimsmith.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def slow_hard_negatives(rows, every):
    """All scores of all anchors, sorted."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (i, v, label) in enumerate(rows):
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for m, (j, w, other) in enumerate(rows) if m != n)
        for s, j, _ in [r for r in scored if r[2] == label][:5]:
            fits = [r for r in scored if r[2] != label and -50 * s <= -100 * r[0] <= -95 * s][:3]
            out += [(i, j, k + 1, r[1], -s, -r[0]) for k, r in enumerate(fits)]
    return sorted(out)


def vectors(seed, count, width):
    """Clustered and scattered vectors of several norms, with copies, and rows that take no part."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, width))
    rows = []
    for i in range(count):
        v = centres[i % 6] * (i % 4) + random.normal(size=width) * random.choice([0.05, 1.0])
        rows.append((i, np.float32(v).tolist(), int(random.integers(0, 4)), "x"))
    copies = [(count + i, rows[5][1], i % 4, "x") for i in range(40)]
    odd = [(1000, None, 1, "x"), (1005, [1.0] * width, None, "x"), (1010, [float("nan")] + [1.0] * (width - 1), 1, "x"),
           (1015, [None] + [1.0] * (width - 1), 2, "x"), (1020, [float("inf")] * width, 1, "x"), (1025, [0.0] * width, 1, "x"),
           (1030, [], 2, "x"), rows[10]]
    return rows + copies + odd


@pytest.mark.parametrize(("width", "block"), [(3, 16), (24, 256)])
def test_equals_brute_force(spark, monkeypatch, width, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 30)
    rows = vectors(width, 400, width)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == slow_hard_negatives(rows, 5)


def test_bounds_hold_and_leave_blocks_out():
    """No score lies outside its bounds, and for tight clusters most blocks can't reach an anchor's neighbourhood."""
    random = np.random.default_rng(1)
    centres = random.normal(size=(8, 16)) * 300
    groups = [np.floor(c + random.normal(size=(50, 16)) * 9).astype(np.int64) for c in centres]
    to = hn.directions(np.concatenate(groups))

    def seen(rows):
        norms = np.linalg.norm(rows, axis=1)
        return {"vectors": rows, "norms": norms, "angles": np.arccos(np.clip(rows @ to.T / norms[:, None], -1, 1))}

    out = 0
    for a in map(seen, groups):
        for b in map(seen, groups):
            low, high = hn.score_bounds(a, b)
            exact = a["vectors"] @ b["vectors"].T
            assert (exact >= low[:, None]).all() and (exact <= high[:, None]).all()
            out += (high < 0.9 * a["norms"] ** 2).mean()
    assert out > 40


def test_great_scores_are_exact():
    a = np.array([[2**30 + 1, 3]])
    assert hn.scores(a, a, 2.0**60)[0, 0] == (2**30 + 1) ** 2 + 9


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, F.lit(True)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame(vectors(1, 20, 2), SCHEMA), F.lit(False)).count() == 0
