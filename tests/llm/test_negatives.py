"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from crashlens.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, vector string, block int"


def _plain(rows, every):
    """Hard negatives of all anchors, by scoring every pair."""
    ready = {}
    dim = max(len(v or []) for _, _, v in rows)
    for i, label, v in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            ready[i] = (label, np.array([math.floor(256 * float(np.float32(x))) for x in v] + [0] * (dim - len(v))))
    out = []
    for a in [i for i in ready if i % every == 0]:
        scored = sorted((-int(ready[a][1] @ v), i, label) for i, (label, v) in ready.items() if i != a)
        for p, positive, _ in [x for x in scored if x[2] == ready[a][0]][:5]:
            fit = [(i, n) for n, i, label in scored if label != ready[a][0] and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(a, positive, k + 1, i, -p, -n) for k, (i, n) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("dim,groups", [(64, 1), (5, 6), (70, 12)])
def test_hard_negatives_match_all_pairs(spark, dim, groups):
    """Made-up vectors around a few centres, with equal ones, short ones, and values that can't be scored."""
    rng = np.random.default_rng(dim)
    random.seed(dim)
    centres = rng.normal(size=(groups, dim))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(groups)] + rng.normal(size=dim) * 0.8).tolist()) for i in range(600)]
    rows += [(600 + i, i % 4, rows[10][2]) for i in range(60)]
    rows += [(700, None, [1.0] * dim), (710, 1, None), (720, 1, [math.nan] * dim), (730, 1, [None] * dim), (740, 2, [math.inf] * dim),
             (750, 2, []), (760, 2, [1.0, 2.0])]
    random.shuffle(rows)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = sorted(map(tuple, negatives.hard_negatives(table, "vec_id % 10 = 0").collect()))
    assert got == _plain(rows, 10) and len(got) > 100


def test_bounds_hold_and_pass_over_most_pairs():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(3000, 64)) * 32).astype(np.int64)
    coded = negatives.Coded(np.arange(3000), np.zeros(3000, np.int64), vectors)
    least, most = coded.bounds(coded, slice(0, 200))
    exact = vectors[:200] @ vectors.T
    assert (least <= exact).all() and (exact <= most).all()
    tenth = np.sort(exact, axis=1)[:, -10]
    assert (most >= tenth[:, None]).mean() < 0.25


def test_tables_without_pairs(spark):
    table = spark.createDataFrame([(0, 1, [0.5], "x", 1), (1, 2, [0.5], "x", 1)], SCHEMA)
    assert negatives.hard_negatives(table).count() == negatives.hard_negatives(table.limit(0)).count() == 0
