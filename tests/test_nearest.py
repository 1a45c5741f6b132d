import math

import numpy as np
import pytest

from strata.operators.nearest import _cut, _regions, nearest_rows

SCHEMA = "id bigint, x double, y double, v double"


def compared(rows, others, k):
    """The k nearest of all others for each row, from every pair."""
    out = {}
    for i, x, y, _ in rows:
        near = sorted((((x - a) ** 2 + (y - b) ** 2), j, v) for j, a, b, v in others if a is not None and b is not None) \
            if x is not None and y is not None else []
        out[i] = [(math.sqrt(d), j, v) for d, j, v in near[:k]] or None
    return out


def crowded(seed, n):
    """Most points on a small lattice, some spread out, many at one place, one very far away."""
    draw = np.random.default_rng(seed)
    dense, wide = draw.integers(0, 12, (n // 2, 2)), draw.integers(-10_000, 10_000, (n // 4, 2))
    points = np.concatenate([dense, wide, np.tile([3, 3], (n - len(dense) - len(wide), 1))]).astype(float).tolist()
    return [(i, x, y, float(i % 7)) for i, (x, y) in enumerate([*points, (1e11, -1e11)])]


@pytest.mark.parametrize("region_rows, k", [(16_384, 4), (20, 4), (20, 1), (5, 11)])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, region_rows, k):
    monkeypatch.setattr("strata.operators.nearest.REGION_ROWS", region_rows)
    monkeypatch.setattr("strata.operators.nearest.SAMPLED", 6)
    monkeypatch.setattr("strata.operators.nearest.GROUP_ROWS", 8)
    rows, others = crowded(1, 300), crowded(2, 240)
    rows += [(900, None, 1.0, 0.0), (901, 2.0, None, 0.0)]
    others += [(902, None, 1.0, 0.0)]
    found = nearest_rows(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(others, SCHEMA), k, "x", "y", "id", "v")
    got = {r.id: r.nearest and [tuple(n) for n in r.nearest] for r in found.collect()}
    assert got == compared(rows, others, k)


def test_few_or_no_candidates(spark):
    rows = spark.createDataFrame([(1, 0.0, 0.0, 1.0), (2, 3.0, 4.0, None)], SCHEMA)
    got = {r.id: r.nearest and [tuple(n) for n in r.nearest] for r in nearest_rows(rows, rows, 5, "x", "y", "id", "v").collect()}
    assert got == {1: [(0.0, 1, 1.0), (5.0, 2, None)], 2: [(0.0, 2, None), (5.0, 1, 1.0)]}
    assert [r.nearest for r in nearest_rows(rows, rows.limit(0), 5, "x", "y", "id", "v").collect()] == [None, None]
    assert nearest_rows(rows.limit(0), rows, 5, "x", "y", "id", "v").count() == 0


def test_points_go_to_their_region_and_those_within_reach():
    draw = np.random.default_rng(5)
    tree, points = _cut(draw.random((4_000, 2)), 2), draw.random((500, 2))
    rows, regions = _regions(tree, points, np.zeros(500))
    assert sorted(rows) == list(range(500)) and len(set(regions)) > 300
    rows, wider = _regions(tree, points, np.full(500, 0.01))
    assert set(zip(rows, wider)) > set(zip(*_regions(tree, points, np.zeros(500))))
    rows, everywhere = _regions(tree, points[:1], np.array([np.inf]))
    assert len(everywhere) == (tree[0] < 0).sum()
