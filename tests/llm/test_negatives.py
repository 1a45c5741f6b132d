import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.negatives import SortedLists, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def compared(rows, scale=256):
    """All results for anchors divisible by 10, from every pair of rows."""
    rows = [(i, [math.floor(scale * float(np.float32(x))) for x in v], c) for i, v, c in rows]
    out = []
    for anchor, a, label in rows:
        if anchor % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i, c) for i, b, c in rows if i != anchor)
        for top, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top][:5]
            out += [(anchor, positive, n, i, -top, -s) for n, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows, depth, steps", [(65_536, 32, 1000), (40, 1, 3)])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, block_rows, depth, steps):
    monkeypatch.setattr("strata.llm.negatives.BLOCK_ROWS", block_rows)
    monkeypatch.setattr("strata.llm.negatives.FIRST_DEPTH", depth)
    draw = np.random.default_rng(5)
    # Few distinct components make many ties.
    vectors = np.round(draw.normal(0, 0.3, (400, 6)) * steps) / steps
    rows = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(vectors, draw.integers(0, 3, 400)))]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    want = compared(rows)
    assert sorted(tuple(r) for r in found.collect()) == want and len(want) > 300


def test_reading_stops_early():
    vectors = np.zeros((10_000, 2), np.int64)
    vectors[:, 0] = np.arange(10_000)
    lists = SortedLists(np.arange(10_000), np.zeros(10_000, np.int64), vectors)
    read = []
    lists.vectors = type("Rows", (), {"__getitem__": lambda _, rows: read.append(len(rows)) or vectors[rows]})()
    (ids, scores), = lists.best(-1, 0, np.array([3, 0]), [(-math.inf, math.inf)], True, 2)
    assert ids.tolist() == [9999, 9998] and scores.tolist() == [29997, 29994]
    assert sum(read) < 200


def test_odd_rows(spark):
    good = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.0], 2), (3, [0.9], 3)]
    odd = [(4, None, 2), (5, [1.0, None], 2), (6, [float("nan"), 0.0], 2), (7, [float("inf"), 0.0], 2),
           (8, [1.0, 0.0], None), (None, [1.0, 0.0], 2), (2, [0.9, 0.0], 2), (9, [], 2)]
    df = spark.createDataFrame(good + odd, SCHEMA).selectExpr("*", "1 as id", "2 as rank", "3 as vector")
    rows = [tuple(r) for r in hard_negatives(df, F.col("vec_id") == 0).collect()]
    assert sorted(rows) == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 3, 65536, 58880)]
    assert hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0
