import numpy as np
import pandas as pd
import pytest

from strata.operators.distributions import box_stats, histogram, histogram_auto, scatter_grid


def test_two_values_fill_first_and_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (10.0,)], "x double")
    rows = sorted((r.bin, r["count"]) for r in histogram(df, ["x"]).collect())
    assert rows == [(1, 1)] + [(b, 0) for b in range(2, 10)] + [(10, 1)]


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(4)
    vals = np.round(rng.normal(size=997) * 3.3, 1)
    df = spark.createDataFrame([(float(v), 7.0) for v in vals] + [(None, 7.0)], "x double, k double")
    out = {(r.feature, r.bin): r for r in histogram(df).collect()}
    counts, edges = np.histogram(vals, bins=10)
    for b in range(10):
        r = out[("x", b + 1)]
        assert r["count"] == counts[b]
        assert r.lower == pytest.approx(edges[b]) and r.upper == pytest.approx(edges[b + 1])
    const = sorted((b, r["count"], r.lower, r.upper) for (f, b), r in out.items() if f == "k")
    assert const[0][2:] == (6.5, pytest.approx(6.6)) and const[-1][3] == 7.5
    assert sum(c[1] for c in const) == 998


def test_histogram_auto_bin_count(spark):
    rng = np.random.default_rng(9)
    vals = rng.normal(size=500)
    df = spark.createDataFrame([("a", float(v)) for v in vals] + [("b", 1.0)], "g string, x double")
    out = histogram_auto(df, "x", "g").collect()
    n = len(vals)
    r = vals.max() - vals.min()
    q = np.subtract(*np.percentile(vals, [75, 25]))
    width = min(max(2 * q / n ** (1 / 3), r / (2 * np.sqrt(n))), r / (np.log2(n) + 1))
    bins = int(np.ceil(r / width))
    a = [x for x in out if x.g == "a"]
    assert len(a) == bins and sum(x["count"] for x in a) == n
    counts, _ = np.histogram(vals, bins=bins)
    assert [x["count"] for x in sorted(a, key=lambda x: x.bin)] == list(counts)
    b = [x for x in out if x.g == "b"]
    assert [(x.lower, x.upper, x["count"]) for x in b] == [(0.5, 1.5, 1)]


def test_box_stats_matches_pandas(spark):
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.normal(size=300), [8.0, -9.0]])
    df = spark.createDataFrame([("g", float(v)) for v in vals], "k string, x double")
    r = box_stats(df, "x", "k").first()
    s = pd.Series(vals)
    q1, q3 = s.quantile(0.25), s.quantile(0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert r.q1 == pytest.approx(q1) and r.median == pytest.approx(s.median()) and r.q3 == pytest.approx(q3)
    assert r.lower_whisker == s[s >= lo].min() and r.upper_whisker == s[s <= hi].max()
    assert r.outliers == ((s < lo) | (s > hi)).sum()


def test_scatter_grid_counts_every_row(spark):
    rows = [(float(i % 17), float(i % 5)) for i in range(400)] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    cells = scatter_grid(df, "x", "y", bins=20).collect()
    assert sum(c.rows for c in cells) == 400
    assert all(1 <= c.x_bin <= 20 and 1 <= c.y_bin <= 20 for c in cells)
    flat = scatter_grid(spark.createDataFrame([(1.0, 2.0)] * 3, "x double, y double"), "x", "y").collect()
    assert [(c.x_bin, c.y_bin, c.rows) for c in flat] == [(1, 1, 3)]


def test_histogram_auto_without_groups(spark):
    df = spark.createDataFrame([(float(v),) for v in range(100)], "x double")
    out = histogram_auto(df, "x").collect()
    assert sum(r["count"] for r in out) == 100 and "bin" in out[0].asDict()
