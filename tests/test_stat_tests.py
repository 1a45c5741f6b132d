import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators import stat_tests as S

A = [1, 2, 3, 4, 5]
B = [2, 4, 6, 8, 10]
C = [5, 5, 6, 9, 20]


@pytest.fixture(scope="module")
def samples(spark):
    rows = [("a", float(x)) for x in A] + [("b", float(x)) for x in B] + [("c", float(x)) for x in C]
    rows.append(("a", None))
    return spark.createDataFrame(rows, "g string, x double")


def test_levene_and_anova(samples):
    lev = S.levene(samples, "x", "g").first()
    assert (lev.statistic, lev.df1, lev.df2) == (pytest.approx(0.6827956989, abs=1e-9), 2, 12)
    assert lev.p_value == pytest.approx(0.5237914388, abs=1e-9)
    an = S.anova_oneway(samples, "x", "g").first()
    assert an.statistic == pytest.approx(2.5471698113, abs=1e-9)
    assert an.p_value == pytest.approx(0.1196667532, abs=1e-9)


def test_pooled_t_and_mann_whitney(samples):
    ab = samples.where("g in ('a', 'b')")
    t = S.ttest_pooled(ab, "x", F.col("g") == "a").first()
    assert (t.t, t.df, t.p_value) == (pytest.approx(-1.8973665961, abs=1e-9), 8, pytest.approx(0.0943497728, abs=1e-9))
    mw = S.mann_whitney(ab, "x", F.col("g") == "a").first()
    assert (mw.n_1, mw.n_0, mw.u) == (5, 5, 5.0)
    assert mw.z == pytest.approx(1.4711958326, abs=1e-9)
    assert mw.p_value == pytest.approx(0.1412381639, abs=1e-9)


def test_mann_whitney_matches_pairwise_count(spark):
    a = [1.0, 2.0, 2.0, 5.0, 7.0, 7.0, 9.0]
    b = [2.0, 3.0, 7.0, 8.0, 8.0, 10.0]
    df = spark.createDataFrame([(x, True) for x in a] + [(x, False) for x in b], "x double, g boolean")
    u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    assert S.mann_whitney(df, "x", F.col("g")).first().u == pytest.approx(u)


def test_one_sample_by_group(samples):
    out = {r.g: r for r in S.ttest_one_sample_by_group(samples, "x", "g", 6.0).collect()}
    assert out["a"].t == pytest.approx(-4.2426406871, abs=1e-9)
    assert out["a"].p_value == pytest.approx(0.0132355996, abs=1e-9)
    assert out["b"].t == 0 and out["b"].p_value == pytest.approx(1.0)
    assert out["c"].p_value == pytest.approx(0.3513010030, abs=1e-9)


def test_undefined_statistics_are_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0)], "g string, x double")
    t = S.ttest_one_sample_by_group(df, "x", "g", 0.0).collect()
    assert all(r.t is None and r.p_value is None for r in t)
    one = S.anova_oneway(df.where("g = 'a'"), "x", "g").first()
    assert one.statistic is None and one.p_value is None


def test_compare_groups_picks_a_test(samples):
    ab = samples.where("g in ('a', 'b')")
    r = S.compare_groups(ab, "x", F.col("g") == "a").first()
    assert r.test in ("t", "mann_whitney") and r.equal_variance == (r.levene_p >= 0.05)
    assert r.reject == (r.p_value < 0.05)


def test_batched_comparisons_equal_single_ones(spark):
    import numpy as np

    rng = np.random.default_rng(12)
    rows = []
    for key, scale in (("k1", 1.0), ("k2", 3.0), ("k3", 1.0)):
        for i in range(120):
            flag = i % 3 == 0
            spread = scale if flag else 1.0
            rows.append((key, float(np.round(rng.normal() * spread + (0.5 if key == "k3" and flag else 0), 2)), flag))
    df = spark.createDataFrame(rows, "key string, x double, flag boolean")
    batched = {r.key: r for r in S.compare_groups_by(df, "x", F.col("flag"), "key").collect()}
    for key in ("k1", "k2", "k3"):
        single = S.compare_groups(df.where(F.col("key") == key), "x", F.col("flag")).first()
        got = batched[key]
        assert (got.test, got.equal_variance, got.reject) == (single.test, single.equal_variance, single.reject)
        assert got.statistic == pytest.approx(single.statistic) and got.p_value == pytest.approx(single.p_value)
        assert got.levene_p == pytest.approx(single.levene_p)


def _brown_forsythe(groups):
    """F statistic of the median-centred Levene test, computed directly."""
    devs = [np.abs(np.asarray(g, float) - np.median(g)) for g in groups]
    grand = np.concatenate(devs).mean()
    n_total, k = sum(len(d) for d in devs), len(devs)
    ssb = sum(len(d) * (d.mean() - grand) ** 2 for d in devs)
    ssw = sum(((d - d.mean()) ** 2).sum() for d in devs)
    return (ssb / (k - 1)) / (ssw / (n_total - k)), k - 1, n_total - k


def test_levene_leaves_out_small_groups(spark):
    kept = {"a": [1.0, 3.0, 3.0, 8.0, 2.5, 7.0], "b": [0.5, 0.5, 9.0, 4.0, -2.0], "c": [2.0, 2.0, 2.0, 6.0, 1.0, 1.0, 3.0]}
    small = {"d": [100.0, -100.0, 50.0], "e": [7.0]}
    rows = [(g, x) for g, xs in {**kept, **small}.items() for x in xs]
    rows += [("a", None), (None, 4.0), ("d", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = S.levene(df, "x", "g", min_group_size=5).first()
    stat, df1, df2 = _brown_forsythe(list(kept.values()))
    assert (got.df1, got.df2) == (df1, df2)
    assert got.statistic == pytest.approx(stat, rel=1e-9)
    same = S.levene(df.where(F.col("g").isin(list(kept))), "x", "g").first()
    assert same.p_value == pytest.approx(got.p_value, rel=1e-12)


def test_an_empty_group_leaves_tests_undefined(spark):
    from strata.operators.stat_tests import compare_groups, mann_whitney

    df = spark.createDataFrame([(float(i), True) for i in range(9)], "x double, f boolean")
    assert mann_whitney(df, "x", F.col("f")).first().p_value is None
    row = compare_groups(df, "x", F.col("f")).first()
    assert row.p_value is None and row.equal_variance is None and row.reject is False
