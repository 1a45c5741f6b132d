import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators.ranking import (approx_quantile_table, exact_quantiles, global_rank, quantile_table,
                                      ranked_values)


def _rows(seed=1, n=3000):
    rng = np.random.default_rng(seed)
    vals = np.round(rng.standard_t(3, size=n), 2)
    return [(int(i % 4) if i % 9 else 7, float(v) if i % 13 else None) for i, v in enumerate(vals)]


@pytest.mark.parametrize("range_values", [3, 100, None])
def test_exact_quantiles_match_pandas(spark, range_values):
    rows = _rows()
    df = spark.createDataFrame(rows, "g int, x double")
    pdf = pd.DataFrame(rows, columns=["g", "x"])
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.g, r.p): r.value for r in exact_quantiles(df, "x", probs, ["g"], range_values=range_values).collect()}
    for (g, p), v in got.items():
        assert v == pytest.approx(pdf[pdf.g == g].x.quantile(p), abs=1e-12)
    assert len(got) == pdf.g.nunique() * len(probs)
    whole = {r.p: r.value for r in exact_quantiles(df, "x", probs, range_values=range_values).collect()}
    for p, v in whole.items():
        assert v == pytest.approx(pdf.x.quantile(p), abs=1e-12)


def test_quartiles_known_answer(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    row = quantile_table(df, "x", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).first()
    assert (row.q1, row.q2, row.q3) == (1.75, 2.5, 3.25)


@pytest.mark.parametrize("range_values", [3, 100, None])
def test_ranked_values_cover_every_rank(spark, range_values):
    rows = [(None if v is None else float(v),) for v in [5, 1, 1, 3, 3, 3, 9, None]]
    out = sorted((r.x, r._count, r._start, r._n) for r in
                 ranked_values(spark.createDataFrame(rows, "x double"), "x", range_values=range_values).collect())
    assert out == [(1.0, 2, 0, 7), (3.0, 3, 2, 7), (5.0, 1, 5, 7), (9.0, 1, 6, 7)]


def test_approx_quantiles_within_rank_error(spark):
    rng = np.random.default_rng(3)
    vals = rng.lognormal(size=20000)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    probs = [0.01, 0.25, 0.5, 0.99]
    row = approx_quantile_table(df, "x", probs, ["a", "b", "c", "d"], rank_error=0.001).first()
    s = np.sort(vals)
    n = len(s)
    for p, name in zip(probs, "abcd"):
        v = row[name]
        assert v in set(vals)
        assert np.sum(s < v) <= (p + 0.001) * n
        assert np.sum(s <= v) >= (p - 0.001) * n


def test_global_rank_is_a_permutation(spark):
    df = spark.range(500).withColumn("h", F.md5(F.col("id").cast("string")))
    ranked = global_rank(df, F.col("h"), [F.col("id")], F.conv(F.substring("h", 1, 1), 16, 10).cast("int"), 16)
    ranks = sorted(r._rank for r in ranked.collect())
    assert ranks == list(range(500))
    by_hash = [r.id for r in ranked.orderBy("_rank").collect()]
    assert by_hash == [r.id for r in df.orderBy("h", "id").collect()]


@pytest.mark.parametrize("range_values", [3, 100, None])
def test_null_group_gets_its_quantiles(spark, range_values):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), (1, 5.0)], "g int, x double")
    got = {r.g: r.m for r in quantile_table(df, "x", [0.5], ["m"], ["g"], range_values=range_values).collect()}
    assert got == {None: 2.0, 1: 5.0}
