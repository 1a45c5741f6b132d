import math

import numpy as np
import pandas as pd
import pytest

from strata.operators import profile
from strata.operators.missing import drop_sparse_columns, drop_sparse_rows, fit_imputer, handle_missing

FIVE = [(1, 1.0, 1.0, 1.0, 1.0), (2, 2.0, 2.0, None, 2.0), (3, 3.0, None, None, 3.0),
        (4, None, None, None, 4.0), (5, None, None, None, None)]
SCHEMA = "id int, a double, b double, c double, d double"


def test_row_and_column_nulls(spark):
    df = spark.createDataFrame(FIVE, SCHEMA)
    counts = {r.id: r.null_count for r in profile.row_nulls(df, ["id"]).collect()}
    assert counts == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4}
    nulls = {r.feature: (r.null_count, r.null_fraction) for r in profile.column_nulls(df).collect()}
    assert nulls["c"] == (4, 0.8) and nulls["id"] == (0, 0.0)


def test_nan_counts_as_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (None,)], "x double")
    assert profile.column_nulls(df).first().null_count == 2
    assert profile.schema_info(df).first().non_null_count == 1


def test_handle_missing_known_answer(spark):
    df = spark.createDataFrame(FIVE, SCHEMA)
    out = handle_missing(df, 0.5, 0.5)
    assert out.columns == ["id", "a", "b", "d"]
    assert sorted(r.id for r in out.collect()) == [1, 2, 3, 4]
    assert drop_sparse_columns(df, 1.0).columns == ["id"]
    assert drop_sparse_rows(df, 1.0).count() == 1


def test_imputers_known_answers(spark):
    ints = spark.createDataFrame([(1,), (2,), (None,)], "x long")
    assert fit_imputer(ints, "mean", ["x"]).values["x"] == 1.5
    filled = fit_imputer(ints, "mean", ["x"]).transform(ints)
    assert sorted(r.x for r in filled.collect()) == [1.0, 1.5, 2.0]
    modes = spark.createDataFrame([(3.0,), (3.0,), (1.0,), (1.0,), (2.0,), (None,)], "x double")
    assert fit_imputer(modes, "most_frequent", ["x"]).values["x"] == 1.0
    text = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    assert fit_imputer(text, "most_frequent", ["s"]).values["s"] == "a"
    med = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert fit_imputer(med, "median", ["x"]).values["x"] == 2.5
    empty = spark.createDataFrame([(None,), (None,)], "x double")
    assert fit_imputer(empty, "mean", ["x"]).transform(empty).where("x is null").count() == 2


def test_describe_numeric_matches_pandas(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"a": rng.normal(size=400), "b": rng.integers(0, 5, size=400).astype(float),
                        "c": [None] * 400})
    pdf.loc[::7, "a"] = None
    df = spark.createDataFrame([tuple(None if pd.isna(v) else float(v) for v in r) for r in pdf.values],
                               "a double, b double, c double")
    out = {r.feature: r for r in profile.describe_numeric(df).collect()}
    for c in ("a", "b"):
        d = pdf[c].astype(float).describe()
        r = out[c]
        assert r["count"] == d["count"]
        for got, want in [(r.mean, d["mean"]), (r.std, d["std"]), (r["min"], d["min"]), (r.q25, d["25%"]),
                          (r.q50, d["50%"]), (r.q75, d["75%"]), (r["max"], d["max"])]:
            assert got == pytest.approx(want, rel=1e-12, abs=1e-12)
    assert out["c"]["count"] == 0 and out["c"].mean is None


def test_describe_categorical_and_value_counts(spark):
    rows = [("b",), ("a",), ("b",), ("a",), (" a",), ("A",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    r = profile.describe_categorical(df).first()
    assert (r["count"], r.unique, r.top, r.freq) == (6, 4, "a", 2)
    counts = {(x.value): x["count"] for x in profile.value_counts(df).collect()}
    assert counts == {"a": 2, "b": 2, " a": 1, "A": 1}
    empty = spark.createDataFrame([(None,)], "s string")
    e = profile.describe_categorical(empty).first()
    assert (e["count"], e.unique, e.top, e.freq) == (0, 0, None, None)


def test_quantitative_columns_count_null_as_value(spark):
    rows = [(i, float(i % 10) if i % 11 else None, float(i % 10), "s", float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, with_null double, ten double, name string, regionidzip double")
    got = {r.feature: r.distinct_values for r in profile.quantitative_columns(df, exclude=["id"]).collect()}
    assert got == {"with_null": 11}


def test_sparse_column_share_and_frequency_summary(spark):
    df = spark.createDataFrame(FIVE, SCHEMA)
    share = {r.threshold: (r.columns_above, r.share) for r in profile.sparse_column_share(df).collect()}
    assert share[0.5] == (2, 0.4) and share[0.98] == (0, 0.0)
    cats = spark.createDataFrame([("x",)] * 3 + [("y",)] * 1 + [(None,)], "c string")
    s = profile.frequency_summary(cats, "c").first()
    assert (s.categories, s.mean, s["min"], s["max"], s.q50) == (2, 2.0, 1.0, 3.0, 2.0)


def test_approx_distinct_counts_within_five_percent(spark):
    rows = [(i, f"v{i % 700}", None) for i in range(5000)]
    df = spark.createDataFrame(rows, "a long, b string, c string")
    got = {r.feature: r.approx_distinct for r in profile.approx_distinct_counts(df).collect()}
    assert math.isclose(got["a"], 5000, rel_tol=0.05) and math.isclose(got["b"], 700, rel_tol=0.05)
    assert got["c"] == 0


def test_impute_splits_learns_from_train_only(spark):
    from strata.operators.missing import impute_splits

    rows = [(1.0, "train"), (3.0, "train"), (None, "train"), (100.0, "test"), (None, "test")]
    df = spark.createDataFrame(rows, "x double, split string")
    got = sorted((r.split, r.x) for r in impute_splits(df, "mean", ["x"]).collect())
    assert got == [("test", 2.0), ("test", 100.0), ("train", 1.0), ("train", 2.0), ("train", 3.0)]
    own = sorted((r.split, r.x) for r in impute_splits(df, "mean", ["x"], per_split=True).collect())
    assert ("test", 100.0) in own and own.count(("test", 100.0)) == 2
