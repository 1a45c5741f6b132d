from pyspark.sql import functions as F

from strata.operators.features import (fill_constant, fit_minmax, fit_one_hot, indicator_flags, minmax_scale,
                                       minmax_scale_splits, replace_values)


def test_minmax_fitted_on_train(spark):
    df = spark.createDataFrame([(10.0, "train"), (20.0, "train"), (5.0, "test"), (30.0, "test")], "x double, split string")
    out = sorted((r.split, r.x_scaled) for r in minmax_scale_splits(df, ["x"]).collect())
    assert out == [("test", -0.5), ("test", 2.0), ("train", 0.0), ("train", 1.0)]
    flat = spark.createDataFrame([(7.0, "train"), (7.0, "train"), (9.0, "test"), (None, "test")], "x double, split string")
    out = sorted((r.split, r.x_scaled) for r in minmax_scale_splits(flat, ["x"]).collect() if r.x_scaled is not None)
    assert out == [("test", 2.0), ("train", 0.0), ("train", 0.0)]


def test_minmax_whole_table(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, None), (4, 3.0)], "id int, x double")
    out = {r.id: r.x for r in minmax_scale(df, ["x"]).collect()}
    assert out == {1: 0.0, 2: 1.0, 3: None, 4: 0.5}
    assert fit_minmax(df, ["x"]).ranges["x"] == (2.0, 4.0)


def test_one_hot_drop_first_and_unseen(spark):
    train = spark.createDataFrame([("M",), ("F",), (None,)], "g string")
    model = fit_one_hot(train, ["g"], drop_first=True)
    assert model.categories == {"g": ["F", "M"]}
    out = [r.g_M for r in model.transform(spark.createDataFrame([("M",), ("F",), (None,), ("X",)], "g string")).collect()]
    assert out == [1, 0, 0, 0]
    norm = fit_one_hot(spark.createDataFrame([("Male ",), ("Male\t",), ("female",)], "g string"), ["g"], normalize=True)
    assert norm.categories == {"g": ["female", "male"]}


def test_fill_flags_recode(spark):
    df = spark.createDataFrame([(None, None, 2.0), (3.0, "Y", 3.0), (0.0, None, None)], "n double, f string, u double")
    filled = fill_constant(df, ["n", "f"], 0)
    assert [(r.n, r.f) for r in filled.collect()] == [(0.0, "0"), (3.0, "Y"), (0.0, "0")]
    flags = indicator_flags(df, {"has_n": "n"})
    assert [r.has_n for r in flags.collect()] == [0, 1, 0]
    assert dict(flags.dtypes)["has_n"] == "int"
    rec = replace_values(df, "u", {2.0: 1.0, 3.0: 1.0})
    assert [r.u for r in rec.collect()] == [1.0, 1.0, None]
    assert rec.where(F.col("u").isNull()).count() == 1
