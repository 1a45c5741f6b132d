from strata.operators.outliers import (detect_outliers, iqr_fences, remove_outliers_fitted,
                                       remove_outliers_sequential)


def _frame(spark, values, name="x"):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], f"row int, {name} double")


def test_fence_edges(spark):
    df = _frame(spark, [1.0, 2.0, 3.0, 4.0, 7.0, None])
    f = iqr_fences(df, ["x"])
    assert f.bounds["x"][3:] == (-1.0, 7.0)
    assert detect_outliers(df, f, ["row"]).count() == 0
    assert sorted(r.row for r in remove_outliers_sequential(df, ["x"]).collect()) == [1, 2, 3, 4]
    assert remove_outliers_fitted(df, f).count() == 6


def test_two_columns(spark):
    rows = list(zip(range(1, 7), [1.0, 2.0, 3.0, 4.0, 5.0, 100.0], [10.0, 11.0, 12.0, 13.0, 17.0, 30.0]))
    df = spark.createDataFrame(rows, "row int, a double, b double")
    assert sorted(r.row for r in remove_outliers_sequential(df, ["a", "b"]).collect()) == [1, 2, 3, 4]
    fitted = remove_outliers_fitted(df, iqr_fences(df, ["a", "b"]))
    assert sorted(r.row for r in fitted.collect()) == [1, 2, 3, 4, 5]
    report = detect_outliers(df, iqr_fences(df, ["a", "b"]), ["row"]).collect()
    assert sorted((r.row, r.feature) for r in report) == [(6, "a"), (6, "b")]


def test_zero_iqr(spark):
    df = _frame(spark, [5.0, 5.0, 5.0, 5.0])
    assert remove_outliers_sequential(df, ["x"]).count() == 0
    mixed = _frame(spark, [5.0, 5.0, 5.0, 5.0, 6.0, None])
    f = iqr_fences(mixed, ["x"])
    assert [r.row for r in detect_outliers(mixed, f, ["row"]).collect()] == [5]
    assert sorted(r.row for r in remove_outliers_fitted(mixed, f).collect()) == [1, 2, 3, 4, 6]


def test_all_null_column_has_null_fences(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "row int, x double")
    frame = iqr_fences(df, ["x"]).to_frame(spark).first()
    assert frame.feature == "x" and frame.q1 is None and frame.upper is None
