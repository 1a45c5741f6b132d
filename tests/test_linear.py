import numpy as np
import pytest

from strata.operators.linear import cross_products


@pytest.fixture(scope="module")
def table():
    draw = np.random.default_rng(4)
    x = np.stack([draw.normal(1e6, 3e5, 500), draw.integers(0, 5, 500), draw.normal(0, 1e-3, 500)], axis=1)
    y = 0.1 + x @ [2e-8, -0.03, 9.0] + draw.normal(0, 0.1, 500)
    return x, y, np.where(np.arange(500) % 3 == 0, "validate", "train")


def frame(spark, table):
    x, y, split = table
    rows = [(*map(float, r), float(t), str(s)) for r, t, s in zip(x, y, split)]
    return spark.createDataFrame([*rows, (None, 1.0, 1.0, 9.0, "train"), (1.0, 1.0, 1.0, None, "train")],
                                 "a double, b double, c double, y double, split string")


def test_fit_equals_numpy(spark, table):
    x, y, split = table
    train = split == "train"
    sums = cross_products(frame(spark, table), ["a", "b", "c"], "y", "split")
    for names, places in ((["a", "b", "c"], [0, 1, 2]), (["c", "a"], [2, 0]), ([], [])):
        full = np.column_stack([np.ones(500), x[:, places]])
        size = np.abs(full).max(axis=0)
        want = np.linalg.lstsq(full[train] / size, y[train], rcond=None)[0] / size
        model = sums.fit(names, "train")
        assert [model.intercept, *model.coefficients] == pytest.approx(want.tolist(), rel=1e-8)
        left = y - full @ want
        variance = left[train] @ left[train] / (train.sum() - len(want))
        errors = np.sqrt(variance * np.diag(np.linalg.inv(full[train].T @ full[train])))
        assert model.std_errors == pytest.approx(errors.tolist(), rel=1e-6)
        found = sums.errors(names, "train", ["train", "validate", "test"])
        assert found["train"] == pytest.approx(np.sqrt(np.mean(left[train] ** 2)), rel=1e-9)
        assert found["validate"] == pytest.approx(np.sqrt(np.mean(left[~train] ** 2)), rel=1e-9)
        assert found["test"] is None


def test_predictions_leave_no_trend(spark, table):
    df = frame(spark, table).dropna()
    model = cross_products(df, ["a", "b", "c"], "y").fit()
    x, y, _ = table
    guess = np.array([r[0] for r in df.select(model.predict()).collect()])
    for column in (np.ones(500), *x.T):
        assert abs(((y - guess) * column).sum()) < 1e-10 * np.abs(y * column).sum()


def test_no_unique_fit(spark):
    rows = [(float(i), 2.0 * i + 1, 5.0, float(i % 3)) for i in range(20)]
    sums = cross_products(spark.createDataFrame(rows, "a double, b double, c double, y double"), ["a", "b", "c"], "y")
    assert sums.fit(["a", "b"]) is None and sums.fit(["c"]) is None and sums.fit(["a"]) is not None
    empty = cross_products(spark.createDataFrame([], "a double, y double"), ["a"], "y")
    assert empty.fit() is None and empty.errors(["a"], "", [""]) == {"": None}
