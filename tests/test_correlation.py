import numpy as np
import pandas as pd
import pytest

from strata.operators.correlation import correlations


def test_equals_pandas_with_gaps_and_ties(spark):
    draw = np.random.default_rng(8)
    y = np.round(draw.standard_t(2, 900), 2)
    table = pd.DataFrame({"y": y, "smooth": y + draw.normal(0, 3, 900), "steps": np.floor(y + draw.normal(0, 1, 900)),
                          "flag": (draw.random(900) < 0.9).astype(float), "large": 1e9 + draw.normal(0, 1, 900)})
    for i, name in enumerate(["smooth", "steps", "flag", "y"]):
        table.loc[draw.random(900) < 0.1 * i, name] = np.nan
    rows = table.astype(object).where(table.notna(), None).values.tolist()
    df = spark.createDataFrame(rows, "y double, smooth double, steps double, flag double, large double")
    found = {r.feature: r for r in correlations(df, ["smooth", "steps", "flag", "large"], "y").collect()}
    for name, row in found.items():
        both = table[[name, "y"]].dropna()
        assert row.n == len(both)
        assert row.pearson == pytest.approx(both[name].corr(both["y"]), abs=1e-9)
        assert row.spearman == pytest.approx(both[name].rank().corr(both["y"].rank()), abs=1e-12)


def test_undefined_correlations_are_null(spark):
    rows = [(0.1 * i, 0.1, None, float(i) if i == 3 else None, float("nan")) for i in range(10)]
    df = spark.createDataFrame(rows, "y double, constant double, empty double, single double, nan double")
    found = {r.feature: tuple(r)[1:] for r in correlations(df, ["constant", "empty", "single", "nan"], "y").collect()}
    assert found == {"constant": (10, None, None), "empty": (0, None, None), "single": (1, None, None), "nan": (0, None, None)}
