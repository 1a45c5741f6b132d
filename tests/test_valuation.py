"""Valuation jobs against pandas and NumPy over the same inputs."""

import numpy as np
import pandas as pd
import pytest

from strata.operators.stat_tests import false_discovery
from strata.plans import mall, property, testing, valuation
from strata.session import kept_table, materialize
from tests.compare import duckdb_rows, same_rows


@pytest.fixture(scope="module")
def cleaned(spark, sf0001):
    return materialize(property.clean_impute_splits(spark, sf0001))


@pytest.fixture(scope="module")
def prepared(spark, sf0001):
    return materialize(property.prepared_features(spark, sf0001))


def test_prediction_leaves_no_trend_on_train(spark, sf0001, cleaned, monkeypatch):
    monkeypatch.setattr(valuation, "clean_impute_splits", lambda *_: cleaned)
    found = valuation.logerror_prediction(spark, sf0001).toPandas()
    homes = pd.read_parquet(f"{sf0001}/properties_2017.parquet").merge(
        pd.read_parquet(f"{sf0001}/propertylandusetype.parquet"), on="propertylandusetypeid")
    homes = homes[homes.propertylandusedesc.isin(property.HOME_TYPES)]
    assert sorted(found.id) == sorted(homes.id) and found.predicted_logerror.notna().all()
    features = list(valuation.MODEL_FEATURES)
    table = found.merge(homes[["id", *features]], on="id")
    train = table[table.split == "train"]
    filled = table[features].fillna(train[features].mean())
    full = np.column_stack([np.ones(len(train)), filled[table.split == "train"]])
    size = np.abs(full).max(axis=0)
    want = np.linalg.lstsq(full / size, train.logerror, rcond=None)[0] / size
    assert table.predicted_logerror.to_numpy() == pytest.approx(np.column_stack([np.ones(len(table)), filled]) @ want, abs=1e-9)
    left = (train.logerror - train.predicted_logerror).to_numpy()
    assert np.abs(left @ full).max() < 1e-9 * np.abs(left @ np.abs(full)).max() + 1e-6
    errors = {r.split: r for r in kept_table(spark, "logerror_prediction_errors").collect()}
    assert errors["train"].rmse == pytest.approx(np.sqrt(np.mean(left ** 2)))
    assert errors["train"].train_mean_rmse == pytest.approx(train.logerror.std(ddof=0))
    sold = {r.parcelid: (r.split, r.logerror) for r in cleaned.collect()}
    assert {r.parcelid: (r.split, r.logerror) for r in found.itertuples() if isinstance(r.split, str)} == sold


def test_model_selection_compares_all_subsets(spark, sf0001, cleaned, monkeypatch):
    monkeypatch.setattr(valuation, "clean_impute_splits", lambda *_: cleaned)
    found = {r.features: r for r in valuation.logerror_model_selection(spark, sf0001).collect()}
    table = cleaned.toPandas()
    parts = {s: table[table.split == s] for s in ("train", "validate", "test")}
    assert len(found) == 64
    for features, row in found.items():
        names = [f for f in features.split(",") if f]
        full = {s: np.column_stack([np.ones(len(p)), p[names]]) for s, p in parts.items()}
        size = np.abs(full["train"]).max(axis=0)
        want = np.linalg.lstsq(full["train"] / size, parts["train"].logerror, rcond=None)[0] / size
        rmse = {s: np.sqrt(np.mean((parts[s].logerror - full[s] @ want) ** 2)) for s in parts}
        assert (row.train_rmse, row.validate_rmse) == pytest.approx((rmse["train"], rmse["validate"]), rel=1e-7)
        assert row.test_rmse == (pytest.approx(rmse["test"], rel=1e-7) if row.chosen or not names else None)
    chosen, = [r for r in found.values() if r.chosen]
    assert chosen.validate_rmse == min(r.validate_rmse for r in found.values())


def test_joint_effects_equal_numpy(spark, sf0001, prepared, monkeypatch):
    monkeypatch.setattr(valuation, "prepared_features", lambda *_: prepared)
    found = {r.term: r for r in valuation.amenity_joint_effects(spark, sf0001).collect()}
    table = prepared.toPandas().dropna(subset=["fips", "logerror"])
    counties = sorted(table.fips.unique())
    full = np.column_stack([np.ones(len(table)), table[list(valuation.AMENITIES)].astype(float),
                            *[(table.fips == c).astype(float) for c in counties[1:]]])
    want = np.linalg.lstsq(full, table.logerror, rcond=None)[0]
    left = table.logerror - full @ want
    errors = np.sqrt(left @ left / (len(table) - full.shape[1]) * np.diag(np.linalg.inv(full.T @ full)))
    terms = ["intercept", *valuation.AMENITIES, *[f"fips_{int(c)}" for c in counties[1:]]]
    assert set(found) == set(terms)
    for term, effect, error in zip(terms, want, errors):
        row = found[term]
        assert (row.effect, row.std_error, row.t) == pytest.approx((effect, error, effect / error), rel=1e-6)
        assert 0 <= row.p_value <= 1 and row.reject == (row.p_value < 0.05)
    monkeypatch.setattr(valuation, "prepared_features", lambda *_: prepared.limit(0))
    assert {tuple(r)[1:] for r in valuation.amenity_joint_effects(spark, sf0001).collect()} == {(None,) * 4 + (False,)}


def test_feature_correlations_equal_pandas(spark, sf0001, prepared, monkeypatch):
    monkeypatch.setattr(valuation, "prepared_features", lambda *_: prepared)
    found = valuation.feature_correlations(spark, sf0001).collect()
    table = prepared.toPandas()
    assert len(found) > 8 and "logerror" not in {r.feature for r in found}
    for row in found:
        both = table[[row.feature, "logerror"]].dropna()
        assert row.n == len(both)
        if both[row.feature].nunique() > 1:
            assert row.pearson == pytest.approx(both[row.feature].corr(both.logerror), abs=1e-9)
            assert row.spearman == pytest.approx(both[row.feature].rank().corr(both.logerror.rank()), abs=1e-9)


def test_nearby_sales_equal_a_comparison_of_all_pairs(spark, sf0001, monkeypatch):
    sold = materialize(property.latest_transactions(spark, sf0001))
    monkeypatch.setattr(valuation, "latest_transactions", lambda *_: sold)
    found = {r.parcelid: r for r in valuation.nearby_sales_logerror(spark, sf0001).collect()}
    table = sold.select("parcelid", "logerror", "longitude", "latitude").toPandas()
    places = table[["longitude", "latitude"]].to_numpy()
    assert len(found) == len(table)
    for i, parcel in enumerate(table.parcelid):
        apart = np.sqrt(((places - places[i]) ** 2).sum(axis=1))
        near = [j for j in np.lexsort((table.parcelid, apart)) if j != i][:10]
        row = found[parcel]
        assert (row.neighbours, row.radius) == (10, pytest.approx(apart[near[-1]]))
        assert row.neighbour_logerror == pytest.approx(table.logerror.iloc[near].mean(), abs=1e-12)


def test_region_codes_come_from_the_nearest_donor(spark, sf0001, tmp_path):
    filled = str(tmp_path / "filled")
    found = {(r.id, r.feature): r for r in valuation.region_codes_from_nearest(spark, sf0001, filled).collect()}
    table = pd.read_parquet(f"{sf0001}/properties_2017.parquet")
    gaps = 0
    for feature in ("regionidzip", "regionidcity"):
        donors = table[table[feature].notna() & table.latitude.notna() & table.longitude.notna()]
        for home in table[table[feature].isna()].itertuples():
            gaps += 1
            row = found[home.id, feature]
            if np.isnan(home.latitude) or np.isnan(home.longitude):
                assert (row.value, row.donor_id, row.distance) == (None, None, None)
                continue
            apart = np.hypot(donors.longitude - home.longitude, donors.latitude - home.latitude).to_numpy()
            best = np.lexsort((donors.id, apart))[0]
            assert (row.value, row.donor_id) == (donors[feature].iloc[best], donors.id.iloc[best])
            assert row.distance == pytest.approx(apart[best])
    assert gaps == len(found)
    whole = spark.read.parquet(filled)
    assert whole.count() == len(table)
    assert whole.where("regionidzip is null").count() == sum(r.feature == "regionidzip" and r.value is None for r in found.values())


def test_earlier_sales_equal_reference_sql(spark, sf0001):
    got = valuation.zip_earlier_logerror(spark, sf0001)
    names, want = duckdb_rows(sf0001, valuation.EARLIER_SALES_SQL)
    assert names == got.columns
    assert same_rows([tuple(r) for r in got.collect()], want) is None


def test_false_discovery_adjustment(spark, sf0001):
    p = [0.01, 0.04, None, 0.03, 0.04, 0.9, 0.005, 1.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(p)], "i int, p_value double")
    got = {r.i: r.adjusted_p for r in false_discovery(df).collect()}
    known = [v for v in p if v is not None]
    for i, v in enumerate(p):
        want = None if v is None else min(len(known) * q / sum(x <= q for x in known) for q in known if q >= v)
        assert got[i] == (want if want is None else pytest.approx(want))
    zips = testing.zip_false_discovery(spark, sf0001).collect()
    assert all(r.p_value is None and not r.differs or r.p_value <= r.adjusted_p <= 1 for r in zips)


def test_segment_count_picks_the_best_silhouette(spark, sf0001):
    rows = mall.segment_count(spark, sf0001).collect()
    total = mall.trimmed(spark, sf0001).dropna(subset=["annual_income", "spending_score"]).count()
    scores = {r.k: r.silhouette for r in rows}
    assert sorted(scores) == list(range(2, 11))
    assert {r.k for r in rows if r.chosen} == {max(scores, key=scores.get)}
    for k in scores:
        mine = sorted((r for r in rows if r.k == k), key=lambda r: r.cluster)
        assert len(mine) == k and sum(r.rows for r in mine) == total and min(r.rows for r in mine) > 0
        assert [r.income_center for r in mine] == sorted(r.income_center for r in mine)
