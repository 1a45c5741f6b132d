"""Jobs on the sample tables: reference SQL where the data determines the result,
and the stated invariants elsewhere."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators.relational import latest_per_key
from strata.operators.split import split_sizes
from strata.plans import (acquire, cleaning, geo, iris, mall, profiling, property, streams, testing,
                          transactions, valuation)
from strata.plans.oracle import reference_sql
from strata.sources.tables import read_table
from tests.compare import duckdb_rows, same_rows

JOBS = {
    "property_star_acquire": acquire.star_acquire,
    "property_csv_export": acquire.star_csv_export,
    "property_cached_acquire": acquire.cached_star_acquire,
    "property_cache_refresh": acquire.refresh_star_acquire,
    "property_prepare_features": cleaning.features_for_testing,
    "property_column_nulls": profiling.column_nulls,
    "property_row_nulls": profiling.row_nulls,
    "quantitative_columns": profiling.quantitative_columns,
    "iqr_fences": cleaning.property_fences,
    "property_outlier_report": cleaning.property_outlier_report,
    "drop_sparse_rows": cleaning.sparse_rows_dropped,
    "impute_median": cleaning.lot_size_median_filled,
    "unitcnt_recode": cleaning.unit_count_recoded,
    "mall_cached_acquire": mall.cached_customers,
    "mall_outlier_report": mall.outlier_report,
    "mall_remove_outliers": mall.trimmed,
    "iris_cached_acquire": iris.cached_measurements,
    "minmax_scale_table": iris.scaled_measurements,
    "logerror_quantiles": transactions.logerror_quantiles,
    "transactions_sorted_head": transactions.earliest_transactions,
    "transactions_quality_report": transactions.quality_report,
    "parcel_resale_logerror": transactions.resale_logerror,
    "zip_earlier_logerror": valuation.zip_earlier_logerror,
    "county_logerror_summary": testing.county_summary,
    "county_logerror_box_stats": testing.county_box_stats,
}


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, sf001, name):
    names, rows = duckdb_rows(sf001, reference_sql()[name])
    df = JOBS[name](spark, sf001)
    assert df.columns == names
    assert same_rows([tuple(r) for r in df.collect()], rows) is None


def test_latest_transactions_one_per_parcel(spark, sf001):
    df = acquire.latest_per_parcel(spark, sf001)
    star = acquire.star_acquire(spark, sf001)
    assert df.count() == star.select("parcelid").distinct().count() == df.select("parcelid").distinct().count()
    assert len(set(df.columns)) == len(df.columns)
    # The kept row is one of the parcel's latest rows.
    best = star.groupBy("parcelid").agg(F.max(F.coalesce("transactiondate", F.lit("9999-12-31").cast("date"))).alias("m"))
    joined = df.join(best, "parcelid")
    assert joined.where(F.coalesce("transactiondate", F.lit("9999-12-31").cast("date")) != F.col("m")).count() == 0


def test_clean_impute_splits(spark, sf001):
    df = cleaning.cleaned_splits(spark, sf001)
    n = df.count()
    sizes = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    assert (sizes["train"], sizes["validate"], sizes["test"]) == split_sizes(n)
    assert df.select("parcelid").distinct().count() == n
    for c in ("calculatedbathnbr", "fullbathcnt", "regionidzip", "yearbuilt", "lotsizesquarefeet", "taxamount"):
        if c in df.columns:
            assert df.where(F.col(c).isNull()).count() == 0
    shapes = {r.split: (r.rows, r.columns) for r in cleaning.cleaned_split_shapes(spark, sf001).collect()}
    assert shapes["all"] == (n, len(df.columns) - 1)


def test_cleaning_saves_sparse_columns_only_once(spark, sf0001, monkeypatch):
    saved, save = [], property.materialize
    monkeypatch.setattr(property, "materialize", lambda df: saved.append(df.columns) or save(df))
    assert cleaning.cleaned_splits(spark, sf0001).count() > 0
    assert ["storytypeid" in columns for columns in saved] == [True, False]


def test_exploration_splits_drop_rows_outside_train_fences(spark, sf001, monkeypatch):
    untrimmed = []
    trim = property.remove_outliers_fitted
    monkeypatch.setattr(property, "remove_outliers_fitted", lambda df, fences: untrimmed.append(df) or trim(df, fences))
    out = cleaning.exploration_data(spark, sf001).toPandas()
    before = untrimmed[0].toPandas()
    train = before[before.split == "train"]
    inside = np.ones(len(before), bool)
    for c in before.select_dtypes("number").columns:
        if c == "id" or "regionid" in c or "census" in c or before[c].nunique() <= 10:
            continue
        low, high = train[c].quantile([0.25, 0.75])
        inside &= before[c].between(low - 1.5 * (high - low), high + 1.5 * (high - low))
    assert 0 < inside.sum() < len(before)
    assert sorted(out.id) == sorted(before.id[inside]) and not out.isna().any(axis=None)


def test_kept_centroids_label_other_places(spark, sf0001):
    labelled = geo.geo_kmeans(spark, sf0001)
    again = geo.label_places(labelled.drop("cluster"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, labelled.collect()))


def test_log_error_by_month_equals_pandas(spark, sf0001):
    sales = transactions.transactions(spark, sf0001).toPandas()
    month = pd.to_datetime(sales.transactiondate).dt.to_period("M").dt.to_timestamp()
    groups = {None if pd.isna(m) else m.date(): g.logerror for m, g in sales.groupby(month, dropna=False)}
    found = {r.month: tuple(r)[1:] for r in transactions.logerror_by_month(spark, sf0001).collect()}
    assert set(found) == set(groups)
    for m, x in groups.items():
        assert found[m] == pytest.approx((len(x), x.mean(), *x.quantile([0.25, 0.5, 0.75])))


def test_latest_split_sizes(spark, sf001):
    df = cleaning.latest_split(spark, sf001)
    n = df.count()
    sizes = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    assert (sizes["train"], sizes["validate"], sizes["test"]) == split_sizes(n)
    target = cleaning.latest_target_part(spark, sf001)
    assert target.count() == n and target.columns == ["parcelid", "split", "logerror"]


def test_stream_equals_batch_latest(spark, sf001):
    got = streams.stream_latest_transactions(spark, sf001)
    want = latest_per_key(read_table(spark, sf001, "predictions_2017"), ["parcelid"], "transactiondate")
    assert got.count() == want.count()
    dates = want.select("parcelid", F.col("transactiondate").alias("d"))
    assert got.join(dates, "parcelid").where(~F.col("transactiondate").eqNullSafe(F.col("d"))).count() == 0


def test_mall_prepared_splits(spark, sf001):
    df = mall.prepared_splits(spark, sf001)
    train = df.where("split = 'train'")
    for c in ("age", "annual_income", "spending_score"):
        lo, hi = train.agg(F.min(f"{c}_scaled"), F.max(f"{c}_scaled")).first()
        assert lo == pytest.approx(0.0) and hi == pytest.approx(1.0)
    assert df.columns[5] == "gender_male"
    assert set(r.gender_male for r in df.collect()) <= {0, 1}


def test_geo_clusters_form_a_local_optimum(spark, sf001):
    df = geo.geo_kmeans(spark, sf001)
    pts = np.array([(r.longitude, r.latitude) for r in df.collect()])
    labels = np.array([r.cluster for r in df.collect()])
    centres = np.array([pts[labels == j].mean(axis=0) for j in range(4)])
    d = ((pts[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert (d.argmin(axis=1) == labels).all()
    assert list(centres[:, 0]) == sorted(centres[:, 0])


def test_elbow_inertia_falls_with_k(spark, sf001):
    rows = iris.elbow(spark, sf001).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(2, 11))
    assert rows[-1].inertia < rows[0].inertia


def test_hypothesis_jobs_are_well_formed(spark, sf001):
    tests = {r.test: r for r in testing.county_tests(spark, sf001).collect()}
    assert set(tests) == {"anova", "levene"} and 0 <= tests["anova"].p_value <= 1
    mw = testing.hottub_mann_whitney(spark, sf001).first()
    assert mw.u is None or 0 <= mw.u <= mw.n_1 * mw.n_0
    zips = testing.zip_vs_overall(spark, sf001)
    assert zips.where("significant and p_value >= 0.05").count() == 0


def test_zip_levene_screen_matches_direct_computation(spark, sf001):
    from tests.test_stat_tests import _brown_forsythe
    rows = testing.with_zip_and_logerror(spark, sf001).select("regionidzip", "logerror").toPandas()
    groups = [g.logerror.to_numpy() for _, g in rows.groupby("regionidzip") if len(g) >= testing.ZIP_MIN_SALES]
    got = testing.zip_levene_screen(spark, sf001).collect()
    assert len(got) == 1
    r = got[0]
    if len(groups) < 2:
        assert r.statistic is None
        return
    stat, df1, df2 = _brown_forsythe(groups)
    assert (r.zips, r.sales, r.df1, r.df2) == (len(groups), sum(map(len, groups)), df1, df2)
    assert r.statistic == pytest.approx(stat, rel=1e-9)
    assert 0 <= r.p_value <= 1 and r.significant == (r.p_value < 0.05)


def test_approximate_jobs_meet_their_bounds(spark, sf001):
    vals = np.sort(np.array([r.logerror for r in read_table(spark, sf001, "predictions_2017").collect()]))
    n = len(vals)
    for r in transactions.approx_logerror_quantiles(spark, sf001).collect():
        assert np.sum(vals < r.value) <= (r.p + 0.001) * n
        assert np.sum(vals <= r.value) >= (r.p - 0.001) * n
    star = acquire.star_acquire(spark, sf001)
    approx = {r.feature: r.approx_distinct for r in profiling.approx_distinct_counts(spark, sf001).collect()}
    for c in ("parcelid", "logerror", "propertyzoningdesc", "storydesc"):
        exact = star.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert math.isclose(approx[c], exact, rel_tol=0.05) if exact else approx[c] == 0


def test_resale_summary_counts_each_home_once(spark):
    rows = [(1, 7, "2017-01-01", 0.1), (2, 7, "2017-02-01", 0.3), (3, 7, None, 0.5), (3, 7, None, 0.5),
            (4, 8, "2017-03-01", 0.2), (5, 8, "2017-03-01", 0.1), (6, 9, "2017-03-01", 0.4)]
    sales = spark.createDataFrame(rows, "id bigint, parcelid bigint, day string, logerror double").withColumn(
        "transactiondate", F.to_date("day"))
    found = transactions.resales(sales)
    assert sorted((r.id, r.first_id) for r in found.collect()) == [(2, 1), (3, 1), (5, 4)]
    homes, difference = transactions.resale_summary(found).first()
    assert homes == 2 and difference == pytest.approx((0.3 - 0.1) / 2)


def test_grid_by_cluster_follows_nearest_centroids(spark, sf0001):
    cells = geo.geo_grid_by_cluster(spark, sf0001).collect()
    centroids = [c[1:] for c in sorted({(r.cluster, r.centroid_longitude, r.centroid_latitude) for r in cells})]
    points = cleaning.cleaned_splits(spark, sf0001).select("longitude", "latitude").toPandas().to_numpy(float)
    nearest = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2).argmin(axis=1)
    counts = np.zeros(len(centroids), int)
    for r in cells:
        counts[r.cluster] += r.rows
    assert counts.tolist() == np.bincount(nearest, minlength=len(centroids)).tolist()
    assert np.allclose(centroids, [points[nearest == j].mean(axis=0) for j in range(len(centroids))])


def test_segment_profile_describes_all_rows_of_each_segment(spark, sf001):
    people = mall.customers(spark, sf001).toPandas().dropna(subset=["annual_income", "spending_score"])
    found = mall.segment_profile(spark, sf001).toPandas().sort_values("cluster")
    centroids = found[["mean_income", "mean_score"]].to_numpy(float)
    points = people[["annual_income", "spending_score"]].to_numpy(float)
    people["cluster"] = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    people["female"] = people["gender"].str.strip().str.lower().eq("female").where(people["gender"].notna()).astype(float)
    want = people.groupby("cluster").agg(n=("customer_id", "size"), age=("age", "mean"), female=("female", "mean"))
    assert found["customers"].tolist() == want["n"].tolist()
    assert np.allclose(found[["mean_age", "female_share"]].to_numpy(float), want[["age", "female"]].to_numpy(float))
