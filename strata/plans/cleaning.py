"""Cleaning jobs: fences and outliers of property measures, sparse rows, imputation,
recodes, and the train / validate / test splits of the property data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import col
from strata.operators.features import replace_values
from strata.operators.missing import drop_sparse_rows, fit_median
from strata.operators.outliers import detect_outliers, iqr_fences
from strata.operators.profile import shape
from strata.operators.split import feature_target_split, three_way_split
from strata.plans.property import (CLEAN_SEED, clean_impute_splits, exploration_splits, latest_transactions,
                                   prepared_features, properties)
from strata.plans.sqltext import clean_select, columns, no_nan
from strata.session import materialize

# Property measures whose interquartile fences are reported.
FENCE_COLUMNS = ("calculatedfinishedsquarefeet", "bedroomcnt", "bathroomcnt", "lotsizesquarefeet",
                 "taxvaluedollarcnt")


_MEASURES_LONG = " UNION ALL ".join(f"SELECT id, parcelid, '{c}' AS feature, {c} AS value FROM p" for c in FENCE_COLUMNS)
_FENCES_BODY = (
    f"p AS (SELECT {clean_select('properties_2017')} FROM properties_2017),\n"
    f"v AS ({_MEASURES_LONG}),\n"
    "q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,\n"
    "      quantile_cont(value, 0.75) AS q3 FROM v WHERE value IS NOT NULL GROUP BY feature),\n"
    "names AS (SELECT * FROM (VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(FENCE_COLUMNS))
    + ") AS names(feature, pos)),\n"
    "f AS (SELECT names.feature, names.pos, q1, median, q3, q1 - 1.5 * (q3 - q1) AS lower,\n"
    "      q3 + 1.5 * (q3 - q1) AS upper FROM names LEFT JOIN q USING (feature))\n"
)

# Reference SQL: exact interquartile fences of the five property measures.
PROPERTY_FENCES_SQL = "WITH " + _FENCES_BODY + "SELECT feature, q1, median, q3, lower, upper FROM f ORDER BY pos"

# Reference SQL: property values strictly outside their fences, once per column.
PROPERTY_OUTLIERS_SQL = ("WITH " + _FENCES_BODY + "SELECT v.id, v.parcelid, v.feature, v.value, f.lower, f.upper\n"
                         "FROM v JOIN f USING (feature) WHERE v.value < f.lower OR v.value > f.upper")

_FILLED = " + ".join(f"(CASE WHEN {n} IS NULL THEN 0 ELSE 1 END)" for n, _ in columns("properties_2017"))

# Reference SQL: property records with at least round(0.5 * 59) = 30 filled columns.
SPARSE_ROWS_SQL = (f"WITH p AS (SELECT {clean_select('properties_2017')} FROM properties_2017)\n"
                   f"SELECT * FROM p WHERE {_FILLED} >= 30")

# Reference SQL: lot sizes with gaps filled by the median lot size.
LOT_SIZE_MEDIAN_SQL = (
    f"WITH p AS (SELECT parcelid, {no_nan('lotsizesquarefeet')} AS lotsizesquarefeet FROM properties_2017)\n"
    "SELECT parcelid, coalesce(lotsizesquarefeet, (SELECT quantile_cont(lotsizesquarefeet, 0.5) FROM p))\n"
    "       AS lotsizesquarefeet FROM p")

# Reference SQL: unit counts of 2 and 3 recoded to 1.
UNIT_COUNT_SQL = (f"SELECT parcelid, CASE WHEN {no_nan('unitcnt')} IN (2, 3) THEN 1.0\n"
                  f"       ELSE {no_nan('unitcnt')} END AS unitcnt FROM properties_2017")


def property_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interquartile fences (k = 1.5) of five property measures."""
    return iqr_fences(properties(spark, tables_dir), FENCE_COLUMNS, k=1.5).to_frame(spark)


def approx_property_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fences from sketch quartiles within 0.001·n ranks of the exact ones; the fence
    arithmetic itself is exact on the returned quartiles."""
    f = iqr_fences(properties(spark, tables_dir), FENCE_COLUMNS, k=1.5, exact=False, rank_error=0.001)
    return f.to_frame(spark).select("feature", "q1", "q3", "lower", "upper")


def property_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every property value strictly outside its fence, once per offending column."""
    df = properties(spark, tables_dir)
    return detect_outliers(df, iqr_fences(df, FENCE_COLUMNS, k=1.5), ["id", "parcelid"])


def sparse_rows_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property records with at least half of their columns filled."""
    return drop_sparse_rows(properties(spark, tables_dir), 0.5)


def lot_size_median_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot sizes with gaps filled by the exact median lot size."""
    df = properties(spark, tables_dir).select("parcelid", "lotsizesquarefeet")
    return fit_median(df, ["lotsizesquarefeet"]).transform(df)


def unit_count_recoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit counts of 2 and 3 read as 1; other values unchanged."""
    df = properties(spark, tables_dir).select("parcelid", "unitcnt")
    return replace_values(df, "unitcnt", {2.0: 1.0, 3.0: 1.0})


def latest_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parcel's latest transaction assigned to train, validate or test (seed 123)."""
    parcels = materialize(latest_transactions(spark, tables_dir).select("parcelid"))
    return three_way_split(parcels, ["parcelid"], seed=CLEAN_SEED)


def latest_feature_target(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(features, target) parts of the split latest transactions, keyed by parcel."""
    df = three_way_split(latest_transactions(spark, tables_dir), ["parcelid"], seed=CLEAN_SEED)
    return feature_target_split(df, "logerror", ["parcelid"])


def latest_target_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target part: parcelid, split and logerror."""
    return latest_feature_target(spark, tables_dir)[1]


def cleaned_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_impute_splits(spark, tables_dir)


def cleaned_split_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the cleaned data, overall and per split."""
    return shape(clean_impute_splits(spark, tables_dir), "split").select(
        "split", F.col("rows").cast("long"), F.col("columns").cast("long"))


def features_for_testing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_features(spark, tables_dir)


def exploration_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration_splits(spark, tables_dir)

