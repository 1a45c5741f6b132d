"""Mall customer jobs: cached acquisition, outliers, prepared splits, segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import col
from strata.operators.cluster import fit_many, kmeans_fit, kmeans_fixed_start, silhouettes
from strata.operators.features import fit_minmax, fit_one_hot, minmax_scale_splits
from strata.operators.outliers import detect_outliers, iqr_fences, remove_outliers_sequential
from strata.operators.split import three_way_split
from strata.session import materialize, storage_root
from strata.sources.cache import cached_source
from strata.sources.tables import read_table, register_tables

MEASURES = ("age", "annual_income", "spending_score")
SEGMENT_FEATURES = ("annual_income", "spending_score")
# Starting centroids (annual_income, spending_score) of the fixed-start run, clusters 0 to 4.
FIXED_START = ((20.0, 20.0), (20.0, 80.0), (55.0, 50.0), (90.0, 20.0), (90.0, 80.0))
FIXED_STEPS = 10
SEGMENT_COUNTS = range(2, 11)
SPLIT_SEED = 123
SEED = 0
ALL_CUSTOMERS = "SELECT customer_id, gender, age, annual_income, spending_score FROM mall_customers"


# Reference SQL: every mall customer, unchanged.
ALL_CUSTOMERS_SQL = ALL_CUSTOMERS

_MALL_LONG = " UNION ALL ".join(f"SELECT customer_id, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM mall_customers"
                                for c in MEASURES)
# Reference SQL: customers strictly outside a measure's fences, once per measure.
MALL_OUTLIERS_SQL = (
    f"WITH v AS ({_MALL_LONG}),\n"
    "q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v\n"
    "      WHERE value IS NOT NULL GROUP BY feature),\n"
    "f AS (SELECT feature, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)\n"
    "SELECT v.customer_id, v.feature, v.value, f.lower, f.upper FROM v JOIN f USING (feature)\n"
    "WHERE v.value < f.lower OR v.value > f.upper")


def _trim_step(prev: str, name: str, column: str) -> str:
    return (f"f_{name} AS (SELECT quantile_cont({column}, 0.25) AS a, quantile_cont({column}, 0.75) AS b FROM {prev}),\n"
            f"s_{name} AS (SELECT {prev}.* FROM {prev}, f_{name}\n"
            f"      WHERE {column} > a - 1.5 * (b - a) AND {column} < b + 1.5 * (b - a))")


# Reference SQL: customers trimmed by age, then income, then score, refitting each time.
MALL_TRIMMED_SQL = ("WITH " + ",\n".join([_trim_step("mall_customers", "age", "age"),
                                          _trim_step("s_age", "income", "annual_income"),
                                          _trim_step("s_income", "score", "spending_score")])
                    + "\nSELECT * FROM s_score")


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mall_customers")


def cached_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All customers via the SQL catalog, through a saved copy keyed on source and query."""
    register_tables(spark, tables_dir, ["mall_customers"])
    return cached_source(spark, f"{storage_root(spark)}/cache", f"mall:{tables_dir.rstrip('/')}", ALL_CUSTOMERS)


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a measure strictly outside its fence, once per measure."""
    df = customers(spark, tables_dir)
    return detect_outliers(df, iqr_fences(df, MEASURES, k=1.5), ["customer_id"])


def trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers trimmed measure by measure with fences refitted on the survivors."""
    return remove_outliers_sequential(customers(spark, tables_dir), MEASURES, k=1.5)


def prepared_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split (seed 123), gender one-hot encoded with the first category dropped, and
    the measures min-max scaled, all fitted on train."""
    df = three_way_split(customers(spark, tables_dir), ["customer_id"], seed=SPLIT_SEED)
    train = df.where(col("split") == "train")
    encoded = fit_one_hot(train, ["gender"], drop_first=True, normalize=True).transform(df)
    scaled = minmax_scale_splits(encoded, MEASURES)
    order = ["customer_id", "gender", "age", "annual_income", "spending_score"]
    extra = [c for c in scaled.columns if c.startswith("gender_")]
    return scaled.select(*order, *extra, *[f"{m}_scaled" for m in MEASURES], "split")


def income_spending_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five segments by income and spending score, numbered by ascending centroid
    income; a customer missing either gets no segment."""
    df = customers(spark, tables_dir)
    model = kmeans_fit(df, SEGMENT_FEATURES, 5, seed=SEED)
    return model.assign(df.select("customer_id", *SEGMENT_FEATURES))


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mean income, spending score and age, and share of women of each of the five
    segments, so that marketing can address them."""
    df = customers(spark, tables_dir).where(col("annual_income").isNotNull() & col("spending_score").isNotNull())
    model = kmeans_fit(df, SEGMENT_FEATURES, 5, seed=SEED)
    gender = F.lower(F.regexp_replace("gender", r"^\s+|\s+$", ""))
    return model.assign(df, "cluster").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("annual_income").alias("mean_income"),
        F.avg("spending_score").alias("mean_score"), F.avg("age").alias("mean_age"),
        F.avg((gender == "female").cast("int")).alias("female_share"))


def segment_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many income-and-spending segments there really are: two to ten clusters of the trimmed
    customers compared by mean silhouette, one row per cluster."""
    df = materialize(trimmed(spark, tables_dir).select(*SEGMENT_FEATURES))
    distinct = df.dropna().distinct().limit(max(SEGMENT_COUNTS)).count()
    models = fit_many(df, SEGMENT_FEATURES, [(k, SEED) for k in SEGMENT_COUNTS if k <= distinct])
    scored = list(zip(models, silhouettes(df, models)))
    # Silhouettes that differ by rounding only are ties, and the smallest count wins them.
    highest = max((score for _, (score, _) in scored), default=0.0)
    best = next((len(model.centroids) for model, (score, _) in scored if score >= highest - 1e-12), None)
    rows = [(len(model.centroids), j, *map(float, centre), sizes[j], score, len(model.centroids) == best)
            for model, (score, sizes) in scored for j, centre in enumerate(model.centroids)]
    return spark.createDataFrame(rows, "k int, cluster int, income_center double, score_center double, rows bigint, "
                                       "silhouette double, chosen boolean")


def fixed_start_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten Lloyd steps from fixed centroids: final centroids, rows and SSE per cluster."""
    result, per_cluster = kmeans_fixed_start(customers(spark, tables_dir), SEGMENT_FEATURES, FIXED_START,
                                             FIXED_STEPS)
    rows = [(j, float(result.centroids[j][0]), float(result.centroids[j][1]), int(n), float(sse or 0.0))
            for j, n, sse in per_cluster]
    return spark.createDataFrame(rows, "cluster int, income_center double, score_center double, rows bigint, "
                                       "sse double")


def scaling_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-cluster k-means on raw and on min-max-scaled (age, income), compared as
    counts per (raw cluster, scaled cluster)."""
    features = ("age", "annual_income")
    df = customers(spark, tables_dir).where(col("age").isNotNull() & col("annual_income").isNotNull()).select(
        "customer_id", *features)
    raw = kmeans_fit(df, features, 2, seed=SEED)
    scaled_df = fit_minmax(df, features).transform(df, suffix=None)
    scaled = kmeans_fit(scaled_df, features, 2, seed=SEED)
    both = raw.assign(df, "raw_cluster").join(
        scaled.assign(scaled_df, "scaled_cluster").select("customer_id", "scaled_cluster"), "customer_id")
    return both.groupBy("raw_cluster", "scaled_cluster").agg(F.count(F.lit(1)).alias("rows"))
