"""Geographic k-means of the cleaned properties: elbow, labels, restarts, grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cluster import kmeans_elbow, kmeans_fit, nearest_centroid
from strata.operators.distributions import scatter_grid
from strata.operators.stat_tests import anova_oneway
from strata.plans.property import clean_impute_splits
from strata.session import keep_table, kept_table, materialize

GEO_FEATURES = ("longitude", "latitude")
GEO_K = 4
SEED = 0


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(clean_impute_splits(spark, tables_dir).select("parcelid", "logerror", *GEO_FEATURES))


def geo_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2..11 on unscaled longitude and latitude."""
    df = _cleaned(spark, tables_dir)
    rows = kmeans_elbow(df, GEO_FEATURES, range(2, 12), seed=SEED)
    return spark.createDataFrame([(k, float(c)) for k, c in rows], "k int, inertia double")


def geo_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four geographic clusters, numbered by ascending centroid longitude.  The centroids are kept as
    table ``geo_centroids``, so that ``label_places`` can label other rows."""
    df = _cleaned(spark, tables_dir)
    model = kmeans_fit(df, GEO_FEATURES, GEO_K, seed=SEED)
    keep_table(spark.createDataFrame([(j, float(x), float(y)) for j, (x, y) in enumerate(model.centroids)],
                                     "cluster int, longitude double, latitude double"), "geo_centroids")
    return model.assign(df.select("parcelid", *GEO_FEATURES))


def label_places(df: DataFrame) -> DataFrame:
    """``df`` (with longitude and latitude) with the cluster of the centroids fitted last."""
    centroids = kept_table(df.sparkSession, "geo_centroids").orderBy("cluster").collect()
    return df.withColumn("cluster", nearest_centroid(GEO_FEATURES, [r[1:] for r in centroids]))


def geo_cluster_anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of log error across the four geographic clusters."""
    df = _cleaned(spark, tables_dir)
    model = kmeans_fit(df, GEO_FEATURES, GEO_K, seed=SEED)
    labelled = model.assign(df)
    return anova_oneway(labelled, "logerror", "cluster").select(
        F.lit("anova").alias("test"), F.lit(GEO_K).alias("k"), "*",
        F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("reject"))


def geo_best_of_restarts(spark: SparkSession, tables_dir: str, restarts: int = 5) -> DataFrame:
    """The lowest-cost of several seeded k = 4 fits: one row per cluster with its
    centroid, row count and the solution's total cost."""
    df = _cleaned(spark, tables_dir)
    model = kmeans_fit(df, GEO_FEATURES, GEO_K, seed=SEED, restarts=restarts)
    cluster = nearest_centroid(GEO_FEATURES, model.centroids)
    counts = {r[0]: r[1] for r in df.groupBy(cluster.alias("c")).count().collect()}
    rows = [(j, float(c[0]), float(c[1]), int(counts.get(j, 0)), float(model.cost), restarts)
            for j, c in enumerate(model.centroids)]
    return spark.createDataFrame(rows, "cluster int, longitude double, latitude double, rows bigint, "
                                       "cost double, restarts int")


def geo_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned properties counted on a 20 × 20 longitude-latitude grid."""
    return scatter_grid(clean_impute_splits(spark, tables_dir), "longitude", "latitude", bins=20)


def geo_grid_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same grid counted per geographic cluster, with each cluster's centroid: the
    table behind a map coloured by cluster."""
    df = _cleaned(spark, tables_dir)
    model = kmeans_fit(df, GEO_FEATURES, GEO_K, seed=SEED)
    cells = scatter_grid(model.assign(df, "cluster"), "longitude", "latitude", bins=20, hue="cluster")
    centroids = spark.createDataFrame([(j, float(x), float(y)) for j, (x, y) in enumerate(model.centroids)],
                                      "cluster int, centroid_longitude double, centroid_latitude double")
    return cells.withColumn("cluster", F.col("cluster").cast("int")).join(F.broadcast(centroids), "cluster").select(
        "x_bin", "y_bin", "cluster", "rows", "centroid_longitude", "centroid_latitude")
