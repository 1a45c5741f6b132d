"""Flower measurement jobs: cached acquisition, clustering, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.cluster import cluster_vs_label, kmeans_elbow, kmeans_fit
from strata.operators.features import minmax_scale
from strata.plans.sqltext import no_nan
from strata.session import storage_root
from strata.sources.cache import cached_source
from strata.sources.tables import read_table, register_tables

MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
TWO_FEATURES = ("petal_width", "sepal_width")
THREE_FEATURES = ("petal_width", "sepal_width", "petal_length")
SEED = 0
MEASUREMENTS_WITH_SPECIES = """
SELECT m.measurement_id, m.species_id, s.species_name,
       m.sepal_length, m.sepal_width, m.petal_length, m.petal_width
FROM measurements m JOIN species s ON m.species_id = s.species_id
"""


# Reference SQL: measurements with their species name.
MEASUREMENTS_WITH_SPECIES_SQL = MEASUREMENTS_WITH_SPECIES

# Reference SQL: the four measures min-max scaled over the whole table.
SCALED_MEASUREMENTS_SQL = (
    "WITH m AS (SELECT measurement_id, species_id, " + ", ".join(
        f"{no_nan(c)} AS {c}" for c in MEASURES) + " FROM measurements),\n"
    "r AS (SELECT " + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in MEASURES) + " FROM m)\n"
    "SELECT measurement_id, species_id, " + ", ".join(
        f"({c} - lo_{c}) / CASE WHEN hi_{c} = lo_{c} THEN 1 ELSE hi_{c} - lo_{c} END AS {c}" for c in MEASURES)
    + "\nFROM m, r")


def cached_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements with their species name (unknown or missing species dropped),
    through a saved copy of the joined rows."""
    register_tables(spark, tables_dir, ["measurements", "species"])
    return cached_source(spark, f"{storage_root(spark)}/cache", f"iris:{tables_dir.rstrip('/')}",
                         MEASUREMENTS_WITH_SPECIES)


def two_feature_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three clusters by petal width and sepal width, numbered by ascending centroid
    petal width; a missing feature gives no cluster."""
    df = cached_measurements(spark, tables_dir)
    model = kmeans_fit(df, TWO_FEATURES, 3, seed=SEED)
    return model.assign(df.select("measurement_id", "species_name", *TWO_FEATURES))


def three_feature_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six clusters by petal width, sepal width and petal length."""
    df = cached_measurements(spark, tables_dir)
    model = kmeans_fit(df, THREE_FEATURES, 6, seed=SEED)
    return model.assign(df.select("measurement_id", *THREE_FEATURES))


def elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2..10 on petal width and sepal width."""
    rows = kmeans_elbow(cached_measurements(spark, tables_dir), TWO_FEATURES, range(2, 11), seed=SEED)
    return spark.createDataFrame([(k, float(c)) for k, c in rows], "k int, inertia double")


def cluster_species_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements per (cluster, species) for the three two-feature clusters."""
    return cluster_vs_label(two_feature_clusters(spark, tables_dir), "cluster", "species_name")


def scaled_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four measures min-max scaled over the whole table, replacing the values."""
    return minmax_scale(read_table(spark, tables_dir, "measurements"), MEASURES)

