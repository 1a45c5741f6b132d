"""Profiles of the property data: nulls, schema, summaries, value counts, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import profile
from strata.operators.columns import columns_by_type
from strata.operators.distributions import histogram
from strata.operators.ranking import approx_quantile_table
from strata.session import materialize
from strata.plans.property import (home_type_trimmed, latest_transactions, prepared_features, property_star,
                                   sparse_removed, with_zip_and_logerror)

SPARSE_THRESHOLDS = (0.30, 0.50, 0.60, 0.98)


def _star_with(select: str) -> str:
    from strata.plans.acquire import JOINED_TRANSACTIONS_SQL

    return f"WITH star AS ({JOINED_TRANSACTIONS_SQL})\n{select}"


def _column_nulls_sql() -> str:
    from strata.plans.property import star_columns

    parts = [f"SELECT '{c}' AS feature, {i} AS pos, count(*) - count({c}) AS null_count, count(*) AS n FROM star"
             for i, c in enumerate(star_columns())]
    return _star_with("SELECT feature, CAST(null_count AS BIGINT) AS null_count, null_count / n AS null_fraction\n"
                      "FROM (" + " UNION ALL ".join(parts) + ") ORDER BY pos")


def _row_nulls_sql() -> str:
    from strata.plans.property import star_columns

    cols = star_columns()
    count = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in cols)
    return _star_with(f"SELECT id, parcelid, CAST({count} AS INTEGER) AS null_count,\n"
                      f"       ({count}) / {float(len(cols))} AS null_fraction FROM star")


def _quantitative_sql() -> str:
    from strata.plans.acquire import JOINED_TRANSACTIONS_SQL
    from strata.plans.property import FLAGS, REDUNDANT, prepared_sql, star_columns
    from strata.sources.schemas import SCHEMAS

    numeric = set()
    for table in ("predictions_2017", "properties_2017"):
        numeric |= {p.strip().split(" ")[0] for p in SCHEMAS[table].split(",")
                    if p.strip().split(" ")[1] in ("bigint", "double", "int")}
    kept = [c for c in star_columns() if c != "parcelid" and "typeid" not in c and c not in REDUNDANT]
    candidates = [c for c in kept + list(FLAGS) if (c in numeric or c in FLAGS) and c != "id"
                  and "regionid" not in c and "census" not in c]
    parts = [f"SELECT '{c}' AS feature, count(DISTINCT {c}) + max(CAST({c} IS NULL AS INTEGER)) AS d FROM prepared"
             for c in candidates]
    return (f"WITH prepared AS ({prepared_sql(JOINED_TRANSACTIONS_SQL)})\n"
            "SELECT feature, CAST(d AS BIGINT) AS distinct_values FROM (" + " UNION ALL ".join(parts)
            + ") WHERE d > 10")


# Reference SQL: missing values per joined column.
COLUMN_NULLS_SQL = _column_nulls_sql()
# Reference SQL: missing columns per joined transaction.
ROW_NULLS_SQL = _row_nulls_sql()
# Reference SQL: quantitative prepared-feature columns.
QUANTITATIVE_SQL = _quantitative_sql()


def column_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and fraction per column of the joined transactions."""
    return profile.column_nulls(property_star(spark, tables_dir))


def row_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-column count and fraction per joined transaction."""
    return profile.row_nulls(property_star(spark, tables_dir), ["id", "parcelid"])


def sparse_column_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of columns above each missing-fraction threshold, after the home-type
    filter and size trimming."""
    return profile.sparse_column_share(home_type_trimmed(spark, tables_dir), SPARSE_THRESHOLDS)


def remaining_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that still have gaps once sparse columns and rows are gone."""
    return profile.remaining_nulls(sparse_removed(spark, tables_dir))


def schema_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.schema_info(property_star(spark, tables_dir))


def column_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each joined column as categorical (string), numeric or other."""
    return columns_by_type(property_star(spark, tables_dir))


def quantitative_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric prepared-feature columns with more than ten distinct values, region
    and census codes excluded."""
    return profile.quantitative_columns(prepared_features(spark, tables_dir), exclude=["id"])


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of every numeric column; the latest transactions are staged once,
    since the moments and the quartiles each read them."""
    return profile.describe_numeric(materialize(latest_transactions(spark, tables_dir)))


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_categorical(latest_transactions(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(latest_transactions(spark, tables_dir))


def landuse_frequency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the land-use category counts are distributed, to pick a rarity cut-off."""
    return profile.frequency_summary(latest_transactions(spark, tables_dir), "propertylandusedesc")


def zip_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_values(latest_transactions(spark, tables_dir), "regionidzip")


def histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins for every numeric column of the latest transactions."""
    return histogram(latest_transactions(spark, tables_dir), bins=10)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_counts(property_star(spark, tables_dir), rsd=0.01)


def approx_zip_logerror_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median log error per zip from a bounded sketch per zip: a zip holding a large
    share of the rows costs no more memory than any other."""
    df = with_zip_and_logerror(spark, tables_dir)
    return approx_quantile_table(df, "logerror", [0.5], ["median"], ["regionidzip"], rank_error=0.001,
                                 count_col="n")
