"""Acquisition jobs for the property data: the joined transactions, read through a
saved copy, refreshed, exported to CSV, and reduced to the latest sale per parcel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.property import LOOKUPS, latest_transactions, property_star
from strata.plans.sqltext import clean_select, columns
from strata.session import run_folder, storage_root
from strata.sources.cache import cache_refresh, cached_source
from strata.sources.files import csv_sink, csv_source

# Names the saved copy of the joined transactions; bump the version when the join changes.
STAR_QUERY = "transactions joined to properties with coordinates and seven type lookups, v1"


def _star_sql() -> str:
    prop_cols = [n for n, _ in columns("properties_2017") if n not in ("id", "parcelid")]
    joins = "\n".join(f"LEFT JOIN {t} USING ({k})" for t, k, _ in LOOKUPS)
    select = ", ".join(["t.id", "t.parcelid", "t.logerror", "t.transactiondate"]
                       + [f"p.{c}" for c in prop_cols] + [d for _, _, d in LOOKUPS])
    return (f"WITH t AS (SELECT {clean_select('predictions_2017')} FROM predictions_2017),\n"
            f"p AS (SELECT {clean_select('properties_2017', ('id',))} FROM properties_2017)\n"
            f"SELECT {select}\nFROM t JOIN p USING (parcelid)\n{joins}\n"
            "WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL")


# Reference SQL: every transaction joined to its property and the type descriptions.
JOINED_TRANSACTIONS_SQL = _star_sql()


def _source_name(tables_dir: str) -> str:
    return f"property-tables:{tables_dir.rstrip('/')}"


def star_acquire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction joined to its property record (with both coordinates) and
    the seven type descriptions."""
    return property_star(spark, tables_dir)


def cached_star_acquire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined transactions from the saved copy when a complete one exists, else
    computed, saved and returned."""
    return cached_source(spark, f"{storage_root(spark)}/cache", _source_name(tables_dir), STAR_QUERY,
                         compute=lambda: property_star(spark, tables_dir))


def refresh_star_acquire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the joined transactions and make them the saved copy."""
    return cache_refresh(spark, f"{storage_root(spark)}/cache", _source_name(tables_dir), STAR_QUERY,
                         compute=lambda: property_star(spark, tables_dir))


def star_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the joined transactions as header CSV into a new folder and read them
    back with the declared schema; the round trip keeps every value and NULL."""
    df = property_star(spark, tables_dir)
    folder = run_folder(spark, "csv_export")
    csv_sink(df, folder)
    return csv_source(spark, folder, schema=df.schema, from_sink=True)


def latest_per_parcel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest joined transaction of each parcel, unique column names."""
    return latest_transactions(spark, tables_dir)
