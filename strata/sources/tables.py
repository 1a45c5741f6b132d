"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.columns import nan_to_null
from strata.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, clean_nan: bool = True) -> DataFrame:
    """Read one table, with its declared schema when it has one.  NaN in
    floating-point columns becomes NULL on entry, so that every later operator
    treats it as missing."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(tables_dir, name))
    return nan_to_null(df) if clean_nan else df


def register_tables(spark: SparkSession, tables_dir: str, names, database: str | None = None) -> None:
    """Expose Parquet tables to SQL under their own names.

    With ``database`` the tables become external tables of that catalog database
    (no data is copied); without it they become session views.
    """
    for name in names:
        path = table_path(tables_dir, name)
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
            spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet LOCATION '{path}'")
        else:
            spark.read.parquet(path).createOrReplaceTempView(name)
