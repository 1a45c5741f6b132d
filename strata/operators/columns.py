"""Projections, renames and row filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import col, is_numeric, is_string, type_name


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.select(*[col(c) for c in columns])


def drop_columns(df: DataFrame, columns: Iterable[str], strict: bool = True) -> DataFrame:
    """Drop the listed columns.  With ``strict`` an unknown name is an error, since a
    silent no-op usually hides a misspelt column."""
    columns = list(columns)
    if strict:
        unknown = [c for c in columns if c not in df.columns]
        if unknown:
            raise ValueError(f"unknown columns: {unknown}")
    drop = set(columns)
    return df.select(*[col(c) for c in df.columns if c not in drop])


def drop_by_pattern(df: DataFrame, contains: Iterable[str] = (), exact: Iterable[str] = ()) -> DataFrame:
    """Drop every column whose name contains one of ``contains`` or equals one of ``exact``."""
    contains = list(contains)
    exact = set(exact)
    keep = [c for c in df.columns if c not in exact and not any(p in c for p in contains)]
    return df.select(*[col(c) for c in keep])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case names and turn dots into underscores; two names that would become
    equal are an error rather than a silent overwrite."""
    new = [c.lower().replace(".", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {old!r} both become {name!r}")
        seen[name] = old
    return df.select(*[col(o).alias(n) for o, n in zip(df.columns, new)])


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Keep the first of several same-named columns, by position."""
    names = df.columns
    if len(set(names)) == len(names):
        return df
    tmp = [f"_c{i}" for i in range(len(names))]
    first: dict[str, int] = {}
    for i, n in enumerate(names):
        first.setdefault(n, i)
    return df.toDF(*tmp).select(*[F.col(tmp[i]).alias(n) for n, i in first.items()])


def columns_by_type(df: DataFrame) -> DataFrame:
    """One row per column: feature, data_type and kind (categorical, numeric or other)."""
    rows = []
    for f in df.schema.fields:
        kind = "categorical" if is_string(f.dataType) else "numeric" if is_numeric(f.dataType) else "other"
        rows.append((f.name, type_name(f.dataType), kind))
    return df.sparkSession.createDataFrame(rows, "feature string, data_type string, kind string")


def filter_not_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Keep rows complete in ``columns`` (all columns when not given)."""
    return df.na.drop(how="any", subset=list(columns) if columns is not None else None)


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    return df.where(col(column).isin(list(values)))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    return df.where(col(column) == F.lit(value))
