"""Sparse column and row removal, and imputation fitted on one frame, applied to any."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import clean_value, col, is_numeric, missing
from strata.operators.ranking import exact_quantiles


def _python_round(x: float) -> int:
    """Round half to even, as Python's ``round`` does (SQL ``round`` goes half up)."""
    return int(round(x))


def non_null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(~missing(f.name, f.dataType)).alias(f"_c{i}") for i, f in enumerate(fields)]).first()
    return row["_rows"], {f.name: row[f"_c{i}"] for i, f in enumerate(fields)}


def drop_sparse_columns(df: DataFrame, prop_required: float) -> DataFrame:
    """Keep a column when its non-null count is at least round(prop_required · rows)."""
    rows, counts = non_null_counts(df)
    threshold = _python_round(prop_required * rows)
    return df.select(*[col(c) for c in df.columns if counts[c] >= threshold])


def drop_sparse_rows(df: DataFrame, prop_required: float) -> DataFrame:
    """Keep a row when its non-null count (NaN counting as null) is at least
    round(prop_required · columns).  A row-local filter: no shuffle."""
    threshold = _python_round(prop_required * len(df.columns))
    fields = df.schema.fields
    filled = sum((F.when(missing(f.name, f.dataType), 0).otherwise(1) for f in fields), F.lit(0))
    return df.where(filled >= threshold)


def handle_missing(df: DataFrame, prop_required_column: float = 0.5, prop_required_row: float = 0.5) -> DataFrame:
    """Drop sparse columns, then sparse rows, the row threshold taken from the
    surviving columns."""
    return drop_sparse_rows(drop_sparse_columns(df, prop_required_column), prop_required_row)


@dataclass(frozen=True)
class FillModel:
    """Fill values per column; NULL (and NaN) is replaced, other values unchanged.
    A column whose fill value is None stays as it is."""

    values: dict
    to_double: bool

    def transform(self, df: DataFrame) -> DataFrame:
        types = {f.name: f.dataType for f in df.schema.fields}
        out = []
        for c in df.columns:
            if c not in self.values:
                out.append(col(c))
                continue
            value = self.values[c]
            base = clean_value(c, types[c])
            if self.to_double:
                base = base.cast("double")
                fill = F.lit(value).cast("double") if value is not None else None
            else:
                fill = F.lit(value).cast(types[c]) if value is not None else None
            out.append((F.coalesce(base, fill) if fill is not None else base).alias(c))
        return df.select(*out)


def fit_mean(df: DataFrame, columns: Sequence[str]) -> FillModel:
    row = df.agg(*[F.avg(col(c)).alias(f"_m{i}") for i, c in enumerate(columns)]).first()
    return FillModel({c: row[f"_m{i}"] for i, c in enumerate(columns)}, to_double=True)


def fit_median(df: DataFrame, columns: Sequence[str]) -> FillModel:
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), clean_value(c, types[c]).cast("double").alias("value"))
                      for c in columns])
    long = df.select(F.inline(pairs))
    found = {r.feature: r.value for r in exact_quantiles(long, "value", [0.5], ["feature"]).collect()}
    return FillModel({c: found.get(c) for c in columns}, to_double=True)


def fit_mode(df: DataFrame, columns: Sequence[str]) -> FillModel:
    """The most frequent value per column, the smallest among equally frequent ones.
    Built from value counts, so no column's distinct values meet in one buffer.
    Columns are compared in their own type family (numbers as numbers)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    values = {}
    families: dict[str, list[str]] = {}
    for c in columns:
        fam = "double" if is_numeric(types[c]) else types[c].simpleString()
        families.setdefault(fam, []).append(c)
    for fam, cols in families.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), clean_value(c, types[c]).cast(fam).alias("value"))
                          for c in cols])
        counts = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
                  .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
        top = counts.groupBy("feature").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("t"))
        found = {r.feature: r.t.value for r in top.collect()}
        values.update({c: found.get(c) for c in cols})
    return FillModel(values, to_double=False)


def fit_constant(columns: Sequence[str], value) -> FillModel:
    return FillModel({c: value for c in columns}, to_double=False)


def fit_imputer(df: DataFrame, strategy: str, columns: Sequence[str], value=None) -> FillModel:
    """Fit fill values with strategy 'mean', 'median', 'most_frequent' or 'constant'."""
    if strategy == "mean":
        return fit_mean(df, columns)
    if strategy == "median":
        return fit_median(df, columns)
    if strategy == "most_frequent":
        return fit_mode(df, columns)
    if strategy == "constant":
        return fit_constant(columns, value)
    raise ValueError(f"unknown strategy {strategy!r}")


def impute(df: DataFrame, strategy: str, columns: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Fill gaps in ``columns`` with values learned from ``fit_on`` (default ``df``)."""
    return fit_imputer(fit_on if fit_on is not None else df, strategy, columns).transform(df)


def impute_splits(df: DataFrame, strategy: str, columns: Sequence[str], split_col: str = "split",
                  fit_split: str = "train", per_split: bool = False) -> DataFrame:
    """Fill gaps in a split-labelled frame.  By default the fill values are learned
    from the ``fit_split`` rows only and applied to every split, so nothing is
    learned from held-out rows; ``per_split`` learns each split's own values."""
    if not per_split:
        return fit_imputer(df.where(col(split_col) == fit_split), strategy, columns).transform(df)
    labels = [r[0] for r in df.select(split_col).distinct().collect()]
    out = None
    for label in labels:
        part = df.where(col(split_col).eqNullSafe(label))
        part = fit_imputer(part, strategy, columns).transform(part)
        out = part if out is None else out.unionByName(part)
    return out

