"""Scalar recodes, flags, min-max scaling and one-hot encoding."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import clean_value, col, is_string


def fill_constant(df: DataFrame, columns: Sequence[str], value=0) -> DataFrame:
    """Replace NULL with ``value`` in the listed columns.  String columns get the
    value as text (so 0 becomes '0'), numeric columns get it in their own type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    wanted = set(columns)
    out = []
    for c in df.columns:
        if c in wanted:
            lit = F.lit(str(value)) if is_string(types[c]) else F.lit(value).cast(types[c])
            out.append(F.coalesce(clean_value(c, types[c]), lit).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def indicator_flags(df: DataFrame, flags: dict[str, str], threshold: float = 0) -> DataFrame:
    """Add integer 0/1 columns: ``{new: source}`` is 1 where source > threshold, else 0
    (missing gives 0)."""
    return df.withColumns({new: F.when(col(src) > F.lit(threshold), 1).otherwise(0).cast("int")
                           for new, src in flags.items()})


def replace_values(df: DataFrame, column: str, mapping: dict) -> DataFrame:
    """Recode listed values of one column; other values and NULL are unchanged."""
    c = col(column)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None else expr.when(c == F.lit(old), F.lit(new)))
    if expr is None:
        return df
    dtype = df.schema[column].dataType
    return df.withColumn(column, expr.otherwise(c).cast(dtype))


def cast_codes(df: DataFrame, columns: Sequence[str], to: str = "bigint") -> DataFrame:
    """Turn floating-point codes (such as zip codes) into integers."""
    return df.withColumns({c: col(c).cast(to) for c in columns})


@dataclass(frozen=True)
class MinMaxModel:
    """Per column (min, max) fitted on one frame.  Scaling is (x - min) / (max - min),
    dividing by 1 when the range is 0; values outside the fitted range are not
    clipped, and NULL stays NULL."""

    ranges: dict

    def transform(self, df: DataFrame, suffix: str | None = "_scaled") -> DataFrame:
        exprs = {}
        for c, (lo, hi) in self.ranges.items():
            if lo is None:
                scaled = F.lit(None).cast("double")
            else:
                span = (hi - lo) or 1.0
                scaled = (col(c).cast("double") - F.lit(float(lo))) / F.lit(float(span))
            exprs[c if suffix is None else f"{c}{suffix}"] = scaled
        if suffix is None:
            return df.select(*[(exprs[c].alias(c) if c in exprs else col(c)) for c in df.columns])
        return df.withColumns(exprs)


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> MinMaxModel:
    row = df.agg(*[F.min(col(c)).alias(f"_lo{i}") for i, c in enumerate(columns)],
                 *[F.max(col(c)).alias(f"_hi{i}") for i, c in enumerate(columns)]).first()
    return MinMaxModel({c: (row[f"_lo{i}"], row[f"_hi{i}"]) for i, c in enumerate(columns)})


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit on the whole table and replace the values by their scaled form."""
    return fit_minmax(df, columns).transform(df, suffix=None)


def minmax_scale_splits(df: DataFrame, columns: Sequence[str], split_col: str = "split",
                        fit_split: str = "train", suffix: str = "_scaled") -> DataFrame:
    """Fit ranges on the ``fit_split`` rows; add ``<col><suffix>`` to every row,
    each scaled from its own values."""
    model = fit_minmax(df.where(col(split_col) == fit_split), columns)
    return model.transform(df, suffix)


def normalized_category(column: str):
    """Text compared after trimming white space and ignoring case."""
    return F.lower(F.regexp_replace(col(column), r"^\s+|\s+$", ""))


@dataclass(frozen=True)
class OneHotModel:
    """Sorted categories per column; each kept category becomes ``<col>_<value>``,
    1 where the row holds it, else 0 (NULL and unseen values give 0)."""

    categories: dict
    drop_first: bool
    normalize: bool

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, cats in self.categories.items():
            value = normalized_category(c) if self.normalize else col(c)
            for cat in (cats[1:] if self.drop_first else cats):
                exprs[f"{c}_{cat}"] = F.when(value == F.lit(cat), 1).otherwise(0).cast("int")
        return df.withColumns(exprs)


def fit_one_hot(df: DataFrame, columns: Sequence[str], drop_first: bool = True, normalize: bool = False) -> OneHotModel:
    """Learn the sorted distinct non-null values of each column.  Encoding makes one
    column per value, so what reaches the driver is as wide as the encoded table."""
    cats = {}
    for c in columns:
        value = normalized_category(c) if normalize else col(c)
        found = df.select(value.alias("v")).where(F.col("v").isNotNull()).distinct().collect()
        cats[c] = sorted(r.v for r in found)
    return OneHotModel(cats, drop_first, normalize)
