"""Interquartile fences and the three outlier operators built on them.

* ``detect_outliers`` reports values strictly outside a fence, once per column;
* ``remove_outliers_sequential`` trims column by column, refitting on survivors
  and dropping nulls and values on a fence;
* ``remove_outliers_fitted`` fits all fences once (for example on train) and drops
  rows strictly outside any of them, keeping nulls and values on a fence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import clean_value, col
from strata.operators.ranking import approx_quantile_table, quantile_table

FENCE_SCHEMA = "feature string, q1 double, median double, q3 double, lower double, upper double"


@dataclass(frozen=True)
class Fences:
    """Per column (q1, median, q3, lower, upper); None where a column has no values."""

    k: float
    bounds: dict

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, *(self.bounds.get(c) or (None,) * 5)) for c in self.bounds]
        return spark.createDataFrame(rows, FENCE_SCHEMA)

    def outside(self, column: str):
        """True where the value is strictly outside the fences, NULL where missing."""
        b = self.bounds.get(column)
        if not b or b[3] is None:
            return F.lit(None).cast("boolean")
        c = col(column)
        return (c < F.lit(b[3])) | (c > F.lit(b[4]))


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), clean_value(c, types[c]).cast("double").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5, exact: bool = True,
               rank_error: float = 0.001) -> Fences:
    """Fit fences Q1 - k·IQR and Q3 + k·IQR per column over its non-null values.
    Exact quartiles interpolate linearly; ``exact=False`` uses a bounded sketch whose
    quartiles are input values within ``rank_error``·n ranks of the exact ones."""
    columns = list(columns)
    long = _long(df, columns)
    if exact:
        rows = quantile_table(long, "value", (0.25, 0.5, 0.75), ["q1", "median", "q3"], ["feature"]).collect()
    else:
        rows = approx_quantile_table(long, "value", (0.25, 0.5, 0.75), ["q1", "median", "q3"], ["feature"],
                                     rank_error=rank_error).collect()
    found = {r.feature: (r.q1, r.median, r.q3) for r in rows}
    bounds = {}
    for c in columns:
        if c not in found or found[c][0] is None:
            bounds[c] = None
            continue
        q1, med, q3 = found[c]
        iqr = q3 - q1
        bounds[c] = (q1, med, q3, q1 - k * iqr, q3 + k * iqr)
    return Fences(k, bounds)


def detect_outliers(df: DataFrame, fences: Fences, keep: Sequence[str]) -> DataFrame:
    """One row per (row, column) whose value is strictly outside the column's fences:
    the ``keep`` columns, feature, value (double), lower and upper.  One scan for all
    columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for c, b in fences.bounds.items():
        if not b:
            continue
        v = clean_value(c, types[c]).cast("double")
        entries.append(F.when(fences.outside(c), F.struct(F.lit(c).alias("feature"), v.alias("value"),
                                                          F.lit(b[3]).alias("lower"), F.lit(b[4]).alias("upper"))))
    if not entries:
        return df.select(*[col(k) for k in keep]).limit(0).select(
            *[col(k) for k in keep], F.lit(None).cast("string").alias("feature"),
            F.lit(None).cast("double").alias("value"), F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"))
    flagged = df.select(*[col(k) for k in keep], F.filter(F.array(*entries), lambda e: e.isNotNull()).alias("_o"))
    return flagged.where(F.size("_o") > 0).select(*[col(k) for k in keep], F.inline("_o"))


def remove_outliers_sequential(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """For each column in order, fit fences on the current rows and keep rows strictly
    inside them; nulls and values on a fence go.  Fences become literals, so the plan
    grows by one filter per column.  A column with IQR 0 removes every row."""
    for c in columns:
        fence = iqr_fences(df, [c], k).bounds[c]
        if fence is None:
            df = df.where(F.lit(False))
            continue
        df = df.where((col(c) > F.lit(fence[3])) & (col(c) < F.lit(fence[4])))
    return df


def remove_outliers_fitted(df: DataFrame, fences: Fences) -> DataFrame:
    """Drop rows strictly outside any fitted fence; missing values and values on a
    fence are kept."""
    cond = F.lit(False)
    for c in fences.bounds:
        cond = cond | F.coalesce(fences.outside(c), F.lit(False))
    return df.where(~cond)
