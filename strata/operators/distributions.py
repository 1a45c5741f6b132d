"""The tables behind histograms, box plots and scatter plots.

Bin edges follow the equal-width convention of NumPy's histogram: edge i is
min + i·(max - min)/bins, each bin is [lower, upper) except the last, which also
holds the maximum, and a constant column spans value ± 0.5.  Edges come from a
small per-feature (or per-group) table joined to the rows; counting is a
``groupBy`` on (feature, bin), so no column's values meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import clean_value, col, numeric_columns
from strata.operators.ranking import values_and_quantiles
from strata.operators.relational import broadcast_if_small
from strata.session import materialize


def _edge(lo: Column, width: Column, i: Column) -> Column:
    return lo + width * i.cast("double")


def _bin_index(x: Column, lo: Column, width: Column, bins: Column) -> Column:
    """1-based bin of x, checked against the edges so that rounding in the division
    never puts a value on the wrong side of an edge."""
    guess = F.least(F.greatest(F.floor((x - lo) / width).cast("int") + 1, F.lit(1)), bins)
    lower = _edge(lo, width, guess - 1)
    upper = _edge(lo, width, guess)
    down = F.when((x < lower) & (guess > 1), guess - 1)
    up = F.when((x >= upper) & (guess < bins), guess + 1)
    return F.coalesce(down, up, guess)


def _binned(values: DataFrame, keys: Sequence[str], ranges: DataFrame, times: Column | None = None) -> DataFrame:
    """Count ``values`` (key columns and ``value``, each row ``times`` or once) into the bins described by
    ``ranges`` (key columns, ``_lo``, ``_hi``, ``_bins``), empty bins included."""
    keys = list(keys)
    width = (F.col("_hi") - F.col("_lo")) / F.col("_bins")
    counts = (values.join(ranges, keys)
              .select(*[col(k) for k in keys],
                      _bin_index(F.col("value"), F.col("_lo"), width, F.col("_bins")).alias("bin"),
                      (F.lit(1) if times is None else times).alias("_times"))
              .groupBy(*[col(k) for k in keys], "bin").agg(F.sum("_times").alias("count")))
    grid = ranges.select(*[col(k) for k in keys], "_lo", "_hi", "_bins",
                         F.explode(F.sequence(F.lit(1), F.col("_bins"))).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / F.col("_bins")
    return (grid.join(counts, keys + ["bin"], "left")
            .select(*[col(k) for k in keys], F.col("bin").cast("int").alias("bin"),
                    _edge(F.col("_lo"), w, F.col("bin") - 1).alias("lower"),
                    F.when(F.col("bin") == F.col("_bins"), F.col("_hi"))
                    .otherwise(_edge(F.col("_lo"), w, F.col("bin"))).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def _spread(lo: Column, hi: Column) -> tuple[Column, Column]:
    """A zero-width range becomes [v - 0.5, v + 0.5]."""
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def histogram(df: DataFrame, columns: Sequence[str] | None = None, bins: int = 10) -> DataFrame:
    """Equal-width histograms of every numeric column: (feature, bin, lower, upper,
    count), empty bins included; a column without values gives no rows."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), clean_value(c, types[c]).cast("double").alias("value"))
                      for c in columns])
    long = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    mm = long.groupBy("feature").agg(F.min("value").alias("_a"), F.max("value").alias("_b"))
    lo, hi = _spread(F.col("_a"), F.col("_b"))
    ranges = mm.select("feature", lo.alias("_lo"), hi.alias("_hi"), F.lit(bins).alias("_bins"))
    # One range per column: small enough to broadcast, and no value moves before it is counted.
    return _binned(long, ["feature"], F.broadcast(ranges))


def histogram_auto(df: DataFrame, value: str, group: str | None = None) -> DataFrame:
    """A histogram whose bin count follows the data, per group (or overall when
    ``group`` is None): Sturges' width s = r / (log2 n + 1) and the
    Freedman-Diaconis width f = max(2·IQR / n^(1/3), r / (2·sqrt n)); the width is
    min(f, s), or s when the IQR is 0, and the bin count is ceil(r / width), at
    least 1."""
    if group is None:
        out = histogram_auto(df.withColumn("_all", F.lit(1)), value, "_all")
        return out.drop("_all")
    values, q = values_and_quantiles(df.where(col(group).isNotNull()), value, [0.25, 0.75], ["_q1", "_q3"], [group])
    stats = values.groupBy(col(group)).agg(F.sum("_count").alias("_n"), F.min("_x").alias("_a"),
                                           F.max("_x").alias("_b")).join(q, group)
    n = F.col("_n").cast("double")
    r = F.col("_b") - F.col("_a")
    iqr = F.col("_q3") - F.col("_q1")
    sturges = r / (F.log2(n) + 1.0)
    fd = F.greatest(2.0 * iqr / F.pow(n, 1.0 / 3.0), r / (2.0 * F.sqrt(n)))
    width = F.when(iqr > 0, F.least(fd, sturges)).otherwise(sturges)
    nbins = F.when(r > 0, F.greatest(F.ceil(r / width), F.lit(1))).otherwise(F.lit(1)).cast("int")
    lo, hi = _spread(F.col("_a"), F.col("_b"))
    ranges = stats.select(col(group), lo.alias("_lo"), hi.alias("_hi"), nbins.alias("_bins"))
    return _binned(values.withColumnRenamed("_x", "value"), [group], broadcast_if_small(materialize(ranges)), F.col("_count"))


def box_stats(df: DataFrame, value: str, group: str, whisker: float = 1.5) -> DataFrame:
    """Per group: exact quartiles, whiskers (the most extreme values within
    whisker·IQR of the quartiles) and the number of values beyond the whiskers."""
    values, q = values_and_quantiles(df.where(col(group).isNotNull()), value, [0.25, 0.5, 0.75],
                                     ["q1", "median", "q3"], [group])
    iqr = F.col("q3") - F.col("q1")
    fenced = values.join(q, group).select(
        col(group), "_x", "_count", "q1", "median", "q3",
        (F.col("q1") - whisker * iqr).alias("_lf"), (F.col("q3") + whisker * iqr).alias("_uf"))
    beyond = (F.col("_x") < F.col("_lf")) | (F.col("_x") > F.col("_uf"))
    return fenced.groupBy(col(group)).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("_x") >= F.col("_lf"), F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= F.col("_uf"), F.col("_x"))).alias("upper_whisker"),
        F.sum(F.when(beyond, F.col("_count")).otherwise(0)).cast("long").alias("outliers"))


def scatter_grid(df: DataFrame, x: str, y: str, bins: int = 20, hue: str | None = None) -> DataFrame:
    """Rows per non-empty cell of a bins × bins grid over the ranges of x and y
    (and per hue value when given).  A zero range puts every value in bin 1."""
    clean = df.where(col(x).isNotNull() & col(y).isNotNull())
    r = clean.agg(F.min(col(x)), F.max(col(x)), F.min(col(y)), F.max(col(y))).first()
    if r[0] is None:
        schema = "x_bin int, y_bin int" + (f", `{hue}` string" if hue else "") + ", rows bigint"
        return df.sparkSession.createDataFrame([], schema)

    def index(c: str, lo: float, hi: float) -> Column:
        if hi == lo:
            return F.lit(1)
        return _bin_index(col(c).cast("double"), F.lit(float(lo)), F.lit((float(hi) - float(lo)) / bins),
                          F.lit(bins))

    keys = [index(x, r[0], r[1]).alias("x_bin"), index(y, r[2], r[3]).alias("y_bin")]
    if hue:
        keys.append(col(hue))
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
