"""Exact ranks and quantiles without gathering a group into one task.

``F.percentile`` keeps every value of a group in one aggregation buffer, and a
``row_number`` window over a group sorts the whole group in one task; with one
group holding a third of the rows neither survives at scale.  Here ranks are
built in bounded steps instead:

1. equal values are collapsed into (value, count) rows, combined map-side;
2. a group with more distinct values than one task should sort is cut into ranges at
   approximate quantiles; the more values, the more ranges;
3. a window within each (group, range) adds the running count, and range totals give
   each range its starting rank.

A hot group is thus spread over many ranges, and a hot value is a single row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.columns import col
from strata.operators.relational import broadcast_if_small, join_null_safe
from strata.session import materialize

# Distinct values that one task sorts, about.
RANGE_VALUES = 1_000_000


def _group_cols(groups: Sequence[str]) -> list[Column]:
    return [col(g) for g in groups]


def _in_ranges(counted: DataFrame, groups: Sequence[str], ranges: int, range_values: int) -> DataFrame:
    """Add ``_range``, 0, 1, 2, ... in the order of ``_value`` within each group, and ``_offset``, the rows
    of the group in earlier ranges.  Groups of up to ``range_values`` distinct values are one range."""
    g = _group_cols(groups)
    keyed, keys = (counted, list(groups)) if groups else (counted.withColumn("_all", F.lit(0)), ["_all"])
    cuts = F.percentile_approx("_value", [i / ranges for i in range(1, ranges)], max(10_000, 10 * ranges))
    bounds = (keyed.groupBy(*_group_cols(keys)).agg(F.count(F.lit(1)).alias("_size"), cuts.alias("_cuts"))
              .where(F.col("_size") > range_values).drop("_size"))
    # The size of a missing list is null or -1, depending on the session.
    before = F.size(F.filter("_cuts", lambda b: b < F.col("_value")))
    located = join_null_safe(keyed, bounds, keys, "left").select(
        *g, "_value", "_count", F.greatest(F.coalesce(before, F.lit(0)), F.lit(0)).alias("_range"))
    totals = located.groupBy(*g, "_range").agg(F.sum("_count").alias("_range_count"))
    earlier = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_range", F.coalesce(F.sum("_range_count").over(earlier), F.lit(0)).alias("_offset"),
                            F.sum("_range_count").over(Window.partitionBy(*g)).alias("_n"))
    return join_null_safe(located, offsets, [*groups, "_range"])


def ranked_values(df: DataFrame, value: str, groups: Sequence[str] = (), weight: str | None = None,
                  range_values: int | None = None) -> DataFrame:
    """Distinct non-null values per group with their ranks.

    Returns the group columns, ``value``, ``_count`` (rows holding the value, or the
    sum of ``weight``), ``_start`` (rows of the group with a smaller value) and
    ``_n`` (non-null rows of the group).  The value's rows occupy the 0-based ranks
    ``_start`` to ``_start + _count - 1``.
    """
    groups = list(groups)
    g = _group_cols(groups)
    w = F.count(F.lit(1)) if weight is None else F.sum(col(weight))
    counted = materialize(df.where(col(value).isNotNull()).groupBy(*g, col(value).alias("_value"))
                          .agg(w.cast("long").alias("_count")))
    limit = range_values or RANGE_VALUES
    ranges = 1
    if counted.count() > limit:
        ranges = math.ceil(counted.groupBy(*g).count().agg(F.max("count")).first()[0] / limit)
    whole = Window.partitionBy(*g)
    located = _in_ranges(counted, groups, ranges, limit) if ranges > 1 else counted.select(
        "*", F.lit(0).alias("_range"), F.lit(0).alias("_offset"), F.sum("_count").over(whole).alias("_n"))
    # A single range is the group itself, so that its rows move once.
    within = Window.partitionBy(*g, *(["_range"] if ranges > 1 else [])).orderBy("_value")
    return located.select(
        *g, F.col("_value").alias(value), "_count",
        (F.col("_offset") + F.coalesce(
            F.sum("_count").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         ).alias("_start"),
        "_n")


def _prepared(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    g = _group_cols(groups)
    return df.select(*g, col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = (),
                    range_values: int | None = None) -> DataFrame:
    """Quantiles linearly interpolated at position (n - 1)·p over the n non-null values
    of each group, as pandas, NumPy and DuckDB's ``quantile_cont`` compute them.

    Returns one row per (group, p): the group columns, ``p`` and ``value`` (double).
    Groups without values are absent.
    """
    g = _group_cols(groups)
    names = [f"_q{i}" for i in range(len(probs))]
    pairs = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col(n).alias("value")) for p, n in zip(probs, names)])
    return quantile_table(df, value, probs, names, groups, range_values).select(*g, F.inline(pairs))


def _quantiles_of(ranked: DataFrame, probs: Sequence[float], names: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Quantiles per group, a column each, from the ranks of the values ``_x``: one aggregate that picks the
    values at the ranks below and above each position."""
    g = _group_cols(groups)
    last = F.col("_start") + F.col("_count") - 1
    ends = []
    for i, p in enumerate(probs):
        place = (F.col("_n") - 1) * F.lit(float(p))
        for side, rank in (("a", F.floor(place)), ("b", F.ceil(place))):
            ends.append(F.max(F.when((rank >= F.col("_start")) & (rank <= last), F.col("_x"))).alias(f"_{side}{i}"))
    found = ranked.groupBy(*g).agg(F.max("_n").alias("_n"), *ends).where(F.col("_n").isNotNull())
    out = []
    for i, (p, name) in enumerate(zip(probs, names)):
        low, high, place = F.col(f"_a{i}"), F.col(f"_b{i}"), (F.col("_n") - 1) * F.lit(float(p))
        part = place - F.floor(place)
        # The same interpolation NumPy uses: from the lower end below t = 0.5, else from the upper.
        between = F.when(part >= 0.5, high - (high - low) * (1 - part)).otherwise(low + (high - low) * part)
        out.append(F.when(low == high, low).otherwise(between).alias(name))
    return found.select(*g, *out)


def quantile_table(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                   groups: Sequence[str] = (), range_values: int | None = None) -> DataFrame:
    """Exact quantiles with one column per probability, named by ``names``."""
    groups = list(groups)
    ranked = ranked_values(_prepared(df, value, groups), "_x", groups, range_values=range_values)
    return _quantiles_of(ranked, probs, names, groups)


def values_and_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                         groups: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(distinct values ``_x`` per group with their row count ``_count``, exact quantiles per group).

    What compares values with figures of their group can join the two: equal values are one row,
    and the figures are broadcast where they are few, so no group gathers in one task."""
    groups = list(groups)
    ranked = materialize(ranked_values(_prepared(df, value, groups), "_x", groups))
    figures = materialize(_quantiles_of(ranked, probs, names, groups))
    return ranked.select(*_group_cols(groups), "_x", "_count"), broadcast_if_small(figures)


def global_rank(df: DataFrame, order: Column, tiebreak: Sequence[Column], hash_prefix: Column,
                prefix_buckets: int, rank_col: str = "_rank") -> DataFrame:
    """0-based position of each row in ``order`` then ``tiebreak``, without a
    single-task window.  ``hash_prefix`` is an integer from 0 to
    ``prefix_buckets - 1`` that is monotone in ``order`` (such as the leading bits of
    a hash the rows are ordered by); rows are counted per prefix, prefix totals give
    offsets, and a window inside each prefix finishes the count."""
    tagged = df.withColumn("_prefix", hash_prefix)
    totals = tagged.groupBy("_prefix").count()
    offsets = totals.select(
        "_prefix", F.coalesce(F.sum("count").over(
            Window.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    # At most prefix_buckets rows: safe to broadcast.
    within = Window.partitionBy("_prefix").orderBy(order, *tiebreak)
    return (tagged.join(F.broadcast(offsets), "_prefix")
            .withColumn(rank_col, F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_prefix", "_offset"))


def approx_quantile_table(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                          groups: Sequence[str] = (), rank_error: float = 0.001,
                          count_col: str | None = None) -> DataFrame:
    """Approximate quantiles whose rank is within ``rank_error``·n of the exact one.
    A fixed-size sketch per group and task, merged across tasks: safe for any group
    size.  Each returned value is one of the input values."""
    accuracy = max(1, math.ceil(1.0 / rank_error)) * 10
    g = _group_cols(groups)
    q = F.percentile_approx(col(value).cast("double"), [float(p) for p in probs], accuracy)
    out = df.where(col(value).isNotNull()).groupBy(*g).agg(q.alias("_q"), F.count(F.lit(1)).alias("_n"))
    extra = [F.col("_n").alias(count_col)] if count_col else []
    return out.select(*g, *extra, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
