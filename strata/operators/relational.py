"""Joins, latest-row-per-key, sorts, heads and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.columns import col

# A lookup side is broadcast only after it is counted below this many rows.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count stops at ``max_rows + 1``, so checking a big table costs little;
    beyond the bound the join is left to a shuffle join (and adaptive execution).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Candidate keys holding at least ``min_share`` of the rows, from Spark's
    one-pass frequent-items sketch (no shuffle).  There are at most about
    ``1 / min_share`` candidates; a few may be false positives, which only send
    some rows down the broadcast path."""
    found = df.freqItems([key], support=min_share).first()
    return [k for k in (found[0] if found else []) if k is not None]


def skew_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
              min_share: float = 0.01, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Equi-join on ``key`` that keeps a hot key of ``left`` out of a single task.

    Rows of ``left`` with a hot key are joined to the matching ``right`` rows by
    broadcast (a bounded set: at most ``1 / min_share`` keys, checked by count);
    all other rows take an ordinary shuffle join.  When the matching right rows
    are too many to broadcast, the plain join is used and adaptive execution's
    skew-join splitting takes over.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    hot = hot_keys(left, key, min_share)
    if not hot:
        return left.join(right, key, how)
    is_hot = col(key).isin(hot)
    right_hot = right.where(is_hot)
    if right_hot.limit(max_broadcast_rows + 1).count() > max_broadcast_rows:
        return left.join(right, key, how)
    hot_part = left.where(is_hot).join(F.broadcast(right_hot), key, how)
    cold_part = left.where(F.coalesce(~is_hot, F.lit(True))).join(
        right.where(F.coalesce(~is_hot, F.lit(True))), key, how)
    return hot_part.unionByName(cold_part)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, so that a NULL group (such as
    undated rows) meets its own per-group figures.  Each key appears once."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right.select(*[col(c).alias(f"_r{i}") if c in keys else col(c)
                             for i, c in enumerate(right.columns)])
    pos = {c: i for i, c in enumerate(right.columns)}
    cond = None
    for k in keys:
        term = col(k).eqNullSafe(F.col(f"_r{pos[k]}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r{pos[k]}" for k in keys])


def inner_join_using(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join where each key column appears once."""
    return left.join(right, list(keys), "inner")


def left_join_lookups(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Attach the ``value`` column of each (lookup, key, value) by key, as a left join:
    unmatched or null keys give NULL.  Spark broadcasts a lookup when its size
    estimate is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution
    re-checks the actual size), and otherwise shuffles both sides."""
    for lookup, key, value in lookups:
        df = df.join(lookup.select(col(key), col(value)), key, "left")
    return df


def attach_columns(df: DataFrame, extra: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach columns computed elsewhere, one-to-one on explicit keys."""
    return df.join(extra, list(keys), "inner")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str, null_is_latest: bool = True) -> DataFrame:
    """Keep the row with the greatest ``order_col`` per key; a missing value counts as
    the latest when ``null_is_latest``.  Ties are broken by the remaining columns, so
    exact repeated rows give one row and the result is independent of partitioning.

    It is an aggregate of ``max(struct)``: each map task keeps one candidate per key
    before the shuffle, so a key holding a large share of the rows never has to fit
    in one task (a ``row_number`` window would need that).
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order_col]
    flag = col(order_col).isNull() if null_is_latest else col(order_col).isNotNull()
    winner = F.max(F.struct(flag.alias("_flag"), col(order_col).alias("_order"),
                            *[col(c).alias(f"_v{i}") for i, c in enumerate(others)])).alias("_w")
    out = df.groupBy(*[col(k) for k in keys]).agg(winner)
    names = {order_col: F.col("_w._order")}
    names.update({c: F.col(f"_w._v{i}") for i, c in enumerate(others)})
    return out.select(*[(col(c) if c in keys else names[c]).alias(c) for c in df.columns])


def sort_rows(df: DataFrame, columns: Sequence[str], ascending: bool = True) -> DataFrame:
    """Sort with missing values last."""
    order = [col(c).asc_nulls_last() if ascending else col(c).desc_nulls_last() for c in columns]
    return df.orderBy(*order)


def head(df: DataFrame, order: Sequence, n: int = 5, rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows in the given order (give a unique tie-break last).
    Spark plans this as a top-k: each task keeps ``n`` rows, never the whole input."""
    top = df.orderBy(*order).limit(n)
    if rank_col is None:
        return top
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias(rank_col), *[col(c) for c in df.columns])


def append_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Union by column name; duplicates stay and missing columns become NULL."""
    return df.unionByName(rows, allowMissingColumns=True)
