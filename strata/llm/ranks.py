"""Exact ranks of very large groups without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def unit_hash(seed: int, *columns: str) -> Column:
    """A seeded hash of the columns as a number from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def spread_rank(df: DataFrame, unit: str, ties: list[str], group: str | None = None, rank: str = "rank",
                buckets: int = BUCKETS) -> DataFrame:
    """Add ``rank``: 0, 1, 2, ... in the order of ``unit`` (from 0 up to 1), then ``ties``,
    within each ``group`` or over all rows.

    ``unit`` should be spread evenly: rows are ranked inside ``buckets`` equal ranges of
    it, and each range starts at the row count of those before it.
    """
    df = df.withColumn("_bucket", F.least(F.floor(F.col(unit) * buckets), F.lit(buckets - 1)).cast("int"))
    keys = [group, "_bucket"] if group else ["_bucket"]
    before = Window.partitionBy(*keys[:-1]).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys).count().select(
        *[F.col(k).alias(f"_at{k}") for k in keys],
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(unit, *ties))
    same = [F.col(k).eqNullSafe(F.col(f"_at{k}")) for k in keys]
    return (df.withColumn("_inside", inside).join(starts, same)
            .withColumn(rank, F.col("_start") + F.col("_inside") - 1)
            .drop("_bucket", "_inside", "_start", *[f"_at{k}" for k in keys]))
