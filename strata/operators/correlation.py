"""Linear and rank correlation of many columns with one, each over its own rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import clean_value
from strata.operators.ranking import ranked_values
from strata.session import materialize


def _weighted(x: Column, y: Column, mean_x: Column, mean_y: Column, times: Column) -> Column:
    """The correlation of two columns whose means are known, each row counted ``times``."""
    dx, dy = x - mean_x, y - mean_y
    spread = F.sqrt(F.sum(times * dx * dx)) * F.sqrt(F.sum(times * dy * dy))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.sum(times * dx * dy), spread)))


def _mean_ranks(pairs: DataFrame, value: str) -> DataFrame:
    """(feature, value, rank): equal values share the mean of their ranks, from 1."""
    ranks = ranked_values(pairs, value, ["feature"], weight="times")
    return ranks.select("feature", value, (F.col("_start") + (F.col("_count") + 1) / 2).alias(f"{value}_rank"))


def correlations(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """(feature, n, pearson, spearman) for each of ``columns``.

    Only rows in which both the feature and ``target`` have a value count, whatever the gaps in
    other features; ranks are taken among those rows.  Both correlations are null for fewer
    than two rows or where either side is constant.  Rows with equal pairs of values are
    summed up first, so that everything later moves distinct pairs.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    values = F.array(*[F.struct(F.lit(c).alias("feature"), clean_value(c, types[c]).cast("double").alias("x"))
                       for c in columns])
    long = df.select(clean_value(target, types[target]).cast("double").alias("y"), F.inline(values))
    pairs = materialize(long.where("x is not null and y is not null").groupBy("feature", "x", "y")
                        .agg(F.count(F.lit(1)).alias("times")))
    # A few rows, one for each feature.
    means = pairs.groupBy("feature").agg(
        F.sum("times").alias("n"), (F.sum(F.col("x") * F.col("times")) / F.sum("times")).alias("mean_x"),
        (F.sum(F.col("y") * F.col("times")) / F.sum("times")).alias("mean_y"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"))
    ranked = pairs.join(_mean_ranks(pairs, "x"), ["feature", "x"]).join(_mean_ranks(pairs, "y"), ["feature", "y"])
    middle = (F.col("n") + 1) / 2
    found = ranked.join(F.broadcast(means), "feature").groupBy("feature").agg(
        F.first("varies").alias("varies"), F.first("n").alias("n"),
        _weighted(F.col("x"), F.col("y"), F.col("mean_x"), F.col("mean_y"), F.col("times")).alias("pearson"),
        _weighted(F.col("x_rank"), F.col("y_rank"), middle, middle, F.col("times")).alias("spearman"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        *[F.when(F.col("varies"), F.col(c)).alias(c) for c in ("pearson", "spearman")])
