"""A training mix: sources repeated or sampled to meet target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.ranks import BUCKETS, unit_hash
from strata.llm.words import WORD, free_name
from strata.session import materialize

SEED = 29
WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3


def n_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, size): the sum of all sizes shared by weight.

    No source gets more than ``max_epochs`` times its size; what that cuts off is shared
    by weight among the others until none is above.  The result is a common water level:
    target = min(cap, level * weight).  Taken by rising cap per weight, the sources
    that stop at their cap come first, and the level is the highest that the source
    after them can take.  Weights repeat over the sources in code-point order, null last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sizes.select("source", "size", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
                           .alias("weight"), (F.col("size") * float(max_epochs)).alias("cap"))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.sum("size").over(Window.partitionBy()) - full) / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.max(fits).over(Window.partitionBy())
    return levels.withColumn("target", F.least("cap", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))) \
        .select("source", "size", "target")


def source_plan(sized: DataFrame, seed: int = SEED, weights: Sequence[float] = WEIGHTS,
                max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """How often each source's documents are taken: one row per source.

    ``sized`` has source, size and ``unit``, the seeded hash that orders documents.  All
    are taken ``whole`` times.  The rest of the target goes to the first documents in
    hash order, those with ``unit`` up to ``cut``, and to one more, at ``extra``: the
    one that brings the source nearest to its target.  Sums per range of the hash find
    the range that the cut lies in, so only that range is ordered row by row.
    """
    ranged = sized.withColumn("bucket", F.floor(F.col("unit") * BUCKETS))
    sums = materialize(ranged.groupBy("source", "bucket").agg(F.sum("size").alias("size")))
    targets = materialize(source_targets(sums.groupBy("source").agg(F.sum("size").alias("size")), weights, max_epochs)
                          .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "size")), F.lit(0)))
                          .withColumn("rest", F.col("target") - F.col("whole") * F.col("size")))
    of = targets.select(F.col("source").alias("of"), "rest")
    same = F.col("source").eqNullSafe(F.col("of"))
    running = Window.partitionBy("source").orderBy("bucket")
    at = (sums.withColumn("before", F.sum("size").over(running) - F.col("size")).join(of, same)
          .where("rest > 0 and before <= rest and before + size > rest")
          .select("of", F.col("bucket").alias("cut_bucket"), "before", "rest"))
    inside = ranged.join(at, same & (F.col("bucket") == F.col("cut_bucket")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("unit")) + F.col("before")
    cuts = materialize(inside.withColumn("upto", upto).groupBy("of", "cut_bucket", "before", "rest").agg(
        F.max(F.when(F.col("upto") <= F.col("rest"), F.struct("unit", "upto"))).alias("last"))
        .select("of", F.coalesce("last.unit", F.col("cut_bucket") / BUCKETS - 2.0 ** -53).alias("cut"),
                (F.col("rest") - F.coalesce("last.upto", "before")).alias("missing")))
    later = sized.join(cuts, same).where((F.col("unit") > F.col("cut")) & F.col("size").between(1, 2 * F.col("missing")))
    extra = later.groupBy("of").agg(F.min(F.struct(F.abs(F.col("size") - F.col("missing")), "unit"))["unit"]
                                    .alias("extra"))
    plan = targets.join(cuts, same, "left").drop("of", "missing")
    return materialize(plan.join(extra, same, "left").select(
        F.col("source").alias("of"), F.col("size").alias("source_size"), "target", "whole",
        F.coalesce("cut", F.lit(-1.0)).alias("cut"), F.coalesce("extra", F.lit(-1.0)).alias("extra")))


def _times(unit: Column) -> Column:
    return (F.col("whole") + F.when((unit <= F.col("cut")) | (unit == F.col("extra")), 1).otherwise(0)).cast("int")


def _sized(docs: DataFrame, key: str, text: str, source: str, seed: int) -> DataFrame:
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), n_words(text).alias("size"))
    return materialize(rows.withColumn("unit", unit_hash(seed, "key")))


def mix_table(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
              seed: int = SEED) -> DataFrame:
    """What the mix takes of each document, in words.  Null texts have no words; a null
    source is one source; rows that share a key are taken alike."""
    sized = _sized(docs, key, text, source, seed)
    plan = source_plan(sized, seed)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("key").alias("doc_id"), "source", "size", "source_size", "target",
        (F.col("size") * _times(F.col("unit"))).alias("taken"))


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
          seed: int = SEED) -> DataFrame:
    """The mix itself: the rows and columns of ``docs``, each row as often as it is taken.
    Sources without words are left out; an empty table gives an empty mix."""
    plan = source_plan(_sized(docs, key, text, source, seed), seed)
    copies = free_name(docs, "copies")
    plan = plan.select(F.struct("*").alias(copies))
    joined = docs.join(plan, docs[source].eqNullSafe(F.col(f"{copies}.of")))
    unit = unit_hash(seed, key)
    extra = (unit <= F.col(f"{copies}.cut")) | (unit == F.col(f"{copies}.extra"))
    times = (F.col(f"{copies}.whole") + F.when(extra, 1).otherwise(0)).cast("int")
    return joined.withColumn(copies, F.explode(F.array_repeat(F.lit(1), times))).drop(copies)
