"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.ranks import spread_rank, unit_hash
from strata.llm.words import free_name
from strata.session import materialize

SEED = 17


def stratified_shards(rows: DataFrame, key: str, source: str, shards: int, seed: int = SEED,
                      part_copies: bool = False) -> DataFrame:
    """Add ``shard`` (0 up to ``shards`` - 1) and ``slot`` (its place there, from 0).

    Rows are shuffled by a seeded hash of ``key`` within each source, placed at their
    fractional rank (the middle row of a source at one half), sorted by it and cut into
    equal runs.  So shard sizes are at most one row apart, and each source is spread
    over the shards as evenly as over the whole.  A null source is a source of its own.
    Rows that share a key lie side by side in an order that doesn't matter where they
    are equal, or with ``part_copies`` are shuffled apart like any others; an empty table gives an empty result.  Where ``rows`` has columns named
    shard or slot, the new ones take an underscore in front.
    """
    shard, slot, row = (free_name(rows, name) for name in ("shard", "slot", "row"))
    # Numbered once and written, so that places found by row number fit the rows for good.
    rows = materialize(rows.withColumn(row, F.monotonically_increasing_id()))
    ids = rows.select(F.col(row).alias("row"), F.col(key).alias("key"), F.col(source).alias("source"))
    ids = ids.withColumn("unit", unit_hash(seed, "key"))
    if part_copies:
        # Copies of a key have neighbouring ranks, whichever has which, so reruns agree.
        ids = materialize(spread_rank(ids, "unit", ["key", "source", "row"], rank="copy").withColumn(
            "unit", unit_hash(seed, "key", "copy")).drop("copy"))
    ranked = spread_rank(ids, "unit", ["key", "row"], group="source")
    per_source = ids.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("n"))
    placed = materialize(ranked.join(per_source, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "source", F.col("rank").alias("within"), ((F.col("rank") + 0.5) / F.col("n")).alias("place")))
    total = placed.count()
    cut = spread_rank(placed, "place", ["source", "within"]).withColumn(
        "at", F.expr(f"rank * {shards} div {max(total, 1)}"))
    places = cut.select(F.col("row").alias("of"), F.struct(
        F.col("at").cast("int").alias("shard"),
        F.expr(f"rank - (at * {total} + {shards - 1}) div {shards}").alias("slot")).alias("found"))
    return rows.join(places, rows[row] == places["of"]).select(
        *[rows[f"`{c}`"] for c in rows.columns if c != row], places["found.shard"].alias(shard),
        places["found.slot"].alias(slot))


def shard_table(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """Where each document goes, with its size (bytes of UTF-8 plus one) and checksum."""
    body = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"),
                                    (F.octet_length(body) + 1).cast("bigint").alias("size"),
                                    F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"))
    return stratified_shards(sized, "doc_id", "source", shards).select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
