"""Connected components of a link table, found by Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``); the
    component is the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  The number of
    rounds grows with the logarithm of the longest chain, and no step gathers a
    component in one place.  Links with a null end are ignored; an empty table has no
    components.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = materialize(_to_smallest(_to_smallest(edges, larger=True), larger=False))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _signature(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Relink the larger (or else the smaller) neighbours of each node, and the node
    itself, to its smallest neighbour."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    around = edges.join(smallest, "u")
    moved = around.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")) if larger else \
        around.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            smallest.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()
