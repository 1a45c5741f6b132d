"""Exact nearest-neighbour join of points in the plane.

The plane is cut into regions that hold about equally many candidates, so dense places get
small regions.  Each point is first compared with the candidates of its own region: nearer
groups of them first, until no other group can hold a nearer one.  The farthest neighbour found
there bounds how far away the others can be, so only points near a border are sent on, to the
regions within that reach.  The regions set the cost, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.columns import col
from strata.session import materialize

# Candidates and points searched in one task at a time.
REGION_ROWS = 16_384
MAX_REGIONS = 4_096
# Candidates of the sample, by which the plane is cut, for each region.
SAMPLED = 64
# Points compared with groups of candidates together.
GROUP_ROWS = 48

_FOUND = "array<struct<distance: double, id: bigint, value: double>>"


def _halved(xy: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Row numbers of ``xy`` in groups of up to ``size`` that lie close together."""
    todo = [np.arange(len(xy))] if len(xy) else []
    while todo:
        part = todo.pop()
        if len(part) <= size:
            yield part
            continue
        axis = np.ptp(xy[part], axis=0).argmax()
        order = np.argpartition(xy[part, axis], len(part) // 2)
        todo += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]


def nearest_among(points: np.ndarray, others: np.ndarray, ids: np.ndarray, k: int,
                  reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the squared distances and row numbers of its ``k`` nearest ``others``, equal
    distances by smaller id; infinity and -1 where there are fewer.  Others beyond the point's
    ``reach`` (squared) may be left out."""
    groups = list(_halved(others, GROUP_ROWS))
    low = np.array([others[g].min(axis=0) for g in groups]).reshape(-1, 2)
    high = np.array([others[g].max(axis=0) for g in groups]).reshape(-1, 2)
    distances, numbers = np.full((len(points), k), np.inf), np.full((len(points), k), -1)
    for part in _halved(points, GROUP_ROWS) if groups else ():
        here = points[part]
        gaps = np.maximum(0, np.maximum(low - here.max(axis=0), here.min(axis=0) - high))
        gap = (gaps ** 2).sum(axis=1)
        order = gap.argsort(kind="stable")
        within, taken = reach[part].max(initial=0), 0
        rows, distance = np.empty(0, np.int64), np.empty((len(part), 0))
        while taken < len(order) and gap[order[taken]] <= within:
            # As many groups again as before, so that the work stays near what is needed.
            more = order[taken:max(2 * taken, math.ceil(k / GROUP_ROWS) + 3)]
            more = more[gap[more] <= within]
            taken += len(more)
            new = np.concatenate([groups[g] for g in more])
            rows = np.concatenate([rows, new])
            apart = (here[:, :1] - others[new, 0]) ** 2 + (here[:, 1:] - others[new, 1]) ** 2
            distance = np.concatenate([distance, apart], axis=1)
            if len(rows) >= k:
                within = min(within, np.partition(distance, k - 1, axis=1)[:, k - 1].max())
        near = np.broadcast_to(np.arange(len(rows)), distance.shape)
        if len(rows) > k:
            near = np.argpartition(distance, k - 1, axis=1)[:, :k]
            last = np.take_along_axis(distance, near, axis=1).max(axis=1)
            for i in np.flatnonzero((distance <= last[:, None]).sum(axis=1) > k):
                tied = np.flatnonzero(distance[i] <= last[i])
                near[i] = tied[np.lexsort((ids[rows[tied]], distance[i, tied]))[:k]]
        found = np.take_along_axis(distance, near, axis=1)
        sort = np.lexsort((ids[rows[near]], found), axis=1)
        distances[part, :near.shape[1]] = np.take_along_axis(found, sort, axis=1)
        numbers[part, :near.shape[1]] = np.take_along_axis(rows[near], sort, axis=1)
    return distances, numbers


def _cut(xy: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tree of cuts, down to regions with up to ``size`` points: for each node its axis (-1: a
    region), the value it is cut at, and the nodes below it and from it on."""
    nodes, todo = [(-1, 0.0, 0, 0)], [(0, xy)]
    while todo:
        node, part = todo.pop()
        for axis in np.ptp(part, axis=0).argsort()[::-1] if len(part) > size else ():
            value = np.median(part[:, axis])
            below = part[:, axis] < value
            if not below.any():
                value = part[part[:, axis] > value, axis].min(initial=np.inf)
                below = part[:, axis] < value
            if not below.all():
                first = len(nodes)
                nodes[node] = (int(axis), float(value), first, first + 1)
                nodes += [(-1, 0.0, 0, 0)] * 2
                todo += [(first, part[below]), (first + 1, part[~below])]
                break
    axes, values, lower, upper = zip(*nodes)
    return np.array(axes), np.array(values), np.array([lower, upper])


def _regions(tree: tuple, xy: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the points with every region in which they lie or which is within their reach.
    All points go down the tree together, so the cost hardly grows with the number of regions."""
    axes, values, children = tree
    rows, nodes = np.arange(len(xy)), np.zeros(len(xy), np.int64)
    found = []
    while len(rows):
        ends = axes[nodes] < 0
        found.append((rows[ends], nodes[ends]))
        rows, nodes = rows[~ends], nodes[~ends]
        at, span, value = xy[rows, axes[nodes]], reach[rows], values[nodes]
        below, above = at - span < value, at + span >= value
        rows, nodes = (np.concatenate([rows[below], rows[above]]),
                       np.concatenate([children[0, nodes[below]], children[1, nodes[above]]]))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (rows, nodes)


def _widened(reach: np.ndarray) -> np.ndarray:
    """A little more than the squared distances, since square roots and sums are rounded."""
    return reach * (1 + 1e-8)


def nearest_rows(df: DataFrame, candidates: DataFrame, k: int, x: str, y: str, key: str, value: str) -> DataFrame:
    """``df`` with a column ``nearest``: the ``k`` nearest rows of ``candidates`` as (distance, id,
    value), nearest first and equal distances by smaller ``key``.

    Distances are Euclidean; a candidate at the same place has distance 0, and a row that is
    its own candidate finds itself.  Rows without both coordinates, and all rows if no candidate has
    them, get null.  Of candidates at one place only the ``k`` smallest keys matter, so a place
    shared by a large part of all rows costs no more than another.
    """
    spark = df.sparkSession
    cx, cy = col(x).cast("double").alias("x"), col(y).cast("double").alias("y")
    placed = F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")
    same_place = Window.partitionBy("x", "y").orderBy("id")
    others = materialize(candidates.select(cx, cy, col(key).cast("bigint").alias("id"), F.nullif(col(value).cast("double"), F.lit(math.nan)).alias("value"))
                         .where(placed).withColumn("_n", F.row_number().over(same_place)).where(F.col("_n") <= k).drop("_n"))
    n = others.count()
    regions = min(MAX_REGIONS, math.ceil(n / REGION_ROWS))
    drawn = F.shiftrightunsigned(F.xxhash64("x", "y", "id"), 11) / float(1 << 53) < SAMPLED * regions / max(n, 1)
    sample = np.array([tuple(r) for r in others.where(drawn).select("x", "y").collect()], float).reshape(-1, 2)
    sample = sample[np.lexsort(sample.T)]
    tree = _cut(sample, SAMPLED)

    def homes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows, region = _regions(tree, pdf[["x", "y"]].to_numpy(float), np.zeros(len(pdf)))
            yield pdf.iloc[rows].assign(region=region)

    def within_reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            xy, reach = pdf[["x", "y"]].to_numpy(float), pdf["reach"].to_numpy(float).copy()
            # Too few candidates at home: the sample bounds how far away the neighbours can be.
            short = np.flatnonzero(np.isinf(reach))
            if len(short):
                reach[short] = _widened(nearest_among(xy[short], sample, np.arange(len(sample)), k, reach[short])[0][:, -1])
            rows, region = _regions(tree, xy, np.sqrt(reach))
            yield pdf.iloc[rows].assign(region=region, reach=reach[rows])

    dealt = others.mapInPandas(homes, "x double, y double, id bigint, value double, region int")

    def searched(asked: DataFrame, at_home: bool) -> DataFrame:
        """The nearest candidates of each point's region; at home, null if nearer ones may lie elsewhere."""
        # At most about MAX_REGIONS rows.  A region that many points ask is searched in several tasks.
        tasks = materialize(asked.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / REGION_ROWS).cast("int").alias("tasks")))
        left = asked.join(F.broadcast(tasks), "region").withColumn("task", F.pmod(F.xxhash64("x", "y"), F.col("tasks")).cast("int"))
        right = dealt.join(F.broadcast(tasks), "region").withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))

        def search(points: pa.Table, held: pa.Table) -> pa.Table:
            xy, places = (np.column_stack([t["x"].to_numpy(), t["y"].to_numpy()]) for t in (points, held))
            distance, row = nearest_among(xy, places, held["id"].to_numpy(), k, points["reach"].to_numpy())
            reach, there = _widened(distance[:, -1]), row >= 0
            if at_home:
                there &= (np.bincount(_regions(tree, xy, np.sqrt(reach))[0], minlength=len(xy)) == 1)[:, None]
            chosen = held.select(["id", "value"]).take(pa.array(row[there])).combine_chunks()
            found = pa.StructArray.from_arrays(
                [pa.array(np.sqrt(distance[there])), *[pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type)
                                                       for c in chosen.columns]], ["distance", "id", "value"])
            ends = np.concatenate([[0], there.sum(axis=1).cumsum()]).astype(np.int32)
            return pa.table({"x": points["x"], "y": points["y"], "reach": reach,
                             "found": pa.ListArray.from_arrays(pa.array(ends), found)})

        right = right.select("x", "y", "id", "value", "region", "task")
        return left.groupBy("region", "task").cogroup(right.groupBy("region", "task")).applyInArrow(
            search, f"x double, y double, reach double, found {_FOUND}")

    places = df.select(cx, cy).where(placed).distinct()
    asked = materialize(places.mapInPandas(homes, "x double, y double, region int").withColumn("reach", F.lit(math.inf)))
    home = materialize(searched(asked, True))
    # Only points near the border of their region are sent on to others.
    border = materialize(home.where(F.size("found") == 0).select("x", "y", "reach").mapInPandas(
        within_reach, "x double, y double, reach double, region int"))
    merged = searched(border, False).groupBy("x", "y").agg(F.flatten(F.collect_list("found")).alias("found"))
    best = F.slice(F.array_sort("found"), 1, k)
    results = home.where(F.size("found") > 0).select("x", "y", "found").unionByName(merged).select(
        F.col("x").alias("_x"), F.col("y").alias("_y"), best.alias("nearest"))
    joined = df.join(results, (col(x).cast("double") == F.col("_x")) & (col(y).cast("double") == F.col("_y")), "left")
    return joined.withColumn("nearest", F.when(F.size("nearest") > 0, F.col("nearest"))).drop("_x", "_y")
