"""Hard negatives for contrastive training: rows of another label that score nearly as high
as an anchor's positives, found exactly by Fagin's threshold algorithm.

Rows are dealt into blocks.  A block keeps one list per dimension, sorted by that
component.  For an anchor every list is read from the end that scores highest, and rows
met there are scored in full.  The values that the lists have reached bound the score of
every row not met yet, so reading stops once that bound falls below what is already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.session import materialize

BLOCK_ROWS = 65_536
# How far the lists are read at first; the depth then doubles.
FIRST_DEPTH = 32
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint"


class SortedLists:
    """The rows of one block with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, anchor_id: int, label: int, anchor: np.ndarray, windows: list[tuple[float, float]],
             same_label: bool, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest and highest score allowed) the ids and scores of its ``k``
        best rows, ties by smaller id.  Rows of the anchor's label count if ``same_label``,
        else all others; the anchor itself never does."""
        n = len(self.ids)
        up = anchor < 0
        met = np.zeros(n, bool)
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth = 0
        while depth < n:
            to = min(n, max(FIRST_DEPTH, 2 * depth))
            rows = np.concatenate([self.order[depth:to, up].ravel(), self.order[n - to:n - depth, ~up].ravel()])
            fresh = np.zeros(n, bool)
            fresh[rows] = True
            rows = np.flatnonzero(fresh & ~met & ((self.labels == label) == same_label) & (self.ids != anchor_id))
            met |= fresh
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, self.vectors[rows] @ anchor])
            depth = to
            if depth < n:
                bound = self.values[depth - 1, up] @ anchor[up] + self.values[n - depth, ~up] @ anchor[~up]
                if all(bound < max(low, self._kth(scores, low, high, k)) for low, high in windows):
                    break
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            inside = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
            found.append((ids[inside], scores[inside]))
        return found

    @staticmethod
    def _kth(scores: np.ndarray, low: float, high: float, k: int) -> float:
        inside = scores[(scores >= low) & (scores <= high)]
        return np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) >= k else -math.inf


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of integers as rows of a matrix, shorter ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _fitted(anchor: np.ndarray, width: int) -> np.ndarray:
    """The anchor in as many dimensions as the block's vectors have."""
    return np.pad(anchor[:width], (0, max(0, width - len(anchor))))


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, k: int, lowest: int) -> DataFrame:
    """The ``k`` best rows of every block for each window of each anchor.

    ``anchors`` has a column ``tops`` with the windows' upper ends (id, score); the lower end
    is ``lowest`` percent of it.  A task holds one block at a time; the anchors stream past it.
    """
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    none = F.lit(None).cast("array<struct<id: bigint, score: bigint>>")
    dealt = rows.select(block.alias("block"), F.lit(False).alias("asks"), "id", "label", "vector", none.alias("tops"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"),
                           "id", "label", "vector", "tops")

    def answers(part: pa.RecordBatch, lists: SortedLists) -> Iterator[pa.RecordBatch]:
        width = lists.vectors.shape[1]
        for anchor_id, label, anchor, tops in zip(part.column("id").to_pylist(), part.column("label").to_pylist(),
                                                  _matrix(part.column("vector")), part.column("tops").to_pylist()):
            windows = [(-math.inf, math.inf) if t["score"] is None else (-(-lowest * t["score"] // 100), t["score"])
                       for t in tops]
            found = lists.best(anchor_id, label, _fitted(anchor, width), windows, same_label, k)
            for top, (ids, scores) in zip(tops, found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value] * len(ids), pa.int64()) for value in (anchor_id, top["id"], top["score"])]
                    + [pa.array(ids), pa.array(scores)],
                    ["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, lists = None, [], None
        for batch in batches:
            numbers = batch.column("block").to_numpy()
            starts = np.flatnonzero(np.diff(numbers, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(numbers)]):
                part = batch.slice(start, end - start)
                if numbers[start] != now:
                    now, parts, lists = numbers[start], [], None
                asks = part.column("asks").to_numpy(zero_copy_only=False)
                first = len(asks) - int(asks.sum())
                if first:
                    parts.append(part.slice(0, first).select(["id", "label", "vector"]))
                if first < len(asks) and parts:
                    if lists is None:
                        held = pa.Table.from_batches(parts).combine_chunks()
                        lists = SortedLists(held["id"].to_numpy(), held["label"].to_numpy(),
                                            _matrix(held["vector"].combine_chunks()))
                    yield from _joined(answers(part.slice(first), lists))

    together = dealt.unionByName(asked).repartition(4 * blocks, "block").sortWithinPartitions("block", "asks")
    return together.mapInArrow(run, FOUND)


def _joined(small: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(small)
    if batches:
        yield from pa.Table.from_batches(batches).combine_chunks().to_batches()


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and positive over all blocks, ranked from 1."""
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5,
                   lowest: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components are multiplied by ``scale`` and rounded down, so scores (inner products with
    the anchor) are exact integers; they must fit a bigint.  An anchor's positives are its
    ``positives`` best rows of the same label.  For each, the ``negatives`` best rows of other
    labels are returned whose score is at most the positive's and at least ``lowest`` percent
    of it.  Higher scores come first, ties by smaller id.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no
    part.  Of rows that share an id one counts: that with the greatest label, then vector.
    Missing dimensions count as 0.  Anchors without positives and positives without negatives
    have no rows; neither has an empty table.  Other columns are ignored.
    """
    component = F.col("vector")
    whole = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
                            F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & component.isNotNull() & whole)
    integers = F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))))
    rows = materialize(usable.select("id", F.struct("label", integers.alias("vector")).alias("row"))
                       .groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*"))
    chosen = rows.join(vectors.where(is_anchor).select(F.col(key).cast("bigint").alias("id")).distinct(), "id")
    spark = vectors.sparkSession
    blocks = max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / BLOCK_ROWS))

    everything = F.array(F.struct(F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("bigint").alias("score")))
    near = _first(_search(rows, chosen.withColumn("tops", everything), blocks, True, positives, lowest), positives)
    tops = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("tops"))
    asked = materialize(chosen.join(tops, chosen["id"] == tops["anchor_id"]).drop("anchor_id"))
    found = _first(_search(rows, asked, blocks, False, negatives, lowest), negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
