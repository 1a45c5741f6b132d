"""Near-duplicate texts by SimHash: 64-bit fingerprints linked within a Hamming distance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.words import slices
from strata.session import materialize

BITS = 64
HASH_SEED = 42
# Fingerprints compared in one task at a time, and the side of a comparison tile.
GROUP_ROWS = 4096
TILE_ROWS = 1024


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of one text: bit i is set if it is set in over half of the hashes of
    its word shingles, repeats included.  A text of fewer words is one shingle; a text
    without words has fingerprint 0."""
    # bytes.split() cuts at the six ASCII white-space characters, bytes.lower() maps A-Z.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([digest(line[i:j], HASH_SEED) for i, j in spans], dtype=">u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4) -> DataFrame:
    """(``key``, fingerprint as a signed bigint), one row for each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            prints = np.array([simhash(t.as_py(), shingle_words) for t in part.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(prints.view(np.int64))],
                                             ["key", "fingerprint"])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "key bigint, fingerprint bigint").withColumnRenamed("key", key)


def _search_keys(n: int, max_bits: int) -> list[Column]:
    """Keys such that any two fingerprints within ``max_bits`` agree in one of them.

    Cut into b blocks, such a pair differs in at most ``max_bits`` blocks, so it agrees
    in some choice of the others.  b is the smallest number whose agreeing blocks have
    enough bits to part ``n`` fingerprints into groups of about ``GROUP_ROWS``; it sets
    the cost and never the result.
    """
    need = max(0, math.ceil(math.log2(max(1, n) / GROUP_ROWS)))
    if not need:
        return [F.lit(0).cast("bigint")]
    blocks = max_bits + 1
    while BITS // blocks * (blocks - max_bits) < need and blocks < BITS:
        blocks += 1
    cuts = [i * BITS // blocks for i in range(blocks + 1)]
    keys = []
    for number, same in enumerate(combinations(range(blocks), blocks - max_bits)):
        value = F.lit(0).cast("bigint")
        for i in same:
            width = min(cuts[i + 1] - cuts[i], need)
            part = F.shiftrightunsigned("fingerprint", cuts[i]).bitwiseAND(F.lit((1 << width) - 1))
            value = F.shiftleft(value, width).bitwiseOR(part)
        keys.append(F.xxhash64(F.lit(number), F.pmod(value, F.lit(1 << need))))
    return keys


def _join_pairs(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the groups of each pair; ``parent`` maps every index to its group's smallest."""
    while True:
        a, b = parent[i], parent[j]
        apart = a != b
        if not apart.any():
            return parent
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (up := parent[parent])).any():
            parent = up


def near_pairs_joined(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the uint64 ``prints``, the index of its group's representative, where
    groups are the components of links within ``max_bits``.

    Tiles are taken in order of population count; a pair of tiles whose counts differ
    by more than ``max_bits`` can hold no link and is skipped.
    """
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints = prints[order]
    ones = np.bitwise_count(prints).astype(np.int64)
    parent = np.arange(len(prints))
    for i in range(0, len(prints), TILE_ROWS):
        left = prints[i:i + TILE_ROWS, None]
        highest = ones[min(i + TILE_ROWS, len(prints)) - 1]
        for j in range(i, len(prints), TILE_ROWS):
            if ones[j] - highest > max_bits:
                break
            near = np.bitwise_count(left ^ prints[None, j:j + TILE_ROWS]) <= max_bits
            a, b = np.nonzero(near)
            parent = _join_pairs(parent, a + i, b + j)
    found = np.empty(len(prints), np.int64)
    found[order] = order[parent]
    return found


def near_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all ``nodes`` (node, fingerprint) within ``max_bits``
    bits of each other: for each search group a star per component, never all pairs.

    A group larger than planned, as many near copies make it, is cut into parts and
    every two parts are compared in a task of their own.
    """
    keys = _search_keys(nodes.count(), max_bits)
    keyed = nodes.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    parts = (keyed.groupBy("key").count().where(F.col("count") > 2 * GROUP_ROWS)
             .select("key", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("part"))
    pairs = (keyed.join(parts, "key", "left").withColumn("part", part)
             .withColumn("other", F.explode(F.coalesce(others, F.array(F.lit(None).cast("int"))))))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        node = group["node"].to_numpy()
        top = near_pairs_joined(group["fingerprint"].to_numpy().view(np.uint64), max_bits)
        linked = top != np.arange(len(top))
        return pd.DataFrame({"a": node[linked], "b": node[top[linked]]})

    return (pairs.select("node", "fingerprint", "key", F.least("part", "other").alias("low"),
                         F.greatest("part", "other").alias("high"))
            .groupBy("key", "low", "high").applyInPandas(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """(``key``, fingerprint as 16 hex digits, component_id) for every row of ``docs``.

    Texts are linked when their fingerprints differ in at most ``max_bits`` bits, and
    component_id is the smallest ``key`` that links reach.  Equal fingerprints are
    compared once.  Null, empty and wordless texts share fingerprint 0 and are linked
    like any others; rows that share a key are judged each by its own text; a row with
    a null key takes the component of its text, or null if no row of it has a key; an
    empty table gives an empty result.  Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, key, text, shingle_words).withColumnRenamed(key, "key"))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("key").alias("node")))
    found = connected_components(near_links(nodes.where("node is not null"), max_bits))
    groups = (nodes.join(found, "node", "left")
              .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(groups, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                            max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest
    key.  Rows that share a key are one document and stay together; rows without a key
    cannot be told apart and stay."""
    copies = near_duplicates(docs, key, text, shingle_words, max_bits)
    represents = F.bool_or(F.col(key) == F.col("component_id"))
    gone = materialize(copies.groupBy(F.col(key).alias("copy")).agg(represents.alias("stays")).where("not stays"))
    return docs.join(gone, docs[key] == gone["copy"], "left_anti")
