"""Passages that documents repeat from earlier ones, found by seed and extend.

Every passage of ``length`` words has an anchor: the smallest hash among its short word
sequences.  Equal passages have equal anchors, so documents are first joined on anchors,
about one for every five words.  Only around anchors that two documents share are matches
extended, to all passages of full length that the anchor stands for.  Matched passages that
overlap make up the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.words import slices

# Words of the sequences that anchors are chosen from.
SEED_WORDS = 5
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


class Passages:
    """The words of some texts, and the hash and anchor of every passage of ``length`` words."""

    def __init__(self, texts: pa.Array, length: int):
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = lists.flatten()
        real = pc.greater(pc.binary_length(words), 0)
        self.length = length
        self.words = words.filter(real)
        self.rows = pc.list_parent_indices(lists).filter(real).to_numpy(zero_copy_only=False)
        self.ends = np.searchsorted(self.rows, np.arange(len(texts)), side="right")
        self.starts = np.concatenate(([0], self.ends[:-1])).astype(np.int64)
        coded = self.words.dictionary_encode()
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
        each = hashes[coded.indices.to_numpy(zero_copy_only=False)]
        n = max(0, len(each) - length + 1)
        self.at = np.flatnonzero(self.rows[:n] == self.rows[length - 1:])
        seeds = self._runs(each, SEED_WORDS)
        anchors = seeds[:n].copy()
        for i in range(1, length - SEED_WORDS + 1):
            np.minimum(anchors, seeds[i:i + n], out=anchors)
        self.anchors = anchors[self.at].view(np.int64)
        self.hashes = self._runs(each, length)[self.at].view(np.int64)

    @staticmethod
    def _runs(words: np.ndarray, length: int) -> np.ndarray:
        """A hash of every ``length`` neighbouring words."""
        n = max(0, len(words) - length + 1)
        out = np.zeros(n, np.uint64)
        for i in range(length):
            out = out * STEP + words[i:i + n]
        out ^= out >> np.uint64(32)
        out *= MIX
        return out ^ (out >> np.uint64(32))

    def listed(self, lists: pa.Array, values: np.ndarray) -> np.ndarray:
        """Which passages have their value in the list of their own text."""
        found = np.zeros(len(self.at), bool)
        bounds = np.searchsorted(self.at, np.append(self.starts, len(self.rows)))
        for row in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)):
            own = slice(bounds[row], bounds[row + 1])
            found[own] = np.isin(values[own], lists[int(row)].values.to_numpy())
        return found


def _shared_keys(keys: np.ndarray, docs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each (document, key) once, with whether the document is the smallest here with that
    key, and whether others here have it too.  This settles most rows of frequent keys
    before they are shuffled."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    keys, docs = keys[new], docs[new]
    heads = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.empty(0, np.int64)
    sizes = np.diff(np.append(heads, len(keys)))
    first = np.zeros(len(keys), bool)
    first[heads] = True
    yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(keys), pa.array(first), pa.array(np.repeat(sizes > 1, sizes))],
                                     ["doc", "key", "first", "shared"])


def _keys(texts: DataFrame, find: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(doc, key, lowest, highest): ``find``'s keys, with the smallest and greatest document
    that has each.  For documents with a smaller one in the same batch, ``lowest`` is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            part = part.filter(part.column("doc").is_valid())
            if part.num_rows:
                yield from _shared_keys(*find(part))

    rows = texts.mapInArrow(run, "doc bigint, key bigint, first boolean, shared boolean")
    # Rows settled in their batch are spread by document, so that no frequent key gathers.
    same = Window.partitionBy("key", F.when(~F.col("first"), F.col("doc")))
    return rows.select("doc", "key", "shared", F.when(F.col("first"), F.min("doc").over(same)).alias("lowest"),
                       F.max("doc").over(same).alias("highest"))


def _by_document(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("doc").agg(F.collect_list("key").alias(name))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 13) -> DataFrame:
    """(``key``, n_words, repeats, kept): every text without the passages of ``length`` or more
    words that also stand in a document with a smaller ``key``.

    ``repeats`` lists the maximal repeats by first word and number of words, and ``kept`` is
    the text's other words, joined by a space.  All passages are compared as they stand in the
    input, by 64-bit hashes.  A null or empty text has no words.  Rows that share a key are one
    document; a text without a key is kept whole and removes nothing.  Texts of any length are
    taken whole, one in memory at a time where they are long.  An empty table gives an empty
    result; other columns are ignored.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).cast("string").alias("text"))

    def anchors(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        found = Passages(part.column("text"), length)
        return found.anchors, part.column("doc").to_numpy()[found.rows[found.at]]

    def extended(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        found = Passages(part.column("text"), length)
        hit = found.listed(part.column("seeds"), found.anchors)
        return found.hashes[hit], part.column("doc").to_numpy()[found.rows[found.at[hit]]]

    seeds = _keys(texts, anchors).where("shared or lowest < highest")
    # Both joins read the same shuffle of the texts.
    seeded = texts.join(_by_document(seeds, "seeds"), "doc", "left")
    repeated = _keys(seeded, extended).where("lowest is null or lowest < doc")
    marked = texts.join(_by_document(repeated, "repeated"), "doc", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = Passages(part.column("text"), length)
            start = found.at[found.listed(part.column("repeated"), found.hashes)]
            depth = np.zeros(len(found.words) + 1, np.int64)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + length, -1)
            gone = np.cumsum(depth)[:-1] > 0
            yield _kept(part.column("doc"), found, gone)

    return marked.mapInArrow(run, "doc bigint, n_words bigint, repeats array<struct<start: bigint, words: bigint>>, "
                                  "kept string").withColumnRenamed("doc", key)


def _kept(docs: pa.Array, found: Passages, gone: np.ndarray) -> pa.RecordBatch:
    """One row for each text, from the mask of words to leave out."""
    edge = np.zeros(len(gone) + 1, bool)
    edge[found.starts] = edge[-1] = True
    begins = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate(([False], gone[:-1]))[:len(gone)]))
    stops = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False)[:len(gone)])) + 1
    rows = found.rows[begins]
    spans = pa.StructArray.from_arrays([pa.array(begins - found.starts[rows]), pa.array(stops - begins)], ["start", "words"])
    offsets = np.searchsorted(rows, np.arange(len(docs) + 1))
    left = np.concatenate(([0], np.cumsum(~gone)))
    cuts = np.append(left[found.starts], left[-1])
    kept = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), found.words.filter(pa.array(~gone)))
    return pa.RecordBatch.from_arrays(
        [docs, pa.array(found.ends - found.starts), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
         pc.binary_join(kept, " ")], ["doc", "n_words", "repeats", "kept"])
