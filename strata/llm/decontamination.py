"""Documents that hold passages of a benchmark."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.mixing import n_words
from strata.llm.words import slices, words_of
from strata.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Windows of similarity 0.8 differ from their item in 10 of 64 bits on average, with a
# standard deviation of 3; 20 bits miss fewer than one in a thousand of them.
RADIUS = 20
BITS = 64
# Words of benchmark items that one pass over the documents searches for.
PASS_WORDS = 2_000_000
# Runs of words of one document whose windows are compared at a time.
BLOCK = 1 << 16

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _shingle_codes(ids: np.ndarray) -> np.ndarray:
    """A 64-bit code for each run of ``SHINGLE_WORDS`` word numbers."""
    n = len(ids) - SHINGLE_WORDS + 1
    code = np.zeros(max(n, 0), np.uint64)
    for k in range(SHINGLE_WORDS if n > 0 else 0):
        code = (code ^ (ids[k:k + n].astype(np.uint64) + np.uint64(1))) * _MIX
        code ^= code >> np.uint64(29)
    return code


def _signs(codes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each code."""
    bits = np.unpackbits(codes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(">u8").ravel().astype(np.uint64)


def weighted_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Jaccard similarity of two shingle lists, each shingle weighing as often as it occurs."""
    a, b = Counter(left.tolist()), Counter(right.tolist())
    return (a & b).total() / (a | b).total()


class PassageIndex:
    """Benchmark items, ready to be found in documents.

    Item fingerprints are stored by item length and by each of ``RADIUS`` + 1 blocks of
    their bits: a window within ``RADIUS`` bits of an item agrees with it in at least one
    block, so looking up every block finds every such item.
    """

    def __init__(self, items: list[tuple[int, str]]):
        words, rows = words_of(pa.array([text for _, text in items], pa.string()))
        self.vocabulary = pc.unique(words)
        ids = pc.index_in(words, self.vocabulary).to_numpy(zero_copy_only=False)
        self.items, self.blocks = [], defaultdict(list)
        cuts = np.arange(RADIUS + 2) * BITS // (RADIUS + 1)
        self.shifts = cuts[:-1].astype(np.uint64)
        self.masks = (np.uint64(1) << np.diff(cuts).astype(np.uint64)) - np.uint64(1)
        for number, (item_id, _) in enumerate(items):
            codes = _shingle_codes(ids[slice(*np.searchsorted(rows, [number, number + 1]))])
            if len(codes):
                print_ = _fingerprints(_signs(codes).sum(axis=0, keepdims=True))[0]
                for key in self._keys(len(codes), print_):
                    self.blocks[key].append(len(self.items))
                self.items.append((item_id, codes, print_))
        self.lengths = sorted({len(codes) for _, codes, _ in self.items})
        self.known = np.unique(np.concatenate([codes for _, codes, _ in self.items] or [np.empty(0, np.uint64)]))

    def _keys(self, length: int, fingerprint: np.uint64) -> list[tuple[int, int, int]]:
        values = (fingerprint >> self.shifts) & self.masks
        return [(length, block, value) for block, value in enumerate(values.tolist())]

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Word numbers.  Words that no item has are numbered by a hash, from 2^63: runs of them
        need different codes, since the signs of equal ones add up in a fingerprint."""
        at = pc.index_in(words, self.vocabulary)
        numbers = pc.fill_null(at, 0).to_numpy(zero_copy_only=False).astype(np.uint64)
        other = at.is_null()
        coded = words.filter(other).dictionary_encode()
        if len(coded):
            hashes = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False)
            numbers[other.to_numpy(zero_copy_only=False)] = (hashes | np.uint64(1 << 63))[coded.indices.to_numpy()]
        return numbers

    def hits(self, codes: np.ndarray) -> np.ndarray:
        """Which codes are shingles of some item."""
        at = np.searchsorted(self.known, codes)
        return self.known[np.minimum(at, len(self.known) - 1)] == codes

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """(row, item_id, similarity, first word, words) for each item that a text holds."""
        words, rows = words_of(texts)
        ids = self._numbers(words)
        codes = _shingle_codes(ids)
        inside = rows[:len(codes)] == rows[len(rows) - len(codes):]
        hits = inside & self.hits(codes)
        for row in np.unique(rows[:len(codes)][hits]).tolist():
            start, end = np.searchsorted(rows, [row, row + 1])
            end -= SHINGLE_WORDS - 1
            for item_id, place in self._best(codes[start:end], hits[start:end]).items():
                yield row, item_id, *place

    def _best(self, codes: np.ndarray, hits: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """item_id -> (similarity, first word, words) of its best window in one document.

        Windows have the size of an item, or that of the document if the item is longer.  One
        that is similar enough shares at least that part of the item's shingles, so windows
        with fewer hits are passed over.  Long documents are searched block by block.
        """
        found: dict[int, tuple[float, int, int]] = {}
        for first in range(0, len(codes), BLOCK):
            part = slice(first, first + BLOCK + self.lengths[-1])
            if hits[part].any():
                self._search_block(codes[part], hits[part], first, len(codes), found)
        return found

    def _search_block(self, codes: np.ndarray, hits: np.ndarray, offset: int, document: int,
                      found: dict[int, tuple[float, int, int]]) -> None:
        """Put better places into ``found``, from windows that start in the block at ``offset`` of a
        document with so many runs of words.  ``codes`` goes on for the longest item's length."""
        hit_sums = np.concatenate(([0], np.cumsum(hits)))
        lit = np.flatnonzero(hits)
        first, last = max(0, lit[0] - self.lengths[-1]), lit[-1] + self.lengths[-1]
        sums = np.concatenate((np.zeros((1, BITS), np.int32), np.cumsum(_signs(codes[first:last]), axis=0, dtype=np.int32)))
        for length in self.lengths:
            size = min(length, document)
            starts = np.flatnonzero((hit_sums[size:] - hit_sums[:-size])[:BLOCK] >= SIMILARITY * length)
            if not len(starts):
                continue
            prints = _fingerprints(sums[starts - first + size] - sums[starts - first])
            for start, fingerprint in zip(starts.tolist(), prints):
                near = {i for key in self._keys(length, fingerprint) for i in self.blocks.get(key, ())}
                for i in near:
                    item_id, item, item_print = self.items[i]
                    if int(fingerprint ^ item_print).bit_count() <= RADIUS:
                        alike = weighted_similarity(codes[start:start + size], item)
                        if alike >= SIMILARITY and alike > found.get(item_id, (0,))[0]:
                            found[item_id] = (alike, offset + start, size + SHINGLE_WORDS - 1)


FOUND = pa.schema([("key", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()),
                   ("first_word", pa.int64()), ("n_words", pa.int64())])
FOUND_DDL = "key bigint, item_id bigint, similarity double, first_word bigint, n_words bigint"


def passage_indexes(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[PassageIndex]:
    """Indexes over all items of ``benchmark``, each of about ``PASS_WORDS`` words, so that
    what the driver and the tasks hold at a time is bounded."""
    items = materialize(benchmark.where(F.col(item).isNotNull()).select(
        F.col(item).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"),
        n_words(text).alias("words")))
    passes = 1 + (items.agg(F.sum("words")).first()[0] or 0) // PASS_WORDS
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number)
        index = PassageIndex([(r.id, r.text) for r in part.orderBy("id", "text").collect()])
        if index.items:
            yield index


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every benchmark item that a document holds: (``key``, item_id, similarity, first_word,
    n_words), the place being that of the best window, in words from 0.

    Windows of an item's length, or the whole of a shorter document, are compared with it by
    SimHash and then exactly: they match at a similarity of 0.8 or more, over runs of five words with A-Z in lower case.
    All words of all documents are searched.  An item of fewer than five words has no
    such run and is never found; null and empty texts on either side match nothing; rows
    without an item id are left out; repeated rows are searched and returned each.
    A benchmark too large for one pass is searched in parts of about 2 million words, so
    what tasks hold of it is bounded.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], FOUND_DDL)
    for index in passage_indexes(benchmark, item, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                keys = part.column("key")
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(FOUND.names, (keys[row].as_py(), *place)))
                     for row, *place in shared.value.search(part.column("text"))], schema=FOUND)

        found = found.unionByName(rows.mapInArrow(run, FOUND_DDL))
    return found.withColumnRenamed("key", key)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs``, all columns, without the rows whose text holds a benchmark passage.
    Null and empty texts hold none and stay; very long texts are searched whole."""
    for index in passage_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, text):
                clean = np.ones(len(part), bool)
                clean[[row for row, *_ in shared.value.search(part.column(text))]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
