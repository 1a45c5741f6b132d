"""The language of a text, from which languages its letter triples occur in."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import slices
from strata.session import materialize

UNKNOWN = "und"
HASHES = 3
CELLS_PER_GRAM = 8
# Cells of the filters, at most: what the driver and each task hold of them.  Fuller filters
# give more false positives, for which hits are corrected.
MOST_CELLS = 1 << 22
# A triple is typical of a language if it has at least this part of the share there that it
# has in the language where it is most common.  Other triples of a language weigh less.
TYPICAL = 0.25
MERELY_HELD = 0.05

_LETTER: list[np.ndarray] = []


def _is_letter(codes: np.ndarray) -> np.ndarray:
    if not _LETTER:
        _LETTER.append(np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))
    return _LETTER[0][codes]


def letter_triples(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every three neighbouring characters with a letter in the middle, in lower case and
    with anything but letters as a space, as one number each; and the row of each."""
    line = "\0".join((t or "").replace("\0", " ").lower() for t in texts)
    codes = np.frombuffer(f" {line} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter(codes)
    middle = np.flatnonzero(letter)
    plain = np.where(letter, codes, 32).astype(np.int64)
    rows = np.cumsum(codes == 0, dtype=np.int64)[middle]
    return plain[middle - 1] << 42 | plain[middle] << 21 | plain[middle + 1], rows


def _places(grams: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """``HASHES`` cells for each number; ``cells`` is a power of two."""
    mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    step = (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)) | np.uint64(1)
    for k in range(HASHES):
        yield (mixed + np.uint64(k) * step) & np.uint64(cells - 1)


class LanguageFilter:
    """Two Bloom filters per language, one of all triples that it contains and one of those
    typical of it, sliced by bit: cell i holds bit i of all filters, so one look-up returns
    the set of languages that (may) contain a triple."""

    def __init__(self, languages: list[str], cells: np.ndarray):
        """``cells`` has a row for each 32 languages: bit 2k tells whether the k-th of them
        contains a triple, bit 2k + 1 whether the triple is typical of it."""
        self.languages, self.cells = languages, cells
        self.false_share = np.array([[self._bit(cells[i // 32], 2 * i + typical).mean() ** HASHES for typical in (0, 1)]
                                     for i in range(len(languages))])

    @staticmethod
    def _bit(cells: np.ndarray, number: int) -> np.ndarray:
        return (cells >> np.uint64(number % 64)) & np.uint64(1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its lead: the weighed share of its triples that the
        language contains, as part of the sum of those shares over all languages.

        Hits are corrected for the false positives that a filter as full as the
        language's is expected to give.
        """
        grams, rows = letter_triples(texts)
        total = np.bincount(rows, minlength=len(texts))
        shares = np.zeros((len(self.languages), len(texts)))
        for group, cells in enumerate(self.cells):
            found = np.full(len(grams), ~np.uint64(0))
            for place in _places(grams, len(cells)):
                found &= cells[place]
            for i in range(group * 32, min(group * 32 + 32, len(self.languages))):
                for typical, weight in enumerate((MERELY_HELD, 1 - MERELY_HELD)):
                    hits = np.bincount(rows, self._bit(found, 2 * i + typical), len(texts))
                    false = min(self.false_share[i, typical], 0.99)
                    shares[i] += weight * np.maximum(hits - total * false, 0) / (1 - false)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = shares.argmax(axis=0)
        lead = shares.max(axis=0) / np.maximum(shares.sum(axis=0), 1e-12)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, total)], np.where(total > 0, lead, 0.0)


def _gram_counts(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            grams, rows = letter_triples(part.column("text").to_pylist())
            languages = part.column("lang").dictionary_encode()
            of = languages.indices.to_numpy(zero_copy_only=False)[rows]
            for number, language in enumerate(languages.dictionary.to_pylist()):
                gram, n = np.unique(grams[of == number], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])

    return docs.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _filter_cells(masks: DataFrame, size: int) -> DataFrame:
    """(part, cell, mask): the filters' cells, from (part, gram, mask) of every triple."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in _places(batch.column("gram").to_numpy(), size):
                yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(place.astype(np.int64)),
                                                  batch.column("mask")], ["part", "cell", "mask"])

    return masks.mapInArrow(run, "part int, cell bigint, mask bigint").groupBy("part", "cell").agg(
        F.bit_or("mask").alias("mask"))


def fit_languages(docs: DataFrame, lang: str = "lang", text: str = "text") -> LanguageFilter:
    """Learn from all rows with a language.  Every triple goes into the filter of every
    language that contains it.  Spark sets the filters' bits; only cells reach the driver."""
    counts = materialize(_gram_counts(docs.where(F.col(lang).isNotNull()).select(
        F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))))
    totals = {r.lang: r for r in counts.groupBy("lang").agg(F.sum("n").alias("total"), F.count("*").alias("grams")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageFilter([], np.zeros((0, 1), np.uint64))
    most = max(r.grams for r in totals.values())
    size = min(MOST_CELLS, 1 << max(6, (CELLS_PER_GRAM * most - 1).bit_length()))
    number = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    total = F.get(F.lit([float(totals[name].total) for name in languages]), number)
    shares = counts.select("gram", F.struct(number.alias("number"), (F.col("n") / total).alias("share")).alias("at"))
    # A triple has one row for each language, so these lists are no longer than that.
    held = shares.groupBy("gram").agg(F.collect_list("at").alias("held"), F.max("at.share").alias("most")).select(
        "gram", "most", F.inline("held"))
    bits = F.when(F.col("share") >= TYPICAL * F.col("most"), 3).otherwise(1).cast("bigint")
    masks = held.groupBy(F.expr("number div 32").cast("int").alias("part"), "gram").agg(
        F.bit_or(F.call_function("shiftleft", bits, F.col("number") % 32 * 2)).alias("mask"))
    found = _filter_cells(masks, size).toArrow()
    cells = np.zeros((-(-len(languages) // 32), size), np.uint64)
    cells[found["part"].to_numpy(), found["cell"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return LanguageFilter(languages, cells)


def predict_languages(docs: DataFrame, model: LanguageFilter, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, lang_pred, score) for every row, from its whole text.  ``und`` with score
    0 stands for a text that is null or has no letter, and for every text if nothing was
    learnt.  Equal shares go to the language whose name comes first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            languages, lead = model.predict(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(languages, pa.string()), pa.array(lead)],
                                             ["key", "lang_pred", "score"])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "key bigint, lang_pred string, score double").withColumnRenamed("key", key)
