"""Text likelihood from word counts over a lattice of subword pieces."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.words import slices, words_of
from strata.session import materialize

# Probability of each character that no piece covers.  All of Unicode's together take this
# share from the pieces, so that the sum stays 1.
OTHER_CHARACTERS = 0.1
OTHER_CHARACTER = OTHER_CHARACTERS / 0x110000
# Passes that refit piece probabilities, and the pieces' worth of trust in the existing ones.
REFITS = 2
PRIOR_PIECES = 1000.0
# Absolute discount of word counts; this part of what it frees goes to the words of all
# languages, the rest to the lattice.
DISCOUNT = 0.75
WIDER = 0.05
# Words above this share of all tokens are scored in place; there are fewer than a million.
FREQUENT = 1e-6
# A language with at least this share of the tokens has its own word distribution.
OWN_DISTRIBUTION = 0.02


class PieceLattice:
    """Marginal probability of words over all their cuts into vocabulary pieces.

    Words of one length are taken together: at each character position, the pieces that
    end there add up, in log space, the ways to reach it.  The same pieces can have
    several distributions, one for each row of ``logs``, each with its own chance that a
    word ends after a piece.
    """

    def __init__(self, pieces: list[str], logs: np.ndarray, word_end: float | np.ndarray = 0.3):
        self.pieces, self.logs = pieces, np.atleast_2d(np.asarray(logs, float))
        self.word_end = np.broadcast_to(np.asarray(word_end, float), len(self.logs))
        codes = [self._codes(np.frombuffer(p.encode("utf-32-le"), np.uint32)[None], len(p))[0, 0] for p in pieces]
        self.order = np.argsort(np.array(codes, np.uint64))
        self.codes = np.array(codes, np.uint64)[self.order]
        self.lengths = sorted({len(p) for p in pieces} | {1})

    @classmethod
    def load(cls, model_file: str) -> PieceLattice:
        """The lower-case pieces of a SentencePiece model.  Unigram models store natural
        log probabilities; other models store ranks, read as a Zipf distribution."""
        model = SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(model.vocab_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        ranks = all(score == int(score) for score in scores.values())
        chances = defaultdict(float)
        for piece, score in scores.items():
            bare = piece.strip("\u2581")  # the mark of a word's start
            if bare and bare == bare.lower():
                chances[bare] += 1 / (2 - score) if ranks else math.exp(score)
        return cls(list(chances), np.log(np.array(list(chances.values())) / math.fsum(chances.values())))

    @staticmethod
    def _codes(letters: np.ndarray, length: int) -> np.ndarray:
        """A number for every run of ``length`` letters in each row."""
        n = letters.shape[1] - length + 1
        code = np.full((len(letters), n), length, np.uint64)
        for k in range(length):
            code = (code ^ letters[:, k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(31)
        return code

    def _edges(self, letters: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """(start, end) -> the rows in which a piece lies there, and its number; -1 stands
        for a single character that is no piece."""
        edges = {}
        for length in self.lengths:
            if length > letters.shape[1]:
                break
            codes = self._codes(letters, length)
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1) if self.pieces else codes * 0
            fits = self.codes[at] == codes if self.pieces else np.zeros(codes.shape, bool)
            for start in range(codes.shape[1]):
                rows = np.flatnonzero(fits[:, start])
                number = self.order[at[rows, start]] if self.pieces else rows
                if length == 1 and len(rows) < len(letters):
                    number = np.concatenate((number, np.full(len(letters) - len(rows), -1)))
                    rows = np.concatenate((rows, np.flatnonzero(~fits[:, start])))
                if len(rows):
                    edges[start, start + length] = rows, number
        return edges

    def _passes(self, letters: np.ndarray, edges: dict, model: int, refit: np.ndarray | None) -> np.ndarray:
        """Forward pass; with ``refit``, a backward pass that adds expected piece counts to it."""
        m, n = letters.shape
        word_end = self.word_end[model]
        pieces = self.logs[model] + math.log(1 - OTHER_CHARACTERS)
        logs = np.append(pieces, math.log(OTHER_CHARACTER)) + math.log(1 - word_end)
        reached = np.full((n + 1, m), -np.inf)
        reached[0] = 0
        for (start, end), (rows, number) in sorted(edges.items(), key=lambda edge: edge[0][1]):
            reached[end, rows] = np.logaddexp(reached[end, rows], reached[start, rows] + logs[number])
        if refit is not None:
            left = np.full((n + 1, m), -np.inf)
            left[n] = 0
            for (start, end), (rows, number) in sorted(edges.items(), key=lambda edge: -edge[0][0]):
                onward = left[end, rows] + logs[number]
                left[start, rows] = np.logaddexp(left[start, rows], onward)
                used = np.exp(reached[start, rows] + onward - reached[n, rows])
                refit += np.bincount(number + 1, used, len(refit))
        return reached[n] + math.log(word_end / (1 - word_end))

    def log_probabilities(self, words: pa.Array, models: Sequence[int] = (0,),
                          refit: np.ndarray | None = None) -> np.ndarray:
        """Natural log of the summed probability of all cuts of each word: a row for each
        of the distributions ``models``.  The empty word has no cut, so its probability is 0."""
        result = np.full((len(models), len(words)), -np.inf)
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "replace"), np.uint32)
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        by_length = np.argsort(lengths, kind="stable")
        cuts = np.flatnonzero(np.diff(lengths[by_length])) + 1
        for rows in np.split(by_length, cuts):
            length = int(lengths[rows[0]]) if len(rows) else 0
            step = max(1, 200_000 // max(length, 1))
            for part in (rows[i:i + step] for i in range(0, len(rows) if length else 0, step)):
                square = letters[starts[part, None] + np.arange(length)]
                edges = self._edges(square)
                for row, model in enumerate(models):
                    result[row, part] = self._passes(square, edges, model, refit)
        return result

    def refitted(self, words: DataFrame, models: Sequence[str]) -> PieceLattice:
        """The same pieces with a distribution for each of the columns ``models``, one that
        explains the words with a count there better: how often each piece is expected over
        all cuts, weighted as they are now."""
        count, width = len(models), len(self.pieces)
        now = PieceLattice(self.pieces, np.broadcast_to(self.logs, (count, width)), self.word_end)
        shared = words.sparkSession.sparkContext.broadcast(now)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            expected, n = np.zeros((count, width + 1)), np.zeros(count)
            for batch in batches:
                for i, name in enumerate(models):
                    own = batch.column("word").filter(pc.greater(batch.column(name), 0))
                    shared.value.log_probabilities(own, [i], expected[i])
                    n[i] += len(own)
            expected[:, 0] = n
            model, used = np.nonzero(expected)
            yield pa.RecordBatch.from_arrays([pa.array(model), pa.array(used - 1), pa.array(expected[model, used])],
                                             ["model", "piece", "n"])

        sums = words.select("word", *models).mapInArrow(run, "model bigint, piece bigint, n double").groupBy(
            "model", "piece").agg(F.sum("n")).collect()
        expected = np.zeros((count, width + 1))
        for model, piece, n in sums:
            expected[model, piece + 1] = n
        pieces, n_words = expected[:, 1:], expected[:, :1]
        total = pieces.sum(axis=1, keepdims=True) + PRIOR_PIECES
        logs = np.log((pieces + PRIOR_PIECES * np.exp(now.logs)) / total)
        word_end = (n_words + PRIOR_PIECES * now.word_end[:, None]) / total
        return PieceLattice(self.pieces, logs, np.minimum(word_end[:, 0], 0.9))


def _count_words(docs: DataFrame, domains: int) -> DataFrame:
    """(word, n0, n1, ...): occurrences in each domain; rows of a negative domain only list
    their words.  The empty word stands for the end of a text."""
    names = [f"n{i}" for i in range(domains)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            domain = part.column("domain").to_numpy(zero_copy_only=False)
            words, rows = words_of(part.column("text"))
            coded = pa.concat_arrays([words, pa.array([""] * len(part), pa.string())]).dictionary_encode()
            code = coded.indices.to_numpy(zero_copy_only=False)
            of = np.concatenate((domain[rows], domain))
            counts = [np.bincount(code[of == i], minlength=len(coded.dictionary)) for i in range(domains)]
            yield pa.RecordBatch.from_arrays([coded.dictionary, *map(pa.array, counts)], ["word", *names])

    counted = docs.mapInArrow(run, "word string, " + ", ".join(f"{n} bigint" for n in names))
    return counted.groupBy("word").agg(*[F.sum(n).alias(n) for n in names])


def _with_lattice(words: DataFrame, lattice: PieceLattice) -> DataFrame:
    shared = words.sparkSession.sparkContext.broadcast(lattice)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = shared.value.log_probabilities(batch.column("word"), range(len(names)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, logs)], [*batch.schema.names, *names])

    names = [f"lattice{i}" for i in range(len(lattice.logs))]
    schema = ", ".join([f"{name} {kind}" for name, kind in words.dtypes] + [f"{name} double" for name in names])
    return words.mapInArrow(run, schema)


class WordScores:
    """Column expressions over the word table (word, n0, n1, ..., lattice0, lattice1, ...)."""

    def __init__(self, words: DataFrame, domains: int):
        self.counts = [F.col(f"n{i}") for i in range(domains)]
        self.all = sum(self.counts[1:], self.counts[0])
        seen = words.agg(F.sum(self.all), F.count_if(self.all > 0), *[F.sum(c) for c in self.counts],
                         *[F.count_if(c > 0) for c in self.counts]).first()
        self.tokens, self.types = seen[0] or 0, seen[1]
        self.domain_tokens, self.domain_types = [n or 0 for n in seen[2:2 + domains]], seen[2 + domains:]

    def base(self) -> Column:
        return F.log10((self.all + 1) / F.lit(float(self.tokens + self.types + 1)))

    def smoothed(self, domain: int) -> Column:
        """log10 probability in one domain: its discounted counts, backed by those of all
        domains and by its lattice.  In log space where only the lattice knows the word.  The
        end of a text is scored by counts alone; without any, it is as likely as a word."""
        if not self.tokens:
            return (F.when(F.col("word") == "", 0.0).otherwise(F.col(f"lattice{domain}")) - math.log(2)) / math.log(10)
        tokens, count = self.domain_tokens[domain], self.counts[domain]
        free = DISCOUNT * self.domain_types[domain] / tokens if tokens else 1.0
        counted = F.greatest(count - DISCOUNT, F.lit(0.0)) / max(tokens, 1) + self.all * (free * WIDER / self.tokens)
        cuts = F.col(f"lattice{domain}") + math.log(free * (1 - WIDER))
        return F.when(self.all > 0, F.log(counted + F.exp(cuts))).otherwise(cuts) / math.log(10)


def _domains(docs: DataFrame) -> list[str]:
    """Languages with enough text for word statistics of their own, at most 50."""
    sizes = {r[0]: r[1] for r in docs.where("learn").groupBy("lang").agg(F.sum(F.length("text"))).collect()}
    total = sum(n or 0 for n in sizes.values())
    return sorted(lang for lang, n in sizes.items() if lang is not None and (n or 0) >= OWN_DISTRIBUTION * total > 0)


def text_likelihood(docs: DataFrame, lattice: PieceLattice, learn: Column, key: str = "doc_id", text: str = "text",
                    lang: str = "lang") -> DataFrame:
    """log10 probability of every text, with word counts learnt from the rows in ``learn``.

    A word's probability is its discounted count in texts of one language, backed by its
    count in all texts and by the sum over all its cuts into pieces of ``lattice``, whose
    probabilities are refitted to the words of each language.
    The language is the one that gives a text's frequent words the highest probability;
    ``lang`` is read only to learn, and each text pays for the choice with the language's
    share.  Returns (``key``, n_tokens, n_known, train_tokens, base_score, score); the
    base score is that of add-one smoothed word counts.

    Null and empty texts consist of their end alone.  Repeated rows are scored each, and
    learnt as often as they occur.  With nothing to learn from, the lattice alone scores.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"), F.col(lang).cast("string").alias("lang"))
    languages = _domains(rows)
    domains = len(languages) + 1
    domain = F.when(~F.col("learn"), -1)
    for number, name in enumerate(languages):
        domain = domain.when(F.col("lang") == name, number)
    counted = _count_words(rows.select("text", domain.otherwise(domains - 1).cast("int").alias("domain")), domains)
    counted = materialize(counted)
    learnt = counted.where(" + ".join(f"n{i}" for i in range(domains)) + " > 0 and word <> ''")
    for _ in range(REFITS):
        lattice = lattice.refitted(learnt, [f"n{i}" for i in range(domains)])
    words = materialize(_with_lattice(counted, lattice))
    scores = WordScores(words, domains)
    smoothed = [scores.smoothed(i) for i in range(domains)]

    head = words.where(scores.all > FREQUENT * scores.tokens).select(
        "word", scores.base(), *smoothed).toPandas() if scores.tokens else None
    known = pa.array([] if head is None else head["word"], pa.string())
    table = np.zeros((0, domains + 1)) if head is None else head.iloc[:, 1:].to_numpy(float)
    share = np.log10((np.array(scores.domain_tokens) + 1) / (scores.tokens + domains))
    shared = docs.sparkSession.sparkContext.broadcast((known, table, share))
    marked = _head_scores(rows.select("key", "text"), shared)

    chosen = F.element_at(F.array(*smoothed), F.col("domain") + 1)
    joined = marked.join(words.withColumnRenamed("word", "same"), F.col("word") == F.col("same"), "left")
    in_table = F.col("same").isNotNull()
    return joined.groupBy("key", "row").agg(
        F.sum("n").alias("n_tokens"),
        F.sum(F.when(in_table, (scores.all > 0).cast("bigint")).otherwise(F.col("known"))).alias("n_known"),
        F.lit(scores.tokens).cast("bigint").alias("train_tokens"),
        F.sum(F.when(in_table, scores.base()).otherwise(F.col("base"))).alias("base_score"),
        F.sum(F.when(in_table, chosen).otherwise(F.col("score"))).alias("score"),
    ).drop("row").withColumnRenamed("key", key)


def _head_scores(rows: DataFrame, shared) -> DataFrame:
    """One row per text with the sums over its frequent words, and one for each other word.

    The first kind has a blank and its row number for a word: no word contains a blank,
    and these rows spread over the tasks of the join that scores the others.
    """
    numbered = rows.withColumn("row", F.monotonically_increasing_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table, share = shared.value
        for part in slices(batches):
            words, of = words_of(part.column("text"))
            words = pa.concat_arrays([words, pa.array([""] * len(part), pa.string())])
            of = np.concatenate((of, np.arange(len(part))))
            at = pc.index_in(words, known)
            rare = at.is_null()
            frequent = ~rare.to_numpy(zero_copy_only=False)
            place, owner = at.drop_null().to_numpy(zero_copy_only=False), of[frequent]
            sums = [np.bincount(owner, column[place], len(part)) for column in table.T] or \
                [np.zeros(len(part))] * (len(share) + 1)
            by_domain = np.array(sums[1:]) + share[:, None]
            domain = by_domain.argmax(axis=0)
            n = np.bincount(owner, minlength=len(part))
            key, row = part.column("key"), part.column("row")
            yield _rows(key, row, pc.binary_join_element_wise("", row.cast(pa.string()), " "), domain, n, n, sums[0],
                        by_domain.max(axis=0))
            owner = of[~frequent]
            zero = np.zeros(len(owner))
            yield _rows(key.take(pa.array(owner)), row.take(pa.array(owner)), words.filter(rare), domain[owner],
                        np.ones(len(owner), int), np.zeros(len(owner), int), zero, zero)

    return numbered.mapInArrow(run, "key bigint, row bigint, word string, domain int, n bigint, known bigint, "
                                    "base double, score double")


def _rows(key, row, word, domain, n, known, base, score) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [key, row, word, pa.array(domain, pa.int32()), pa.array(n, pa.int64()), pa.array(known, pa.int64()),
         pa.array(base, pa.float64()), pa.array(score, pa.float64())],
        ["key", "row", "word", "domain", "n", "known", "base", "score"])
