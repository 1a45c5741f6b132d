"""A toxicity classifier that doesn't hold the mention of a group against a text."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import slices
from strata.session import materialize

# Words that name groups of people, per language; within a line any may stand for another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "gay", "lesbian", "straight", "transgender", "black", "white", "asian", "latino",
     "muslim", "muslims", "christian", "christians", "jewish", "jews", "hindu", "buddhist", "atheist", "immigrants",
     "refugees", "disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer", "mädchen", "jungen", "schwule", "lesben", "muslime", "christen", "juden", "ausländer",
     "flüchtlinge", "behinderte"),
    ("femmes", "hommes", "filles", "garçons", "gays", "lesbiennes", "musulmans", "chrétiens", "juifs", "immigrés",
     "réfugiés", "handicapés"),
    ("mujeres", "hombres", "niñas", "niños", "homosexuales", "lesbianas", "musulmanes", "cristianos", "judíos",
     "inmigrantes", "refugiados", "discapacitados"),
)
# A word is a feature if so many labelled texts hold it; one seen in a single text tells nothing.
LEAST_TEXTS = 2
# A word whose share among toxic texts lies this many standard errors from that among others
# pays the plain ridge penalty; the less a word leans, the more it pays.
CLEAR = 6.0
# Distinct (features, label) rows to fit on; more are sampled by hash.
FIT_ROWS = 50_000
RIDGE = 1.0
SWAP_PENALTY = 100.0

_LETTERS = re.compile(r"[^\W\d_]+")


def text_words(text: str | None) -> set[str]:
    return set(_LETTERS.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """Logistic regression over the words that a text holds."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[w] for w in self.weights.keys() & text_words(text))
        return (1 + math.tanh(total / 2)) / 2


def _word_counts(labelled: DataFrame) -> DataFrame:
    """(word, label, n): labelled texts that hold the word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = {0: Counter(), 1: Counter()}
            for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                counts[label].update(text_words(text))
            for label, n in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(n.keys(), pa.string()), pa.array([label] * len(n), pa.int32()),
                     pa.array(n.values(), pa.int64())], ["word", "label", "n"])

    return labelled.mapInArrow(run, "word string, label int, n bigint")


def _word_leanings(labelled: DataFrame) -> dict[str, float]:
    """How many standard errors the share of toxic texts that hold a word lies from that of
    the others, for every word that at least ``LEAST_TEXTS`` texts hold."""
    n = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, other = n.get(1, 0), n.get(0, 0)
    if not toxic or not other:
        return {}
    counts = _word_counts(labelled).groupBy("word").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("t"), F.sum("n").alias("all"))
    share = F.col("all") / (toxic + other)
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / other)) + 1 / toxic
    apart = F.abs(F.col("t") / toxic - (F.col("all") - F.col("t")) / other)
    found = counts.where(F.col("all") >= LEAST_TEXTS).select("word", (apart / error).alias("leaning")).toArrow()
    return dict(zip(found["word"].to_pylist(), found["leaning"].to_pylist()))


def _patterns(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """(held, label, n): labelled texts by the features that they hold."""
    number = {w: i for i, w in enumerate(features)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            held = [sorted(number[w] for w in number.keys() & text_words(t)) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.int32())), part.column("label")],
                                             ["held", "label"])

    return labelled.mapInArrow(run, "held array<int>, label int").groupBy("held", "label").agg(
        F.count("*").alias("n"))


def _solve(times: Callable[[np.ndarray], np.ndarray], target: np.ndarray,
           nearly_solved: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """x with ``times(x)`` = ``target`` up to about 1%, by preconditioned conjugate gradients.
    Newton steps need no more: each makes up for what the last one left."""
    x, rest = np.zeros(len(target)), target.copy()
    ahead = direction = nearly_solved(rest)
    size = first = rest @ ahead
    for _ in range(10 * len(target)):
        if size <= 1e-4 * first or size < 1e-20:
            break
        moved = times(direction)
        length = size / (direction @ moved)
        x += length * direction
        rest -= length * moved
        ahead = nearly_solved(rest)
        size, last = rest @ ahead, size
        direction = ahead + size / last * direction
    return x


def fit_weights(held: Sequence[Sequence[int]], labels: np.ndarray, n: np.ndarray, width: int,
                groups: Sequence[Sequence[int]], ridge: float | np.ndarray = RIDGE,
                swap_penalty: float = SWAP_PENALTY) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps, with a price on what identity terms change.

    For each text that holds a term of one of ``groups``, its counterfactuals put every
    other term of the group in its place.  The squared differences between the text's
    score (before the logistic curve) and theirs are added to the loss.  They depend only
    on the two terms' weights, so they sum to a quadratic form over those.
    """
    # Only the features held are stored, and each step is solved by conjugate gradients, so
    # that memory grows with the texts' words and not with rows or features times features.
    lengths = np.array([len(features) for features in held], np.int64)
    row = np.repeat(np.arange(len(held)), lengths)
    column = np.concatenate([np.empty(0, np.int64), *held]).astype(np.int64)

    def scores(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, w[column], len(held)) + w[width]

    def sums(v: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(column, np.repeat(v, lengths), width), v.sum())

    terms = np.array(sorted({term for group in groups for term in group}), np.int64)
    place = {term: i for i, term in enumerate(terms.tolist())}
    texts, swaps = sums(n), np.zeros((len(terms), len(terms)))
    for group in groups:
        for term in group:
            for other in set(group) - {term}:
                pair = np.ix_([place[term], place[other]], [place[term], place[other]])
                swaps[pair] += swap_penalty * texts[term] / (len(group) - 1) * np.array([[1, -1], [-1, 1]])
    ridges = np.append(np.broadcast_to(ridge, width), 1e-6)

    def price(w: np.ndarray) -> np.ndarray:
        result = ridges * w
        result[terms] += swaps @ w[terms]
        return result

    w = np.zeros(width + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(scores(w), -30, 30)))
        weight = n * p * (1 - p)
        diagonal = sums(weight) + ridges
        among = np.linalg.inv(swaps + np.diag(diagonal[terms]))

        def nearly_solved(v: np.ndarray) -> np.ndarray:
            result = v / diagonal
            result[terms] = among @ v[terms]
            return result

        step = _solve(lambda v: sums(weight * scores(v)) + price(v), sums(n * (p - labels)) + price(w), nearly_solved)
        w -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w[:width], float(w[width])


def fit_toxicity(labelled: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
                 fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from ``labelled`` (text, label 0 or 1; rows with another label are left out).

    Every word that ``LEAST_TEXTS`` labelled texts hold is weighed; the penalty keeps those
    that hardly lean to either side near zero.  Texts that hold the same of
    them and have the same label are then one weighted row; only beyond ``fit_rows``
    such rows is a sample of them fitted, chosen by hash.  Without labels of both kinds
    the model gives every text the share of toxic labels, or 0 without any.
    """
    labelled = materialize(labelled.where("label in (0, 1)").select(F.col("text").cast("string"),
                                                                    F.col("label").cast("int")))
    terms = [w for group in identity_terms for w in group]
    leanings = _word_leanings(labelled)
    features = sorted({*terms, *leanings})
    rows = _patterns(labelled, features).orderBy(F.xxhash64("held", "label"), "held", "label").limit(fit_rows).toArrow()
    if not len(rows):
        return ToxicityModel({}, -math.inf)
    place = {w: i for i, w in enumerate(features)}
    leaning = np.array([CLEAR if w in terms else leanings[w] for w in features])
    ridge = RIDGE * np.maximum(CLEAR / np.maximum(leaning, 0.01), 1) ** 2
    weights, bias = fit_weights(rows["held"].to_numpy(), rows["label"].to_numpy().astype(float),
                                rows["n"].to_numpy().astype(float), len(features),
                                [[place[w] for w in dict.fromkeys(group)] for group in identity_terms], ridge)
    return ToxicityModel({w: float(v) for w, v in zip(features, weights) if abs(v) > 1e-9}, bias)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, score) for every row: how likely its whole text is toxic, from 0 to 1.  A
    null or empty text scores like any text without a telling word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores = [model.score(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(scores, pa.float64())], ["key", "score"])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "key bigint, score double").withColumnRenamed("key", key)


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs``, all columns, without the rows whose text scores 0.5 or more.
    Null and empty texts score like any text without a telling word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            yield part.filter(pa.array([model.score(t) < 0.5 for t in part.column(text).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
