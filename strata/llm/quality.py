"""Text quality by weak supervision: rules vote, and how often each is right is estimated."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Each rule votes where its condition holds and abstains elsewhere: (name, condition, share
# of good texts and share of bad texts that it is first thought to vote on).  Where it votes
# on more of the good ones, its vote speaks for a text, otherwise against it.
RULES = (
    ("symbols", "10 * n_symbols > n_words", 0.01, 0.3),
    ("repeats", "10 * n_repeat_words > 3 * n_words", 0.01, 0.3),
    ("capitals", "10 * n_capitals > 3 * word_chars", 0.01, 0.3),
    ("duplicate_lines", "10 * n_dup_lines > 3 * n_lines", 0.02, 0.2),
    ("word_length", "word_chars not between 3 * n_words and 10 * n_words", 0.01, 0.1),
    ("plain", "50 * n_symbols < n_words and 10 * n_repeat_words <= 3 * n_words", 0.95, 0.3),
)
GOOD_SHARE = 0.8
# The first guesses weigh as this share of all texts.
PRIOR = 0.01
SETTLED = 1e-6


def _windows(words: Column) -> Column:
    """Every three neighbouring words as a hash and a place, sorted so that equal ones are
    neighbours."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at")))
    return F.when(F.size(words) >= 3, F.sort_array(windows))


def _covered(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more.  Their places are walked in
    order, and words that several of them share count once."""
    repeated = F.filter(windows, lambda w, i: (w["h"] == F.get(windows, i - 1)["h"])
                        | (w["h"] == F.get(windows, i + 1)["h"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(F.array_sort(F.transform(repeated, lambda w: w["at"])), start, lambda seen, at: F.struct(
        (at + 3).alias("end"), (seen["n"] + 3 - F.greatest(seen["end"] - at, F.lit(0))).alias("n")))["n"]


def text_figures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words,
    n_capitals) for every row.  A null text counts as empty."""
    body = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = body.withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != "")).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: F.translate(line, " \t\x0b\x0c\r", "") != ""))
    symbols = F.length("text") - F.length(F.translate("text", SYMBOLS, ""))
    windowed = split.select(
        "key", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("bigint").alias("word_chars"),
        symbols.cast("bigint").alias("n_symbols"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        _windows(F.col("words")).alias("windows"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"))
    return windowed.withColumn("n_repeat_words", F.coalesce(_covered(F.col("windows")), F.lit(0)).cast("bigint")) \
        .drop("windows").withColumnRenamed("key", key)


def with_votes(figures: DataFrame) -> DataFrame:
    """Add a column for each rule: whether it votes on the text."""
    return figures.withColumns({f"vote_{name}": F.expr(condition) for name, condition, *_ in RULES})


@dataclass
class RuleModel:
    """Share of good texts, and the share of good and of bad texts that each rule votes on."""

    good: float
    on_good: list[float]
    on_bad: list[float]

    def odds(self) -> tuple[float, list[tuple[float, float]]]:
        """Odds that a text is good before any rule is asked, and by what factor each rule changes them
        when it votes and when it abstains: its silence on a text tells something too."""
        return self.good / (1 - self.good), [(a / b, (1 - a) / (1 - b)) for a, b in zip(self.on_good, self.on_bad)]

    def posterior(self) -> Column:
        """Probability that a text with these votes is good."""
        start, factors = self.odds()
        odds = F.lit(start)
        for (name, *_), (votes, abstains) in zip(RULES, factors):
            odds = odds * F.when(F.col(f"vote_{name}"), votes).otherwise(abstains)
        return odds / (1 + odds)


def estimate(patterns: list[tuple[tuple[bool, ...], int]], start: RuleModel) -> RuleModel:
    """Estimate from (votes, number of texts) how far each rule can be trusted, by
    expectation-maximisation without labels.

    A step weighs each pattern by how likely it is good, and takes from that how often each
    rule votes on either kind, until nothing changes.  ``start`` weighs as ``PRIOR`` of all texts.
    """
    total = sum(n for _, n in patterns)
    prior, model, change = PRIOR * total, start, 1.0
    while total and change > SETTLED:
        first, factors = model.odds()
        sums = {True: [prior * start.good, *(prior * a for a in start.on_good)],
                False: [prior * (1 - start.good), *(prior * b for b in start.on_bad)]}
        weights = {True: prior, False: prior}
        for votes, n in patterns:
            odds = first * math.prod(f[0] if vote else f[1] for f, vote in zip(factors, votes))
            for kind, share in ((True, odds / (1 + odds)), (False, 1 / (1 + odds))):
                weights[kind] += n * share
                sums[kind][0] += n * share
                for i, vote in enumerate(votes, 1):
                    sums[kind][i] += n * share * vote
        found = RuleModel(sums[True][0] / (total + prior), [v / weights[True] for v in sums[True][1:]],
                          [v / weights[False] for v in sums[False][1:]])
        change = max(abs(a - b) for a, b in zip([found.good, *found.on_good, *found.on_bad],
                                                [model.good, *model.on_good, *model.on_bad]))
        model = found
    return model


def fit_rules(voted: DataFrame) -> RuleModel:
    """The rules' trustworthiness on these texts.  Texts with the same votes are one row, so what
    reaches the driver is at most 2 to the power of the number of rules."""
    votes = [f"vote_{name}" for name, *_ in RULES]
    patterns = [(tuple(r[:-1]), r[-1]) for r in voted.groupBy(*votes).count().orderBy(*votes).collect()]
    return estimate(patterns, RuleModel(GOOD_SHARE, [good for *_, good, _ in RULES], [bad for *_, bad in RULES]))


def quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The figures of every text, with quality (the probability that it is good), base_failed
    (under 50 words, or over half of them repeated) and kept.

    A text is kept if it passes the base check and is more likely good than bad.  Null
    and empty texts fail the base check.  Repeated rows are judged each and vote each;
    other columns are ignored; an empty table gives an empty result.
    """
    voted = materialize(with_votes(text_figures(docs, key, text)))
    judged = voted.withColumn("quality", fit_rules(voted).posterior())
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= 0.5))
