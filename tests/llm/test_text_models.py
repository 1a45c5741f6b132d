import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm.jobs import document_languages, document_quality, document_toxicity
from strata.llm.language import _places, fit_languages, letter_triples, predict_languages
from strata.llm.lattice import OTHER_CHARACTERS, PieceLattice, text_likelihood
from strata.llm.quality import quality, text_figures
from strata.llm.toxicity import fit_toxicity, fit_weights, toxicity_scores, without_toxic


@pytest.fixture(scope="module")
def lattice():
    return PieceLattice(["a", "b", "ab", "ba", "aba"], np.log([0.3, 0.3, 0.2, 0.1, 0.1]))


def test_lattice_sums_all_cuts(lattice):
    chance = dict(zip(lattice.pieces, np.exp(lattice.logs[0]) * (1 - OTHER_CHARACTERS)))
    end = lattice.word_end[0]
    # Each word of one character, known or not, shares in what one step of the lattice has.
    single = np.exp(lattice.log_probabilities(pa.array(["a", "b", "x"]))[0]) / end
    longer = sum(chance[p] for p in ("ab", "ba", "aba"))
    assert single[0] + single[1] + longer + single[2] * 0x110000 == pytest.approx(1)
    for word in ("a", "aba", "abab", "bbaab"):
        total = 0.0
        for n in range(len(word)):
            for cuts in itertools.combinations(range(1, len(word)), n):
                parts = [word[i:j] for i, j in zip((0, *cuts), (*cuts, len(word)))]
                total += math.prod(chance.get(p, 0) for p in parts) * (1 - end) ** n * end
        assert lattice.log_probabilities(pa.array([word, "x"]))[0, 0] == pytest.approx(math.log(total))


def test_likelihood_counts_and_prefers_seen_words(make_docs, odd_docs, lattice):
    docs = make_docs(["ab ba ab", "ab ba", "ba ab", "bbbb aaaa", None])
    rows = {r.doc_id: r for r in text_likelihood(docs, lattice, F.col("doc_id") < 2).collect()}
    assert [rows[i].n_tokens for i in range(5)] == [4, 3, 3, 3, 1]
    assert [rows[i].n_known for i in range(5)] == [4, 3, 3, 1, 1] and rows[0].train_tokens == 7
    # ab 3, ba 2, end 2: seven tokens, three types.
    assert rows[0].base_score == pytest.approx(2 * math.log10(4 / 11) + 2 * math.log10(3 / 11))
    assert rows[2].score > rows[3].score
    assert text_likelihood(odd_docs, lattice, F.lit(True)).count() == 9
    assert text_likelihood(odd_docs, lattice, F.lit(False)).where("score is null").count() == 0
    assert text_likelihood(odd_docs.limit(0), lattice, F.lit(True)).count() == 0


def test_end_of_text_takes_no_lattice_mass(make_docs, lattice):
    docs = make_docs(["ab ba ab", "ab ba", None])
    score = {r.doc_id: r.score for r in text_likelihood(docs, lattice, F.col("doc_id") < 2).collect()}[2]
    # Two ends among seven tokens of three types; all learnt texts are of one language.
    end = (2 - 0.75 + 2 * 0.05 * 0.75 * 3 / 7) / 7
    assert score == pytest.approx(math.log10(end) + math.log10(8 / 9))
    unlearnt = text_likelihood(docs, lattice, F.lit(False)).where("doc_id = 2").first()
    assert unlearnt.score == pytest.approx(math.log10(1 / 2) + math.log10(1 / 1))


def test_languages(spark, odd_docs, sf0001):
    rows = document_languages(spark, sf0001).join(
        spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    found = {r.doc_id: r for r in predict_languages(odd_docs, fit_languages(odd_docs)).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 5, 6)] == ["und"] * 4 + ["en"]
    none = predict_languages(odd_docs, fit_languages(odd_docs.limit(0))).collect()
    assert len(none) == 9 and {r.lang_pred for r in none} == {"und"}


def test_filters_hold_every_triple_of_a_language(make_docs):
    texts = ["the thing " * 5000 + "zyx", "das Ding " * 3000 + "thing", "東京 la chose", None]
    langs = [f"l{i:02}" for i in range(40)]
    model = fit_languages(make_docs([f"{texts[i % 4] or ''} q{chr(97 + i % 26)}" for i in range(40)], langs=langs))
    assert model.languages == langs
    for i in range(40):
        grams, _ = letter_triples([f"{texts[i % 4] or ''} q{chr(97 + i % 26)}"])
        for place in _places(grams, model.cells.shape[1]):
            assert (model.cells[i // 32, place] >> np.uint64(2 * i % 64) & np.uint64(1)).all()
    assert model.predict(["the thing"])[0][0] in langs[::4]


def brute_figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(inside))


def test_quality_figures_and_verdicts(spark, make_docs, odd_docs, sf0001):
    random.seed(3)
    texts = ["".join(random.choice(["a ", "b ", "a b a ", "c\n", "#x ", "\t", "\x1cd ", "é"]) for _ in range(n))
             for n in range(60)] + [None, "東京 <b>"]
    rows = text_figures(make_docs(texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows] == \
        [brute_figures(t) for t in texts]
    judged = {r.doc_id: r for r in quality(odd_docs).collect()}
    assert judged[0].base_failed and judged[7].base_failed and not judged[7].kept and len(judged) == 9
    assert quality(odd_docs.limit(0)).count() == 0
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    known = document_quality(spark, sf0001).join(labels.withColumnRenamed("quality", "label"), "doc_id")
    passed = known.where("not base_failed").collect()
    assert np.mean([r.kept == (r.label == 1) for r in passed]) > 0.9


def test_swapped_groups_score_alike():
    # Words: 0 and 1 name groups, 2 is an insult.  The labels hold group 0 to be toxic.
    held, labels = [[0], [1], [2], [], [0, 2]], np.array([1.0, 0, 1, 0, 1])
    n = np.array([30.0, 30, 50, 200, 10])
    free, _ = fit_weights(held, labels, n, 3, [[0, 1]], swap_penalty=0)
    fair, _ = fit_weights(held, labels, n, 3, [[0, 1]])
    assert abs(fair[0] - fair[1]) < 0.1 * abs(free[0] - free[1]) and fair[2] > 1


def test_toxicity(spark, odd_docs, sf001):
    # Labelled sentences made up for the test.
    rows = [(f"fine words about group {i % 7}", 0) for i in range(300)] + [(f"you moron {i % 7}", 1) for i in range(60)]
    model = fit_toxicity(spark.createDataFrame([*rows, (None, 0), ("no label", None)], "text string, label int"))
    assert model.score("such a moron") > 0.5 > model.score("women and muslims went home")
    scores = {r.doc_id: r.score for r in toxicity_scores(odd_docs, model).collect()}
    assert len(scores) == 9 and all(0 <= s < 0.5 for s in scores.values())
    assert without_toxic(odd_docs, model).count() == 9
    assert fit_toxicity(spark.createDataFrame([], "text string, label int")).score("moron") == 0
    held = document_toxicity(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    assert np.mean([r.predicted == r.toxic for r in held.collect()]) > 0.85


def test_rare_insults_are_learnt(spark):
    # Insults made up for the test: 300 of them, each in one of 300 toxic texts.
    insults = ["zz" + "".join(chr(97 + int(digit)) for digit in str(i)) for i in range(300)]
    texts = [(f"it is {word} now", 1) for word in insults for _ in range(35)] + [("it is now", 0)] * 21_000
    model = fit_toxicity(spark.createDataFrame(texts, "text string, label int"))
    assert all(model.score(f"so {word}") > 0.5 for word in insults) and model.score("it is now") < 0.5


def test_insults_of_few_toxic_texts_are_learnt(spark):
    # Insults made up for the test: 100 of them, each in 10 of 1,000 toxic texts among 20,000.
    insults = [f"zz{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(100)]
    texts = [(f"it is {word} now", 1) for word in insults for _ in range(10)] + [("it is now", 0)] * 19_000
    model = fit_toxicity(spark.createDataFrame(texts, "text string, label int"))
    assert all(model.score(f"so {word}") > 0.5 for word in insults) and model.score("it is now") < 0.5


def test_toxicity_ignores_columns_named_like_its_own(spark, sf0001):
    from strata.llm.jobs import toxicity_model
    from strata.sources.tables import read_table

    docs = read_table(spark, sf0001, "documents")
    model = toxicity_model(spark, sf0001, docs.selectExpr("*", "1 as label", "2 as of"))
    assert str(model) == str(toxicity_model(spark, sf0001, docs))
