import numpy as np
import pytest

from strata.llm.repeats import without_repeats


def compared(texts, length):
    """Kept words of each text, from a table of all passages."""
    words = [(t or "").split() for t in texts]
    first = {}
    for doc, w in enumerate(words):
        for i in range(len(w) - length + 1):
            first.setdefault(tuple(w[i:i + length]), doc)
    kept = []
    for doc, w in enumerate(words):
        gone = {j for i in range(len(w) - length + 1) if first[tuple(w[i:i + length])] < doc for j in range(i, i + length)}
        kept.append(" ".join(x for j, x in enumerate(w) if j not in gone))
    return kept


@pytest.mark.parametrize("slice_bytes, length", [(8 << 20, 13), (300, 13), (300, 6)])
def test_equals_a_table_of_all_passages(make_docs, monkeypatch, slice_bytes, length):
    monkeypatch.setattr("strata.llm.words.SLICE_BYTES", slice_bytes)
    draw = np.random.default_rng(length)
    source = [f"w{n}" for n in draw.integers(0, 400, 300)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(draw.integers(0, 5)):
            start, size = draw.integers(0, 280), draw.integers(1, 30)
            parts += source[start:start + size] + [f"own{draw.integers(0, 10**6)}"] * int(draw.integers(0, 3))
        texts.append(" ".join(parts))
    texts += [texts[5], " ".join(["so"] * 40), " ".join(["so"] * 30), "So " * 13, None, ""]
    found = {r.doc_id: r for r in without_repeats(make_docs(texts), length=length).collect()}
    want = compared(texts, length)
    assert [found[i].kept for i in range(len(texts))] == want
    for doc, text in enumerate(texts):
        row, words = found[doc], (text or "").split()
        assert row.n_words == len(words)
        spans = [(r.start, r.start + r.words) for r in row.repeats]
        assert all(b - a >= length for a, b in spans) and all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))
        assert row.n_words - sum(b - a for a, b in spans) == len(want[doc].split())


def test_odd_texts(odd_docs, spark):
    assert without_repeats(odd_docs).count() == odd_docs.count()
    assert without_repeats(odd_docs.limit(0)).count() == 0
    long = " ".join(f"w{i}" for i in range(200_000))
    rows = [(None, long), (None, long), (7, long), (7, long), (8, "start " + long + " end")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as doc", "2 as seeds", "3 as key")
    found = sorted((r.doc_id or 0, r.n_words, len(r.kept.split())) for r in without_repeats(df).collect())
    assert found == [(0, 200_000, 200_000)] * 2 + [(7, 200_000, 200_000)] * 2 + [(8, 200_002, 2)]
