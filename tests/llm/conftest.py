import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, rank string, key string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with columns named like the operators' own ones."""

    def make(texts, sources=("a", "b", None), langs=("en",)):
        rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], len(t or ""), "r", "k")
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null, empty, blank, repeated, symbol-only and very long texts."""
    return make_docs([None, "", " \n\t ", "same text here now again", "same text here now again", "?!", "word",
                      "long tail " * 60_000, "naïve Straße 東京 text"])
