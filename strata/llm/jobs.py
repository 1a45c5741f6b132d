"""Jobs over the corpus tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocklist import rule_table, url_verdicts
from strata.llm.decontamination import benchmark_passages
from strata.llm.language import fit_languages, predict_languages
from strata.llm.lattice import PieceLattice, text_likelihood
from strata.llm.mixing import mix_table
from strata.llm.pages import page_texts
from strata.llm.quality import quality
from strata.llm.repeats import without_repeats
from strata.llm.sharding import shard_table
from strata.llm.simhash import near_duplicates
from strata.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_scores
from strata.sources.tables import read_table

SHARDS = 8
# Labels that the toxicity classifier learns from, at most.
LABELLED_ROWS = 20_000
SHINGLE_WORDS, MAX_BITS = 4, 4


def fold(key: str, folds: int) -> Column:
    """A document's fold, from 0: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> ToxicityModel:
    """Learnt from the labelled documents among ``docs`` that are not in fold 0 of 5: from all
    of them up to ``LABELLED_ROWS``, beyond that from so many labels, drawn by hash."""
    labels = read_table(spark, tables_dir, "labels").where(F.col("toxic").isNotNull() & (fold("doc_id", 5) != 0))
    drawn = labels.select(F.col("doc_id").alias("of"), F.col("toxic").alias("label")).orderBy(
        F.xxhash64("of"), "of", "label").limit(LABELLED_ROWS)
    learnt = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("of"))
    return fit_toxicity(learnt.select("text", "label"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, tables_dir, "documents")
    scores = toxicity_scores(docs, toxicity_model(spark, tables_dir, docs))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), "doc_id", "text", SHINGLE_WORDS, MAX_BITS)


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents hold, with their places."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones: words, removed words and
    the SHA-256 of the kept text."""
    kept = without_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("bigint"), lambda n, r: n + r["words"])
    return kept.select("doc_id", "n_words", removed.alias("n_removed"),
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"), "repeats")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of weighted sources takes of every document."""
    return mix_table(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards that all hold the corpus's mixture of sources."""
    return shard_table(read_table(spark, tables_dir, "documents"), SHARDS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside fold 2 of 4."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_likelihood(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The probability of every document's text, learnt from those outside fold 2 of 7.
    ``model_file`` is a SentencePiece model, by default one in the folder TOKENIZER_DIR."""
    docs = read_table(spark, tables_dir, "documents")
    lattice = PieceLattice.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    held_out = fold("doc_id", 7) == 2
    scored = text_likelihood(docs, lattice, learn=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_verdicts(read_table(spark, tables_dir, "pages"), rule_table(spark))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(read_table(spark, tables_dir, "pages"))
