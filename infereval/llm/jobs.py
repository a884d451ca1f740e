"""Runs the text-corpus operators over a folder of tables with production parameters.

Every job reads whole tables (``documents``, ``labels``, ``pages``, ``embeddings``, ``benchmark``) below
``tables_dir``. Where a model is learned, the documents of one hash class of ``doc_id`` are held
out of training and marked in the result, so accuracy can be measured on them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infereval.llm import (
    jaccard_join, language_id, language_model, line_labels, mixing, packing, page_wrappers, quality_ranking,
    target_sampling, top_k, toxicity, url_rules, vector_codes,
)
from infereval.llm.sampling import holdout
from infereval.sources.tables import read_table

#: Rules on hosts and paths for ``judge_pages``.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Weights of the training mix among siblings; names not listed weigh 1.
MIX_WEIGHTS = {"length": {"long": 1.0, "short": 3.0}, "language": {"en": 3.0}}


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language and its probability for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = holdout("doc_id", 5, 0)
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is toxic, and the decision at one half."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = holdout("doc_id", 5, 0)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_subword_model(docs.where(~held_out), labels)
    scored = toxicity.score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents chosen for a mix of half the corpus's words, by length class, language and source.

    Small sources are used up to four times.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    return mixing.mix_sources(docs, levels=mix_levels(), weights=MIX_WEIGHTS, budget_share=0.5, max_epochs=4).drop("text")


def mix_levels() -> dict:
    """The tree of the mix: long or short texts, then languages, then sources."""
    length = F.when(F.length("text") >= 10_000, "long").otherwise("short")
    return {"length": length, "language": F.col("lang"), "source": F.col("source")}


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).drop("url")


def pack_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of token sequences, with the vocabulary in ``TOKENIZER_DIR``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def rank_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it reaches the threshold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    return quality_ranking.score_quality(docs, labels, holdout("doc_id", 4, 2))


def find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets overlap by nine tenths or more."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return jaccard_join.near_copies(docs, shingle_words=3, percent=90)


def judge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it holds enough content."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = line_labels.fit_line_model(docs, labels)
    return line_labels.with_verdict(line_labels.label_documents(docs, model)).select(
        "doc_id", *line_labels.COUNTS, "base_failed", "kept", "n_lines", "n_content_lines", "content_share"
    )


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = holdout("doc_id", 5, 1)
    model = language_model.fit_ngram_model(docs.where(~held_out))
    return language_model.score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_k.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page as plain text."""
    return page_wrappers.extract_text(read_table(spark, tables_dir, "pages"))


def draw_benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts in words and word pairs."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return target_sampling.resample_towards(docs, benchmark)


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as sixteen codebook numbers, with what that loses."""
    return vector_codes.encode_vectors(read_table(spark, tables_dir, "embeddings"))
