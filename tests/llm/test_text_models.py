"""Learned text operators: accuracy on held-out documents, and counts against plain Python versions."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from infereval.llm import language_model
from infereval.llm.language_id import fit_language_model, identify_languages
from infereval.llm.language_model import fit_ngram_model, score_texts
from infereval.llm.line_labels import fit_line_model, label_documents, with_verdict
from infereval.llm.quality_ranking import score_quality
from infereval.llm.sampling import holdout
from infereval.llm.toxicity import fit_subword_model, score_toxicity


@pytest.fixture(scope="module")
def labels(spark, sf_small):
    return spark.read.parquet(os.path.join(sf_small, "labels.parquet"))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def right_share(scored, labels, label):
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    return sum(a == b for a, b in rows) / len(rows)


def test_language(documents, odd_docs, no_docs):
    docs = documents[0]
    model = fit_language_model(docs.where(~holdout("doc_id", 5, 0)))
    rows = identify_languages(docs.where(holdout("doc_id", 5, 0)), model).collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.95
    odd = {(r.doc_id, r.n): (r.lang_pred, r.score) for r in identify_languages(odd_docs, model).collect()}
    for i in (0, 1, 2, 5):  # null, empty, blank, no letter
        assert odd[i, i] == ("und", 0.0)
    assert odd[8, 8][0] == "en" and all(0 <= score <= 1 for _, score in odd.values())
    unknown = identify_languages(odd_docs, fit_language_model(no_docs)).collect()
    assert {r.lang_pred for r in unknown} == {"und"}


def test_toxicity(documents, labels, odd_docs, no_docs):
    docs = documents[0].withColumn("held_out", holdout("doc_id", 5, 0))
    model = fit_subword_model(docs.where("not held_out"), labels)
    scored = score_toxicity(docs, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    assert right_share(scored, labels, "toxic") > 0.9
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd_docs, model).collect())
    assert {r.score for r in score_toxicity(odd_docs, fit_subword_model(no_docs, labels)).collect()} == {0.5}


def test_quality(documents, labels, odd_docs, no_docs):
    docs = documents[0]
    scored = score_quality(docs, labels, holdout("doc_id", 4, 2))
    assert scored.count() == docs.count() and right_share(scored, labels, "quality") > 0.95
    for rows in (odd_docs, no_docs):
        got = score_quality(rows, labels, holdout("doc_id", 4, 2), keep_columns=True).collect()
        assert len(got) == rows.count() and all(0 <= r.score <= 1 for r in got)


def counts_of(text):
    words, text = words_of(text), text or ""
    grams = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if grams[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if words_of(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_line_labels(documents, labels, odd_docs, no_docs):
    docs = documents[0]
    model = fit_line_model(docs, labels)
    for rows in (docs, odd_docs):
        for row in with_verdict(label_documents(rows, model)).collect():
            want = counts_of(row.text)
            assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, row.doc_id
            assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
            assert not (row.kept and row.base_failed)
    judged = with_verdict(label_documents(docs, model)).join(labels, "doc_id").where("not base_failed")
    assert judged.where("quality = 1 and not kept").count() <= 0.02 * judged.where("quality = 1").count()
    assert label_documents(no_docs, model).count() == 0
    unlabelled = with_verdict(label_documents(docs, fit_line_model(docs, labels.limit(0))))
    assert unlabelled.where("kept = base_failed").count() == 0


class PlainModel:
    """Interpolated absolute discounting over all n-grams of up to three tokens, in plain Python."""

    def __init__(self, texts):
        self.counts = Counter(t[i : i + n] for t in texts for n in (1, 2, 3) for i in range(len(t) - n + 1))
        self.followers = Counter(gram[:-1] for gram in self.counts)
        self.total = sum(map(len, texts))
        self.distinct = self.followers[()]

    def chance(self, gram):
        if len(gram) == 1:
            seen = self.counts[gram]
            return (seen - 0.5 if seen else 0.5 * self.distinct) / self.total
        shorter, context = self.chance(gram[1:]), self.counts[gram[:-1]]
        if not context:
            return shorter
        return (max(self.counts[gram] - 0.5, 0) + 0.5 * self.followers[gram[:-1]] * shorter) / context

    def score(self, tokens):
        return sum(math.log10(self.chance(tokens[max(0, i - 2) : i + 1])) for i in range(len(tokens)))


def tokens_of(text):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    return (*words_of((text or "").translate(lower)), None)


def test_language_model(documents, odd_docs, no_docs):
    docs = documents[0].unionByName(odd_docs.select("doc_id", "text"), allowMissingColumns=True)
    held_out = holdout("doc_id", 5, 1)
    model = fit_ngram_model(docs.where(~held_out))
    plain = PlainModel([tokens_of(row.text) for row in docs.where(~held_out).select("text").collect()])
    total, distinct = plain.total, plain.distinct
    scored = score_texts(docs.withColumn("whole", F.col("text")), model).collect()
    assert len(scored) == docs.count()
    for row in scored:
        tokens = tokens_of(row.whole)
        seen = [plain.counts[t,] for t in tokens]
        base = sum(math.log10((count + 0.5) / (total + 0.5 * (distinct + 1))) for count in seen)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(map(bool, seen)), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(row.score, plain.score(tokens), rel_tol=1e-9, abs_tol=1e-9)
        assert row.score < 0
    untrained = score_texts(odd_docs, fit_ngram_model(no_docs)).collect()
    assert len(untrained) == odd_docs.count() and {r.score for r in untrained} == {0.0}

    # After any context, the chances of all known tokens and of the unknown one add up to 1.
    contexts = sorted((gram for gram in plain.followers if gram), key=str)
    words = [gram for gram in plain.counts if len(gram) == 1]
    for context in contexts[:: len(contexts) // 20]:
        chances = sum(plain.chance(context + word) for word in [*words, ("no such word",)])
        assert math.isclose(chances, 1.0, rel_tol=1e-6)


def test_language_model_keeps_rare_phrases_in_large_corpora(spark, monkeypatch):
    """Texts made up for the test: a phrase seen twice counts, whatever else there is."""
    monkeypatch.setattr(language_model, "MOST_CODES", 300)
    texts = ["green owls sing"] * 2 + [f"filler{i % 700} text{i % 11} " * 20 for i in range(8000)]
    texts += ["green paint", "owls sleep", "they sing"] * 5
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6, "doc_id")
    asked = ["green owls sing", "sing owls green", "filler3 text3 owls sing", "text3 unheard green owls"]
    plain = PlainModel([tokens_of(text) for text in texts])
    docs = spark.createDataFrame([(t, t) for t in asked], "name string, text string")
    for row in score_texts(docs, fit_ngram_model(rows)).collect():
        assert math.isclose(row.score, plain.score(tokens_of(row.name)), rel_tol=1e-9)


def test_language_model_blocks_hold_their_rows(monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 5000)
    texts = ["a b " * (i % 900) for i in range(9000)]
    batches = pa.table({"n": [len(t.split()) + 1 for t in texts], "text": texts}).to_batches(max_chunksize=4999)
    none = np.zeros(0, dtype=np.uint64)
    blocks = list(language_model._coded_blocks(batches, "text", none, none))
    assert len(blocks) > 10 and sum(len(lengths) for _, lengths, _ in blocks) == len(texts)
    for symbols, lengths, rows in blocks:
        assert pa.Table.from_batches(rows)["n"].to_pylist() == lengths.tolist() and len(symbols) == lengths.sum()
