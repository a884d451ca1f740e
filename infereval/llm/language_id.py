"""Language of a text: sparse multinomial logistic regression on character n-grams.

Character 1- to 3-grams of the lower-cased text are hashed into a fixed number of features and
weighted by term frequency times inverse document frequency. The weights are learned one
text at a time with follow-the-regularised-leader updates, whose L1 part leaves most of them at
zero and whose L2 part keeps the rest small. A temperature fitted on texts kept out of training
then turns scores into calibrated probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infereval.llm.sampling import sample_texts, sum_arrays
from infereval.llm.text_arrays import TextChunk, characters, text_chunks, with_columns

#: Number of hashed n-gram features.
FEATURES = 1 << 14
#: Rows per feature matrix, which bounds its memory.
MATRIX_ROWS = 64
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Learned weights (features x languages); no languages if there was nothing to learn from."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    idf: np.ndarray
    temperature: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return _softmax((_tf_idf(counts, self.idf) @ self.weights + self.bias) / self.temperature)


def ngram_counts(chunk: TextChunk) -> np.ndarray:
    """Rows x FEATURES matrix of hashed character 1- to 3-gram counts."""
    codes, row_of = characters(chunk)
    cells = []
    gram = np.zeros(len(codes), dtype=np.uint32)
    for n in (1, 2, 3):
        gram = gram[: len(codes) - n + 1] * np.uint32(0x9E3779B1) + codes[n - 1 :] * np.uint32(0x85EBCA77)
        inside = row_of[: len(gram)] == row_of[n - 1 :]
        feature = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(18)
        cells.append((row_of[: len(gram)] * FEATURES + feature)[inside])
    size = chunk.rows * FEATURES
    return np.bincount(np.concatenate(cells), minlength=size).reshape(chunk.rows, FEATURES)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = counts * idf
    length = np.sqrt(np.einsum("ij,ij->i", weighted, weighted))
    return weighted / np.maximum(length, 1e-9)[:, None]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp / exp.sum(axis=1, keepdims=True)


def _follow_regularised_leader(rows, labels, classes, *, passes, rate=0.5, beta=1.0, l1=0.02, l2=0.01):
    """Weights and bias from sparse rows [(features, values)], one update per row."""
    z = np.zeros((FEATURES + 1, classes))
    n = np.zeros_like(z)
    penalty = np.full((FEATURES + 1, 1), l1)
    penalty[FEATURES] = 0.0  # the bias is not penalised

    def solve(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0.0)
        return -shrunk / ((beta + np.sqrt(n[at])) / rate + l2)

    for _ in range(passes):
        for (at, values), label in zip(rows, labels):
            current = solve(at)
            error = _softmax((values @ current)[None, :])[0]
            error[label] -= 1.0
            gradient = values[:, None] * error
            squared = gradient**2
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / rate * current
            n[at] += squared
    weights = solve(np.arange(FEATURES + 1))
    return weights[:FEATURES], weights[FEATURES]


def fit_language_model(
    labelled: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "lang",
    max_rows: int = 4096, max_chars: int = 20_000, passes: int = 2,
) -> LanguageModel:
    """Learn from rows with a language label.

    Document frequencies cover every row; the weights are fitted on at most about ``max_rows``
    texts, spread evenly over the languages, of up to ``max_chars`` characters each.
    """
    labelled = labelled.where(F.col(label).isNotNull()).withColumn(text, F.lower(text))

    def document_frequency(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(FEATURES + 1, dtype=np.int64)
        for chunk in text_chunks(batch.column(0), max_rows=MATRIX_ROWS):
            total[:FEATURES] += (ngram_counts(chunk) > 0).sum(axis=0)
            total[FEATURES] += chunk.rows
        return total

    frequency = sum_arrays(labelled.select(text), document_frequency, FEATURES + 1)
    idf = np.log((1.0 + frequency[-1]) / (1.0 + frequency[:-1]))
    texts, labels = sample_texts(labelled, labelled, label, max_rows=max_rows, max_chars=max_chars, key=key, text=text)
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros(0), idf, 1.0)

    rows = []
    for chunk in text_chunks(pa.array(texts, pa.string()), max_rows=MATRIX_ROWS):
        for row in _tf_idf(ngram_counts(chunk), idf):
            at = np.flatnonzero(row)
            rows.append((np.append(at, FEATURES), np.append(row[at], 1.0)))
    order = np.random.default_rng(5).permutation(len(rows))
    target = np.searchsorted(languages, labels)
    check = order[: len(order) // 5]
    train = order[len(order) // 5 :]
    weights, bias = _follow_regularised_leader(
        [rows[i] for i in train], target[train], len(languages), passes=passes
    )
    temperature = 1.0
    if len(check):
        scores = np.array([rows[i][1][:-1] @ weights[rows[i][0][:-1]] + bias for i in check])
        choices = np.geomspace(0.05, 20.0, 60)
        losses = [-np.log(_softmax(scores / t)[np.arange(len(check)), target[check]] + 1e-12).mean() for t in choices]
        temperature = float(choices[int(np.argmin(losses))])
    return LanguageModel(languages, weights, bias, idf, temperature)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text", prediction: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """Replace ``text`` by the predicted language and its probability; other columns stay,
    but for earlier ones of the two new names.

    A null text, or one without any letter, is ``und`` with score 0; so is every text if the
    model knows no language. Ties go to the language first in alphabetical order.
    """
    prepared = docs.withColumn("_letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))).withColumn(
        text, F.lower(text)
    )
    names_kept = [f.name for f in prepared.schema.fields if f.name not in (text, "_letters", prediction, score)]

    def predict(batches):
        for batch in batches:
            known = np.asarray(batch.column("_letters").to_numpy(zero_copy_only=False), dtype=bool)
            names = np.full(batch.num_rows, UNKNOWN, dtype=object)
            scores = np.zeros(batch.num_rows)
            if model.languages:
                for chunk in text_chunks(batch.column(text), max_rows=MATRIX_ROWS):
                    p = model.probabilities(ngram_counts(chunk))
                    best = p.argmax(axis=1)
                    rows = slice(chunk.first, chunk.first + chunk.rows)
                    names[rows] = np.array(model.languages, dtype=object)[best]
                    scores[rows] = p[np.arange(chunk.rows), best]
                names[~known] = UNKNOWN
                scores[~known] = 0.0
            yield with_columns(
                batch.select([*names_kept, text, "_letters"]), {prediction: pa.array(names, pa.string()), score: scores}, drop=(text, "_letters")
            )

    schema = prepared.select(*names_kept).schema.add(prediction, "string").add(score, "double")
    return prepared.mapInArrow(predict, schema)
