"""Toxicity of a text from averaged subword embeddings and a linear softmax.

Every word is cut into character 3- to 5-grams that include its bounding spaces, and each gram is
hashed to an embedding. A text is the average of its grams' embeddings, and a linear softmax on
that average gives the probabilities of clean and toxic. Embeddings and softmax are trained
together, so a misspelling or an unseen form of a word shares most of its vectors with the known
form.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infereval.llm.sampling import sample_texts
from infereval.llm.text_arrays import TextChunk, characters, text_chunks, with_columns

BUCKETS = 1 << 18
DIMENSIONS = 12


@dataclass
class SubwordModel:
    """Embeddings (buckets x dimensions), softmax weights (dimensions x 2) and its bias."""

    embeddings: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    def gram_scores(self) -> np.ndarray:
        """Toxic minus clean score of each bucket: averaging and softmax are linear up to here."""
        return (self.embeddings @ (self.softmax[:, 1] - self.softmax[:, 0])).astype(np.float32)


def subwords(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords of the chunk and the row of each, in no particular order."""
    codes, row_of = characters(chunk)
    spaces = np.where(codes == 32, np.arange(len(codes)), len(codes))
    next_space = np.append(np.minimum.accumulate(spaces[::-1])[::-1][1:], len(codes))
    reach = next_space - np.arange(len(codes))  # a gram from here may span one character more
    gram = codes * np.uint32(0x9E3779B1)
    found, rows = [], []
    for n in range(2, 6):
        gram = gram[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :] * np.uint32(0x85EBCA77)
        if n < 3:
            continue
        at = np.flatnonzero(reach[: len(gram)] >= n - 1)
        picked = gram[at]
        picked ^= picked >> np.uint32(15)
        found.append((picked * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - 18))
        rows.append(row_of[at])
    return np.concatenate(found), np.concatenate(rows)


def _train(bags, labels, *, passes, rate, damp=1e-5, seed=3) -> SubwordModel:
    """One Adagrad step per text; ``bags`` holds distinct buckets and their shares of the text."""
    random = np.random.default_rng(seed)
    embeddings = random.uniform(-0.001, 0.001, (BUCKETS, DIMENSIONS))
    softmax = random.uniform(-0.5, 0.5, (DIMENSIONS, 2))
    bias = np.zeros(2)
    seen = np.full(BUCKETS, damp)
    seen_softmax, seen_bias = 1e-8, 1e-8
    for _ in range(passes):
        for i in random.permutation(len(bags)):
            at, share = bags[i]
            mean = share @ embeddings[at]
            scores = mean @ softmax + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[i]] -= 1.0
            back = softmax @ error
            seen[at] += share**2 * (back @ back)
            embeddings[at] -= rate * (share / np.sqrt(seen[at]))[:, None] * back
            outer = np.outer(mean, error)
            seen_softmax += (outer**2).sum()
            softmax -= rate * outer / np.sqrt(seen_softmax)
            seen_bias += error @ error
            bias -= rate * error / np.sqrt(seen_bias)
    return SubwordModel(embeddings, softmax, bias)


def fit_subword_model(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
    max_rows: int = 6000, max_chars: int = 20_000, passes: int = 4, rate: float = 0.5,
) -> SubwordModel:
    """Learn from documents whose label, in ``labels``, is 0 (clean) or 1 (toxic).

    At most about ``max_rows`` texts of up to ``max_chars`` characters are used, as many of
    either label where there are enough. Without labels every text later scores 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1))
    docs = docs.withColumn(text, F.lower(text))
    texts, labels = sample_texts(docs, known, label, max_rows=max_rows, max_chars=max_chars, key=key, text=text)
    if not texts:
        return SubwordModel(np.zeros((BUCKETS, DIMENSIONS)), np.zeros((DIMENSIONS, 2)), np.zeros(2))
    passages = _clean_passages(texts, labels)
    labels = np.append(np.asarray(labels, dtype=np.int64), np.zeros(len(passages), dtype=np.int64))
    return _train(_bags(texts + passages), labels, passes=passes, rate=rate)


def _clean_passages(texts: list[str], labels: list[int], each: int = 3, seed: int = 1) -> list[str]:
    """Short pieces of clean texts: clean too, they teach the model that short texts average
    over few subwords."""
    random = np.random.default_rng(seed)
    passages = []
    for text, label in zip(texts, labels):
        if label == 0:
            words = text.split()
            for _ in range(each):
                size = int(random.integers(3, 25))
                start = int(random.integers(0, max(1, len(words) - size)))
                passages.append(" ".join(words[start : start + size]))
    return passages


def _bags(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of each text and each bucket's share of the text's subwords."""
    bags = []
    for chunk in text_chunks(pa.array(texts, pa.string())):
        buckets, row_of = subwords(chunk)
        cells, counts = np.unique(row_of * BUCKETS + buckets, return_counts=True)
        rows = np.searchsorted(cells, np.arange(chunk.rows + 1) * BUCKETS)
        for lo, hi in zip(rows[:-1], rows[1:]):
            share = counts[lo:hi] / max(1, counts[lo:hi].sum())
            bags.append(((cells[lo:hi] % BUCKETS).astype(np.int32), share.astype(np.float32)))
    return bags


def score_toxicity(
    docs: DataFrame, model: SubwordModel, *, text: str = "text", score: str = "score"
) -> DataFrame:
    """Replace ``text`` by the probability that it is toxic; other columns stay.

    A null or empty text has no subwords and gets the probability that the softmax's bias gives.
    A column already named ``score`` is replaced.
    """
    prepared = docs.withColumn(text, F.lower(text))
    kept = [f.name for f in prepared.schema.fields if f.name not in (text, score)]
    gram_scores = model.gram_scores()
    bias = float(model.bias[1] - model.bias[0])

    def predict(batches):
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for chunk in text_chunks(batch.column(text)):
                buckets, row_of = subwords(chunk)
                total = np.bincount(row_of, weights=gram_scores[buckets], minlength=chunk.rows)
                mean = total / np.maximum(1, np.bincount(row_of, minlength=chunk.rows))
                scores[chunk.first : chunk.first + chunk.rows] = 1.0 / (1.0 + np.exp(-(mean + bias)))
            yield with_columns(batch.select([*kept, text]), {score: scores}, drop=(text,))

    schema = prepared.select(*kept).schema.add(score, "double")
    return prepared.mapInArrow(predict, schema)
