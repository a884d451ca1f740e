"""Document quality learned from preference pairs.

A linear score of a document's surface measures is fitted to pairs (better document, worse
document): by the Bradley-Terry model, the better one wins with the logistic probability of the
score difference. Which scores are good enough is then read off the scores of the whole corpus:
the threshold is the quantile that agrees best with the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infereval.llm.sampling import sample_texts
from infereval.llm.storage import stored
from infereval.llm.surface import MEASURES, measures
from infereval.llm.text_arrays import find_words, text_chunks, with_columns

#: Calibrated score at the threshold: documents at or above it are kept.
KEEP_SCORE = 0.7
QUANTILES = 1000


@dataclass
class QualityModel:
    """Weights on standardised measures; a document's raw score is their weighted sum."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray


def _measures(column) -> np.ndarray:
    parts = [measures(chunk, find_words(chunk, fold_case=True)) for chunk in text_chunks(column)]
    return np.concatenate(parts) if parts else np.zeros((0, len(MEASURES)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
    max_rows: int = 6000, max_chars: int = 20_000, pairs: int = 40_000, penalty: float = 1e-3,
) -> QualityModel:
    """Learn from documents labelled 1 (good) or 0 (bad) in ``labels``.

    At most about ``max_rows`` texts of up to ``max_chars`` characters are used, and ``pairs``
    random pairs of one good and one bad text among them. Without both labels all raw scores
    are 0.
    """
    texts, labels = sample_texts(
        docs, labels.where(F.col(label).isin(0, 1)), label, max_rows=max_rows, max_chars=max_chars, key=key, text=text
    )
    x, good = _measures(pa.array(texts, pa.string())), np.asarray(labels) == 1
    if good.all() or not good.any():
        size = len(MEASURES)
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size))
    mean, deviation = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - mean) / deviation
    random = np.random.default_rng(7)
    better = random.choice(np.flatnonzero(good), pairs)
    worse = random.choice(np.flatnonzero(~good), pairs)
    difference = x[better] - x[worse]
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the penalised logistic loss
        lost = 1.0 / (1.0 + np.exp(np.clip(difference @ weights, -30, 30)))
        gradient = difference.T @ lost / pairs - penalty * weights
        curvature = (difference * (lost * (1 - lost))[:, None]).T @ difference / pairs
        weights += np.linalg.solve(curvature + penalty * np.eye(len(weights)), gradient)
    return QualityModel(mean, deviation, weights)


def raw_scores(docs: DataFrame, model: QualityModel, *, text: str = "text", score: str = "raw_score") -> DataFrame:
    """Replace ``text`` by the document's raw score; null and empty texts have measures of 0."""
    kept = [c for c in docs.columns if c not in (text, score)]

    def predict(batches):
        for batch in batches:
            x = (_measures(batch.column(text)) - model.mean) / model.deviation
            yield with_columns(batch.select([*kept, text]), {score: x @ model.weights}, drop=(text,))

    return docs.mapInArrow(predict, docs.select(*kept).schema.add(score, "double"))


def quantile_threshold(scored: DataFrame, *, label: str = "quality", score: str = "raw_score") -> float:
    """The score that splits good from bad best among the quantiles of all scores.

    ``scored`` holds all documents that may be learned from, with a null label where none is
    known. Candidates lie halfway between neighbouring quantiles; each is judged by the mean of
    the shares of good and bad documents on their right side, and of equally good ones the
    middle is taken. Without labels of both kinds every document passes.
    """
    steps = [k / QUANTILES for k in range(QUANTILES + 1)]
    quantiles = F.percentile_approx(score, steps, 100_000).alias("quantiles")
    edges = scored.agg(quantiles).first()[0]
    by_label = dict(scored.where(F.col(label).isin(0, 1)).groupBy(label).agg(quantiles).collect())
    if edges is None or len(by_label) < 2:
        return float("-inf")
    edges = np.unique(np.asarray(edges, dtype=float))
    middles = (edges[1:] + edges[:-1]) / 2
    if len(middles) == 0:
        return float("-inf")
    below = {kind: np.searchsorted(np.asarray(q, dtype=float), middles) for kind, q in by_label.items()}
    gain = below[0] - below[1]
    best = np.flatnonzero(gain == gain.max())
    return float(middles[best[len(best) // 2]])


def calibrated(score: str, threshold: float) -> Column:
    """Map a raw score to 0..1, increasing, with ``KEEP_SCORE`` exactly at the threshold."""
    if threshold == float("-inf"):
        return F.lit(1.0)
    shift = float(np.log(KEEP_SCORE / (1 - KEEP_SCORE)))
    gap = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col(score) - F.lit(threshold)))
    logistic = F.lit(1.0) / (F.lit(1.0) + F.exp(-(gap + F.lit(shift))))
    return F.when(F.col(score) >= threshold, F.greatest(logistic, F.lit(KEEP_SCORE))).otherwise(
        F.least(logistic, F.lit(KEEP_SCORE - 1e-9))
    )


def score_quality(
    docs: DataFrame, labels: DataFrame, held_out: Column, *, key: str = "doc_id", text: str = "text",
    label: str = "quality", keep_columns: bool = False,
) -> DataFrame:
    """``key``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``KEEP_SCORE`` on) per document.

    Weights and threshold are learned from the labels of documents that are not held out, the
    quantiles from all such documents. A document with several labels counts as good only if all
    say so. With ``keep_columns`` the columns of ``docs`` stay too, but for those named like the
    new ones.
    """
    labels = labels.groupBy(key).agg(F.min(label).alias("_label"))
    rows = docs.select(F.col(key), F.col(text), held_out.alias("_held_out"))
    training = rows.where("not _held_out")
    model = fit_quality_model(training, labels, key=key, text=text, label="_label")
    raw = stored(raw_scores(training, model, text=text), "quality-scores")
    threshold = quantile_threshold(raw.join(labels, key, "left"), label="_label")
    new = ["held_out", "score", "predicted"]
    kept = [c for c in docs.columns if keep_columns and c not in (*new, key)]
    scored = raw_scores(
        docs.select(key, *kept, held_out.alias("held_out"), F.col(text).alias("_text")), model, text="_text"
    )
    return scored.select(key, *kept, "held_out", calibrated("raw_score", threshold).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int")
    )
