"""Content or boilerplate, line by line, and which documents hold enough content.

A linear-chain conditional random field scores each line by its surface measures and each pair
of neighbours by their two labels; Viterbi decoding finds the best labels of a whole document.
The share of words in content lines then decides whether the document is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infereval.llm.sampling import sample_texts
from infereval.llm.surface import MEASURES, SYMBOLS, lines, measures, row_of_words
from infereval.llm.text_arrays import TextChunk, Words, find_words, mix, row_sums, span_hashes, text_chunks, windows, with_columns

#: Labels of a line.
BOILERPLATE, CONTENT = 0, 1
#: Words per window when looking for repeated passages inside a text.
REPEAT_WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class LineModel:
    """Weights of the measures for both labels, and of neighbouring labels [before, after]."""

    weights: np.ndarray  # measures + 1 (constant) x 2
    transitions: np.ndarray  # 2 x 2


def _line_measures(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of each line that has a word (with a constant), its text row, its word count."""
    split, row_of = lines(chunk)
    words = find_words(split, fold_case=True)
    count = np.diff(words.rows)
    x = np.column_stack([measures(split, words), np.ones(len(count))])
    return x[count > 0], row_of[count > 0], count[count > 0]


def _steps(row_of: np.ndarray) -> Iterator[np.ndarray]:
    """Line indices by position: first lines of all texts, then second lines, and so on.

    Texts come longest first, so the lines of one step are followed by those in the same places
    of the next step.
    """
    starts = np.flatnonzero(np.diff(row_of, prepend=-1))
    lengths = np.diff(np.append(starts, len(row_of)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    for step in range(lengths[0] if len(lengths) else 0):
        yield starts[: np.searchsorted(-lengths, -step, side="left")] + step


def viterbi(scores: np.ndarray, transitions: np.ndarray, row_of: np.ndarray) -> np.ndarray:
    """Best label sequence of every text; on a tie a line is content."""
    steps = list(_steps(row_of))
    best = scores.copy()
    came_from = np.zeros(scores.shape, dtype=np.int8)
    for before, now in zip(steps, steps[1:]):
        for label in (BOILERPLATE, CONTENT):
            options = best[before[: len(now)]] + transitions[:, label]
            came_from[now, label] = options[:, CONTENT] >= options[:, BOILERPLATE]
            best[now, label] += options.max(axis=1)
    labels = (best[:, CONTENT] >= best[:, BOILERPLATE]).astype(np.int8)
    for now, before in zip(steps[:0:-1], steps[-2::-1]):
        labels[before[: len(now)]] = came_from[now, labels[now]]
    return labels


def _marginals(scores, transitions, steps):
    """Probability of each label of each line, and expected number of each label pair."""
    forward, backward = scores.copy(), np.zeros_like(scores)
    for before, now in zip(steps, steps[1:]):
        a = forward[before[: len(now)]][:, :, None] + transitions
        forward[now] += np.logaddexp(a[:, 0], a[:, 1])
    pairs = np.zeros((2, 2))
    for now, before in zip(steps[:0:-1], steps[-2::-1]):
        before = before[: len(now)]
        ahead = transitions + (scores[now] + backward[now])[:, None, :]
        backward[before] = np.logaddexp(ahead[:, :, 0], ahead[:, :, 1])
        joint = forward[before][:, :, None] + ahead
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    total = forward + backward
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True), pairs


def _fit_chain(x, labels, row_of, *, chained: bool, rounds=120, rate=0.1, penalty=1e-3) -> LineModel:
    """Maximise the penalised likelihood of the labels; without ``chained`` lines stand alone."""
    mean, deviation = x.mean(axis=0), x.std(axis=0)
    mean[-1], deviation[-1] = 0.0, 1.0  # the constant
    deviation += 1e-6
    x = (x - mean) / deviation
    steps = list(_steps(row_of)) if chained else [np.arange(len(x))]
    observed = np.eye(2)[labels]
    seen_pairs = np.zeros((2, 2))
    for before, now in zip(steps, steps[1:]):
        np.add.at(seen_pairs, (labels[before[: len(now)]], labels[now]), 1)
    parameters = np.zeros((x.shape[1] + 2, 2))
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for k in range(1, rounds + 1):  # Adam steps
        shares, pairs = _marginals(x @ parameters[:-2], parameters[-2:], steps)
        gradient = np.vstack([x.T @ (observed - shares), seen_pairs - pairs]) / len(x) - penalty * parameters
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        parameters += rate * first / (1 - 0.9**k) / (np.sqrt(second / (1 - 0.99**k)) + 1e-8)
    weights = parameters[:-2] / deviation[:, None]  # for measures as they are
    weights[-1] -= mean @ weights
    return LineModel(weights, parameters[-2:])


def fit_line_model(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
    max_rows: int = 3000, max_chars: int = 20_000,
) -> LineModel:
    """Learn line labels from document labels (1 good, 0 bad).

    Lines of good documents count as content. Lines of bad documents are first taken as
    boilerplate to fit lines on their own; those that still look like content are relabelled,
    and the chain is fitted to the result. At most about ``max_rows`` texts of up to
    ``max_chars`` characters are used. Without labels all weights are 0 and every line is content.
    """
    known = labels.where(F.col(label).isin(0, 1))
    texts, labels = sample_texts(docs, known, label, max_rows=max_rows, max_chars=max_chars, key=key, text=text)
    parts, offset = [], 0
    for chunk in text_chunks(pa.array(texts, pa.string())):
        x, row_of, _ = _line_measures(chunk)
        parts.append((x, row_of + offset))
        offset += chunk.rows
    if not parts:
        return LineModel(np.zeros((len(MEASURES) + 1, 2)), np.zeros((2, 2)))
    x, row_of = (np.concatenate(p) for p in zip(*parts))
    weak = np.asarray(labels, dtype=np.int64)[row_of]
    alone = _fit_chain(x, weak, row_of, chained=False)
    scores = x @ alone.weights
    refined = np.where((weak == 1) | (scores[:, CONTENT] > scores[:, BOILERPLATE]), CONTENT, BOILERPLATE)
    return _fit_chain(x, refined, row_of, chained=True)


def _repeated(words: Words, row_of: np.ndarray) -> np.ndarray:
    """Marks the words inside word windows that occur at least twice in the same text."""
    covered = np.zeros(len(words.hashes) + 1, dtype=np.int32)
    keys = windows(words.hashes, REPEAT_WINDOW)
    at = np.flatnonzero(row_of[: len(keys)] == row_of[REPEAT_WINDOW - 1 :]) if len(keys) else keys.astype(np.int64)
    keys = mix(keys[at] + row_of[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    np.add.at(covered, at[twice], 1)
    np.add.at(covered, at[twice] + REPEAT_WINDOW, -1)
    return np.cumsum(covered[:-1]) > 0


def _counts(chunk: TextChunk) -> list[np.ndarray]:
    """The COUNTS of every text of the chunk."""
    words = find_words(chunk)
    row_of = row_of_words(words)
    continued = np.append(0, np.cumsum((chunk.data & 0xC0) == 0x80))
    word_chars = (words.ends - words.begins) - (continued[words.ends] - continued[words.begins])
    split, line_row = lines(chunk)
    ends = split.starts[1:] - (np.append(split.data, 0)[np.maximum(split.starts[1:] - 1, 0)] == 10) * (np.diff(split.starts) > 0)
    filled = np.diff(np.searchsorted(words.begins, split.starts)) > 0
    keys = span_hashes(split.data, split.starts[:-1][filled], ends[filled], fold_case=False)
    _, first = np.unique(mix(keys + line_row[filled].astype(np.uint64)), return_index=True)
    line_count = np.bincount(line_row[filled], minlength=chunk.rows)
    distinct = np.bincount(line_row[filled][first], minlength=chunk.rows)
    return [
        np.diff(words.rows),
        row_sums(word_chars, words.rows),
        row_sums(SYMBOLS[chunk.data], chunk.starts),
        line_count - distinct,
        row_sums(_repeated(words, row_of), words.rows),
    ]


def label_documents(docs: DataFrame, model: LineModel, *, text: str = "text") -> DataFrame:
    """Add to each document its word, symbol and repetition counts and its content share.

    New columns: ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (characters of
    ``#*$%&|<>``); ``n_dup_lines`` (lines with a word equal to an earlier line);
    ``n_repeat_words`` (words in 5-word windows that the text holds twice or more);
    ``n_lines`` and ``n_content_lines`` (with a word); ``content_share`` (share of words in
    content lines). A null or blank text has zeros throughout. Earlier columns of these names are
    replaced.
    """
    new = (*COUNTS, "n_lines", "n_content_lines")
    kept = [c for c in docs.columns if c not in (*new, "content_share")]

    def label(batches):
        for batch in batches:
            found = {name: np.zeros(batch.num_rows, dtype=np.int64) for name in new}
            share = np.zeros(batch.num_rows)
            for chunk in text_chunks(batch.column(text)):
                rows = slice(chunk.first, chunk.first + chunk.rows)
                for name, values in zip(COUNTS, _counts(chunk)):
                    found[name][rows] = values
                x, row_of, count = _line_measures(chunk)
                content = viterbi(x @ model.weights, model.transitions, row_of) == CONTENT
                found["n_lines"][rows] = np.bincount(row_of, minlength=chunk.rows)
                found["n_content_lines"][rows] = np.bincount(row_of, weights=content, minlength=chunk.rows)
                words = np.bincount(row_of, weights=count * content, minlength=chunk.rows)
                share[rows] = words / np.maximum(1, found["n_words"][rows])
            yield with_columns(batch.select(kept), {**found, "content_share": share})

    schema = docs.select(*kept).schema
    for name in new:
        schema = schema.add(name, "long")
    return docs.mapInArrow(label, schema.add("content_share", "double"))


def with_verdict(labelled: DataFrame, *, min_words: int = 10, max_repeat_percent: int = 20, min_content: float = 0.5) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive) and ``kept`` (else: enough content)."""
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    return labelled.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("content_share") >= min_content)
    )
