"""Surface measures of texts and lines: what kinds of characters and repetitions they hold."""

from __future__ import annotations

import numpy as np

from infereval.llm.text_arrays import TextChunk, Words, row_sums

MEASURES = ("symbols", "exclamations", "capitals", "digits", "punctuation", "repeats", "word_length", "log_words")


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in characters]] = True
    return table


SYMBOLS = _bytes("#*$%&|<>")
_EXCLAMATIONS = _bytes("!")
_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes("0123456789")
_PUNCTUATION = _bytes(".,;:?")


def row_of_words(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))


def lines(chunk: TextChunk) -> tuple[TextChunk, np.ndarray]:
    """The same bytes with every line as a row of its own, and the text row of each line.

    A text of k line feeds has k + 1 lines; each keeps its line feed at its end.
    """
    breaks = np.flatnonzero(chunk.data == 10) + 1
    row_of_break = np.searchsorted(chunk.starts, breaks - 1, side="right") - 1
    begins = np.concatenate([chunk.starts[:-1], breaks])
    row_of = np.concatenate([np.arange(chunk.rows), row_of_break])
    order = np.lexsort((begins, row_of))
    return TextChunk(0, chunk.data, np.append(begins[order], len(chunk.data))), row_of[order]


def measures(chunk: TextChunk, words: Words) -> np.ndarray:
    """Rows x MEASURES: shares of character kinds, of words equal to the one before, and sizes."""
    data, rows = chunk.data, chunk.starts
    size = np.maximum(1, np.diff(rows))
    shares = [row_sums(kind[data], rows) / size for kind in (SYMBOLS, _EXCLAMATIONS, _CAPITALS, _DIGITS, _PUNCTUATION)]
    count = np.diff(words.rows)
    again = np.zeros(len(words.hashes), dtype=bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    first = words.rows[:-1][count > 0]
    again[first] = False
    length = row_sums(words.ends - words.begins, words.rows)
    return np.column_stack([
        *shares,
        row_sums(again, words.rows) / np.maximum(1, count),
        length / np.maximum(1, count) / 10.0,
        np.log1p(count) / 10.0,
    ])
