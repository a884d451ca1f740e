"""Words and lines of whole Arrow text columns as NumPy arrays.

A text column arrives from Spark as one buffer of UTF-8 bytes with row offsets. The helpers
here cut it into chunks of about 256 KB (a longer text is a chunk of its own), find the
words of every row at once and give each word a 64-bit hash, so no Python string is made per
word. Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; a null text has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18

_RANDOM = np.random.default_rng(20260301)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z hash like a-z
_WINDOW_FACTORS = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


@dataclass
class TextChunk:
    """Rows ``first`` to ``first + len(starts) - 1`` of a column: their bytes and offsets."""

    first: int
    data: np.ndarray
    starts: np.ndarray  # one more than rows

    @property
    def rows(self) -> int:
        return len(self.starts) - 1


@dataclass
class Words:
    """Words of a chunk in text order; row r owns ``rows[r]:rows[r + 1]``."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_chunks(
    column: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES, max_rows: int = 4096
) -> Iterator[TextChunk]:
    """Cut a string column into runs of at most ``max_rows`` rows and about ``max_bytes`` bytes.

    A longer text is a chunk of its own; nulls count as empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + max_bytes, side="right")) - 1
        hi = min(max(hi, lo + 1), lo + max_rows, len(column))
        yield TextChunk(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi
    pa.default_memory_pool().release_unused()  # workers are reused: return what earlier columns took


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so any slice of bits is a good hash."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _power(name: str, base: int, count: int) -> np.ndarray:
    """base**0 ... base**(count - 1) modulo 2**64, kept between chunks up to the chunk size."""
    known = _powers.get(name)
    if known is None or len(known) < count:
        steps = np.full(max(count, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if count <= CHUNK_BYTES + 1:
            _powers[name] = known
    return known[:count]


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal spans wherever they stand."""
    if len(begins) == 0:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data]
    codes *= _power("up", _BASE, len(data))
    np.cumsum(codes, out=sums[1:])
    back = _power("down", pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[begins]) * back[begins] + (ends - begins).astype(np.uint64))


def find_words(chunk: TextChunk, fold_case: bool = False) -> Words:
    """All words of the chunk. ``fold_case`` makes words that differ in A-Z / a-z equal."""
    data, starts = chunk.data, chunk.starts
    if len(data) == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint64), none, none, np.zeros(len(starts), dtype=np.int64))
    space = _SPACES[data]
    cut = np.ones(len(data) + 1, dtype=bool)  # a word cannot continue into this position
    cut[1:-1] = space[:-1]
    cut[starts] = True
    ended = cut[1:] | np.append(space[1:], True)
    begins = np.flatnonzero(~space & cut[:-1])
    ends = np.flatnonzero(~space & ended) + 1
    return Words(span_hashes(data, begins, ends, fold_case), begins, ends, np.searchsorted(begins, starts))


def characters(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Characters as integers (their UTF-8 bytes), and the row of each.

    Every row begins with an extra space, and one more ends the chunk, so that the first and
    last letters of words always have a space beside them. White space of any of the six
    kinds becomes a space.
    """
    data = chunk.data
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    codes = data[heads].astype(np.uint32)
    codes[_SPACES[data[heads]]] = 32
    lengths = np.diff(np.append(heads, len(data)))
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        codes[longer] |= data[heads[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    bounds = np.searchsorted(heads, chunk.starts)
    codes = np.append(np.insert(codes, bounds[:-1], 32), np.uint32(32))
    row_of = np.repeat(np.arange(chunk.rows), np.diff(bounds) + 1)
    return codes, np.append(row_of, chunk.rows - 1)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hash of every run of ``size`` neighbours (empty if there are fewer)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:count] * _WINDOW_FACTORS[0]
    for k in range(1, size):
        total += hashes[k : k + count] * _WINDOW_FACTORS[k % 64] + np.uint64(k)
    return mix(total)


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each row's slice ``rows[r]:rows[r + 1]``."""
    sums = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[rows[1:]] - sums[rows[:-1]]


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array | np.ndarray], drop: tuple = ()) -> pa.RecordBatch:
    """The batch without the dropped columns, with more at its end."""
    names = [n for n in batch.schema.names if n not in drop]
    arrays = [batch.column(batch.schema.names.index(n)) for n in names]
    more = [a if isinstance(a, pa.Array) else pa.array(a) for a in columns.values()]
    return pa.RecordBatch.from_arrays(arrays + more, names=names + list(columns))
