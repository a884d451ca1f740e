"""Bounded, repeatable samples of labelled texts, and sums of arrays over all rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infereval.functions.hashing import fast_unit

#: Values per shuffled piece of an array.
ARRAY_BLOCK = 1 << 16


def holdout(key: str | Column, parts: int, part: int) -> Column:
    """True for the rows whose key falls in one of ``parts`` equal hash classes (false for null)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string")) % parts == part, F.lit(False))


def sample_texts(
    docs: DataFrame, labels: DataFrame, label: str, *, max_rows: int, max_chars: int, key: str = "doc_id", text: str = "text"
) -> tuple[list[str], list]:
    """Texts and labels of about ``max_rows`` labelled documents, the same number for each label.

    ``labels`` has the columns ``key`` and ``label``. A label with fewer rows gives all of them.
    Rows are chosen by a hash of ``key``, so the sample does not depend on partitioning, and
    before any text is read: only the chosen keys, whose number is bounded, are sent to the
    documents. Null texts and labels and texts of more than ``max_chars`` characters are left out;
    with the row limit, that bounds what reaches the driver.
    """
    known = labels.where(F.col(label).isNotNull()).select(key, label).join(docs.select(key), key, "left_semi")
    counts = {row[0]: row[1] for row in known.groupBy(label).count().collect()}
    if not counts:
        return [], []
    share = F.lit(0.0)
    for value, rows in counts.items():
        share = F.when(F.col(label) == value, max_rows / (len(counts) * rows)).otherwise(share)
    chosen = known.where(F.coalesce(fast_unit(11, key), F.lit(1.0)) < share).limit(2 * max_rows)
    table = (
        docs.select(key, text).where(F.length(text) <= max_chars)
        .join(F.broadcast(chosen), key)
        .limit(2 * max_rows)
        .toArrow()
        .sort_by([(key, "ascending"), (text, "ascending"), (label, "ascending")])
    )
    texts, values = table[text].to_pylist(), table[label].to_pylist()
    del table
    pa.default_memory_pool().release_unused()
    return texts, values


def sum_arrays(rows: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], length: int) -> np.ndarray:
    """Element-wise sum of ``count(batch)`` (``length`` integers of 0 or more) over all batches of ``rows``.

    Each task adds up its own rows; the partial arrays meet in two steps, cut into blocks, and
    each merging task holds one running sum per block. Only ``length`` numbers reach the
    driver, whatever the input.
    """
    blocks = -(-length // ARRAY_BLOCK)

    def local(batches):
        total = np.zeros(length, dtype=np.int64)
        for batch in batches:
            total += count(batch)
        if not total.any():
            return
        spread = TaskContext.get().partitionId() % 32
        for b in range(blocks):
            yield _block(b, spread, total[b * ARRAY_BLOCK : (b + 1) * ARRAY_BLOCK])

    def merge(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for b, part in zip(batch.column("block").to_pylist(), batch.column("sums").to_pylist()):
                sums[b] = sums[b] + _values(part) if b in sums else _values(part)
        for b, values in sums.items():
            yield _block(b, 0, values)

    schema = "block int, spread int, sums binary"
    parts = rows.mapInArrow(local, schema)
    merged = parts.repartition("block", "spread").mapInArrow(merge, schema)
    total = np.zeros(length, dtype=np.int64)
    for b, _, part in merged.repartition("block").mapInArrow(merge, schema).collect():
        total[b * ARRAY_BLOCK : (b + 1) * ARRAY_BLOCK] += _values(part)
    return total


def _block(block: int, spread: int, sums: np.ndarray) -> pa.RecordBatch:
    """One shuffled row: the sums in the smallest integers that hold them, their size in front."""
    kind = np.min_scalar_type(int(sums.max(initial=0)))
    return pa.RecordBatch.from_pydict({
        "block": pa.array([block], pa.int32()),
        "spread": pa.array([spread], pa.int32()),
        "sums": pa.array([bytes([kind.itemsize]) + sums.astype(kind).tobytes()], pa.binary()),
    })


def _values(part: bytes) -> np.ndarray:
    return np.frombuffer(part, dtype=f"u{part[0]}", offset=1).astype(np.int64)
