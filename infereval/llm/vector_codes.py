"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

A codebook is refined in rounds, and every round compares all parts of all vectors with its
entries. Each task sorts its distinct parts, so that they form a trie: parts that agree in their
first dimensions share a node, and with it the distances to all entries summed over those
dimensions. The trie is walked depth first; at a leaf the smallest distance names the entry, and the
part, weighted by how often it occurs, is added to that entry's sums. Tasks hand over only these sums,
so vectors are never shuffled, and all arithmetic is in whole numbers: results do not depend on
partitioning.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infereval.llm.storage import stored
from infereval.llm.text_arrays import with_columns

#: Rows whose parts form one trie, and leaves of it that are expanded at once; both bound memory.
TRIE_ROWS = 1 << 15
LEAVES = 1 << 12


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (the first on ties) and its squared distance, for sorted distinct parts."""
    width = parts.shape[1]
    found = np.zeros(len(parts), dtype=np.int64)
    error = np.zeros(len(parts), dtype=np.int64)
    nodes = [(0, len(parts), 0, np.zeros(len(entries), dtype=np.int64))]  # rows, depth, distances so far
    while nodes:
        low, high, depth, shared = nodes.pop()
        if high - low > LEAVES:
            column = parts[low:high, depth]
            if depth == width - 1:  # children are leaves: take them in pieces
                cuts = np.arange(low, high, LEAVES)
                nodes += [(at, min(at + LEAVES, high), depth, shared) for at in cuts[::-1]]
                continue
            cuts = low + np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1])
            ends = np.append(cuts[1:], high)
            nodes += [
                (a, b, depth + 1, shared + (parts[a, depth] - entries[:, depth]) ** 2) for a, b in zip(cuts[::-1], ends[::-1])
            ]
            continue
        block, distances = parts[low:high], shared[None, :]
        node = np.zeros(high - low, dtype=np.int64)  # each leaf's ancestor on the level above
        fresh = np.zeros(high - low, dtype=bool)
        fresh[:1] = True
        for level in range(depth, width):
            fresh[1:] |= block[1:, level] != block[:-1, level]
            first = np.flatnonzero(fresh)
            distances = distances[node[first]] + (block[first, level, None] - entries[None, :, level]) ** 2
            node = np.cumsum(fresh) - 1
        found[low:high] = distances.argmin(axis=1)
        error[low:high] = distances.min(axis=1)
    return found, error


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, the place of every row among them, and their counts."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    fresh = np.ones(len(parts), dtype=bool)
    fresh[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(parts), dtype=np.int64)
    place[order] = np.cumsum(fresh) - 1
    return ordered[fresh], place, np.bincount(place, minlength=0)


def _whole(column: pa.Array, parts: int, scale: float) -> np.ndarray:
    """A column of equally long vectors as whole numbers: (rows, parts, width)."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).astype(np.int64).reshape(len(column), parts, len(values) // max(1, len(column) * parts))


def _codebook_sums(usable: DataFrame, vector: str, books: np.ndarray, scale: float) -> list:
    """Count and component sums of the parts nearest to each entry, over all rows."""
    parts, entries, width = books.shape

    def local(batches):
        counts = np.zeros((parts, entries), dtype=np.int64)
        sums = np.zeros((parts, entries, width), dtype=np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, TRIE_ROWS):
                rows = _whole(batch.column(vector).slice(low, TRIE_ROWS), parts, scale)
                for p in range(parts):
                    leaves, _, weights = _distinct(rows[:, p])
                    found, _ = nearest_entries(leaves, books[p])
                    np.add.at(counts[p], found, weights)
                    np.add.at(sums[p], found, leaves * weights[:, None])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "rows": pa.array(counts[part, entry]),
            "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64())),
        })

    found = usable.select(vector).mapInArrow(local, "part int, entry int, rows long, sums array<long>")
    totals = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)]
    return found.groupBy("part", "entry").agg(F.sum("rows").alias("rows"), *totals).collect()


def encode_vectors(
    vectors: DataFrame, *, parts: int = 16, entries: int = 64, rounds: int = 2, key: str = "vec_id",
    vector: str = "embedding", label: str = "label", scale: float = 256.0,
) -> DataFrame:
    """``key``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` for every usable vector.

    Components become whole numbers, floor(``scale`` * x), and vectors are cut into ``parts`` equal
    parts. The codebook of a part starts as that part of the vectors with the ``entries`` smallest
    keys; each round replaces its entries by the floored mean of the parts nearest to them, and an
    entry that is nearest to none stays. ``code`` holds two hex digits per part; ``error`` is the
    squared distance from the vector to its entries, and ``label_error`` the sum of it over all
    vectors of the same label, nulls being one label.

    Vectors that are null or empty, or hold a null or non-finite component, give no row, nor do
    those whose dimension differs from that of most. Rows that repeat a key are coded each on its
    own; a null key comes last among the smallest. Scaled components must stay below 2**27, so that
    squared distances are exact. Other columns are not read.
    """
    if entries > 256:
        raise ValueError(f"two hex digits name at most 256 entries, got {entries}")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(key, label, vector).where(F.col(vector).isNotNull() & finite).where(F.size(vector) > 0)
    sizes = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimension = sizes["size"] if sizes else parts
    if dimension % parts:
        raise ValueError(f"vectors of {dimension} components cannot be cut into {parts} equal parts")
    usable = usable.where(F.size(vector) == dimension)

    first = usable.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).select(vector).toArrow()
    books = np.ascontiguousarray(_whole(first[vector].combine_chunks(), parts, scale).transpose(1, 0, 2))
    for _ in range(rounds if len(first) else 0):
        moved = books.copy()
        for part, entry, count, *sums in _codebook_sums(usable, vector, books, scale):
            moved[part, entry] = [total // count for total in sums]
        books = moved
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, TRIE_ROWS):
                piece = batch.slice(low, TRIE_ROWS)
                rows = _whole(piece.column(vector), parts, scale)
                codes = np.empty((len(rows), parts), dtype=np.uint8)
                error = np.zeros(len(rows), dtype=np.int64)
                for p in range(parts):
                    leaves, place, _ = _distinct(rows[:, p])
                    found, distance = nearest_entries(leaves, books[p])
                    codes[:, p] = found[place]
                    error += distance[place]
                digits = codes.tobytes().hex()
                names = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                yield with_columns(piece, {"code": pa.array(names, pa.string()), "error": error}, drop=(vector,))

    types = {f.name: f.dataType.simpleString() for f in usable.schema.fields}
    coded = usable.mapInArrow(encode, f"`{key}` {types[key]}, `{label}` {types[label]}, code string, error long")
    coded = stored(coded, "vector-codes")  # read twice below
    totals = coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col(label).eqNullSafe(F.col("_label"))).select(
        key, "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
