"""Near copies: documents whose sets of word shingles have a high Jaccard similarity.

The result is exact (up to 64-bit hashes). Two sets this similar share a shingle among the first
few of either, in any order common to all sets; only such pairs are compared:

1. Shingles are ordered by how often they occur, rare ones first, so that prefixes hold few
   shingles of passages that many documents share. The frequencies are counted by hash slot in
   a table of fixed size; any error there costs time, not results.
2. Documents with the same number of shingles and the same prefix form one group, and only
   groups are paired.
3. Every group is first compared with one other group per document, the one it shares most
   prefix shingles with, and joined to it if members verify. That already connects large
   groups of copies with one comparison per document.
4. The remaining pairs of groups that share a prefix shingle are filtered by size and by the
   positions of that shingle, expanded to those members that are not connected yet, and
   verified on their whole sets.

Before whole sets are read, a small histogram of each set rules out most pairs: sets can differ in no
fewer shingles than their histograms do.

So the number of comparisons does not grow with the square of a group of copies.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from infereval.llm.components import connected_components
from infereval.llm.sampling import sum_arrays
from infereval.llm.storage import stored
from infereval.llm.text_arrays import find_words, mix, text_chunks, windows

#: Hash slots in which shingle frequencies are counted.
SLOTS = 1 << 20
#: Hash slots of the filter that picks the documents with something to compare.
KEY_SLOTS = 1 << 22
#: Cells of the histogram by which most pairs are ruled out before their sets are read.
CELLS = 128


def shingle_sets(column, size: int):
    """The sorted distinct shingles of each text, as 64-bit hashes.

    A text with fewer than ``size`` words has one shingle, all its words; one without words has
    none.
    """
    for chunk in text_chunks(column):
        words = find_words(chunk, fold_case=True)
        every = windows(words.hashes, size)
        for lo, hi in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
            if hi - lo >= size:
                yield np.unique(every[lo : hi - size + 1])
            else:
                yield windows(words.hashes[lo:hi], hi - lo) if hi > lo else every[:0]


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _histogram(shingles: np.ndarray) -> bytes:
    counts = np.bincount((shingles & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
    return np.minimum(counts, 65535).astype(np.uint16).tobytes()


def _frequency_levels(texts: DataFrame, size: int) -> np.ndarray:
    """0 for slots about as full as most, then one more for each doubling of the excess."""

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total, sets, held = np.zeros(SLOTS, dtype=np.int64), [], 0
        for shingles in shingle_sets(batch.column(0), size):
            sets.append(shingles)
            held += len(shingles)
            if held > SLOTS:
                total += np.bincount(_slots(np.concatenate(sets)), minlength=SLOTS)
                sets, held = [], 0
        return total + np.bincount(_slots(np.concatenate(sets)), minlength=SLOTS) if held else total

    counts = sum_arrays(texts, count, SLOTS)
    usual = float(np.median(counts))
    excess = np.maximum(0.0, counts - usual) / (4.0 * np.sqrt(usual + 1.0))
    return np.floor(np.log2(1.0 + excess)).astype(np.uint8)


def _prefixes(docs: DataFrame, key: str, text: str, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document: its id, set size, two hashes of its set, and the hash and list of its prefix."""

    def describe(batches):
        for batch in batches:
            sizes, first, second, cells, prefix_hash, prefixes, ends = [], [], [], [], [], [], [0]
            for shingles in shingle_sets(batch.column(1), size):
                n = len(shingles)
                sizes.append(n)
                first.append(int(shingles.sum(dtype=np.uint64)))
                second.append(int(mix(shingles).sum(dtype=np.uint64)))
                cells.append(_histogram(shingles))
                level = levels[_slots(shingles)]
                ordered = shingles[np.argsort(level, kind="stable")] if level.any() else shingles
                prefix = ordered[: n - -(-percent * n // 100) + 1] if n else ordered
                prefix_hash.append(int(windows(prefix, len(prefix))[0]) if n else 0)
                prefixes.append(prefix)
                ends.append(ends[-1] + len(prefix))
            values = np.concatenate(prefixes) if prefixes else np.zeros(0, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    *[pa.array(np.array(h, dtype=np.uint64).view(np.int64)) for h in (first, second, prefix_hash)],
                    pa.array(cells, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64))),
                ],
                names=["id", "n", "set_a", "set_b", "prefix_hash", "cells", "prefix"],
            )

    schema = "id long, n long, set_a long, set_b long, prefix_hash long, cells binary, prefix array<bigint>"
    return docs.select(F.col(key).cast("long").alias("id"), text).mapInArrow(describe, schema)


def _sets_of(docs: DataFrame, key: str, text: str, size: int, wanted: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` (sorted, as bytes) of the documents in ``wanted``, and a few more.

    The wanted ids become a bit map of fixed size, so documents without a partner are dropped
    where they are read and their texts never move.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(KEY_SLOTS))
    marked = wanted.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot"))
    )
    bits = np.zeros(KEY_SLOTS // 8, dtype=np.uint8)
    for block, part in marked.collect():  # blocks of 4 KB, numbered from 1
        bits[(block - 1) * len(part) : block * len(part)] = np.frombuffer(part, dtype=np.uint8)

    def collect(batches):
        for batch in batches:
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))
            if batch.num_rows:
                sets = [s.tobytes() for s in shingle_sets(batch.column(1), size)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    rows = docs.select(F.col(key).cast("long").alias("id"), text).where("id is not null").withColumn("slot", slot)
    return rows.mapInArrow(collect, "id long, shingles binary")


def _plausible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sizes and histograms allow enough common shingles."""

    def side(name: str) -> DataFrame:
        return classes.select(F.col("class_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("cells").alias(f"cells_{name}"))

    def compare(batches):
        for batch in batches:
            x, y = (
                np.frombuffer(b"".join(batch.column(f"cells_{c}").to_pylist()), dtype=np.uint16).reshape(-1, CELLS)
                for c in "ab"
            )
            apart = np.abs(x.astype(np.int32) - y).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(apart <= batch.column("allowed").to_numpy()))

    both = pairs.join(side("a"), "a").join(side("b"), "b").where(_sizes_fit("n_a", "n_b", percent))
    total = F.col("n_a") + F.col("n_b")
    allowed = (total - 2 * F.ceil(percent * total / (100 + percent) - 1e-9)).cast("long")
    return both.select("a", "b", "cells_a", "cells_b", allowed.alias("allowed")).mapInArrow(compare, "a long, b long")


def _verified(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets, as ``sets_of`` reads them, are similar enough."""
    sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")))

    def compare(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x = np.frombuffer(left.as_buffer(), dtype=np.uint64)
                y = np.frombuffer(right.as_buffer(), dtype=np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return both.mapInArrow(compare, "a long, b long")


def _sizes_fit(n: str | Column, m: str | Column, percent: int) -> Column:
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def near_copies(
    docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100; ``component_id`` is the smallest key reachable over links. Keys are whole
    numbers. Null, empty and blank texts have no shingles and are linked with nothing. Rows that
    share a key are versions of one document and share their links. Rows without a key have a
    null component. Other columns are not read.
    """
    levels = _frequency_levels(docs.select(text), shingle_words)
    rows = stored(_prefixes(docs, key, text, shingle_words, percent, levels), "shingle-prefixes")

    same_set = ["n", "set_a", "set_b", "prefix_hash"]
    classes = stored(
        rows.where("n > 0").groupBy(*same_set).agg(F.min("id").alias("class_id"), F.first("cells").alias("cells"))
        .where("class_id is not null"),
        "classes",
    )
    groups = classes.groupBy("n", "prefix_hash").agg(F.min("class_id").alias("group_id"))
    members = classes.join(groups, ["n", "prefix_hash"]).select("class_id", "group_id")

    prefixes = rows.where("n > 0 and id is not null").groupBy("n", "prefix_hash").agg(
        F.min("id").alias("group_id"), F.first("prefix").alias("prefix")
    )
    entries = prefixes.select("group_id", "n", F.posexplode("prefix").alias("position", "shingle"))
    centres = entries.groupBy("shingle").agg(
        F.min(F.struct("position", "group_id")).alias("first"), F.count("*").alias("groups")
    ).where("groups > 1").select("shingle", F.col("first.group_id").alias("centre"))
    shared = stored(entries.join(centres, "shingle"), "shared-shingles")

    nearest = (
        shared.where("group_id != centre").groupBy("group_id", "centre").count()
        .groupBy("group_id").agg(F.max(F.struct("count", "centre")).alias("best"))
        .select(F.col("group_id").alias("a"), F.col("best.centre").alias("b"))
    )
    inside = members.where("class_id != group_id").select(F.col("class_id").alias("a"), F.col("group_id").alias("b"))

    def sets_of(wanted: DataFrame) -> DataFrame:
        return _sets_of(docs, key, text, shingle_words, wanted)

    first = stored(_plausible(nearest.unionByName(inside), classes, percent), "first-pairs")
    linked = stored(_verified(first, sets_of, percent), "first-links")
    components = connected_components(linked)

    parts = members.join(components.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "class_id", "group_id", F.coalesce("component", "class_id").alias("part")
    )
    parts = stored(parts, "members")
    span = parts.groupBy("group_id").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    open_entries = shared.drop("centre").join(span, "group_id")
    left = open_entries.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("group_id", "n", "position", "low", "high")])
    right = open_entries.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("group_id", "n", "position", "low", "high")])
    needed = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent) - 1e-9)
    possible = F.least(F.col("n_a") - F.col("position_a"), F.col("n_b") - F.col("position_b"))
    between = left.join(right, "shingle").where(
        (F.col("group_id_a") < F.col("group_id_b"))
        & _sizes_fit("n_a", "n_b", percent)
        & (possible >= needed)
        & ~((F.col("low_a") == F.col("high_b")) & (F.col("high_a") == F.col("low_b")))
    ).select("group_id_a", "group_id_b").distinct()
    within = span.where("low != high").select(F.col("group_id").alias("group_id_a"), F.col("group_id").alias("group_id_b"))
    one = parts.select(F.col("group_id").alias("group_id_a"), F.col("class_id").alias("a"), F.col("part").alias("part_a"))
    other = parts.select(F.col("group_id").alias("group_id_b"), F.col("class_id").alias("b"), F.col("part").alias("part_b"))
    pairs = (
        between.unionByName(within).join(one, "group_id_a").join(other, "group_id_b")
        .where("part_a != part_b and (group_id_a != group_id_b or a < b)")
        .select("a", "b")
    )
    more = _verified(stored(_plausible(pairs, classes, percent), "pairs"), sets_of, percent)
    tree = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
    final = connected_components(tree.unionByName(more))

    joined = rows.select("id", *same_set).join(classes.drop("cells"), same_set, "left").join(
        final.withColumnRenamed("node", "class_id"), "class_id", "left"
    )
    return joined.select(
        F.col("id").cast(docs.schema[key].dataType).alias(key),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "class_id", "id")).alias("component_id"),
    )
