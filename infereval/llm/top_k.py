"""Exact largest inner products between queries and all vectors.

Vectors are dealt to lanes and queries to blocks, and every lane meets every block once. Inside a
lane vectors come by descending length, so the best scores so far soon exceed what the rest can
reach: by Cauchy-Schwarz no score exceeds the product of the two lengths. What is left is rotated
onto the principal axes of the data, where a few coordinates hold most of every vector; their
partial sum, plus the product of the lengths of the remaining parts, bounds the whole score and
discards most vectors before it is computed. Survivors are scored exactly in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from infereval.functions.hashing import fast_unit
from infereval.llm.storage import stored

LANE_VECTORS = 8192
QUERY_BLOCK = 1024
STEP = 1024  # vectors per pruning step
SAMPLE = 10_000  # vectors from which the principal axes are taken


def _whole(values: np.ndarray, dimension: int, scale: float) -> np.ndarray:
    return np.floor(scale * values.astype(np.float64)).reshape(-1, dimension)


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """An orthogonal matrix whose first columns carry most of the vectors' squared length."""
    if not len(vectors):
        return np.eye(vectors.shape[1])
    return np.linalg.svd(vectors, full_matrices=True)[2].T if len(vectors) <= vectors.shape[1] else np.linalg.eigh(
        vectors.T @ vectors
    )[1][:, ::-1]


def search_lane(ids, vectors, query_ids, queries, k: int, axes: np.ndarray, head: int):
    """The k best (query, vector, score) of one lane; ties go to the smaller vector id.

    A vector is no candidate for a query of the same id.
    """
    length = np.sqrt((vectors**2).sum(axis=1))
    order = np.argsort(-length, kind="stable")
    ids, vectors, length = ids[order], vectors[order], length[order]
    turned, turned_queries = vectors @ axes, queries @ axes
    rest = np.sqrt((turned[:, head:] ** 2).sum(axis=1))
    query_rest = np.sqrt((turned_queries[:, head:] ** 2).sum(axis=1))
    query_length = np.sqrt((queries**2).sum(axis=1))
    slack = 1e-9 * (1.0 + query_length * (length[0] if len(length) else 0.0))  # rounding of the bounds
    best = [[] for _ in query_ids]  # (-score, vector id), sorted
    floor = np.full(len(query_ids), -np.inf)
    for lo in range(0, len(ids), STEP):
        now = slice(lo, lo + STEP)
        live = np.flatnonzero(query_length * length[lo] + slack >= floor)
        if not len(live):
            break
        bound = turned_queries[live, :head] @ turned[now, :head].T + np.outer(query_rest[live], rest[now])
        near = bound + slack[live, None] >= floor[live, None]
        columns = np.flatnonzero(near.any(axis=0))
        scores = queries[live] @ vectors[now][columns].T
        named = ids[now][columns]
        for q, row, open_row in zip(live, scores, near[:, columns]):
            at = np.flatnonzero(open_row & (row >= floor[q]) & (named != query_ids[q]))
            if len(at):
                at = at[np.lexsort((named[at], -row[at]))[:k]]
                best[q] = sorted([*best[q], *zip(-row[at], named[at])])[:k]
                if len(best[q]) == k:
                    floor[q] = -best[q][-1][0]
    return [(int(query_ids[q]), int(i), int(-s)) for q, found in enumerate(best) for s, i in found]


def top_inner_products(
    vectors: DataFrame, is_query: Column, *, k: int = 5, key: str = "vec_id", vector: str = "embedding",
    scale: float = 256.0, head: int = 16,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the found ``key`` and ``score`` for every query.

    Components become whole numbers, floor(``scale`` * x), and a score is their inner product.
    Queries are the rows for which ``is_query`` holds; all other rows, and other queries, are
    candidates. Vectors that are null or empty, hold a null or non-finite component, have no key or
    differ in dimension from most others take no part. A query with fewer than k candidates gets
    all of them. Rows that repeat a key are separate candidates; as a query, the key stands for the
    first of them in sorted order.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).where(F.size(vector) > 0)
    sizes = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimension, count = (sizes["size"], sizes["count"]) if sizes else (1, 0)
    usable = usable.where(F.size(vector) == dimension)
    lanes = max(1, -(-count // LANE_VECTORS))

    sampled = usable.where(fast_unit(2, key) < SAMPLE / max(1, count)).select(vector).limit(2 * SAMPLE).toArrow()
    axes = principal_axes(_whole(sampled[vector].combine_chunks().flatten().to_numpy(), dimension, scale))

    def pack(table: pa.Table) -> pa.Table:
        values = table.column("values").combine_chunks().flatten().to_numpy()
        return pa.table({
            "part": table.column("part")[:1],
            "ids": pa.array([table.column("id").to_numpy().astype(np.int64).tobytes()], pa.binary()),
            "matrix": pa.array([_whole(values, dimension, scale).tobytes()], pa.binary()),
        })

    def packed(rows: DataFrame, parts: int) -> DataFrame:
        part = F.floor(fast_unit(1, "id") * parts).cast("int")
        return rows.withColumn("part", part).groupBy("part").applyInArrow(pack, "part int, ids binary, matrix binary")

    named = usable.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("values"), is_query.alias("asks"))
    queries = named.where("asks").groupBy("id").agg(F.min("values").alias("values"))
    query_blocks = packed(queries, max(1, -(-queries.count() // QUERY_BLOCK)))
    lane_blocks = packed(named.select("id", "values"), lanes).withColumnRenamed("part", "lane")
    asked = query_blocks.select(
        F.col("part").alias("block"), F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
    )

    def search(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                ids, matrix, query_ids, asking = (
                    np.frombuffer(batch.column(name)[at].as_buffer(), dtype=kind)
                    for name, kind in (("ids", np.int64), ("matrix", float), ("query_ids", np.int64), ("queries", float))
                )
                found = search_lane(
                    ids, matrix.reshape(-1, dimension), query_ids, asking.reshape(-1, dimension), k, axes, min(head, dimension)
                )
                columns = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "found", "score"])

    # A block is one row of many numbers, repeated for every lane: far more than Spark expects when it
    # looks for a table small enough to collect and broadcast. So both sides are shuffled by lane.
    met = asked.join(lane_blocks.hint("merge"), "lane").select("ids", "matrix", "query_ids", "queries")
    best = met.mapInArrow(search, "query_id long, found long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "found"))
    return stored(best, "lane-results").withColumn("rank", place).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("found").alias(key), "score"
    )
