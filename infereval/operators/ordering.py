"""Exact row positions without sending every row to one task.

A global ``row_number()`` window runs in a single task. Instead the sort key is cut into
ranges: a bounded sample of keys (at most a few dozen per range) is sorted and its
quantiles become literal boundaries in the plan, so a row's range is a pure function of its
key -- every pass over the data, and every recomputation after a lost executor, puts a row
in the same range. Rows are numbered inside their range with a window partitioned by the
range, a table of per-range counts (one row per range) is prefix-summed and broadcast
back, and ``offset + local number`` is the global 0-based position.

Order columns should identify a row, and must not be null; rows that tie get adjacent
positions in an arbitrary order among themselves, and a value shared by a large share of
rows stays in one range.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from infereval.session import shuffle_partitions

#: Rows read first for each row wanted, when rows are tested until enough have passed.
READ_AHEAD = 4

#: Sampled keys per range when choosing range boundaries.
SAMPLES_PER_RANGE = 40


def _as_columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _range_expr(key: Column, bounds: list[Column]) -> Column:
    """Number of boundaries <= key, as a balanced tree of comparisons (log depth)."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key < bounds[mid], build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def key_ranges(df: DataFrame, keys: list[Column], parts: int) -> Column:
    """A column giving each row's range number, from boundaries chosen on a bounded sample.

    Runs two small jobs now (a count and a sample of at most ``SAMPLES_PER_RANGE * parts``
    keys, collected to the driver); the returned expression holds the boundaries as literals.
    """
    probe = df.select(*[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    total = probe.count()
    if total == 0 or parts <= 1:
        return F.lit(0)
    fraction = min(1.0, SAMPLES_PER_RANGE * parts / total)
    names = [f"_k{i}" for i in range(len(keys))]
    sample = probe.sample(False, fraction, seed=17) if fraction < 1.0 else probe
    rows = sample.orderBy(*names).collect()
    if not rows:
        return F.lit(0)
    types = [f.dataType for f in probe.schema.fields]
    step = len(rows) / parts
    picked, last = [], None
    for i in range(1, parts):
        row = tuple(rows[min(len(rows) - 1, int(i * step))])
        if row != last:
            picked.append(row)
            last = row
    if len(keys) == 1:
        key = keys[0]
        bounds = [F.lit(r[0]).cast(types[0]) for r in picked]
    else:
        key = F.struct(*[k.alias(n) for k, n in zip(keys, names)])
        bounds = [
            F.struct(*[F.lit(v).cast(t).alias(n) for v, t, n in zip(r, types, names)]) for r in picked
        ]
    return _range_expr(key, bounds)


def with_ordinal(
    df: DataFrame,
    order_by: Sequence[str | Column],
    *,
    within: Sequence[str] = (),
    ord_col: str = "ord",
    total_col: str | None = None,
    num_partitions: int | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``ord_col``: the 0-based position of each row in ascending ``order_by``.

    With ``within``, positions restart at 0 for every distinct value of those columns.
    With ``total_col``, the number of rows (per ``within`` group) is added as well; it comes
    from the same small table of range counts, so it costs no extra pass.

    Range boundaries only balance the work; any sample of keys gives exact positions. When
    ``df`` is costly to compute (a filter over tokenized text, say), ``sample_from`` -- a
    cheap DataFrame holding the same key columns, such as the unfiltered scan -- supplies
    the sample instead, so ``df`` itself is computed once.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    group_cols = list(within)
    order_cols = _as_columns(order_by)
    keys = _as_columns(group_cols) + order_cols
    if sample_from is not None:
        if not all(isinstance(c, str) for c in [*group_cols, *order_by]):
            raise ValueError("sample_from needs order and group columns given by name")
        ranges = key_ranges(sample_from, _as_columns(group_cols) + _as_columns(order_by), parts)
    else:
        ranges = key_ranges(df, keys, parts)
    bucketed = df.withColumn("_rng", ranges)
    local = Window.partitionBy("_rng", *group_cols).orderBy(*order_cols)
    numbered = bucketed.withColumn("_loc", F.row_number().over(local) - 1)
    # Counted from the numbered rows (largest local number + 1), so both branches keep the
    # same window input and share one shuffle of ``df``: ``df`` is computed once.
    counts = numbered.groupBy("_rng", *group_cols).agg((F.max("_loc") + 1).cast("bigint").alias("_cnt"))
    running = Window.partitionBy(*group_cols).orderBy("_rng").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group_cols)
    offsets = counts.select(
        "_rng",
        *group_cols,
        F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(whole).alias("_total"),
    )
    if not group_cols:
        # At most one row per range: a size bound known before running.
        offsets = F.broadcast(offsets)
    joined = numbered.join(offsets, on=["_rng", *group_cols], how="inner")
    out = joined.withColumn(ord_col, (F.col("_off") + F.col("_loc")).cast("bigint"))
    if total_col:
        out = out.withColumn(total_col, F.col("_total").cast("bigint"))
    return out.drop("_rng", "_loc", "_off", "_total")


def first_n(
    df: DataFrame,
    order_by: Sequence[str | Column],
    n: int | None,
    *,
    ord_col: str = "ord",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """The first ``n`` rows in ascending ``order_by`` (all rows if ``n`` is None), with ``ord``."""
    check_n(n)
    ranked = with_ordinal(df, order_by, ord_col=ord_col, sample_from=sample_from)
    return ranked if n is None else ranked.where(F.col(ord_col) < n)


def check_n(n: int | None) -> None:
    if n is not None and n < 0:
        raise ValueError(f"number of rows must be non-negative, got {n}")


def first_n_passing(
    rows: DataFrame, key: str, keep: Callable[[DataFrame], DataFrame], n: int | None, *, ord_col: str = "ord"
) -> DataFrame:
    """The first ``n`` rows that ``keep`` lets through (all if ``n`` is None), in order of a whole-number key.

    ``keep`` tests every row by itself and is costly, so it sees only as many rows as it must: ranges
    of keys are tested in order, each twice as wide as the last, until n rows have passed.
    """
    check_n(n)
    if n is not None:
        span = rows.agg(F.min(key).alias("first"), F.max(key).alias("last"), F.count(key).alias("rows")).first()
        if span.rows:
            width = math.ceil(READ_AHEAD * max(n, 1) * (span.last - span.first + 1) / span.rows)
            low, passed = span.first, 0
            while passed < n and low <= span.last:
                passed += keep(rows.where(F.col(key).between(low, low + width - 1))).count()
                low, width = low + width, 2 * width
            rows = rows.where(F.col(key) < low)
    ranked = with_ordinal(keep(rows), [key], ord_col=ord_col, sample_from=rows.select(key))
    return ranked if n is None else ranked.where(F.col(ord_col) < n)
