"""Exact, reproducible splits, batches, warm-up prefixes and replicas.

Random orders come from :func:`seeded_hash` of (seed, key), so membership depends only on
the seed and the key -- never on partitioning or the run. Sizes are exact: positions come
from :func:`with_ordinal`, not from sampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infereval.functions.hashing import seeded_hash
from infereval.operators.ordering import first_n, with_ordinal


def shuffled_positions(df: DataFrame, key: str, seed: int, pos_col: str = "pos") -> DataFrame:
    """Add the 0-based position in a pseudo-random order of ``key``, and the row count ``_n``."""
    keyed = df.withColumn("_h", seeded_hash(seed, F.col(key)))
    return with_ordinal(keyed, ["_h", key], ord_col=pos_col, total_col="_n").drop("_h")


def split_by_ratio(df: DataFrame, key: str, ratio: float = 0.5, seed: int = 0) -> DataFrame:
    """Add ``part``: 0 for exactly floor(n * ratio) rows, 1 for the rest."""
    if not 0.0 <= ratio <= 1.0:
        raise ValueError(f"ratio must lie in [0, 1], got {ratio}")
    pos = shuffled_positions(df, key, seed)
    cut = F.floor(F.col("_n") * F.lit(float(ratio)))
    return pos.withColumn("part", F.when(F.col("pos") < cut, 0).otherwise(1).cast("int")).drop("pos", "_n")


def split_even(df: DataFrame, key: str, k: int, seed: int = 0) -> DataFrame:
    """Add ``shard_id``: shards 0..k-2 get floor(n / k) rows each, shard k-1 the rest."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    pos = shuffled_positions(df, key, seed)
    size = F.expr(f"_n div {k}")
    shard = F.when(size == 0, F.lit(k - 1)).otherwise(
        F.least(F.expr(f"pos div (_n div {k})"), F.lit(k - 1))
    )
    return pos.withColumn("shard_id", shard.cast("int")).drop("pos", "_n")


def split_strided(
    df: DataFrame, key: str, k: int, seed: int = 0, pad: bool = False, keep_position: bool = False
) -> DataFrame:
    """Deal rows round-robin to ``k`` shards in a pseudo-random order.

    Position p goes to shard p mod k. With ``pad`` the order is extended by repeating its
    first positions until its length is a multiple of k; repeated rows carry
    ``is_padding = true``. With ``keep_position`` the position is kept as ``pos``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    pos = shuffled_positions(df, key, seed)
    if pad:
        padded = F.expr(f"(_n + {k} - 1) div {k} * {k}")
        pos = pos.withColumn("_src", F.col("pos")).withColumn(
            "pos", F.explode(F.sequence(F.col("pos"), padded - 1, F.col("_n")))
        ).withColumn("is_padding", F.col("pos") != F.col("_src")).drop("_src")
    else:
        pos = pos.withColumn("is_padding", F.lit(False))
    out = pos.withColumn("shard_id", F.pmod(F.col("pos"), F.lit(k)).cast("int")).drop("_n")
    return out if keep_position else out.drop("pos")


def assign_batches(df: DataFrame, size: int, ord_col: str = "ord") -> DataFrame:
    """Add ``batch_id = ord div size``: consecutive batches, a short last one kept."""
    if size < 1:
        raise ValueError(f"batch size must be at least 1, got {size}")
    return df.withColumn("batch_id", F.expr(f"{ord_col} div {size}").cast("bigint"))


def warmup_batch_count(rows: int, batch_size: int) -> int:
    """Whole batches in the warm-up: enough to reach ``rows`` rows, at least one."""
    return max(1, -(-rows // batch_size))


def warmup_prefix(batched: DataFrame, rows: int, batch_size: int) -> DataFrame:
    """Rows of the first max(1, ceil(rows / batch_size)) batches."""
    return batched.where(F.col("batch_id") < warmup_batch_count(rows, batch_size))


def replicate(df: DataFrame, k: int, col: str = "replica_id") -> DataFrame:
    """k copies of every row, numbered 0..k-1 in ``col``; generated in place, no join."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    return df.withColumn(col, F.explode(F.sequence(F.lit(0), F.lit(k - 1))))


def first_n_by_name(listing: DataFrame, n: int | None = None, name: str = "name") -> DataFrame:
    """The first ``n`` names in binary string order (``img10`` before ``img2``), with ``ord``."""
    return first_n(listing.select(name), [name], n)


def latency_subset(
    listing: DataFrame, divisor: int = 16, base: int | None = None, name: str = "name"
) -> DataFrame:
    """The first floor(base / divisor) names; ``base`` defaults to the number of names."""
    if divisor < 1:
        raise ValueError(f"divisor must be at least 1, got {divisor}")
    if base is not None:
        return first_n_by_name(listing, base // divisor, name)
    ranked = with_ordinal(listing.select(name), [name], total_col="_n")
    return ranked.where(F.col("ord") < F.expr(f"_n div {divisor}")).select("ord", name)
