"""Seeded pseudo-random numbers that any SQL engine can reproduce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *keys: str | Column) -> Column:
    """A non-negative 60-bit integer from ``md5('<seed>:<key>:...')``.

    It depends only on the seed and the key values, never on partitioning, so a split or a
    bootstrap draw is the same on every run and can be recomputed in SQL elsewhere as the
    first 15 hex digits of the same MD5.
    """
    parts = [F.lit(str(seed))] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def seeded_unit(seed: int, *keys: str | Column) -> Column:
    """A uniform number in [0, 1) derived from :func:`seeded_hash`."""
    return seeded_hash(seed, *keys) / F.lit(float(1 << 60))


def fast_unit(seed: int, *keys: str | Column) -> Column:
    """A uniform number in [0, 1) from Spark's 64-bit xxHash of (seed, keys).

    Cheaper than :func:`seeded_unit` for the millions of draws of a bootstrap; it is
    reproducible in Spark but not meant to be recomputed in other engines.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    bits = F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))
