"""Jobs that choose, order, split, batch and replicate the images of the evaluation folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infereval.operators import splits as sp
from infereval.sources.tables import read_table

#: Default batch size, warm-up rows and worker count of an evaluation.
DEFAULT_BATCH_SIZE = 256
DEFAULT_WARMUP_ROWS = 128
DEFAULT_WORKERS = 2

#: Image names in binary order with their 0-based position, in SQL.
ORDERED_NAMES_CTE = """
    o AS (SELECT row_number() OVER (ORDER BY CAST(file_name AS BLOB)) - 1 AS ord, file_name AS name
          FROM val_images)"""


def names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder listing's file names as ``name``."""
    return read_table(spark, tables_dir, "val_images").select(F.col("file_name").alias("name"))


def first_n_by_name(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """The first n image files in name order (all when n is None)."""
    return sp.first_n_by_name(names(spark, tables_dir), n).select("ord", "name")


FIRST_N_BY_NAME_SQL = f"WITH {ORDERED_NAMES_CTE} SELECT ord, name FROM o"


def latency_subset(spark: SparkSession, tables_dir: str, divisor: int = 16, base: int | None = None) -> DataFrame:
    """The leading slice of the folder used for the one-at-a-time latency pass."""
    return sp.latency_subset(names(spark, tables_dir), divisor, base).select("ord", "name")


LATENCY_SUBSET_SQL = f"""
WITH {ORDERED_NAMES_CTE}
SELECT ord, name FROM o WHERE ord < (SELECT count(*) // 16 FROM val_images)
"""


def assign_batches(spark: SparkSession, tables_dir: str, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The ordered images cut into consecutive batches of ``size``."""
    ordered = sp.first_n_by_name(names(spark, tables_dir), None)
    return sp.assign_batches(ordered, size).select("ord", "name", "batch_id")


ASSIGN_BATCHES_SQL = f"WITH {ORDERED_NAMES_CTE} SELECT ord, name, ord // 256 AS batch_id FROM o"


def warmup_prefix(
    spark: SparkSession, tables_dir: str, rows: int = DEFAULT_WARMUP_ROWS, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """The untimed warm-up batches that precede a timed pass."""
    batched = assign_batches(spark, tables_dir, batch_size)
    return sp.warmup_prefix(batched, rows, batch_size).select("ord", "name", "batch_id")


WARMUP_PREFIX_SQL = f"WITH {ORDERED_NAMES_CTE} SELECT ord, name, ord // 256 AS batch_id FROM o WHERE ord < 256"


def replicate(spark: SparkSession, tables_dir: str, k: int = DEFAULT_WORKERS) -> DataFrame:
    """k copies of the image list, one per worker."""
    return sp.replicate(names(spark, tables_dir), k).select("name", "replica_id")


REPLICATE_SQL = """
SELECT file_name AS name, CAST(r AS INTEGER) AS replica_id FROM val_images, range(2) t(r)
"""


def split_by_ratio(spark: SparkSession, tables_dir: str, ratio: float = 0.5, seed: int = 0) -> DataFrame:
    """The images split into two random parts of exact sizes."""
    return sp.split_by_ratio(names(spark, tables_dir), "name", ratio, seed).select("name", "part")


#: Seeded order in SQL: the first 15 hex digits of md5('<seed>:<name>'), then the name.
SEEDED_ORDER_CTE = """
    h AS (SELECT file_name AS name, count(*) OVER () AS n,
                 row_number() OVER (ORDER BY ('0x' || substr(md5('0:' || file_name), 1, 15))::BIGINT,
                                             CAST(file_name AS BLOB)) - 1 AS pos
          FROM val_images)"""

SPLIT_BY_RATIO_SQL = f"""
WITH {SEEDED_ORDER_CTE}
SELECT name, CASE WHEN pos < floor(n * 0.5) THEN 0 ELSE 1 END AS part FROM h
"""


def split_even(spark: SparkSession, tables_dir: str, k: int = DEFAULT_WORKERS, seed: int = 0) -> DataFrame:
    """The images split into k random shards of equal size, the last taking the remainder."""
    return sp.split_even(names(spark, tables_dir), "name", k, seed).select("name", "shard_id")


SPLIT_EVEN_SQL = f"""
WITH {SEEDED_ORDER_CTE}
SELECT name, CAST(CASE WHEN n // 2 = 0 THEN 1 ELSE least(pos // (n // 2), 1) END AS INTEGER) AS shard_id FROM h
"""


def split_strided(
    spark: SparkSession, tables_dir: str, k: int = DEFAULT_WORKERS, seed: int = 0, pad: bool = False
) -> DataFrame:
    """Shuffled images dealt round-robin to k shards, optionally padded to equal sizes."""
    return sp.split_strided(names(spark, tables_dir), "name", k, seed, pad).select(
        "name", "shard_id", "is_padding"
    )


SPLIT_STRIDED_SQL = f"""
WITH {SEEDED_ORDER_CTE}
SELECT name, CAST(pos % 2 AS INTEGER) AS shard_id, false AS is_padding FROM h
"""
