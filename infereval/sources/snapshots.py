"""Keyed tables kept as numbered Parquet snapshots.

A merge never rewrites the folder it reads: it writes the merged rows as the next snapshot
(``<table>/snapshot=<k>``) and readers take the highest number. Old snapshots stay until the
owner removes them, so a failed or repeated merge cannot lose rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def latest_snapshot(spark: SparkSession, table_dir: str) -> int | None:
    """Number of the newest complete snapshot of ``table_dir``, or None if there is none."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot="):
            done = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                k = int(name.split("=", 1)[1])
                best = k if best is None else max(best, k)
    return best


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    k = latest_snapshot(spark, table_dir)
    return None if k is None else spark.read.parquet(f"{table_dir.rstrip('/')}/snapshot={k}")


def merge_by_key(updates: DataFrame, table_dir: str, key: str | list[str]) -> DataFrame:
    """Upsert ``updates`` into the keyed table at ``table_dir`` and return the new snapshot.

    Rows of ``updates`` replace stored rows with the same key (one row per key is kept from
    ``updates``); other stored rows stay. Merging the same rows again gives the same table.
    """
    spark = updates.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    fresh = updates.dropDuplicates(keys)
    current = read_latest(spark, table_dir)
    k = latest_snapshot(spark, table_dir)
    if current is not None:
        kept = current.join(fresh.select(*keys), keys, "left_anti")
        merged = kept.unionByName(fresh)
    else:
        merged = fresh
    out = f"{table_dir.rstrip('/')}/snapshot={0 if k is None else k + 1}"
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
