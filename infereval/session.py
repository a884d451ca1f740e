"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them here, so every executor
    (and a re-run after an executor is lost) sees the same files. When the setting is absent
    the session's warehouse folder is used instead.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            # Fall back to the warehouse, the session's shared table storage.
            path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the checkpoint folder and continue from the stored copy.

    Used where a result must not be recomputed (timed or random steps that are read more
    than once). Requires ``spark.checkpoint.dir``.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions`` as an int."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
