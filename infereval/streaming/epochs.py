"""Results tables written by streaming queries, one folder per micro-batch (epoch).

``foreachBatch`` writes each epoch's rows to ``<table>/epoch=<id>`` with overwrite, so a
micro-batch that is replayed after a failure replaces its own earlier output instead of
adding to it. Readers combine the epochs: additive tables sum them, keyed tables keep the
latest row per key. Nothing is rewritten as the table grows; each epoch costs only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EpochTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def write(self, rows: DataFrame, epoch_id: int, *folders: str) -> None:
        """Write one epoch, with a folder for each value of the columns ``folders``."""
        rows.write.mode("overwrite").partitionBy(*folders).parquet(f"{self.path}/epoch={int(epoch_id)}")

    def exists(self) -> bool:
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = jpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def read_epoch(self, epoch_id: int, schema: str) -> DataFrame | None:
        """The rows written by one epoch, or None if it wrote none."""
        path = f"{self.path}/epoch={int(epoch_id)}"
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
        fs = jpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(jpath):
            return None
        return self.spark.read.schema(schema).parquet(path)

    def last_before(self, epoch_id: int) -> int | None:
        """The highest epoch below ``epoch_id`` that completed its write."""
        if not self.exists():
            return None
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = jpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        best = None
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith("epoch=") and int(name.split("=", 1)[1]) < epoch_id:
                done = self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(done):
                    k = int(name.split("=", 1)[1])
                    best = k if best is None else max(best, k)
        return best

    def read_all(self, schema: str) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], schema + ", epoch bigint")
        return self.spark.read.schema(schema + ", epoch bigint").parquet(self.path)

    def latest(self, schema: str, keys: list[str]) -> DataFrame:
        """The row of the highest epoch for each key."""
        rows = self.read_all(schema)
        cols = [c.split()[0] for c in schema.split(", ")]
        rest = [c for c in cols if c not in keys]
        packed = F.struct(*[F.col(c) for c in rest])
        return rows.groupBy(*keys).agg(F.max_by(packed, "epoch").alias("_r")).select(*keys, "_r.*")
