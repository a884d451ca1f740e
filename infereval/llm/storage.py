"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from infereval.session import new_output_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder below ``spark.checkpoint.dir`` and read it back.

    Later steps read the columns they need from there, on any executor, and a lost executor
    costs no recomputation. The files are scratch data; the folder's owner may delete them once
    the results that read them are written.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
