"""The JSON run report of a generator benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The report's keys, in the order they are written.
REPORT_SCHEMA = (
    "elapsed_time double, num_requests bigint, total_num_tokens bigint, "
    "requests_per_second double, tokens_per_second double"
)


def write_run_report(report: DataFrame, path: str) -> None:
    """Write a one-row report as a single JSON object at ``path``, replacing any earlier one.

    Null values are written as ``null`` so the object always has all five keys.
    """
    cols = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
    (
        report.select(*cols)
        .coalesce(1)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .json(path)
    )


def read_run_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`write_run_report`."""
    return spark.read.schema(REPORT_SCHEMA).json(path)
