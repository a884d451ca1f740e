"""Jobs over the batch timing log and the run table.

Each job takes ``(spark, tables_dir)``, reads the tables it needs and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over tables of the same names;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infereval.operators import metrics as m
from infereval.session import new_output_dir
from infereval.sources.snapshots import merge_by_key
from infereval.sources.tables import read_table

_DISTINCT_TIMED = """
    d AS (SELECT DISTINCT * FROM batch_log),
    t AS (SELECT * FROM d WHERE NOT is_warmup AND seconds IS NOT NULL)"""


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "batch_log")


def throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per second of each worker of each run."""
    return m.throughput(_log(spark, tables_dir)).select(
        "run_id", "shard_id", "rows", "seconds", "rows_per_second"
    )


THROUGHPUT_SQL = f"""
WITH {_DISTINCT_TIMED}
SELECT run_id, shard_id, CAST(sum(batch_rows) AS BIGINT) AS rows, sum(seconds) AS seconds,
       CASE WHEN sum(seconds) = 0 THEN NULL ELSE sum(batch_rows) / sum(seconds) END AS rows_per_second
FROM t GROUP BY run_id, shard_id
"""


def shard_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-shard partial results of classifier runs."""
    return m.shard_metrics(_log(spark, tables_dir)).select(
        "run_id", "shard_id", "correct", "total", "seconds", "accuracy", "throughput"
    )


SHARD_METRICS_SQL = f"""
WITH {_DISTINCT_TIMED}
SELECT run_id, shard_id, CAST(sum(correct) AS BIGINT) AS correct,
       CAST(sum(batch_rows) AS BIGINT) AS total, sum(seconds) AS seconds,
       CASE WHEN sum(batch_rows) = 0 THEN NULL ELSE sum(correct) / sum(batch_rows) END AS accuracy,
       CASE WHEN sum(seconds) = 0 THEN NULL ELSE sum(batch_rows) / sum(seconds) END AS throughput
FROM t WHERE correct IS NOT NULL GROUP BY run_id, shard_id
"""

_SHARDS_CTE = f"""
WITH {_DISTINCT_TIMED},
    s AS (SELECT run_id, shard_id, sum(correct) AS correct, sum(batch_rows) AS total,
                 sum(seconds) AS seconds,
                 CASE WHEN sum(batch_rows) = 0 THEN NULL ELSE sum(correct) / sum(batch_rows) END AS accuracy,
                 CASE WHEN sum(seconds) = 0 THEN NULL ELSE sum(batch_rows) / sum(seconds) END AS throughput
          FROM t WHERE correct IS NOT NULL GROUP BY run_id, shard_id)"""


def pooled_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled accuracy and throughput of each classifier run (shards ran at once)."""
    shards = m.shard_metrics(_log(spark, tables_dir))
    return m.pooled_metrics(shards).select(
        "run_id", "correct", "total", "seconds", "accuracy", "throughput"
    )


POOLED_METRICS_SQL = f"""
{_SHARDS_CTE}
SELECT run_id, CAST(sum(correct) AS BIGINT) AS correct, CAST(sum(total) AS BIGINT) AS total,
       max(seconds) AS seconds,
       CASE WHEN sum(total) = 0 THEN NULL ELSE sum(correct) / sum(total) END AS accuracy,
       CASE WHEN max(seconds) = 0 THEN NULL ELSE sum(total) / max(seconds) END AS throughput
FROM s GROUP BY run_id
"""


def macro_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean shard accuracy and summed shard throughput of each classifier run."""
    shards = m.shard_metrics(_log(spark, tables_dir))
    return m.macro_metrics(shards).select("run_id", "shards", "accuracy", "throughput")


MACRO_METRICS_SQL = f"""
{_SHARDS_CTE}
SELECT run_id, count(*) AS shards, avg(accuracy) AS accuracy, sum(throughput) AS throughput
FROM s GROUP BY run_id
"""


def mean_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds per request of each run from its one-row batches."""
    return m.mean_latency(_log(spark, tables_dir)).select(
        "run_id", "requests", "seconds", "seconds_per_request"
    )


MEAN_LATENCY_SQL = f"""
WITH {_DISTINCT_TIMED}
SELECT run_id, count(*) AS requests, sum(seconds) AS seconds, sum(seconds) / count(*) AS seconds_per_request
FROM t WHERE batch_rows = 1 GROUP BY run_id
"""


def latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 seconds per row of each run's batches."""
    return m.latency_quantiles(_log(spark, tables_dir)).select(
        "run_id", "batches", "p50", "p90", "p99"
    )


def classifier_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every classifier run combined the way its mode requires.

    Split runs report the mean of the half accuracies and the summed throughput; all other
    modes pool counts and divide by the slowest shard's time.
    """
    shards = m.shard_metrics(_log(spark, tables_dir))
    # Pooled and macro figures come from one aggregate over the (small) shard rows.
    both = shards.groupBy("run_id").agg(
        F.sum("correct").cast("bigint").alias("correct"),
        F.sum("total").cast("bigint").alias("total"),
        F.max("seconds").alias("seconds"),
        F.avg("accuracy").alias("macro_accuracy"),
        F.sum("throughput").alias("macro_throughput"),
    )
    # One row per run: the run table grows with the number of runs, not with the data.
    runs = read_table(spark, tables_dir, "bench_runs").select("run_id", "mode", "model_name")
    split = F.col("mode") == "split"
    pooled_acc = F.try_divide(F.col("correct").cast("double"), F.col("total"))
    pooled_thr = F.try_divide(F.col("total").cast("double"), F.col("seconds"))
    return both.join(runs, "run_id", "left").select(
        "run_id",
        "mode",
        "model_name",
        "correct",
        "total",
        F.when(split, F.col("macro_accuracy")).otherwise(pooled_acc).alias("accuracy"),
        F.when(split, F.col("macro_throughput")).otherwise(pooled_thr).alias("throughput"),
    )


CLASSIFIER_RUN_SUMMARY_SQL = f"""
{_SHARDS_CTE},
    p AS (SELECT run_id, sum(correct) AS correct, sum(total) AS total,
                 CASE WHEN sum(total) = 0 THEN NULL ELSE sum(correct) / sum(total) END AS pacc,
                 CASE WHEN max(seconds) = 0 THEN NULL ELSE sum(total) / max(seconds) END AS pthr,
                 avg(accuracy) AS macc, sum(throughput) AS mthr
          FROM s GROUP BY run_id)
SELECT p.run_id, r.mode, r.model_name, CAST(p.correct AS BIGINT) AS correct,
       CAST(p.total AS BIGINT) AS total,
       CASE WHEN r.mode = 'split' THEN macc ELSE pacc END AS accuracy,
       CASE WHEN r.mode = 'split' THEN mthr ELSE pthr END AS throughput
FROM p LEFT JOIN bench_runs r USING (run_id)
"""


def dedupe_batch_log(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the batch log into a table holding each ``log_id`` once, and read it back.

    Re-running on the same input leaves the table unchanged.
    """
    target = target_dir or new_output_dir(spark, "batch_log_once")
    log = _log(spark, tables_dir)
    return merge_by_key(m.distinct_log(log), target, "log_id").select(
        "log_id", "run_id", "shard_id", "batch_id", "batch_rows", "correct", "seconds", "scope",
        "is_warmup", "logged_at",
    )


DEDUPE_BATCH_LOG_SQL = """
SELECT DISTINCT log_id, run_id, shard_id, batch_id, batch_rows, correct, seconds, scope, is_warmup, logged_at
FROM batch_log
"""
