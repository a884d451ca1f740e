"""Run metrics from batch timing logs and generator outputs.

Every aggregate here is a partial (map-side) aggregate, so a hot run or shard is combined
inside each task before anything is shuffled; only one row per group crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infereval.operators.candidates import apply_actual_lengths


def distinct_log(batch_log: DataFrame) -> DataFrame:
    """One row per ``log_id`` (repeated log rows are identical copies)."""
    return batch_log.dropDuplicates(["log_id"])


def timed_batches(batch_log: DataFrame) -> DataFrame:
    """Distinct, non-warm-up batches with a measured time."""
    return distinct_log(batch_log).where(~F.col("is_warmup") & F.col("seconds").isNotNull())


def throughput(batch_log: DataFrame) -> DataFrame:
    """Rows per second of each worker (run, shard): summed rows over summed seconds."""
    return (
        timed_batches(batch_log)
        .groupBy("run_id", "shard_id")
        .agg(
            F.sum("batch_rows").cast("bigint").alias("rows"),
            F.sum("seconds").alias("seconds"),
        )
        .withColumn("rows_per_second", F.try_divide(F.col("rows").cast("double"), F.col("seconds")))
    )


def shard_metrics(batch_log: DataFrame) -> DataFrame:
    """Partial result per classifier shard: correct, total, seconds, accuracy, throughput."""
    return (
        timed_batches(batch_log.where(F.col("correct").isNotNull()))
        .groupBy("run_id", "shard_id")
        .agg(
            F.sum("correct").cast("bigint").alias("correct"),
            F.sum("batch_rows").cast("bigint").alias("total"),
            F.sum("seconds").alias("seconds"),
        )
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total")))
        .withColumn("throughput", F.try_divide(F.col("total").cast("double"), F.col("seconds")))
    )


def pooled_metrics(shards: DataFrame, by: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Shards that ran at once: summed counts, the slowest shard's seconds."""
    return (
        shards.groupBy(*by)
        .agg(
            F.sum("correct").cast("bigint").alias("correct"),
            F.sum("total").cast("bigint").alias("total"),
            F.max("seconds").alias("seconds"),
        )
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total")))
        .withColumn("throughput", F.try_divide(F.col("total").cast("double"), F.col("seconds")))
    )


def macro_metrics(shards: DataFrame, by: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Unweighted mean of shard accuracies and sum of shard throughputs."""
    return shards.groupBy(*by).agg(
        F.count(F.lit(1)).alias("shards"),
        F.avg("accuracy").alias("accuracy"),
        F.sum("throughput").alias("throughput"),
    )


def mean_latency(batch_log: DataFrame) -> DataFrame:
    """Seconds per request from one-row batches, divided by the number actually run."""
    return (
        timed_batches(batch_log)
        .where(F.col("batch_rows") == 1)
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("seconds").alias("seconds"))
        .withColumn("seconds_per_request", F.try_divide(F.col("seconds"), F.col("requests")))
    )


def latency_quantiles(
    batch_log: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of seconds per row over each run's timed batches.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across tasks,
    so a hot run needs no more memory than a small one; the reported values are observed
    values whose rank is within ``1 / accuracy`` of the exact rank.
    """
    per_row = timed_batches(batch_log).withColumn(
        "_x", F.try_divide(F.col("seconds"), F.col("batch_rows"))
    )
    agg = per_row.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.percentile_approx("_x", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{str(q * 100).rstrip('0').rstrip('.').replace('.', '_')}" for q in quantiles]
    return agg.select(
        "run_id", "batches", *[F.get("_q", i).alias(n) for i, n in enumerate(names)]
    )


def generation_lengths(gens: DataFrame) -> DataFrame:
    """Distinct generations with the actual output length in ``output_len``.

    Lengths are taken before copies are removed, so no text is read or shuffled.
    """
    lengths = apply_actual_lengths(gens).select(
        "gen_id", "run_id", "replica_id", "batch_id", "elapsed_time", "prompt_len", "output_len"
    )
    return lengths.dropDuplicates(["gen_id"])


def token_totals(gens: DataFrame) -> DataFrame:
    """Prompt, output and all tokens of each run (replicas count separately)."""
    lens = generation_lengths(gens)
    return (
        lens.groupBy("run_id")
        .agg(
            F.sum("prompt_len").cast("bigint").alias("prompt_tokens"),
            F.sum("output_len").cast("bigint").alias("output_tokens"),
        )
        .withColumn("total_tokens", F.col("prompt_tokens") + F.col("output_tokens"))
    )


def _batch_rollup(gens: DataFrame) -> DataFrame:
    """Per (run, replica, batch): elapsed time once, rows and tokens of distinct generations.

    Copies are removed by ``gen_id``, and batches, of which one may hold a whole replica, are
    summed before they are shuffled.
    """
    return generation_lengths(gens).groupBy("run_id", "replica_id", "batch_id").agg(
        F.max("elapsed_time").alias("elapsed_time"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("prompt_len").cast("bigint").alias("prompt_tokens"),
        F.sum("output_len").cast("bigint").alias("output_tokens"),
    )


def generation_throughput(gens: DataFrame) -> DataFrame:
    """Requests and tokens per second per run.

    A batch's elapsed time counts once, replicas' batch times add up, and the run's elapsed
    time is the slowest replica's total.
    """
    replicas = _batch_rollup(gens).groupBy("run_id", "replica_id").agg(
        F.sum("elapsed_time").alias("elapsed_time"),
        F.sum("requests").alias("requests"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
    )
    runs = replicas.groupBy("run_id").agg(
        F.max("elapsed_time").alias("elapsed_time"),
        F.sum("requests").cast("bigint").alias("num_requests"),
        F.sum("prompt_tokens").cast("bigint").alias("prompt_tokens"),
        F.sum("output_tokens").cast("bigint").alias("output_tokens"),
    )
    return runs.select(
        "run_id",
        "elapsed_time",
        "num_requests",
        (F.col("prompt_tokens") + F.col("output_tokens")).alias("total_num_tokens"),
        "prompt_tokens",
        "output_tokens",
    ).select(
        "*",
        F.try_divide(F.col("num_requests").cast("double"), F.col("elapsed_time")).alias(
            "requests_per_second"
        ),
        F.try_divide(F.col("total_num_tokens").cast("double"), F.col("elapsed_time")).alias(
            "tokens_per_second"
        ),
    )


def run_report(gens: DataFrame) -> DataFrame:
    """The five report numbers over all rows of ``gens`` as exactly one row.

    With no rows the counts are 0 and the time and rates null.
    """
    batches = _batch_rollup(gens)
    replicas = batches.groupBy("replica_id").agg(
        F.sum("elapsed_time").alias("elapsed_time"),
        F.sum("requests").alias("requests"),
        F.sum(F.col("prompt_tokens") + F.col("output_tokens")).alias("tokens"),
    )
    one = replicas.agg(
        F.max("elapsed_time").alias("elapsed_time"),
        F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("num_requests"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("bigint").alias("total_num_tokens"),
    )
    return one.select(
        "elapsed_time",
        "num_requests",
        "total_num_tokens",
        F.try_divide(F.col("num_requests").cast("double"), F.col("elapsed_time")).alias(
            "requests_per_second"
        ),
        F.try_divide(F.col("total_num_tokens").cast("double"), F.col("elapsed_time")).alias(
            "tokens_per_second"
        ),
    )
