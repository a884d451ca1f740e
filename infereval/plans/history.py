"""Benchmark runs compared with each other: run by run, mode by mode, and model by model."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from infereval.plans.generations import generation_throughput
from infereval.plans.logs import CLASSIFIER_RUN_SUMMARY_SQL, classifier_run_summary
from infereval.operators.labels import is_correct
from infereval.plans.rouge import scored
from infereval.plans.scores import scored_with_labels
from infereval.sources.tables import read_table


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run with its speed and quality, and both as a ratio to the run before it.

    ``rate`` is images or tokens per second, ``quality`` accuracy or mean ROUGE-L. The run before is the last
    earlier one of the same kind, model and mode, whether it has figures or not.
    """
    classified = classifier_run_summary(spark, tables_dir).select(
        "run_id", F.lit("classifier").alias("kind"), F.col("throughput").alias("rate"), F.col("accuracy").alias("quality")
    )
    rouge = scored(spark, tables_dir, ["rougeL"]).groupBy("run_id").agg(F.avg("rougeL").alias("quality"))
    generated = generation_throughput(spark, tables_dir).join(rouge, "run_id", "full_outer").select(
        "run_id", F.lit("generator").alias("kind"), F.col("tokens_per_second").alias("rate"), "quality"
    )
    runs = read_table(spark, tables_dir, "bench_runs").select("run_id", "kind", "model_name", "mode", "started_at")
    figures = runs.join(classified.unionByName(generated), ["run_id", "kind"], "left")
    series = Window.partitionBy("kind", "model_name", "mode").orderBy("started_at", "run_id")
    return figures.select(
        "run_id", F.lag("run_id").over(series).alias("previous_run_id"), "rate", "quality",
        F.try_divide("rate", F.lag("rate").over(series)).alias("rate_ratio"),
        F.try_divide("quality", F.lag("quality").over(series)).alias("quality_ratio"),
    )


def mode_speedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean accuracy and speed of each model in each mode, and the speed relative to a single worker."""
    runs = classifier_run_summary(spark, tables_dir).where(F.col("mode").isNotNull())
    modes = runs.groupBy("model_name", "mode").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("accuracy").alias("accuracy"), F.avg("throughput").alias("images_per_second")
    )
    single = F.max(F.when(F.col("mode") == "single", F.col("images_per_second"))).over(Window.partitionBy("model_name"))
    return modes.withColumn("speedup", F.try_divide("images_per_second", single))


MODE_SPEEDUP_SQL = f"""
WITH m AS (SELECT model_name, mode, count(*) AS runs, avg(accuracy) AS accuracy, avg(throughput) AS images_per_second
           FROM ({CLASSIFIER_RUN_SUMMARY_SQL}) WHERE mode IS NOT NULL GROUP BY ALL)
SELECT m.*, m.images_per_second / nullif(s.images_per_second, 0) AS speedup
FROM m LEFT JOIN m AS s ON s.model_name = m.model_name AND s.mode = 'single'
"""


def sign_test(m: int, d: int) -> float:
    """How likely a split of ``d`` fair coin tosses is that is at least as uneven as ``m`` against the rest.

    Terms of the binomial tail fall off within a few standard deviations, so only those are added.
    """
    if 2 * m >= d:
        return 1.0
    i = np.arange(max(0, m - int(20 * math.sqrt(d)) - 50), m + 1, dtype=np.float64)
    steps = np.concatenate([[0.0], np.cumsum(np.log((i[1:][::-1]) / (d - i[1:][::-1] + 1)))])
    largest = math.lgamma(d + 1) - math.lgamma(m + 1) - math.lgamma(d - m + 1) - d * math.log(2)
    return min(1.0, 2 * math.exp(largest) * float(np.exp(steps).sum()))


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two models on the images that both have scored, and whether their difference may be chance.

    A model's last score of an image counts; a missing prediction is wrong. ``p_value`` is that of the exact
    sign test on the images that only one of the two gets right.
    """
    models = read_table(spark, tables_dir, "bench_runs").select("run_id", "model_name")
    labelled = scored_with_labels(spark, tables_dir).where(F.col("label").isNotNull())
    answers = labelled.select("run_id", "file_name", "score_id", is_correct().alias("right")).join(models, "run_id")
    last = answers.groupBy("file_name", "model_name").agg(F.max_by("right", "score_id").alias("right"))
    # An image has at most one answer per model, so its pairs are few however many scores there are.
    per_image = last.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("model_name", "right"))).alias("all"))
    pairs = per_image.select(F.posexplode("all").alias("place", "a"), "all").select(
        "a", F.explode(F.slice("all", F.col("place") + 2, F.size("all"))).alias("b")
    )
    a, b = F.col("a.right"), F.col("b.right")
    counts = pairs.groupBy(F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")).agg(
        F.count(F.lit(1)).alias("images"), F.count_if(a & b).alias("both_right"), F.count_if(a & ~b).alias("only_a_right"),
        F.count_if(~a & b).alias("only_b_right"), F.count_if(~a & ~b).alias("both_wrong"),
    )

    def p_value(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([sign_test(min(x, y), x + y) for x, y in zip(one.tolist(), other.tolist())], dtype=float)

    return counts.withColumn("p_value", F.pandas_udf(p_value, "double")("only_a_right", "only_b_right"))
