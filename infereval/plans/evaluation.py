"""End-to-end evaluation jobs: score images or generate text with a model, timed.

The classifier jobs reproduce four ways of running an evaluation -- one worker, shards dealt
round-robin, two random halves, and every worker on a full copy -- as one plan each: choose
and label images, assign shards and batches, score every batch in a timed pass, then combine
the per-batch log. Timing is per model batch; a worker's seconds are the sum of its batch
times, so the work is spread over all tasks even when it models a single device.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infereval.functions.tokenizers import TokenCounter, whitespace_counter
from infereval.models import ChannelMeanClassifier, CyclingGenerator, ImageSizeGenerator, stored_classifiers
from infereval.operators import candidates as cand
from infereval.operators import inference as inf
from infereval.operators import labels as lb
from infereval.operators import metrics as m
from infereval.operators import rouge as rg
from infereval.operators import splits as sp
from infereval.operators.ordering import first_n
from infereval.operators.requests import generation_params
from infereval.plans.requests import sample_multimodal_requests, sample_text_requests
from infereval.session import new_output_dir
from infereval.sources import files as fl
from infereval.sources.reports import write_run_report
from infereval.sources.tables import read_table

#: Default evaluation settings: images scored, batch size, warm-up rows.
IMAGE_LIMIT = 10_240
BATCH_SIZE = 256
WARMUP_ROWS = 128


@dataclass(frozen=True)
class LabelledFolder:
    """Image files as ``name, content``, and the lines of their label file."""

    files: DataFrame
    label_lines: DataFrame


def labelled_folder(spark: SparkSession, image_dir: str, label_file: str) -> LabelledFolder:
    """A folder of image files and its label file, for any classifier job in place of tables."""
    files = fl.read_image_folder(spark, image_dir).select(F.col("file_name").alias("name"), "content")
    return LabelledFolder(files, fl.read_text_lines(spark, label_file))


def _folder(
    spark: SparkSession, tables: str | LabelledFolder, images: str = "val_images", lines: str = "label_lines"
) -> LabelledFolder:
    if isinstance(tables, LabelledFolder):
        return tables
    files = read_table(spark, tables, images).select(F.col("file_name").alias("name"), "content")
    return LabelledFolder(files, read_table(spark, tables, lines))


def labelled_names(folder: LabelledFolder, limit: int | None = IMAGE_LIMIT, numbered: bool = True) -> DataFrame:
    """The first ``limit`` images by name with ``ord`` and label; a missing label fails.

    With ``numbered=False`` and no limit, every image is taken and no position is computed.
    """
    names = folder.files.select("name")
    if numbered or limit is not None:
        names = first_n(names, ["name"], limit)
    return lb.attach_labels(names, fl.read_ground_truth(folder.label_lines), on_missing="error")


def _score(folder: LabelledFolder, batched: DataFrame, model, warmup_batches: int, scope: str) -> DataFrame:
    """Score batches of names. The files' bytes join them here, after all ordering."""
    with_bytes = batched.join(folder.files, "name")
    return inf.timed_inference(with_bytes, model, warmup_batches=warmup_batches, scope=scope)


def predict_logits(
    spark: SparkSession, tables_dir: str | LabelledFolder, model=None, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """The classifier's logits for every preprocessed image of the folder."""
    from infereval.operators.rouge import spread

    files = _folder(spark, tables_dir).files
    return inf.predict_logits(spread(files, "name"), model or ChannelMeanClassifier(), batch_size)


def timed_inference(
    spark: SparkSession, tables_dir: str | LabelledFolder, model=None, batch_size: int = BATCH_SIZE,
    warmup_rows: int = WARMUP_ROWS, scope: str = "model",
) -> DataFrame:
    """Seconds per batch of a scoring pass over all images (one shard, name order)."""
    folder = _folder(spark, tables_dir)
    names = labelled_names(folder, None).withColumn("shard_id", F.lit(0))
    batched = sp.assign_batches(names, batch_size)
    warm = sp.warmup_batch_count(warmup_rows, batch_size)
    return _score(folder, batched, model or ChannelMeanClassifier(), warm, scope)


def _shard_totals(log: DataFrame) -> DataFrame:
    return log.groupBy("shard_id").agg(
        F.sum("correct").cast("bigint").alias("correct"),
        F.sum("rows").cast("bigint").alias("total"),
        F.sum("seconds").alias("seconds"),
    )


def _pooled(shards: DataFrame, count_name: str) -> DataFrame:
    agg = shards.agg(
        F.count(F.lit(1)).cast("int").alias(count_name),
        F.coalesce(F.sum("correct"), F.lit(0)).cast("bigint").alias("correct"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
        F.max("seconds").alias("_slowest"),
    )
    return agg.select(
        count_name,
        "correct",
        "total",
        F.try_divide(F.col("correct").cast("double"), F.col("total")).alias("accuracy"),
        F.try_divide(F.col("total").cast("double"), F.col("_slowest")).alias("images_per_second"),
    )


def evaluate_classifier_single(
    spark: SparkSession, tables_dir: str | LabelledFolder, model=None, limit: int = IMAGE_LIMIT,
    batch_size: int = BATCH_SIZE, warmup_rows: int = WARMUP_ROWS, scope: str = "loop",
) -> DataFrame:
    """Accuracy and images per second of one worker over the first ``limit`` images."""
    folder = _folder(spark, tables_dir)
    names = labelled_names(folder, limit).withColumn("shard_id", F.lit(0))
    batched = sp.assign_batches(names, batch_size)
    warm = sp.warmup_batch_count(warmup_rows, batch_size)
    log = _score(folder, batched, model or ChannelMeanClassifier(), warm, scope)
    return _pooled(_shard_totals(log), "_workers").drop("_workers")


def evaluate_classifier_sharded(
    spark: SparkSession, tables_dir: str | LabelledFolder, model=None, k: int = 2, seed: int = 0, pad: bool = False,
    limit: int = IMAGE_LIMIT, batch_size: int = 32, warmup_rows: int = WARMUP_ROWS, scope: str = "loop",
) -> DataFrame:
    """Images dealt round-robin to k shards; counts pooled, time of the slowest shard."""
    folder = _folder(spark, tables_dir)
    names = labelled_names(folder, limit).drop("ord")
    dealt = sp.split_strided(names, "name", k, seed, pad, keep_position=True)
    within = dealt.withColumn("ord", F.expr(f"pos div {k}"))
    batched = sp.assign_batches(within, batch_size)
    warm = sp.warmup_batch_count(warmup_rows, batch_size)
    log = _score(folder, batched, model or ChannelMeanClassifier(), warm, scope)
    return _pooled(_shard_totals(log), "shards").withColumn("shards", F.lit(k))


def evaluate_classifier_split(
    spark: SparkSession, tables_dir: str | LabelledFolder, model=None, ratio: float = 0.5, seed: int = 0,
    batch_size: int = 32, scope: str = "loop",
) -> DataFrame:
    """The whole folder split into two random halves scored apart; mean accuracy, summed speed."""
    if not 0.0 <= ratio <= 1.0:
        raise ValueError(f"ratio must lie in [0, 1], got {ratio}")
    folder = _folder(spark, tables_dir)
    names = labelled_names(folder, None, numbered=False)
    # The halves of split_by_ratio: the first floor(n * ratio) shuffled positions, then the
    # rest. Each half is scored in its shuffled order, so a row's place inside its half is
    # its position minus the half's start -- no second ordering pass.
    pos = sp.shuffled_positions(names, "name", seed)
    cut = F.floor(F.col("_n") * F.lit(float(ratio)))
    first = F.col("pos") < cut
    numbered = pos.select(
        "*",
        F.when(first, 0).otherwise(1).cast("int").alias("shard_id"),
        F.when(first, F.col("pos")).otherwise(F.col("pos") - cut).cast("bigint").alias("ord"),
    ).drop("pos", "_n")
    batched = sp.assign_batches(numbered, batch_size)
    log = _score(folder, batched, model or ChannelMeanClassifier(), 0, scope)
    per_half = _shard_totals(log).select(
        "*",
        F.try_divide(F.col("correct").cast("double"), F.col("total")).alias("accuracy"),
        F.try_divide(F.col("total").cast("double"), F.col("seconds")).alias("throughput"),
    )
    return per_half.agg(
        F.coalesce(F.sum("correct"), F.lit(0)).cast("bigint").alias("correct"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total"),
        F.avg("accuracy").alias("accuracy"),
        F.sum("throughput").alias("images_per_second"),
    )


def evaluate_classifier_replicated(
    spark: SparkSession, tables_dir: str | LabelledFolder, model=None, k: int = 2, limit: int = IMAGE_LIMIT,
    batch_size: int = BATCH_SIZE, warmup_rows: int = WARMUP_ROWS, scope: str = "loop",
) -> DataFrame:
    """Every one of k workers scores the whole selection; counts summed, slowest time."""
    folder = _folder(spark, tables_dir)
    copies = sp.replicate(labelled_names(folder, limit), k, "shard_id")
    batched = sp.assign_batches(copies, batch_size)
    warm = sp.warmup_batch_count(warmup_rows, batch_size)
    log = _score(folder, batched, model or ChannelMeanClassifier(), warm, scope)
    return _pooled(_shard_totals(log), "workers").withColumn("workers", F.lit(k))


def evaluate_classifier(
    spark: SparkSession, tables_dir: str | LabelledFolder, mode: str = "single", model=None, **options
) -> DataFrame:
    """Evaluate a classifier over the image folder in one of four ways.

    The images come from a folder of tables or from :func:`labelled_folder`, in any format.

    ``single``: one worker over the first images by name; ``sharded``: images dealt
    round-robin to k shards, counts pooled over the slowest shard's time; ``split``: two
    random halves, mean accuracy and summed speed; ``replicated``: k workers each score the
    whole selection. ``options`` go to the chosen job (limit, k, seed, batch_size, ...).
    """
    jobs = {
        "single": evaluate_classifier_single,
        "sharded": evaluate_classifier_sharded,
        "split": evaluate_classifier_split,
        "replicated": evaluate_classifier_replicated,
    }
    if mode not in jobs:
        raise ValueError(f"mode must be one of {sorted(jobs)}, got {mode!r}")
    return jobs[mode](spark, tables_dir, model=model, **options)


def classifier_latency_run(
    spark: SparkSession, tables_dir: str | LabelledFolder, model=None, divisor: int = 16, limit: int = IMAGE_LIMIT,
) -> DataFrame:
    """Seconds per image when the first limit / divisor images are scored one at a time."""
    folder = _folder(spark, tables_dir)
    names = labelled_names(folder, limit // divisor).withColumn("shard_id", F.lit(0))
    log = _score(folder, sp.assign_batches(names, 1), model or ChannelMeanClassifier(), 1, "model")
    agg = log.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("images"),
        F.sum("seconds").alias("seconds"),
    )
    return agg.select("images", "seconds", F.try_divide(F.col("seconds"), F.col("images")).alias("seconds_per_image"))


# ---------------------------------------------------------------- generators


def _requests(
    spark: SparkSession, tables_dir: str, num_prompts: int | None, counter: TokenCounter | None, fixed: int | None
) -> DataFrame:
    return sample_text_requests(spark, tables_dir, num_prompts, counter=counter, fixed=fixed)


def generate_text(
    spark: SparkSession, tables_dir: str, generator=None, n: int = 1, beam: bool = False,
    batch_size: int = 16, num_prompts: int | None = None,
) -> DataFrame:
    """n candidate texts per prepared request from a generator."""
    reqs = generation_params(_requests(spark, tables_dir, num_prompts, None, None), n=n, beam=beam)
    return inf.generate_text(rg.spread(reqs, "request_id"), generator or CyclingGenerator(), batch_size)


def _timed_generations(
    requests: DataFrame, generator, replicas: int, batch_size: int, warmup: int, n: int, beam: bool
) -> DataFrame:
    copies = sp.replicate(generation_params(requests, n=n, beam=beam), replicas)
    batched = copies.withColumn("batch_id", F.expr(f"request_id div {batch_size}"))
    return inf.timed_generation(batched, generator, warmup_requests=warmup)


def generation_latency_run(
    spark: SparkSession, tables_dir: str, generator=None, num_prompts: int = 128, n: int = 1,
    beam: bool = False, counter: TokenCounter | None = None, fixed: int | None = None,
) -> DataFrame:
    """Seconds per request when the first floor(num_prompts / 2) requests run one at a time."""
    reqs = _requests(spark, tables_dir, num_prompts // 2, counter, fixed)
    return _latency(reqs, generator or CyclingGenerator(), n, beam)


def _latency(requests: DataFrame, generator, n: int, beam: bool) -> DataFrame:
    """One request per batch after one untimed request: seconds per request actually run."""
    gens = _timed_generations(requests, generator, 1, 1, 1, n, beam)
    agg = gens.agg(F.count(F.lit(1)).alias("requests"), F.sum("elapsed_time").alias("seconds"))
    return agg.select("requests", "seconds", F.try_divide(F.col("seconds"), F.col("requests")).alias("seconds_per_request"))


def _stored_generations(timed: DataFrame, replicas: int) -> DataFrame:
    """Timed generations written once as a table, in the layout of collected generator outputs."""
    store = new_output_dir(timed.sparkSession, "generations")
    timed.select(
        (F.col("request_id") * replicas + F.col("replica_id")).alias("gen_id"),
        F.lit(0).cast("bigint").alias("run_id"),
        "replica_id",
        F.col("request_id").alias("request_no"),
        "batch_id", "prompt", "reference", "prompt_len", "output_len", "candidates", "elapsed_time",
    ).write.mode("errorifexists").parquet(store)
    return timed.sparkSession.read.parquet(store)


def _corpus_rouge(gens: DataFrame, types: list[str], resamples: int, seed: int) -> DataFrame:
    pairs = gens.select("gen_id", "run_id", cand.merged_text().alias("prediction"), "reference")
    scored = rg.rouge_scores(rg.spread(pairs, "gen_id"), types)
    return rg.bootstrap_median(scored.select("run_id", *types), types=types, resamples=resamples, seed=seed)


def evaluate_multimodal_generator(
    spark: SparkSession, tables_dir: str, generator=None, counter: TokenCounter | None = None, fixed: int | None = None,
    warmup: int = 10, batch_size: int = 16, report_path: str | None = None, resamples: int = 1000, seed: int = 0,
) -> DataFrame:
    """Benchmark an image-and-text generator on every usable chat: throughput, token totals and ROUGE.

    The generator gets prompts, settings and images (see :class:`ImageSizeGenerator`, the default). Its
    answers are stored once; tokens of prompts and answers are counted by ``counter``. The five report
    numbers are also written as JSON at ``report_path``, replacing an earlier report.
    """
    requests = sample_multimodal_requests(spark, tables_dir, None, counter=counter, fixed=fixed)
    timed = _timed_generations(requests, generator or ImageSizeGenerator(), 1, batch_size, warmup, 1, False)
    gens = _stored_generations(timed, 1)
    # The report counts an answer's tokens as its length, so they are counted like the prompt's.
    length = (counter or whitespace_counter)(F.get("candidates", F.lit(0)).text).cast("int")
    counted = gens.withColumn("candidates", F.array(F.struct(F.lit("").alias("text"), length.alias("n_tokens"))))
    report = m.run_report(counted)
    write_run_report(report, report_path or new_output_dir(spark, "run_report"))
    types = ["rouge1", "rouge2", "rougeL"]
    rouge = _corpus_rouge(gens, types, resamples, seed).drop("run_id")
    cols = ["num_requests", "total_num_tokens", "elapsed_time", "requests_per_second", "tokens_per_second", *types]
    return report.unionByName(rouge, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in cols])


def evaluate_generator(
    spark: SparkSession, tables_dir: str, generator=None, num_prompts: int = 128, replicas: int = 1,
    warmup: int = 10, n: int = 1, beam: bool = False, counter: TokenCounter | None = None,
    fixed: int | None = None, batch_size: int = 16, report_path: str | None = None,
    resamples: int = 1000, seed: int = 0, requests: DataFrame | None = None,
) -> DataFrame:
    """Benchmark a generator: throughput, token totals, single-request latency and ROUGE.

    Requests are sampled from the corpus unless prepared ``requests`` are given (for example
    :func:`infereval.operators.requests.synthetic_requests`). Generations are produced once
    and stored as a table; every figure is computed from the stored rows. The five report
    numbers are also written as a JSON report at ``report_path`` (replacing an earlier one).
    """
    model = generator or CyclingGenerator()
    reqs = requests if requests is not None else _requests(spark, tables_dir, num_prompts, counter, fixed)
    timed = _timed_generations(reqs, model, replicas, batch_size, warmup, n, beam)
    gens = _stored_generations(timed, replicas)
    report = m.run_report(gens)
    write_run_report(report, report_path or new_output_dir(spark, "run_report"))

    # The latency pass runs the first floor(num_prompts / 2) requests: the stored requests
    # are numbered in corpus order, so they are the leading ones of this sample.
    latency = _latency(reqs.where(F.col("request_id") < num_prompts // 2), model, n, beam)
    types = ["rouge1", "rouge2", "rougeL"]
    rouge = _corpus_rouge(gens, types, resamples, seed)
    parts = (
        report.unionByName(latency.select("seconds_per_request"), allowMissingColumns=True)
        .unionByName(rouge.drop("run_id"), allowMissingColumns=True)
    )
    cols = ["num_requests", "total_num_tokens", "elapsed_time", "requests_per_second", "tokens_per_second",
            "seconds_per_request", *types]
    return parts.agg(*[F.max(c).alias(c) for c in cols])


# ---------------------------------------------------------------- stored classifiers on photos


def _grey(image: np.ndarray) -> np.ndarray:
    level = np.rint(image @ np.array([0.299, 0.587, 0.114])).astype(np.uint8)
    return np.repeat(level[:, :, None], 3, axis=2)


def _covered(image: np.ndarray) -> np.ndarray:
    image = image.copy()
    image[56:168, 56:168] = 0
    return image


#: Ways of spoiling a photo, as functions of its (224, 224, 3) raster.
PHOTO_FORMS = {
    "none": lambda image: image,
    "mirrored": lambda image: image[:, ::-1],
    "grey": _grey,
    "dark": lambda image: image >> 1,
    "covered": _covered,
}


def evaluate_classifier_robustness(
    spark: SparkSession, tables_dir: str | LabelledFolder, models: dict | None = None, forms: dict | None = None,
    batch_size: int = 64,
) -> DataFrame:
    """Accuracy of each model on photos as they are (form ``none``) and spoiled in several ways.

    ``lost`` counts the photos that are predicted correctly as they are, but not in the form at hand.
    Photos come from the tables ``photos`` and ``photo_labels`` or from :func:`labelled_folder`; models
    from the table ``model_files`` unless given by name. All models and forms share one decoding pass.
    A photo without a label and a file that is no image fail the job, named. ``forms`` adds to the
    default ones or replaces them.
    """
    return _accuracy_by_form(spark, tables_dir, models, PHOTO_FORMS | (forms or {}), batch_size)


def evaluate_classifier_onnx(
    spark: SparkSession, tables_dir: str | LabelledFolder, models: dict | None = None, batch_size: int = 64
) -> DataFrame:
    """Accuracy of each model over all photos; see :func:`evaluate_classifier_robustness` for the inputs."""
    forms = {"none": PHOTO_FORMS["none"]}
    return _accuracy_by_form(spark, tables_dir, models, forms, batch_size).drop("form", "lost")


def _accuracy_by_form(
    spark: SparkSession, tables_dir: str | LabelledFolder, models: dict | None, forms: dict, batch_size: int
) -> DataFrame:
    if models is None:
        if isinstance(tables_dir, LabelledFolder):
            raise ValueError("a folder of images needs models")
        models = stored_classifiers(read_table(spark, tables_dir, "model_files"))
    folder = _folder(spark, tables_dir, "photos", "photo_labels")
    files = folder.files if isinstance(tables_dir, LabelledFolder) else rg.spread(folder.files, "name")
    scored = inf.classify_images(files, models, forms, batch_size)
    labelled = lb.attach_labels(scored, fl.read_ground_truth(folder.label_lines))
    plain = F.filter("predictions", lambda p: p["form"] == "none")
    each = labelled.select(
        "label", F.map_from_arrays(plain["model_name"], plain["prediction"]).alias("_plain"), F.inline("predictions")
    )
    right = F.col("prediction") == F.col("label")
    counts = each.groupBy("model_name", "form").agg(
        F.count_if(right).alias("correct"), F.count(F.lit(1)).alias("total"),
        F.count_if(~right & (F.col("_plain")[F.col("model_name")] == F.col("label"))).alias("lost"),
    )
    asked = spark.createDataFrame([(m, form) for m in models for form in forms] or [("", "")], "model_name string, form string")
    zero = F.lit(0).cast("bigint")
    return asked.where(F.lit(bool(models))).join(counts, ["model_name", "form"], "left").select(
        "model_name", "form",
        F.coalesce("correct", zero).alias("correct"), F.coalesce("total", zero).alias("total"),
        F.try_divide(F.col("correct").cast("double"), F.col("total")).alias("accuracy"),
        F.coalesce("lost", zero).alias("lost"),
    )
