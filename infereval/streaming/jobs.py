"""Structured Streaming versions of the log and generation summaries.

Each job reads a table as a file stream and hands every micro-batch to ``foreachBatch``, which
removes records seen before, however late a copy arrives. The batch is reduced to small partial rows that go to an
:class:`EpochTable`; the result is read back by combining epochs. A query restarted with
the same checkpoint folder resumes after its last committed micro-batch, and a replayed
micro-batch overwrites its own epoch, so nothing is counted twice.

Every job runs with ``trigger(availableNow=True)`` and returns the combined result once all
input present at start has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infereval.models import stored_classifiers
from infereval.operators import candidates as cand
from infereval.operators import rouge as rg
from infereval.operators.inference import classify_images
from infereval.session import new_output_dir
from infereval.sources.files import read_class_names
from infereval.sources.tables import read_table
from infereval.streaming.epochs import EpochTable


def _stream(spark: SparkSession, tables_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """One table of a folder of tables, read as a stream.

    A micro-batch takes all files present, or at most ``max_files`` where that is set.

    ``<table>.parquet`` is either a folder that files are added to (each new file is picked
    up) or a single file.
    """
    name = f"{table}.parquet"
    path = f"{tables_dir.rstrip('/')}/{name}"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", name).parquet(tables_dir)


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _dirs(spark: SparkSession, label: str, output_dir: str | None, checkpoint_dir: str | None):
    base = output_dir or new_output_dir(spark, label)
    return base, checkpoint_dir or f"{base}/_checkpoint"


SEEN_IDS = "log_id bigint, day date"


def _unseen(batch: DataFrame, seen: EpochTable, epoch_id: int) -> DataFrame:
    """The records of a micro-batch of the log whose ``log_id`` no earlier one held, cached.

    Copies of a record share their event time, so seen ids are stored by day and only those of
    the batch's days are read. A replayed micro-batch ignores what it stored itself.
    """
    rows = batch.dropDuplicates(["log_id"]).withColumn("day", F.to_date("logged_at"))
    before = seen.read_all(SEEN_IDS).where(F.col("epoch") < epoch_id)
    before = before.join(rows.select("day").distinct(), "day", "left_semi")
    fresh = rows.join(before, ["day", "log_id"], "left_anti").persist()
    seen.write(fresh.select("log_id", "day"), epoch_id, "day")
    return fresh


SHARD_SUMS = "run_id bigint, shard_id int, correct bigint, total bigint, seconds double"


def stream_batch_log_metrics(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, checkpoint_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Pooled classifier metrics per run, kept current as batch records stream in.

    Each micro-batch writes the running per-shard totals -- the previous micro-batch's totals
    plus its own sums -- so it reads one table the size of the run-and-shard keys, never the
    stream's history. The pooled rows of the runs it touched are then upserted (by run) into
    the results table. A replayed micro-batch recomputes from the same earlier totals and
    overwrites its own output.
    """
    base, ckpt = _dirs(spark, "batch_log_metrics", output_dir, checkpoint_dir)
    seen = EpochTable(spark, f"{base}/seen_ids")
    totals = EpochTable(spark, f"{base}/shard_totals")
    results = EpochTable(spark, f"{base}/results")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        fresh = _unseen(batch, seen, epoch_id)
        timed = fresh.where(F.col("correct").isNotNull() & ~F.col("is_warmup") & F.col("seconds").isNotNull())
        sums = timed.groupBy("run_id", "shard_id").agg(
            F.sum("correct").cast("bigint").alias("correct"),
            F.sum("batch_rows").cast("bigint").alias("total"),
            F.sum("seconds").alias("seconds"),
        )
        before = totals.last_before(epoch_id)
        previous = None if before is None else totals.read_epoch(before, SHARD_SUMS)
        combined = sums if previous is None else previous.unionByName(sums)
        running = combined.groupBy("run_id", "shard_id").agg(
            F.sum("correct").cast("bigint").alias("correct"),
            F.sum("total").cast("bigint").alias("total"),
            F.sum("seconds").alias("seconds"),
        )
        totals.write(running, epoch_id)
        touched = sums.select("run_id").distinct()
        shards = totals.read_epoch(epoch_id, SHARD_SUMS).join(touched, "run_id", "left_semi")
        results.write(_pooled(shards), epoch_id)
        fresh.unpersist()

    _run(_stream(spark, tables_dir, "batch_log", max_files), handle, ckpt)
    return results.latest(POOLED_SCHEMA, ["run_id"])


POOLED_SCHEMA = "run_id bigint, correct bigint, total bigint, seconds double, accuracy double, throughput double"


def _pooled(shards: DataFrame) -> DataFrame:
    return (
        shards.groupBy("run_id")
        .agg(
            F.sum("correct").cast("bigint").alias("correct"),
            F.sum("total").cast("bigint").alias("total"),
            F.max("seconds").alias("seconds"),
        )
        .select(
            "run_id", "correct", "total", "seconds",
            F.try_divide(F.col("correct").cast("double"), F.col("total")).alias("accuracy"),
            F.try_divide(F.col("total").cast("double"), F.col("seconds")).alias("throughput"),
        )
    )


HOURLY_SUMS = "run_id bigint, window_start timestamp, batches bigint, rows bigint, seconds double"


def stream_hourly_throughput(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, checkpoint_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Rows and seconds per run per logged hour (tumbling, UTC, on the hour).

    Late records still reach their hour: each micro-batch adds its partial sums to the hours
    its records belong to.
    """
    base, ckpt = _dirs(spark, "hourly_throughput", output_dir, checkpoint_dir)
    seen = EpochTable(spark, f"{base}/seen_ids")
    partials = EpochTable(spark, f"{base}/hour_sums")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        fresh = _unseen(batch, seen, epoch_id)
        timed = fresh.where(~F.col("is_warmup") & F.col("seconds").isNotNull())
        sums = timed.groupBy("run_id", F.window("logged_at", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("batches"),
            F.sum("batch_rows").cast("bigint").alias("rows"),
            F.sum("seconds").alias("seconds"),
        )
        partials.write(sums, epoch_id)
        fresh.unpersist()

    _run(_stream(spark, tables_dir, "batch_log", max_files), handle, ckpt)
    total = partials.read_all(HOURLY_SUMS).groupBy("run_id", "window_start").agg(
        F.sum("batches").cast("bigint").alias("batches"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("seconds").alias("seconds"),
    )
    return total.withColumn("rows_per_second", F.try_divide(F.col("rows").cast("double"), F.col("seconds")))


BATCH_SUMS = (
    "run_id bigint, replica_id int, batch_id bigint, requests bigint, prompt_tokens bigint, "
    "output_tokens bigint, elapsed_time double"
)


def stream_token_totals(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, checkpoint_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Running token totals and throughput per generator run over streamed outputs.

    Generations carry no event time, so exact de-duplication keeps every seen ``gen_id`` in
    the state store (use the RocksDB state store provider for large streams). A batch's
    elapsed time is taken once per batch however its rows are split across micro-batches.
    """
    base, ckpt = _dirs(spark, "token_totals", output_dir, checkpoint_dir)
    partials = EpochTable(spark, f"{base}/batch_sums")
    gens = _stream(spark, tables_dir, "generations", max_files).dropDuplicates(["gen_id"])

    def handle(batch: DataFrame, epoch_id: int) -> None:
        lens = cand.apply_actual_lengths(batch)
        sums = lens.groupBy("run_id", "replica_id", "batch_id").agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("prompt_len").cast("bigint").alias("prompt_tokens"),
            F.sum("output_len").cast("bigint").alias("output_tokens"),
            F.max("elapsed_time").alias("elapsed_time"),
        )
        partials.write(sums, epoch_id)

    _run(gens, handle, ckpt)
    batches = partials.read_all(BATCH_SUMS).groupBy("run_id", "replica_id", "batch_id").agg(
        F.sum("requests").alias("requests"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
        F.max("elapsed_time").alias("elapsed_time"),
    )
    replicas = batches.groupBy("run_id", "replica_id").agg(
        F.sum("requests").alias("requests"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
        F.sum("elapsed_time").alias("elapsed_time"),
    )
    runs = replicas.groupBy("run_id").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("prompt_tokens").cast("bigint").alias("prompt_tokens"),
        F.sum("output_tokens").cast("bigint").alias("output_tokens"),
        F.max("elapsed_time").alias("elapsed_time"),
    )
    total = F.col("prompt_tokens") + F.col("output_tokens")
    return runs.select(
        "run_id", "prompt_tokens", "output_tokens", total.alias("total_tokens"), "elapsed_time",
        F.try_divide(F.col("requests").cast("double"), F.col("elapsed_time")).alias("requests_per_second"),
        F.try_divide(total.cast("double"), F.col("elapsed_time")).alias("tokens_per_second"),
    )


SCORE_SCHEMA = "gen_id bigint, run_id bigint, rouge1 double, rouge2 double, rougeL double, rougeLsum double"


def stream_generation_scores(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, checkpoint_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per-row ROUGE of generator outputs as they arrive, upserted by ``gen_id``.

    Only the rows of each micro-batch are scored; a ``gen_id`` seen again replaces its row.
    Committed micro-batches are never scored again after a restart.
    """
    base, ckpt = _dirs(spark, "generation_scores", output_dir, checkpoint_dir)
    results = EpochTable(spark, f"{base}/scores")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        pairs = batch.dropDuplicates(["gen_id"]).select(
            "gen_id", "run_id", cand.merged_text().alias("prediction"), "reference"
        )
        scored = rg.rouge_scores(rg.spread(pairs, "gen_id")).select("gen_id", "run_id", *rg.ROUGE_TYPES)
        results.write(scored, epoch_id)

    _run(_stream(spark, tables_dir, "generations", max_files), handle, ckpt)
    return results.latest(SCORE_SCHEMA, ["gen_id"])


PHOTO_CLASSES = "file_path string, file_name string, prediction int"


def classify_arriving_images(
    arriving: DataFrame, model, classes: DataFrame, output_dir: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Predicted classes of a stream of images (``file_path, file_name, content``), kept as a table.

    Any stream with these columns will do, such as Spark's ``binaryFile`` source on a folder. A path is
    classified once: the state store remembers it, so one that arrives again is dropped, and a repeated
    micro-batch overwrites its own rows. ``prediction`` is the index of the largest logit,
    ``predicted_name`` its name in ``classes`` (``class_id, class_name``). An undecodable file stops the
    stream, named by its path.
    """
    spark = arriving.sparkSession
    results = EpochTable(spark, f"{output_dir}/predictions")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        scored = classify_images(batch, {"model": model}, name="file_path").select(
            F.col("name").alias("file_path"), F.get("predictions", F.lit(0)).prediction.alias("prediction")
        )
        results.write(batch.select("file_path", "file_name").join(scored, "file_path"), epoch_id)

    _run(arriving.dropDuplicates(["file_path"]), handle, checkpoint_dir or f"{output_dir}/_checkpoint")
    names = classes.select(F.col("class_id").alias("prediction"), F.col("class_name").alias("predicted_name"))
    return results.read_all(PHOTO_CLASSES).drop("epoch").join(names, "prediction", "left").select(
        "file_path", "file_name", "prediction", "predicted_name"
    )


def stream_photo_predictions(
    spark: SparkSession, tables_dir: str, model: str = "convnet-a", output_dir: str | None = None,
    checkpoint_dir: str | None = None, max_files: int | None = None,
) -> DataFrame:
    """Classes of photos as they land, by one of the stored models, with their names."""
    files = read_table(spark, tables_dir, "model_files").where(F.col("model_name") == model)
    known = stored_classifiers(files)
    if model not in known:
        raise ValueError(f"no model file is named {model!r}")
    photos = _stream(spark, tables_dir, "photos", max_files).select("file_path", "file_name", "content")
    base, checkpoint = _dirs(spark, "photo_predictions", output_dir, checkpoint_dir)
    classes = read_class_names(read_table(spark, tables_dir, "class_list"))
    return classify_arriving_images(photos, known[model], classes, base, checkpoint)
