"""Applying user-supplied models to tables, in batches, with optional timing.

Scoring runs in ``mapInPandas`` with a per-worker model cache (:func:`infereval.models.load`).
Images are decoded by the JVM, then preprocessed and scored in one pass, so neither pixels nor
tensors are ever stored or shuffled. Timed passes group each model batch into one task (rows are keyed by shard and
batch, and a batch holds at most ``batch_size`` rows, so no key is hot), warm the model up
untimed once per worker, and emit one row per timed batch.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infereval.functions.imaging import DEFAULT_STEPS, apply_steps
from infereval.models import load, still_cold
from infereval.operators.images import decode_images, raster, with_pixels

BATCH_LOG_SCHEMA = "shard_id int, batch_id bigint, rows bigint, correct bigint, seconds double, scope string"
CANDIDATES_TYPE = "array<struct<text:string,n_tokens:int>>"


def consecutive_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``keys`` regrouped into one DataFrame per key, across Arrow batches.

    Only the current group is held in memory; a group is at most one model batch.
    """
    pending: list[pd.DataFrame] = []
    current = None
    for b in batches:
        if b.empty:
            continue
        vals = list(zip(*[b[k].tolist() for k in keys]))
        start = 0
        for i in range(1, len(vals) + 1):
            if i == len(vals) or vals[i] != vals[start]:
                if current is not None and vals[start] != current:
                    yield pd.concat(pending, ignore_index=True)
                    pending = []
                current = vals[start]
                pending.append(b.iloc[start:i])
                start = i
    if pending:
        yield pd.concat(pending, ignore_index=True)


def _tensors(rows: pd.DataFrame, steps) -> np.ndarray:
    sizes = zip(rows["height"], rows["width"], rows["data"])
    return _stacked((apply_steps(raster(*size), steps) for size in sizes), len(rows))


def _stacked(tensors: Iterator[np.ndarray], count: int) -> np.ndarray:
    """``count`` tensors of one shape as one array, without holding all of them beside it."""
    first = next(tensors)
    out = np.empty((count, *first.shape), first.dtype)
    out[0] = first
    for i, tensor in enumerate(tensors, 1):
        if tensor.shape != first.shape:
            raise ValueError(f"images of one batch give tensors of shapes {first.shape} and {tensor.shape}")
        out[i] = tensor
    return out


def _top1(logits: np.ndarray) -> np.ndarray:
    return np.argmax(logits, axis=1)


def predict_logits(
    files: DataFrame,
    factory,
    batch_size: int = 256,
    steps=DEFAULT_STEPS,
    name: str = "name",
    content: str = "content",
) -> DataFrame:
    """``name, logits``: the model's output for every image, scored in batches.

    For a deterministic model the result equals scoring each image alone, whatever the
    batch size or partitioning; every worker builds the same model from ``factory``.
    """
    chain = tuple(steps)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load(factory)
        for b in batches:
            for i in range(0, len(b), batch_size):
                part = b.iloc[i : i + batch_size]
                logits = np.asarray(model(_tensors(part, chain)), dtype=np.float32)
                yield pd.DataFrame({"name": part["name"].values, "logits": list(logits)})

    return decode_images(files, name, content).mapInPandas(run, "name string, logits array<float>")


def classify_images(
    files: DataFrame, models: dict, forms: dict | None = None, batch_size: int = 64,
    name: str = "name", content: str = "content",
) -> DataFrame:
    """Every image's predicted classes under several models, from one decoding pass.

    Returns ``name, predictions``, the latter an array of ``model_name, form, prediction``. Images are
    resized and cropped as in the default steps; ``forms`` then maps names to functions that alter
    the (224, 224, 3) raster before it becomes a tensor (by default one form that leaves it alone).
    """
    changes = forms or {"none": _unchanged}
    crop, finish = DEFAULT_STEPS[:2], DEFAULT_STEPS[2:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = {model_name: load(factory) for model_name, factory in models.items()}
        for b in batches:
            for i in range(0, b.num_rows, batch_size):
                # Only these rows leave the Arrow batch, which may hold thousands.
                part = b.slice(i, batch_size)
                crops = [apply_steps(_pixels(part, row), crop) for row in range(part.num_rows)]
                found: list[list[dict]] = [[] for _ in crops]
                for form, change in changes.items():
                    tensors = _stacked((apply_steps(change(image), finish) for image in crops), len(crops))
                    for model_name, model in ready.items():
                        for row, prediction in zip(found, _top1(np.asarray(model(tensors)))):
                            row.append({"model_name": model_name, "form": form, "prediction": int(prediction)})
                yield pa.RecordBatch.from_arrays([part.column("name"), pa.array(found, kind)], names=["name", "predictions"])

    kind = pa.list_(pa.struct({"model_name": pa.string(), "form": pa.string(), "prediction": pa.int32()}))
    schema = "name string, predictions array<struct<model_name:string,form:string,prediction:int>>"
    return decode_images(files, name, content).mapInArrow(run, schema)


def _pixels(images: pa.RecordBatch, row: int) -> np.ndarray:
    """One decoded image of a batch, read where it lies."""
    height, width = (images.column(side)[row].as_py() for side in ("height", "width"))
    return raster(height, width, images.column("data")[row].as_buffer())


def _unchanged(image: np.ndarray) -> np.ndarray:
    return image


def timed_inference(
    batched: DataFrame,
    factory,
    warmup_batches: int = 1,
    scope: str = "model",
    steps=DEFAULT_STEPS,
    clock=time.perf_counter,
) -> DataFrame:
    """Score ``batched`` rows (``shard_id, batch_id, ord, name, content, label``) batch by batch.

    Returns one row per timed batch: ``shard_id, batch_id, rows, correct, seconds, scope``.
    ``scope="model"`` times the model call only; ``"loop"`` also times decoding and
    preprocessing. Each worker scores the first ``warmup_batches`` batches it gets once untimed,
    then again with the clock running, so every row is in exactly one logged batch. ``clock`` is a parameter so tests can fix the measured times.
    """
    if scope not in ("model", "loop"):
        raise ValueError(f"scope must be 'model' or 'loop', got {scope!r}")
    chain = tuple(steps)

    def score(model, rows: pd.DataFrame) -> tuple[int, float]:
        start = clock()
        x = _tensors(rows, chain)
        if scope == "model":
            start = clock()
        logits = np.asarray(model(x))
        pred = _top1(logits)
        seconds = clock() - start + (rows["decode_seconds"].sum() if scope == "loop" else 0.0)
        labels = rows["label"].to_numpy()
        return int(np.sum(pred == labels)), float(seconds)

    cols = ["shard_id", "batch_id", "rows", "correct", "seconds", "scope"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load(factory)
        out: list[dict] = []
        groups = (g.sort_values("ord", kind="stable") for g in consecutive_groups(batches, ["shard_id", "batch_id"]))
        for rows in groups:
            if still_cold(factory, warmup_batches, 1):
                score(model, rows)
            correct, seconds = score(model, rows)
            out.append({"shard_id": int(rows["shard_id"].iloc[0]), "batch_id": int(rows["batch_id"].iloc[0]),
                        "rows": len(rows), "correct": correct, "seconds": seconds, "scope": scope})
            if len(out) >= 16:
                yield pd.DataFrame(out, columns=cols)
                out = []
        if out:
            yield pd.DataFrame(out, columns=cols)

    grouped = (
        batched.select("shard_id", "batch_id", "ord", "name", "content", "label")
        .repartition("shard_id", "batch_id")
        .sortWithinPartitions("shard_id", "batch_id", "ord")
    )
    return with_pixels(grouped).mapInPandas(run, BATCH_LOG_SCHEMA)


def _settings(row) -> dict:
    return {
        "n": row.n, "temperature": row.temperature, "top_p": row.top_p, "ignore_eos": row.ignore_eos,
        "min_tokens": row.min_tokens, "max_tokens": row.max_tokens,
    }


def generate_text(requests: DataFrame, factory, batch_size: int = 16, key: str = "request_id") -> DataFrame:
    """``key, candidates``: n candidate texts per request from a generator factory.

    ``requests`` carries ``prompt`` and the settings of
    :func:`infereval.operators.requests.generation_params`. Candidates are kept in the
    generator's order; for a deterministic generator the result does not depend on batching.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load(factory)
        for b in batches:
            for i in range(0, len(b), batch_size):
                part = b.iloc[i : i + batch_size]
                settings = [_settings(r) for r in part.itertuples(index=False)]
                outs = model(list(part["prompt"]), settings)
                cands = [[{"text": t, "n_tokens": int(k)} for t, k in c] for c in outs]
                yield pd.DataFrame({key: part[key].values, "candidates": cands})

    cols = [key, "prompt", "n", "temperature", "top_p", "ignore_eos", "min_tokens", "max_tokens"]
    return requests.select(*cols).mapInPandas(run, f"{key} bigint, candidates {CANDIDATES_TYPE}")


def timed_generation(
    batched: DataFrame,
    factory,
    warmup_requests: int = 0,
    clock=time.perf_counter,
) -> DataFrame:
    """Generate for rows keyed by ``replica_id, batch_id``; time every batch.

    If the rows carry ``image_content``, the generator gets the images of its prompts as a third argument.

    Returns every input row with ``candidates`` and ``elapsed_time`` (the seconds of its
    batch, copied onto each row of the batch). Each worker runs the first ``warmup_requests``
    prompts it gets once untimed, from as many batches as that takes.
    """
    out_schema = (
        "request_id bigint, replica_id int, batch_id bigint, prompt string, reference string, "
        f"prompt_len int, output_len int, candidates {CANDIDATES_TYPE}, elapsed_time double"
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load(factory)
        for part in consecutive_groups(batches, ["replica_id", "batch_id"]):
            part = part.sort_values("request_id", kind="stable")
            settings = [_settings(r) for r in part.itertuples(index=False)]
            images = [list(part["image_content"])] if with_images else []
            if cold := still_cold(factory, warmup_requests, len(part)):
                model(list(part["prompt"][:cold]), settings[:cold], *[some[:cold] for some in images])
            start = clock()
            outs = model(list(part["prompt"]), settings, *images)
            elapsed = clock() - start
            yield pd.DataFrame({
                "request_id": part["request_id"].values, "replica_id": part["replica_id"].values,
                "batch_id": part["batch_id"].values, "prompt": part["prompt"].values,
                "reference": part["reference"].values, "prompt_len": part["prompt_len"].values,
                "output_len": part["output_len"].values,
                "candidates": [[{"text": t, "n_tokens": int(k)} for t, k in c] for c in outs],
                "elapsed_time": float(elapsed),
            })

    with_images = "image_content" in batched.columns
    cols = ["request_id", "replica_id", "batch_id", "prompt", "reference", "prompt_len", "output_len",
            "n", "temperature", "top_p", "ignore_eos", "min_tokens", "max_tokens", *["image_content"] * with_images]
    grouped = batched.select(*cols).repartition("replica_id", "batch_id").sortWithinPartitions(
        "replica_id", "batch_id", "request_id"
    )
    return grouped.mapInPandas(run, out_schema)
