"""Image jobs: decode, resize, crop, tensors and normalisation over a table of files.

Files are decoded by the JVM's image readers, so any format they know will do. Later steps run in Arrow-batched pandas passes (``mapInPandas``); each pass works on one
batch of rows at a time and yields small output batches, so a task never holds more than a
few dozen decoded images. Tensors are best produced inside the scoring pass
(:mod:`infereval.operators.inference`) rather than stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infereval.functions.imaging import (
    DEFAULT_STEPS,
    IMAGENET_MEAN,
    IMAGENET_STD,
    CenterCrop,
    Resize,
    ToTensor,
    apply_steps,
)
from infereval.functions.jvm import decode_image

RASTER_SCHEMA = "name string, height int, width int, data binary"
TENSOR_SCHEMA = "name string, shape array<int>, tensor array<float>"

#: Rows per output batch of a pixel pass.
OUTPUT_ROWS = 64


def _chunks(rows: Iterable[dict], schema_cols: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Output batches of rows made one by one, so only one batch is held at a time."""
    rows = iter(rows)
    while part := list(islice(rows, OUTPUT_ROWS)):
        yield pd.DataFrame(part, columns=list(schema_cols))


def _raster_row(name: str, img: np.ndarray) -> dict:
    return {"name": name, "height": int(img.shape[0]), "width": int(img.shape[1]), "data": img.tobytes()}


def tensor_batch(names: list[str], tensors: list[np.ndarray]):
    """An Arrow batch ``name, shape, tensor`` whose tensor column is built from one flat
    float32 buffer and offsets, with no per-element conversion."""
    import pyarrow as pa

    sizes = np.fromiter((t.size for t in tensors), dtype=np.int64, count=len(tensors))
    offsets = np.zeros(len(tensors) + 1, dtype=np.int32)
    np.cumsum(sizes, out=offsets[1:])
    flat = (
        np.concatenate([t.reshape(-1) for t in tensors]).astype(np.float32, copy=False)
        if tensors else np.zeros(0, dtype=np.float32)
    )
    shapes = pa.array([[int(x) for x in t.shape] for t in tensors], type=pa.list_(pa.int32()))
    tensor = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
    return pa.RecordBatch.from_arrays(
        [pa.array(names, type=pa.string()), shapes, tensor], names=["name", "shape", "tensor"]
    )


def _map_to_tensors(src: DataFrame, fn) -> DataFrame:
    """``mapInArrow`` over ``src`` where ``fn(row)`` gives ``(name, tensor)``; batches of
    ``OUTPUT_ROWS`` tensors are emitted as Arrow batches."""

    def run(batches):
        for b in batches:
            names, tensors = [], []
            for row in b.to_pylist():
                n, t = fn(row)
                names.append(n)
                tensors.append(t)
                if len(names) == OUTPUT_ROWS:
                    yield tensor_batch(names, tensors)
                    names, tensors = [], []
            if names:
                yield tensor_batch(names, tensors)

    return src.mapInArrow(run, TENSOR_SCHEMA)


def with_pixels(files: DataFrame, name: str = "name", content: str = "content") -> DataFrame:
    """``files`` with ``height, width, data`` and ``decode_seconds`` in place of the file's bytes.

    Works for every format that the JVM reads, whatever the file's name says. An undecodable
    file fails the job with its name in the message.
    """
    broken = F.raise_error(F.concat(F.lit("cannot decode image "), F.coalesce(F.col(name), F.lit("<null>"))))
    decoded = files.withColumn("_image", decode_image(files.sparkSession, F.col(content))).drop(content)
    size = F.when(F.col("_image").isNull(), broken.cast("int")).otherwise(F.col("_image.height"))
    data = F.when(F.col("_image").isNull(), broken.cast("binary")).otherwise(F.col("_image.data"))
    return decoded.select(
        *[c for c in decoded.columns if c != "_image"],
        size.alias("height"), F.col("_image.width").alias("width"), data.alias("data"),
        F.col("_image.seconds").alias("decode_seconds"),
    )


def decode_images(files: DataFrame, name: str = "name", content: str = "content") -> DataFrame:
    """One row per file: ``name, height, width, data`` (RGB bytes, row by row, top first)."""
    src = files.select(F.col(name).alias("name"), F.col(content).alias("content"))
    return with_pixels(src).drop("decode_seconds")


def raster(height: int, width: int, data: bytes) -> np.ndarray:
    """A decoded image as a (height, width, 3) array."""
    return np.frombuffer(data, dtype=np.uint8).reshape(int(height), int(width), 3)


def _map_rasters(rasters: DataFrame, fn, schema: str, cols: list[str]) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = (fn(r[0], raster(*r[1:])) for r in b[["name", "height", "width", "data"]].itertuples(index=False))
            yield from _chunks(rows, cols)

    return rasters.select("name", "height", "width", "data").mapInPandas(run, schema)


def resize_images(rasters: DataFrame, short: int = 256) -> DataFrame:
    """Short side to ``short`` pixels, long side floor(short * long / short side)."""
    step = Resize(short)
    return _map_rasters(rasters, lambda n, img: _raster_row(n, step(img)), RASTER_SCHEMA,
                        ["name", "height", "width", "data"])


def center_crop_images(rasters: DataFrame, size: int = 224) -> DataFrame:
    """The central ``size`` x ``size`` block (zero-padded first where a side is shorter)."""
    step = CenterCrop(size)
    return _map_rasters(rasters, lambda n, img: _raster_row(n, step(img)), RASTER_SCHEMA,
                        ["name", "height", "width", "data"])


def images_to_tensors(rasters: DataFrame) -> DataFrame:
    """Channel-first float tensors scaled to [0, 1]: ``name, shape, tensor``."""
    step = ToTensor()

    def one(row):
        return row["name"], step(raster(row["height"], row["width"], row["data"]))

    return _map_to_tensors(rasters.select("name", "height", "width", "data"), one)


def normalize_tensors(
    tensors: DataFrame,
    mean: Sequence[float] = IMAGENET_MEAN,
    std: Sequence[float] = IMAGENET_STD,
) -> DataFrame:
    """(x - mean[c]) / std[c] per channel, computed in the JVM with no Python hop.

    Channel c is the slice of ``height * width`` values starting at c * height * width (from
    ``shape``); each slice is scaled with its own constants and the slices are concatenated.
    """
    if len(mean) != len(std):
        raise ValueError("mean and std need one value per channel")
    plane = F.col("shape")[1] * F.col("shape")[2]

    def scale(m: float, sd: float):
        return lambda x: ((x - F.lit(m)) / F.lit(sd)).cast("float")

    parts = [
        F.transform(F.slice("tensor", F.lit(1) + F.lit(c) * plane, plane), scale(float(m), float(sd)))
        for c, (m, sd) in enumerate(zip(mean, std))
    ]
    return tensors.select("name", "shape", F.concat(*parts).alias("tensor"))


def preprocess_images(files: DataFrame, steps=DEFAULT_STEPS, name: str = "name", content: str = "content") -> DataFrame:
    """Decode and run the preprocessing chain (default: resize, crop, tensor, normalise)
    in one pass; the result does not depend on partitioning or batching."""
    chain = tuple(steps)

    def one(row):
        return row["name"], apply_steps(raster(row["height"], row["width"], row["data"]), chain)

    return _map_to_tensors(decode_images(files, name, content), one)
