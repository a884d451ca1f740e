"""Image-chat records: turn filters, prompt/reference pairs and their image files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infereval.functions.tokenizers import TokenCounter
from infereval.operators.ordering import first_n_passing
from infereval.operators.requests import (
    check_fixed,
    check_n,
    filter_context_budget,
    filter_min_length,
    output_budget,
)


def filter_min_turns(chats: DataFrame, minimum: int = 2) -> DataFrame:
    """Keep records with at least ``minimum`` turns; a null list counts as none."""
    return chats.where(F.coalesce(F.size("conversations"), F.lit(0)) >= minimum)


def first_turn_pair(chats: DataFrame) -> DataFrame:
    """Records with two or more turns as ``prompt`` (turn 0) and ``reference`` (turn 1).

    Roles and later turns are ignored, so a leading system turn becomes the prompt.
    """
    turns = F.col("conversations")
    return filter_min_turns(chats).select(
        "*",
        F.get(turns, 0).getField("value").alias("prompt"),
        F.get(turns, 1).getField("value").alias("reference"),
    )


def _files(images: DataFrame) -> DataFrame:
    return images.select(F.col("image_path").alias("_path"))


def filter_existing_images(chats: DataFrame, images: DataFrame) -> DataFrame:
    """Records whose relative image path is a file of the folder (exact, case-sensitive)."""
    return chats.join(_files(images), F.col("image") == F.col("_path"), "left_semi")


def missing_images(chats: DataFrame, images: DataFrame) -> DataFrame:
    """Records skipped for their image: a null path or one that matches no file."""
    return chats.join(_files(images), F.col("image") == F.col("_path"), "left_anti")


def attach_images(requests: DataFrame, images: DataFrame) -> DataFrame:
    """Nest each request's image bytes as ``image_path`` and ``image_content``.

    Requests without a file do not appear. Done last, after every filter and limit, so only
    the chosen requests' bytes are moved.
    """
    files = images.select(F.col("image_path"), F.col("content").alias("image_content"))
    return requests.join(files, F.col("image") == F.col("image_path"), "inner")


class MultimodalSample(NamedTuple):
    requests: DataFrame
    skipped: DataFrame


def sample_multimodal_requests(
    chats: DataFrame,
    images: DataFrame,
    n: int | None,
    counter: TokenCounter | None = None,
    fixed: int | None = None,
    max_prompt: int = 1024,
    max_total: int = 2048,
) -> MultimodalSample:
    """The first ``n`` image-plus-text requests in ``record_no`` order, and the skipped records.

    Cheap tests run first (turn count, image existence as a semi join), then tokens are
    counted, then the length limits, the first-n cut, and finally the image bytes are joined.
    """
    check_fixed(fixed)
    check_n(n)
    pairs = first_turn_pair(chats).select("record_no", "image", "prompt", "reference")
    skipped = missing_images(pairs, images).select("record_no", "image")

    def keep(rows: DataFrame) -> DataFrame:
        present = filter_existing_images(rows, images)
        budget = output_budget(present, fixed=fixed, counter=counter, prompt="prompt", completion="reference")
        return filter_context_budget(filter_min_length(budget), max_prompt, max_total)

    chosen = first_n_passing(pairs, "record_no", keep, n, ord_col="request_id")
    with_bytes = attach_images(chosen, images)
    requests = with_bytes.select(
        "request_id", "record_no", "prompt", "prompt_len", "output_len", "reference",
        "image_path", "image_content",
    )
    return MultimodalSample(requests, skipped)
