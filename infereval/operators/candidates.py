"""Generator outputs: merging candidates, actual lengths, prediction/reference pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merged_text(candidates: str = "candidates") -> Column:
    """Non-null candidate texts in list order joined by one space; null for a null list."""
    return F.array_join(F.col(candidates).getField("text"), " ")


def first_length(candidates: str = "candidates") -> Column:
    """``n_tokens`` of the first candidate only (null for a null or empty list)."""
    return F.get(F.col(candidates).getField("n_tokens"), 0)


def merge_candidates(gens: DataFrame, key: str = "gen_id") -> DataFrame:
    """``generated_text`` from all candidates and ``output_length`` from the first one."""
    return gens.select(
        key,
        merged_text().alias("generated_text"),
        first_length().alias("output_length"),
    )


def apply_actual_lengths(gens: DataFrame) -> DataFrame:
    """Replace the requested ``output_len`` by the generated length where one is known."""
    return gens.withColumn(
        "output_len", F.coalesce(first_length(), F.col("output_len")).cast("int")
    )


def pair_predictions(gens: DataFrame, key: str = "gen_id") -> DataFrame:
    """``(key, prediction, reference)``; paired by key, never by position."""
    return gens.select(key, merged_text().alias("prediction"), "reference")


def distinct_generations(gens: DataFrame) -> DataFrame:
    """One row per ``gen_id``; repeated rows of a generation are identical copies."""
    return gens.dropDuplicates(["gen_id"])
