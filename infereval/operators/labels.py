"""Predictions, labels and class names: lookups expressed as equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infereval.functions.arrays import argmax


def top1(scores: DataFrame, logits: str = "logits", out: str = "prediction") -> DataFrame:
    """Add the 0-based index of the largest logit (first on ties; null for null logits)."""
    return scores.withColumn(out, argmax(logits))


def attach_labels(
    items: DataFrame,
    truth: DataFrame,
    on_missing: str = "error",
    name_col: str = "name",
) -> DataFrame:
    """Give each item the label of its name; labels for unknown names are ignored.

    ``on_missing="error"`` fails the job on an item without a label, naming it;
    ``"drop"`` leaves such items out; ``"null"`` keeps them with a null label.
    The join type is left to the optimizer: a label table grows with the data, so it is
    broadcast only when adaptive execution measures it small.
    """
    labels = truth.select(F.col("name").alias(name_col), "label", F.lit(True).alias("_has_label"))
    if on_missing == "drop":
        return items.join(labels, on=name_col, how="inner").drop("_has_label")
    joined = items.join(labels, on=name_col, how="left")
    if on_missing == "null":
        return joined.drop("_has_label")
    if on_missing != "error":
        raise ValueError(f"on_missing must be 'error', 'drop' or 'null', got {on_missing!r}")
    missing = F.raise_error(F.concat(F.lit("no ground-truth label for image "), F.col(name_col)))
    return joined.withColumn(
        "label",
        F.when(F.col("_has_label").isNotNull(), F.col("label")).otherwise(missing.cast("int")),
    ).drop("_has_label")


def name_predictions(
    scored: DataFrame,
    classes: DataFrame,
    prediction: str = "prediction",
    label: str = "label",
) -> DataFrame:
    """Add ``predicted_name`` and ``true_name`` by class id.

    Repeated names under different ids stay apart; only ids are compared. The class table has one row
    per model output, so Spark broadcasts it for any usual model.
    """
    names = classes.select("class_id", "class_name")
    pred = names.select(F.col("class_id").alias("_pid"), F.col("class_name").alias("predicted_name"))
    true = names.select(F.col("class_id").alias("_tid"), F.col("class_name").alias("true_name"))
    return (
        scored.join(pred, F.col(prediction) == F.col("_pid"), "left")
        .join(true, F.col(label) == F.col("_tid"), "left")
        .drop("_pid", "_tid")
    )


def is_correct(prediction: str = "prediction", label: str = "label"):
    """True when prediction equals label; a null on either side is wrong."""
    return F.coalesce(F.col(prediction) == F.col(label), F.lit(False))


def accuracy(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``correct``, ``total`` (``scored`` when grouped) and their ratio, null for no rows."""
    keys = by or []
    total_name = "scored" if keys else "total"
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total_name),
        F.count_if(is_correct()).alias("correct"),
    )
    return agg.withColumn(
        "accuracy", F.try_divide(F.col("correct").cast("double"), F.col(total_name))
    )
