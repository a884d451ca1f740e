"""Array expressions over logits and candidate lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(values: str | Column) -> Column:
    """0-based index of the largest element; the first one on ties; null for a null list.

    ``array_position`` finds the first occurrence of the maximum, so ties go to the smallest
    index. A list holding NaN compares NaN as largest, as Spark orders doubles.
    """
    v = F.col(values) if isinstance(values, str) else values
    best = F.array_max(v)
    return F.when(best.isNotNull(), (F.array_position(v, best) - 1).cast("int"))
