"""Preparing benchmark requests: token lengths, output budgets, length filters, first n."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infereval.functions.tokenizers import TokenCounter, whitespace_counter
from infereval.operators.ordering import check_n, first_n_passing, with_ordinal

#: Shortest prompt or output, in tokens, that a request may have.
MIN_TOKENS = 4


def check_fixed(fixed: int | None) -> None:
    """A fixed output length below four tokens is rejected before any row is produced."""
    if fixed is not None and fixed < MIN_TOKENS:
        raise ValueError(f"fixed output length must be at least {MIN_TOKENS}, got {fixed}")


def token_lengths(
    df: DataFrame,
    counter: TokenCounter | None = None,
    prompt: str = "question",
    completion: str = "response",
) -> DataFrame:
    """Add ``prompt_len`` and ``completion_len``: token counts, null for null text."""
    count = counter or whitespace_counter
    return df.withColumn("prompt_len", count(F.col(prompt)).cast("int")).withColumn(
        "completion_len", count(F.col(completion)).cast("int")
    )


def output_budget(
    df: DataFrame,
    fixed: int | None = None,
    counter: TokenCounter | None = None,
    prompt: str = "question",
    completion: str = "response",
) -> DataFrame:
    """Add ``prompt_len`` and ``output_len`` (``fixed`` if given, else the completion's tokens)."""
    check_fixed(fixed)
    count = counter or whitespace_counter
    out = F.lit(fixed).cast("int") if fixed is not None else count(F.col(completion)).cast("int")
    return df.withColumn("prompt_len", count(F.col(prompt)).cast("int")).withColumn("output_len", out)


def filter_min_length(df: DataFrame, minimum: int = MIN_TOKENS) -> DataFrame:
    """Keep rows whose prompt and output both have at least ``minimum`` tokens."""
    return df.where((F.col("prompt_len") >= minimum) & (F.col("output_len") >= minimum))


def filter_context_budget(df: DataFrame, max_prompt: int = 1024, max_total: int = 2048) -> DataFrame:
    """Keep rows that fit the prompt limit and the total context limit."""
    return df.where(
        (F.col("prompt_len") <= max_prompt)
        & ((F.col("prompt_len") + F.col("output_len")) <= max_total)
    )


def first_n_valid(
    qa: DataFrame,
    n: int | None,
    counter: TokenCounter | None = None,
    fixed: int | None = None,
    minimum: int = MIN_TOKENS,
    ord_col: str = "ord",
) -> DataFrame:
    """The first ``n`` records in ``row_id`` order that pass the length filters.

    Not random: the walk is in source order and stops at the n-th survivor. Repeated
    records count separately.
    """
    check_n(n)

    def keep(rows: DataFrame) -> DataFrame:
        return filter_min_length(output_budget(rows, fixed=fixed, counter=counter), minimum)

    return first_n_passing(qa, "row_id", keep, n, ord_col=ord_col)


def sample_text_requests(
    qa: DataFrame,
    n: int | None,
    counter: TokenCounter | None = None,
    fixed: int | None = None,
) -> DataFrame:
    """Benchmark requests from a question/answer corpus.

    ``request_id`` is the 0-based position among the first ``n`` records (in ``row_id``
    order) whose prompt and output have at least four tokens. No upper length bound.
    """
    check_fixed(fixed)
    picked = first_n_valid(qa, n, counter=counter, fixed=fixed, ord_col="request_id")
    return picked.select(
        "request_id",
        "row_id",
        F.col("question").alias("prompt"),
        "prompt_len",
        "output_len",
        F.col("response").alias("reference"),
    )


def generation_params(df: DataFrame, n: int = 1, beam: bool = False) -> DataFrame:
    """Per-request generation settings derived from ``output_len``.

    ``min_tokens`` is ``floor(0.9 * output_len)`` computed in integers.
    """
    return df.select(
        "*",
        F.lit(n).cast("int").alias("n"),
        F.lit(0.0 if beam else 1.0).alias("temperature"),
        F.lit(1.0).alias("top_p"),
        F.lit(True).alias("ignore_eos"),
        F.expr("cast(output_len as bigint) * 9 div 10").cast("int").alias("min_tokens"),
        F.col("output_len").cast("int").alias("max_tokens"),
    )


def synthetic_requests(spark, n: int, input_len: int = 10, output_len: int = 10, num_partitions: int | None = None) -> DataFrame:
    """``n`` identical benchmark requests for runs without a corpus.

    The prompt is ``hi`` written ``input_len - 1`` times and the reference ``hello`` written
    ``output_len`` times, both without separators; ``prompt_len`` and ``output_len`` are the
    declared lengths, not measured ones. Columns match :func:`sample_text_requests`.
    """
    if n is None or n < 0:
        raise ValueError(f"number of requests must be a non-negative integer, got {n}")
    if input_len < 1 or output_len < 1:
        raise ValueError("input_len and output_len must be at least 1")
    rows = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(n)
    return rows.select(
        F.col("id").alias("request_id"),
        F.col("id").alias("row_id"),
        F.repeat(F.lit("hi"), input_len - 1).alias("prompt"),
        F.lit(input_len).cast("int").alias("prompt_len"),
        F.lit(output_len).cast("int").alias("output_len"),
        F.repeat(F.lit("hello"), output_len).alias("reference"),
    )


def balance_requests(requests: DataFrame, k: int, key: str = "row_id", tokens: str = "tokens") -> DataFrame:
    """Add ``worker`` (0 to k - 1) so that all workers get about the same number of tokens.

    Requests are dealt in turn from the longest to the shortest. A worker's lead over another one never
    exceeds the first request it got, so token sums differ by at most the longest request. Equal
    lengths are ordered by ``key``, so the result does not depend on how the rows are partitioned.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    dealt = with_ordinal(requests.withColumn("_short", -F.col(tokens)), ["_short", key], ord_col="_turn")
    return dealt.withColumn("worker", F.pmod("_turn", F.lit(k)).cast("int")).drop("_short", "_turn")
