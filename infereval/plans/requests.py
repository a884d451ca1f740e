"""Jobs that prepare benchmark requests from the question/answer and image-chat corpora."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infereval.functions.tokenizers import SubwordCounter, TokenCounter
from infereval.operators import chats as ch
from infereval.operators import requests as rq
from infereval.session import new_output_dir
from infereval.sources import corpus
from infereval.sources.tables import read_table

#: Python's white-space characters as an RE2 class, for counting tokens in SQL.
SQL_TOKEN = (
    "[^\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)

#: Token lengths of every corpus record in SQL.
LENGTHS_CTE = f"""
    q AS (SELECT row_id, question, response,
                 CAST(len(regexp_extract_all(question, '{SQL_TOKEN}')) AS INTEGER) AS prompt_len,
                 CAST(len(regexp_extract_all(response, '{SQL_TOKEN}')) AS INTEGER) AS output_len
          FROM qa_corpus)"""


def qa_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus, spread over the cores when the file arrives in too few partitions."""
    return read_table(spark, tables_dir, "qa_corpus")


def read_qa_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as ordered prompt/reference pairs with an exact position."""
    return corpus.read_qa_pairs(qa_corpus(spark, tables_dir))


READ_QA_PAIRS_SQL = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS ord, row_id, question AS prompt, response AS reference
FROM qa_corpus
"""


def read_chat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The image-chat corpus as ordered records with nested turns."""
    return corpus.read_chat_records(read_table(spark, tables_dir, "chat_records"))


READ_CHAT_RECORDS_SQL = """
SELECT row_number() OVER (ORDER BY record_no) - 1 AS ord, id, image, conversations FROM chat_records
"""


def token_lengths(spark: SparkSession, tables_dir: str, counter: TokenCounter | None = None) -> DataFrame:
    """Token counts of every prompt and completion (white-space tokens by default)."""
    qa = qa_corpus(spark, tables_dir).select("row_id", "question", "response")
    return rq.token_lengths(qa, counter).select("row_id", "prompt_len", "completion_len")


TOKEN_LENGTHS_SQL = f"""
WITH {LENGTHS_CTE}
SELECT row_id, prompt_len, output_len AS completion_len FROM q
"""


def subword_token_lengths(spark: SparkSession, tables_dir: str, vocab_path: str | None = None) -> DataFrame:
    """Token counts under a byte-level BPE vocabulary, special tokens included.

    Without ``vocab_path`` it is ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    vocab_path = vocab_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    qa = qa_corpus(spark, tables_dir).select("row_id", "question", "response")
    counter = SubwordCounter(vocab_path, kind="tokenizers")
    spread = qa.repartition(max(spark.sparkContext.defaultParallelism, 1), "row_id")
    return rq.token_lengths(spread, counter).select("row_id", "prompt_len", "completion_len")


def output_budget(
    spark: SparkSession, tables_dir: str, fixed: int | None = None, counter: TokenCounter | None = None
) -> DataFrame:
    """Each record's prompt length and output budget (fixed, or the completion's tokens)."""
    qa = qa_corpus(spark, tables_dir).select("row_id", "question", "response")
    return rq.output_budget(qa, fixed=fixed, counter=counter).select("row_id", "prompt_len", "output_len")


OUTPUT_BUDGET_SQL = f"WITH {LENGTHS_CTE} SELECT row_id, prompt_len, output_len FROM q"


def filter_min_length(
    spark: SparkSession, tables_dir: str, fixed: int | None = None, counter: TokenCounter | None = None,
    minimum: int = rq.MIN_TOKENS,
) -> DataFrame:
    """Records whose prompt and output both have at least four tokens."""
    budget = output_budget(spark, tables_dir, fixed, counter)
    return rq.filter_min_length(budget, minimum)


FILTER_MIN_LENGTH_SQL = f"""
WITH {LENGTHS_CTE}
SELECT row_id, prompt_len, output_len FROM q WHERE prompt_len >= 4 AND output_len >= 4
"""


def filter_context_budget(
    spark: SparkSession, tables_dir: str, fixed: int | None = None, counter: TokenCounter | None = None,
    max_prompt: int = 1024, max_total: int = 2048,
) -> DataFrame:
    """Records that fit the prompt limit and the total context limit."""
    budget = output_budget(spark, tables_dir, fixed, counter)
    return rq.filter_context_budget(budget, max_prompt, max_total)


FILTER_CONTEXT_BUDGET_SQL = f"""
WITH {LENGTHS_CTE}
SELECT row_id, prompt_len, output_len FROM q WHERE prompt_len <= 1024 AND prompt_len + output_len <= 2048
"""


def first_n_valid(
    spark: SparkSession, tables_dir: str, n: int | None = None, counter: TokenCounter | None = None,
    fixed: int | None = None,
) -> DataFrame:
    """The first n records in source order that pass the length filters (all when n is None)."""
    qa = qa_corpus(spark, tables_dir).select("row_id", "question", "response")
    return rq.first_n_valid(qa, n, counter=counter, fixed=fixed).select(
        "ord", "row_id", "prompt_len", "output_len"
    )


FIRST_N_VALID_SQL = f"""
WITH {LENGTHS_CTE}
SELECT row_number() OVER (ORDER BY row_id) - 1 AS ord, row_id, prompt_len, output_len
FROM q WHERE prompt_len >= 4 AND output_len >= 4
"""


def sample_text_requests(
    spark: SparkSession, tables_dir: str, n: int | None = None, counter: TokenCounter | None = None,
    fixed: int | None = None, output_dir: str | None = None,
) -> DataFrame:
    """Benchmark requests from the corpus, written once as a table for later runs.

    The returned DataFrame reads the written table, so every later use sees the same rows.
    """
    qa = qa_corpus(spark, tables_dir).select("row_id", "question", "response")
    requests = rq.sample_text_requests(qa, n, counter=counter, fixed=fixed)
    # A caller's folder is never replaced: writing fails if it already exists.
    target = output_dir or new_output_dir(spark, "text_requests")
    requests.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


SAMPLE_TEXT_REQUESTS_SQL = f"""
WITH {LENGTHS_CTE}
SELECT row_number() OVER (ORDER BY row_id) - 1 AS request_id, row_id, question AS prompt, prompt_len,
       output_len, response AS reference
FROM q WHERE prompt_len >= 4 AND output_len >= 4
"""


def balance_requests(
    spark: SparkSession, tables_dir: str, k: int = 4, counter: TokenCounter | None = None, fixed: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """All requests dealt to k generator workers so that they finish together.

    The requests, texts included, are written with a folder ``worker=<i>`` for each worker, which reads
    nothing but its own.
    """
    requests = sample_text_requests(spark, tables_dir, None, counter=counter, fixed=fixed)
    tokens = (F.col("prompt_len") + F.col("output_len")).cast("bigint")
    dealt = rq.balance_requests(requests.withColumn("tokens", tokens), k)
    target = output_dir or new_output_dir(spark, "balanced_requests")
    dealt.write.mode("errorifexists").partitionBy("worker").parquet(target)
    schema = dealt.schema
    return spark.read.schema(schema).parquet(target).select("row_id", "tokens", "worker")


def chat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chat_records")


def chat_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chat_images")


def filter_min_turns(spark: SparkSession, tables_dir: str, minimum: int = 2) -> DataFrame:
    """Chat records with at least two turns."""
    return ch.filter_min_turns(chat_records(spark, tables_dir), minimum).select(
        "record_no", "id", "image", "conversations"
    )


FILTER_MIN_TURNS_SQL = """
SELECT record_no, id, image, conversations FROM chat_records WHERE coalesce(len(conversations), 0) >= 2
"""


def first_turn_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chat as a prompt (first turn) and a reference (second turn)."""
    return ch.first_turn_pair(chat_records(spark, tables_dir)).select(
        "record_no", "image", "prompt", "reference"
    )


FIRST_TURN_PAIR_SQL = """
SELECT record_no, image, conversations[1].value AS prompt, conversations[2].value AS reference
FROM chat_records WHERE coalesce(len(conversations), 0) >= 2
"""


def filter_existing_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat records whose image file exists in the chat image folder."""
    kept = ch.filter_existing_images(chat_records(spark, tables_dir), chat_images(spark, tables_dir))
    return kept.select("record_no", "image")


FILTER_EXISTING_IMAGES_SQL = """
SELECT record_no, image FROM chat_records WHERE image IN (SELECT image_path FROM chat_images)
"""


def missing_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chat record skipped because its image file is absent."""
    gone = ch.missing_images(chat_records(spark, tables_dir), chat_images(spark, tables_dir))
    return gone.select("record_no", "image")


MISSING_IMAGES_SQL = """
SELECT record_no, image FROM chat_records c
WHERE NOT EXISTS (SELECT 1 FROM chat_images i WHERE i.image_path = c.image)
"""


def attach_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chat request with its image bytes nested in it."""
    pairs = ch.first_turn_pair(chat_records(spark, tables_dir)).select(
        "record_no", "image", "prompt", "reference"
    )
    return ch.attach_images(pairs, chat_images(spark, tables_dir)).select(
        "record_no", "prompt", "reference", "image_path", "image_content"
    )


ATTACH_IMAGES_SQL = """
SELECT record_no, conversations[1].value AS prompt, conversations[2].value AS reference,
       i.image_path, i.content AS image_content
FROM chat_records c JOIN chat_images i ON i.image_path = c.image
WHERE coalesce(len(conversations), 0) >= 2
"""


def sample_multimodal_requests(
    spark: SparkSession, tables_dir: str, n: int | None = None, counter: TokenCounter | None = None,
    fixed: int | None = None, skipped_dir: str | None = None,
) -> DataFrame:
    """Image-plus-text requests from the chat corpus; skipped records are written as a list."""
    sample = ch.sample_multimodal_requests(
        chat_records(spark, tables_dir), chat_images(spark, tables_dir), n, counter=counter, fixed=fixed
    )
    sample.skipped.write.mode("errorifexists").parquet(skipped_dir or new_output_dir(spark, "skipped_chats"))
    return sample.requests


SAMPLE_MULTIMODAL_REQUESTS_SQL = f"""
WITH p AS (SELECT record_no, image, conversations[1].value AS prompt, conversations[2].value AS reference
           FROM chat_records WHERE coalesce(len(conversations), 0) >= 2),
     l AS (SELECT *, CAST(len(regexp_extract_all(prompt, '{SQL_TOKEN}')) AS INTEGER) AS prompt_len,
                  CAST(len(regexp_extract_all(reference, '{SQL_TOKEN}')) AS INTEGER) AS output_len
           FROM p WHERE image IN (SELECT image_path FROM chat_images)),
     f AS (SELECT * FROM l WHERE prompt_len >= 4 AND output_len >= 4 AND prompt_len <= 1024
                           AND prompt_len + output_len <= 2048)
SELECT row_number() OVER (ORDER BY record_no) - 1 AS request_id, record_no, prompt, prompt_len,
       output_len, reference, i.image_path, i.content AS image_content
FROM f JOIN chat_images i ON i.image_path = f.image
"""
