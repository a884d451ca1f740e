"""Jobs over stored generator outputs: candidates, lengths, settings, totals, throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infereval.operators import candidates as cand
from infereval.operators import metrics as m
from infereval.operators.requests import generation_params as params
from infereval.session import new_output_dir
from infereval.sources.reports import read_run_report
from infereval.sources.reports import write_run_report as write_report
from infereval.sources.tables import read_table

#: Distinct generations with the actual output length, in SQL.
ACTUAL_LENGTHS_CTE = """
    g AS (SELECT DISTINCT ON (gen_id) * FROM generations),
    a AS (SELECT gen_id, run_id, replica_id, batch_id, elapsed_time, prompt_len,
                 CAST(coalesce(candidates[1].n_tokens, output_len) AS INTEGER) AS output_len
          FROM g)"""


def generations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "generations")


def apply_actual_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's output length replaced by the length actually generated."""
    return m.generation_lengths(generations(spark, tables_dir)).select("gen_id", "prompt_len", "output_len")


APPLY_ACTUAL_LENGTHS_SQL = f"WITH {ACTUAL_LENGTHS_CTE} SELECT gen_id, prompt_len, output_len FROM a"


def merge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A request's candidates merged into one text and one length."""
    gens = cand.distinct_generations(generations(spark, tables_dir))
    return cand.merge_candidates(gens)


MERGE_CANDIDATES_SQL = """
SELECT gen_id, array_to_string(list_transform(candidates, lambda c: c.text), ' ') AS generated_text,
       candidates[1].n_tokens AS output_length
FROM (SELECT DISTINCT ON (gen_id) * FROM generations)
"""


def pair_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each generated text with the reference of the same request."""
    gens = cand.distinct_generations(generations(spark, tables_dir))
    return cand.pair_predictions(gens)


PAIR_PREDICTIONS_SQL = """
SELECT gen_id, array_to_string(list_transform(candidates, lambda c: c.text), ' ') AS prediction, reference
FROM (SELECT DISTINCT ON (gen_id) * FROM generations)
"""


def generation_params(spark: SparkSession, tables_dir: str, n: int = 1, beam: bool = False) -> DataFrame:
    """Per-request generation settings derived from the declared output length."""
    gens = cand.distinct_generations(generations(spark, tables_dir)).select("gen_id", "output_len")
    return params(gens, n=n, beam=beam).select(
        "gen_id", "n", "temperature", "top_p", "ignore_eos", "min_tokens", "max_tokens"
    )


GENERATION_PARAMS_SQL = """
SELECT gen_id, 1 AS n, 1.0 AS temperature, 1.0 AS top_p, true AS ignore_eos,
       CAST(output_len * 9 // 10 AS INTEGER) AS min_tokens, output_len AS max_tokens
FROM (SELECT DISTINCT ON (gen_id) * FROM generations)
"""


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prompt, output and all tokens of each generator run."""
    return m.token_totals(generations(spark, tables_dir)).select(
        "run_id", "prompt_tokens", "output_tokens", "total_tokens"
    )


TOKEN_TOTALS_SQL = f"""
WITH {ACTUAL_LENGTHS_CTE}
SELECT run_id, CAST(sum(prompt_len) AS BIGINT) AS prompt_tokens,
       CAST(sum(output_len) AS BIGINT) AS output_tokens,
       CAST(sum(prompt_len) + sum(output_len) AS BIGINT) AS total_tokens
FROM a GROUP BY run_id
"""


def generation_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and tokens per second of each generator run."""
    return m.generation_throughput(generations(spark, tables_dir)).select(
        "run_id", "elapsed_time", "num_requests", "total_num_tokens", "requests_per_second",
        "tokens_per_second",
    )


GENERATION_THROUGHPUT_SQL = f"""
WITH {ACTUAL_LENGTHS_CTE},
    b AS (SELECT run_id, replica_id, batch_id, max(elapsed_time) AS e FROM a
          GROUP BY run_id, replica_id, batch_id),
    r AS (SELECT run_id, replica_id, sum(e) AS e FROM b GROUP BY run_id, replica_id),
    el AS (SELECT run_id, max(e) AS elapsed_time FROM r GROUP BY run_id),
    t AS (SELECT run_id, count(*) AS n, sum(prompt_len + output_len) AS tok FROM a GROUP BY run_id)
SELECT t.run_id, el.elapsed_time, CAST(t.n AS BIGINT) AS num_requests,
       CAST(t.tok AS BIGINT) AS total_num_tokens,
       CASE WHEN el.elapsed_time = 0 THEN NULL ELSE t.n / el.elapsed_time END AS requests_per_second,
       CASE WHEN el.elapsed_time = 0 THEN NULL ELSE t.tok / el.elapsed_time END AS tokens_per_second
FROM t JOIN el USING (run_id)
"""


def write_run_report(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, path: str | None = None
) -> DataFrame:
    """Write one generator run's five summary numbers as JSON and read the file back.

    Without ``run_id`` the run with the smallest id in the table is reported; without
    ``path`` the report goes to a new folder under the shared checkpoint folder.
    """
    gens = generations(spark, tables_dir)
    if run_id is None:
        chosen = gens.agg(F.min("run_id").alias("run_id"))
        picked = gens.join(F.broadcast(chosen), "run_id", "left_semi")
    else:
        picked = gens.where(F.col("run_id") == F.lit(run_id))
    target = path or new_output_dir(spark, "run_report")
    write_report(m.run_report(picked), target)
    return read_run_report(spark, target)


WRITE_RUN_REPORT_SQL = f"""
WITH {ACTUAL_LENGTHS_CTE},
    a1 AS (SELECT * FROM a WHERE run_id = (SELECT min(run_id) FROM generations)),
    b AS (SELECT replica_id, batch_id, max(elapsed_time) AS e FROM a1 GROUP BY replica_id, batch_id),
    r AS (SELECT replica_id, sum(e) AS e FROM b GROUP BY replica_id),
    el AS (SELECT max(e) AS elapsed_time FROM r),
    t AS (SELECT count(*) AS n, coalesce(sum(prompt_len + output_len), 0) AS tok FROM a1)
SELECT el.elapsed_time, CAST(t.n AS BIGINT) AS num_requests, CAST(t.tok AS BIGINT) AS total_num_tokens,
       CASE WHEN el.elapsed_time = 0 THEN NULL ELSE t.n / el.elapsed_time END AS requests_per_second,
       CASE WHEN el.elapsed_time = 0 THEN NULL ELSE t.tok / el.elapsed_time END AS tokens_per_second
FROM t, el
"""
