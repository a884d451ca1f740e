"""ROUGE jobs over stored generator outputs and the image-chat corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infereval.functions.text import whitespace_tokens
from infereval.operators import candidates as cand
from infereval.operators import metrics as m
from infereval.operators import rouge as rg
from infereval.session import cut_lineage, new_output_dir
from infereval.sources.tables import read_table

TYPES = list(rg.ROUGE_TYPES)


def pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct generations as ``(gen_id, run_id, prediction, reference)``, spread over cores."""
    gens = rg.spread(read_table(spark, tables_dir, "generations"), "gen_id")
    paired = cand.distinct_generations(gens)
    return paired.select("gen_id", "run_id", cand.merged_text().alias("prediction"), "reference")


def scored(spark: SparkSession, tables_dir: str, types=TYPES, tokenizer=None) -> DataFrame:
    return rg.rouge_scores(pairs(spark, tables_dir), types, tokenizer)


def rouge_n(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """ROUGE-N F1 of each generated text against its reference."""
    t = f"rouge{n}"
    return scored(spark, tables_dir, [t]).select("gen_id", F.col(t).alias("f1"))


#: ROUGE-1 in SQL: clipped unigram overlap of lower-cased ``[a-z0-9]`` runs.
ROUGE_N_SQL = """
WITH g AS (SELECT DISTINCT ON (gen_id) gen_id,
                  array_to_string(list_transform(candidates, lambda c: c.text), ' ') AS prediction,
                  reference FROM generations),
     t AS (SELECT gen_id, coalesce(regexp_extract_all(lower(prediction), '[a-z0-9]+'), []) AS pt,
                  coalesce(regexp_extract_all(lower(reference), '[a-z0-9]+'), []) AS rt FROM g),
     pc AS (SELECT gen_id, tok, count(*) AS c FROM (SELECT gen_id, unnest(pt) AS tok FROM t) GROUP BY ALL),
     rc AS (SELECT gen_id, tok, count(*) AS c FROM (SELECT gen_id, unnest(rt) AS tok FROM t) GROUP BY ALL),
     h AS (SELECT pc.gen_id, sum(least(pc.c, rc.c)) AS hits FROM pc JOIN rc USING (gen_id, tok) GROUP BY ALL)
SELECT t.gen_id, CASE WHEN coalesce(h.hits, 0) = 0 THEN 0.0
                      ELSE 2.0 * h.hits / (len(t.pt) + len(t.rt)) END AS f1
FROM t LEFT JOIN h USING (gen_id)
"""


def rouge_l(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROUGE-L F1 of each generated text from its longest common token subsequence."""
    return scored(spark, tables_dir, ["rougeL"]).select("gen_id", F.col("rougeL").alias("f1"))


def rouge_lsum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary-level ROUGE-L F1 from the union of line-by-line common subsequences."""
    return scored(spark, tables_dir, ["rougeLsum"]).select("gen_id", F.col("rougeLsum").alias("f1"))


def rouge_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four ROUGE F1 scores of each generated text."""
    return scored(spark, tables_dir).select("gen_id", *TYPES)


def rouge_stemmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four ROUGE F1 scores after Porter stemming of tokens longer than three letters."""
    return scored(spark, tables_dir, tokenizer=rg.RougeTokenizer(stem=True)).select("gen_id", *TYPES)


def rouge_custom_tokenizer(spark: SparkSession, tables_dir: str, tokenizer=None) -> DataFrame:
    """All four ROUGE F1 scores with a caller-supplied tokenizer.

    The default here splits on Unicode white space and keeps case and punctuation.
    """
    # White space includes the line break, so line tokens joined in order are the text's tokens.
    tok = tokenizer or rg.ColumnTokenizer(whitespace_tokens, lines_give_tokens=True)
    return scored(spark, tables_dir, tokenizer=tok).select("gen_id", *TYPES)


def rouge_multi_ref(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chat's first turn scored against all its assistant answers, best per type."""
    chats = read_table(spark, tables_dir, "chat_records")
    turns = F.col("conversations")
    answers = F.transform(
        F.filter(turns, lambda t: t.getField("from") == F.lit("gpt")), lambda t: t.getField("value")
    )
    prepared = chats.select(
        "record_no",
        F.get(turns, 0).getField("value").alias("prediction"),
        answers.alias("references"),
    ).where(F.size("references") > 0)
    return rg.rouge_multi_ref(rg.spread(prepared, "record_no"), "record_no", "prediction", "references").select(
        "record_no", *TYPES
    )


def rouge_corpus_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain mean of each ROUGE type over each generator run."""
    return rg.corpus_mean(scored(spark, tables_dir)).select("run_id", "pairs", *TYPES)


def rouge_bootstrap(spark: SparkSession, tables_dir: str, resamples: int = 1000, seed: int = 0) -> DataFrame:
    """Corpus ROUGE of each run as the median of bootstrap means."""
    per_row = scored(spark, tables_dir).select("gen_id", "run_id", *TYPES)
    return rg.bootstrap_median(per_row, resamples=resamples, seed=seed).select("run_id", *TYPES)


def rouge_bootstrap_interval(
    spark: SparkSession, tables_dir: str, resamples: int = 1000, seed: int = 0, confidence: float = 0.95
) -> DataFrame:
    """Low, mid and high bootstrap ROUGE F1 of each run and type (a 95% interval by default).

    ``mid`` is the score :func:`rouge_bootstrap` reports; the interval tells how much it
    would move on another draw of requests of the same size.
    """
    per_row = scored(spark, tables_dir).select("gen_id", "run_id", *TYPES)
    return rg.bootstrap_interval(per_row, resamples=resamples, seed=seed, confidence=confidence)


def rouge_poisson_bootstrap(
    spark: SparkSession, tables_dir: str, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Approximate bootstrap ROUGE per run with Poisson(1) row weights."""
    per_row = scored(spark, tables_dir).select("gen_id", "run_id", *TYPES)
    return rg.poisson_bootstrap_median(per_row, resamples=resamples, seed=seed).select(
        "run_id", *TYPES
    )


def generation_run_summary(
    spark: SparkSession, tables_dir: str, report_dir: str | None = None, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """One row per stored generator run: tokens, throughput and bootstrap ROUGE.

    Also writes one JSON run report per run, in ``run_id=<id>`` folders under ``report_dir``.
    """
    gens = read_table(spark, tables_dir, "generations")
    speed = m.generation_throughput(gens)
    per_row = scored(spark, tables_dir).select("gen_id", "run_id", *TYPES)
    quality = rg.bootstrap_median(per_row, resamples=resamples, seed=seed)
    runs = read_table(spark, tables_dir, "bench_runs").select("run_id", "model_name")
    summary = (
        speed.join(quality, "run_id", "left")
        .join(runs, "run_id", "left")
        .select(
            "run_id", "model_name", "num_requests", "total_num_tokens", "elapsed_time",
            "requests_per_second", "tokens_per_second", *TYPES,
        )
    )
    # Scoring and resampling run once; the reports and the result read the stored copy.
    summary = cut_lineage(summary)
    target = report_dir or new_output_dir(spark, "run_reports")
    (
        summary.select(
            "run_id", "elapsed_time", "num_requests", "total_num_tokens", "requests_per_second",
            "tokens_per_second",
        )
        .repartition("run_id")
        # A caller's folder is never replaced: writing fails if it already exists.
        .write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .partitionBy("run_id")
        .json(target)
    )
    return summary
