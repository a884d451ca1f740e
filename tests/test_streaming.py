"""Streaming jobs end equal to their batch counterparts, and a restart counts nothing twice."""

import tempfile

import pytest
from conftest import assert_same_rows, duckdb_rows
from infereval.plans import generations as gen
from infereval.plans import logs
from infereval.plans import rouge as rj
from infereval.streaming import jobs as st

HOURLY_SQL = """
WITH d AS (SELECT DISTINCT * FROM batch_log WHERE NOT is_warmup AND seconds IS NOT NULL)
SELECT run_id, CAST(date_trunc('hour', logged_at) AS TIMESTAMP) AS window_start, count(*) AS batches,
       CAST(sum(batch_rows) AS BIGINT) AS rows, sum(seconds) AS seconds,
       CASE WHEN sum(seconds) = 0 THEN NULL ELSE sum(batch_rows) / sum(seconds) END AS rows_per_second
FROM d GROUP BY ALL
"""


def _fresh():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_batch_log_metrics_equal_pooled_and_survive_restart(spark, odd_dir):
    out = _fresh()
    first = st.stream_batch_log_metrics(spark, odd_dir, output_dir=out)
    want = [tuple(r) for r in logs.pooled_metrics(spark, odd_dir).collect()]
    assert_same_rows(first, want)
    again = st.stream_batch_log_metrics(spark, odd_dir, output_dir=out)
    assert_same_rows(again, want)


def test_hourly_throughput(spark, odd_dir):
    got = st.stream_hourly_throughput(spark, odd_dir, output_dir=_fresh())
    want = [tuple(r) for r in duckdb_rows(odd_dir, HOURLY_SQL)]
    assert_same_rows(got.select("run_id", "window_start", "batches", "rows", "seconds", "rows_per_second"), want)


def test_token_totals_equal_batch_jobs(spark, odd_dir):
    out = _fresh()
    got = st.stream_token_totals(spark, odd_dir, output_dir=out)
    tt = gen.token_totals(spark, odd_dir)
    th = gen.generation_throughput(spark, odd_dir)
    want = tt.join(th, "run_id").select(
        "run_id", "prompt_tokens", "output_tokens", "total_tokens", "elapsed_time", "requests_per_second",
        "tokens_per_second",
    )
    assert_same_rows(got, [tuple(r) for r in want.collect()])
    assert_same_rows(st.stream_token_totals(spark, odd_dir, output_dir=out), [tuple(r) for r in want.collect()])


def test_generation_scores_equal_per_row(spark, odd_dir):
    got = st.stream_generation_scores(spark, odd_dir, output_dir=_fresh())
    per_row = rj.rouge_per_row(spark, odd_dir).join(rj.pairs(spark, odd_dir).select("gen_id", "run_id"), "gen_id")
    want = per_row.select("gen_id", "run_id", "rouge1", "rouge2", "rougeL", "rougeLsum")
    assert_same_rows(got, [tuple(r) for r in want.collect()])


@pytest.mark.parametrize("arrival", ["oldest first", "newest first", "shuffled"])
def test_batch_log_metrics_over_many_chunks_and_a_restart(spark, odd_dir, arrival):
    import os
    import random

    import pyarrow as pa
    import pyarrow.parquet as pq

    # Records arrive in five chunks, one per micro-batch; the last rows of each chunk are sent
    # again at the start of the next, and rows of the first chunk again in the last one.
    rows = pq.read_table(os.path.join(odd_dir, "batch_log.parquet")).sort_by("logged_at")
    order = list(range(rows.num_rows))
    if arrival == "newest first":
        order.reverse()
    elif arrival == "shuffled":
        random.Random(3).shuffle(order)
    rows = rows.take(order)
    tables = _fresh()
    folder = os.path.join(tables, "batch_log.parquet")
    os.makedirs(folder)
    size = -(-rows.num_rows // 5)
    chunks = []
    for i in range(5):
        part = rows.slice(i * size, size)
        if i:
            part = pa.concat_tables([rows.slice(i * size - 3, 3), part])
        chunks.append(part)
    chunks[4] = pa.concat_tables([chunks[4], chunks[0].slice(0, 5)])
    for i in range(4):
        pq.write_table(chunks[i], os.path.join(folder, f"chunk-{i}.parquet"))
    out = _fresh()
    assert st.stream_batch_log_metrics(spark, tables, output_dir=out, max_files=1).collect()
    pq.write_table(chunks[4], os.path.join(folder, "chunk-4.parquet"))
    full = st.stream_batch_log_metrics(spark, tables, output_dir=out, max_files=1)
    assert_same_rows(full, [tuple(r) for r in logs.pooled_metrics(spark, odd_dir).collect()])


def test_hourly_throughput_over_chunks_matches_sql(spark, odd_dir):
    import os

    import pyarrow.parquet as pq

    # Arrival order is logged_at order; an hour's records are split over several chunks.
    rows = pq.read_table(os.path.join(odd_dir, "batch_log.parquet")).sort_by("logged_at")
    tables = _fresh()
    folder = os.path.join(tables, "batch_log.parquet")
    os.makedirs(folder)
    size = -(-rows.num_rows // 4)
    for i in range(4):
        pq.write_table(rows.slice(i * size, size), os.path.join(folder, f"chunk-{i}.parquet"))
    got = st.stream_hourly_throughput(spark, tables, output_dir=_fresh(), max_files=1)
    assert_same_rows(got, [tuple(r) for r in duckdb_rows(odd_dir, HOURLY_SQL)])
