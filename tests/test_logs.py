"""Batch-log metrics against their SQL statements, on the regular and the odd tables."""

import pytest

from conftest import assert_same_rows, duckdb_rows
from infereval.plans import logs

CASES = [
    (logs.throughput, logs.THROUGHPUT_SQL),
    (logs.shard_metrics, logs.SHARD_METRICS_SQL),
    (logs.pooled_metrics, logs.POOLED_METRICS_SQL),
    (logs.macro_metrics, logs.MACRO_METRICS_SQL),
    (logs.mean_latency, logs.MEAN_LATENCY_SQL),
    (logs.classifier_run_summary, logs.CLASSIFIER_RUN_SUMMARY_SQL),
    (logs.dedupe_batch_log, logs.DEDUPE_BATCH_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_rows(tables, sql))


def test_latency_quantiles_rank_error(spark, sf_small):
    import duckdb, math, os
    got = {r.run_id: r for r in logs.latency_quantiles(spark, sf_small).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        WITH d AS (SELECT DISTINCT * FROM read_parquet('{os.path.join(sf_small, 'batch_log.parquet')}'))
        SELECT run_id, list(seconds / batch_rows ORDER BY seconds / batch_rows)
        FROM d WHERE NOT is_warmup AND seconds IS NOT NULL GROUP BY run_id""").fetchall()
    assert set(got) == {r[0] for r in rows}
    for run_id, xs in rows:
        r = got[run_id]
        assert r.batches == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(xs) if x == v]
            assert ranks, (run_id, q, v)
            exact = q * len(xs)
            assert min(abs(i - exact) for i in ranks) <= max(1, 0.01 * len(xs)) + 1
