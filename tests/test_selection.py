"""Splits, batches and selections: SQL statements, worked sizes and invariants."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import assert_same_rows, duckdb_rows
from infereval.operators import splits as sp
from infereval.plans import selection as sel

CASES = [
    (sel.first_n_by_name, sel.FIRST_N_BY_NAME_SQL),
    (sel.latency_subset, sel.LATENCY_SUBSET_SQL),
    (sel.assign_batches, sel.ASSIGN_BATCHES_SQL),
    (sel.warmup_prefix, sel.WARMUP_PREFIX_SQL),
    (sel.replicate, sel.REPLICATE_SQL),
    (sel.split_by_ratio, sel.SPLIT_BY_RATIO_SQL),
    (sel.split_even, sel.SPLIT_EVEN_SQL),
    (sel.split_strided, sel.SPLIT_STRIDED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duckdb_rows(tables, sql))


def _names(spark, n):
    return spark.createDataFrame([(f"img{i}.png",) for i in range(n)], "name string")


def _sizes(rows, col):
    return Counter(getattr(r, col) for r in rows)


def test_worked_sizes(spark):
    assert sorted(_sizes(sp.split_by_ratio(_names(spark, 7), "name").collect(), "part").values()) == [3, 4]
    even = _sizes(sp.split_even(_names(spark, 11), "name", 4).collect(), "shard_id")
    assert [even[i] for i in range(4)] == [2, 2, 2, 5]
    tiny = _sizes(sp.split_even(_names(spark, 2), "name", 4).collect(), "shard_id")
    assert [tiny[i] for i in range(4)] == [0, 0, 0, 2]
    strided = _sizes(sp.split_strided(_names(spark, 10), "name", 4).collect(), "shard_id")
    assert [strided[i] for i in range(4)] == [3, 3, 2, 2]
    padded = sp.split_strided(_names(spark, 10), "name", 4, pad=True).collect()
    assert [_sizes(padded, "shard_id")[i] for i in range(4)] == [3, 3, 3, 3]
    assert sum(r.is_padding for r in padded) == 2
    for batch, want in ((256, 256), (100, 200), (32, 128)):
        ordered = sp.first_n_by_name(_names(spark, 1000), None)
        assert sp.warmup_prefix(sp.assign_batches(ordered, batch), 128, batch).count() == want


@settings(max_examples=12, deadline=None)
@given(st.integers(0, 40), st.integers(1, 6), st.integers(0, 3))
def test_split_even_exact_and_complete(spark, n, k, seed):
    rows = sp.split_even(_names(spark, n), "name", k, seed).collect()
    assert sorted(r.name for r in rows) == sorted(f"img{i}.png" for i in range(n))
    sizes = _sizes(rows, "shard_id")
    for j in range(k - 1):
        assert sizes[j] == n // k
    assert sizes[k - 1] == n - (k - 1) * (n // k)


def test_membership_independent_of_partitioning(spark):
    df = _names(spark, 200)
    a = {r.name: r.part for r in sp.split_by_ratio(df.repartition(1), "name", 0.3, 7).collect()}
    b = {r.name: r.part for r in sp.split_by_ratio(df.repartition(13), "name", 0.3, 7).collect()}
    assert a == b and sum(v == 0 for v in a.values()) == 60


def test_ordinal_is_exact_under_many_partitions(spark):
    from infereval.operators.ordering import with_ordinal

    df = spark.range(0, 5000).selectExpr("id", "cast(id % 7 as int) AS g").repartition(11)
    rows = with_ordinal(df, ["id"], num_partitions=5).collect()
    assert sorted(r.ord for r in rows) == list(range(5000)) and all(r.ord == r.id for r in rows)
    grouped = with_ordinal(df, ["id"], within=["g"], total_col="n", num_partitions=5).collect()
    for g in range(7):
        mine = sorted((r.id, r.ord, r.n) for r in grouped if r.g == g)
        assert [o for _, o, _ in mine] == list(range(len(mine))) and all(n == len(mine) for *_, n in mine)


def test_replicate_and_negative_n(spark):
    assert sp.replicate(_names(spark, 5), 3).count() == 15
    with pytest.raises(ValueError):
        sp.first_n_by_name(_names(spark, 5), -1)


def test_first_rows_that_pass_are_found_without_testing_all(spark):
    """Rows are tested in ranges of keys until enough have passed, wherever those lie."""
    from pyspark.sql import functions as F

    from infereval.operators.ordering import first_n_passing

    rows = spark.range(10_000).select((F.col("id") * 7 - 500).alias("k")).repartition(5)
    tested = spark.sparkContext.accumulator(0)

    def keep(every):
        def test(part):
            def run(batches):
                for b in batches:
                    tested.add(len(b))
                    yield b[b["k"] % every == 0]

            return part.mapInPandas(run, "k long")

        return test

    keys = [i * 7 - 500 for i in range(10_000)]
    for every, n in ((2, 50), (1000, 8), (1000, 1000), (3, 0), (3, None)):
        before = tested.value
        got = sorted(tuple(r) for r in first_n_passing(rows, "k", keep(every), n).collect())
        assert got == [(k, i) for i, k in enumerate([k for k in keys if k % every == 0][:n])]
        if n == 50:
            assert tested.value - before < 1000
    with pytest.raises(ValueError):
        first_n_passing(rows, "k", keep(1), -1)


def test_requests_are_balanced(spark, sf_small, tmp_path):
    """Token sums of any two workers differ by at most the longest request, whatever the partitioning."""
    from infereval.operators.requests import balance_requests
    from infereval.plans import requests as plans

    for lengths, k in (([9, 5, 4], 2), ([7] * 10, 3), ([1, 1, 50], 4), ([3], 1), ([], 2)):
        df = spark.createDataFrame(list(enumerate(lengths)), "row_id long, tokens long")
        sums = [0] * k
        for r in balance_requests(df.repartition(3), k).collect():
            sums[r.worker] += r.tokens
        assert sum(sums) == sum(lengths) and max(sums) - min(sums) <= max(lengths, default=0)
    rows = plans.balance_requests(spark, sf_small, k=3, output_dir=str(tmp_path / "out")).collect()
    sums = [sum(r.tokens for r in rows if r.worker == w) for w in range(3)]
    assert max(sums) - min(sums) <= max(r.tokens for r in rows)
    alone = spark.read.parquet(str(tmp_path / "out" / "worker=1"))
    assert {r.row_id for r in alone.collect()} == {r.row_id for r in rows if r.worker == 1} and "prompt" in alone.columns
    with pytest.raises(ValueError, match="k must"):
        plans.balance_requests(spark, sf_small, k=0)
