"""ROUGE: worked cases, an independent brute-force scorer, SQL for ROUGE-1, and the bootstraps."""

import math
import statistics
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import assert_same_rows, duckdb_rows
from infereval.functions.lcs import lcs_length, lcs_positions
from infereval.functions.porter import stem
from infereval.operators import rouge as rg
from infereval.plans import rouge as jobs

WORKED = [
    ("hello there", "hello there", (1, 1, 1, 1)),
    ("a a a", "a b", (2 / 5, 0, 2 / 5, 2 / 5)),
    ("c d x a", "a b c d", (3 / 4, 1 / 3, 1 / 2, 1 / 2)),
    ("c d\na b", "a b\nc d", (1, 2 / 3, 1 / 2, 1)),
    ("w1 w2 w6 w7 w8\nw1 w3 w8 w9 w5", "w1 w2 w3 w4 w5", (8 / 15, 2 / 13, 8 / 15, 8 / 15)),
    ("a b", "a b\na b", (2 / 3, 1 / 2, 2 / 3, 2 / 3)),
    ("b a\na", "a b", (4 / 5, 0, 2 / 5, 2 / 5)),
    ("CAFÉ!", "caf", (1, 0, 1, 1)),
    ("?!", "a b", (0, 0, 0, 0)),
    (None, "a b", (0, 0, 0, 0)),
]


def test_worked_cases(spark):
    rows = [(i, p, r) for i, (p, r, _) in enumerate(WORKED)]
    df = spark.createDataFrame(rows, "id int, prediction string, reference string")
    got = {r.id: r for r in rg.rouge_scores(df).collect()}
    for i, (_, _, want) in enumerate(WORKED):
        have = tuple(getattr(got[i], t) for t in rg.ROUGE_TYPES)
        assert have == pytest.approx(want), (WORKED[i], have)


def test_best_reference_per_type(spark):
    df = spark.createDataFrame([(1, "a b c", ["c b a", "a b x y"]), (2, "a", None)], "k int, p string, refs array<string>")
    (row,) = rg.rouge_multi_ref(df, "k", "p", "refs").collect()
    assert (row.rouge1, row.rouge2, row.rougeL, row.rougeLsum) == pytest.approx((1, 2 / 5, 4 / 7, 4 / 7))


def _dp(a, b):
    t = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            t[i][j] = t[i - 1][j - 1] + 1 if a[i - 1] == b[j - 1] else max(t[i - 1][j], t[i][j - 1])
    return t


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("abcd"), max_size=30), st.lists(st.sampled_from("abcde"), max_size=30))
def test_bit_parallel_lcs_equals_table(a, b):
    t = _dp(a, b)
    assert lcs_length(a, b) == t[-1][-1]
    pos = lcs_positions(a, b)
    assert len(pos) == t[-1][-1] and pos == sorted(set(pos))
    # The backtrack must follow the table's tie rule.
    i, j, want = len(a), len(b), []
    while i > 0 and j > 0:
        if a[i - 1] == b[j - 1]:
            want.append(i - 1); i -= 1; j -= 1
        elif t[i][j - 1] > t[i - 1][j]:
            j -= 1
        else:
            i -= 1
    assert pos == want[::-1]


def _brute(pred, ref):
    import re

    def toks(s):
        return re.findall(r"[a-z0-9]+", (s or "").lower())

    def lines(s):
        return [toks(x) for x in (s or "").split("\n") if x]

    def fm(h, p, r):
        return 0.0 if h == 0 else 2 * h / (p + r)

    pt, rt = toks(pred), toks(ref)
    out = []
    for n in (1, 2):
        pg = Counter(tuple(pt[i:i + n]) for i in range(len(pt) - n + 1))
        rg_ = Counter(tuple(rt[i:i + n]) for i in range(len(rt) - n + 1))
        out.append(fm(sum((pg & rg_).values()), sum(pg.values()), sum(rg_.values())))
    out.append(fm(_dp(pt, rt)[-1][-1] if pt and rt else 0, len(pt), len(rt)))
    pl, rl = lines(pred), lines(ref)
    rc, pc = Counter(t for l in rl for t in l), Counter(t for l in pl for t in l)
    h = 0
    for r in rl:
        union = set()
        for c in pl:
            t = _dp(r, c)
            i, j = len(r), len(c)
            while i > 0 and j > 0:
                if r[i - 1] == c[j - 1]:
                    union.add(i - 1); i -= 1; j -= 1
                elif t[i][j - 1] > t[i - 1][j]:
                    j -= 1
                else:
                    i -= 1
        for k in sorted(union):
            if rc[r[k]] > 0 and pc[r[k]] > 0:
                h += 1; rc[r[k]] -= 1; pc[r[k]] -= 1
    out.append(fm(h, sum(map(len, pl)), sum(map(len, rl))))
    return out


def test_per_row_equals_brute_force(spark, odd_dir):
    got = {r.gen_id: r for r in jobs.rouge_per_row(spark, odd_dir).collect()}
    src = {r.gen_id: r for r in jobs.pairs(spark, odd_dir).collect()}
    assert set(got) == set(src)
    for gid, row in list(src.items())[:150]:
        want = _brute(row.prediction, row.reference)
        have = [getattr(got[gid], t) for t in rg.ROUGE_TYPES]
        assert have == pytest.approx(want), gid


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_rouge1_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(jobs.rouge_n(spark, tables), duckdb_rows(tables, jobs.ROUGE_N_SQL))


def test_rouge_l_never_exceeds_rouge1(spark, sf_small):
    rows = jobs.rouge_per_row(spark, sf_small).collect()
    assert rows and all(0 <= r.rougeL <= r.rouge1 + 1e-12 <= 1 + 1e-12 for r in rows)


def test_porter_known_stems():
    # Examples from the published description of the algorithm.
    cases = {
        "caresses": "caress", "ponies": "poni", "caress": "caress", "cats": "cat", "feed": "feed",
        "agreed": "agre", "plastered": "plaster", "motoring": "motor", "sing": "sing",
        "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
        "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
        "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat",
        "conditional": "condit", "rational": "ration", "valenci": "valenc", "digitizer": "digit",
        "conformabli": "conform", "radicalli": "radic", "differentli": "differ", "vileli": "vile",
        "analogousli": "analog", "vietnamization": "vietnam", "predication": "predic",
        "operator": "oper", "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope",
        "callousness": "callous", "formaliti": "formal", "sensitiviti": "sensit",
        "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form", "formalize": "formal",
        "electriciti": "electr", "electrical": "electr", "hopeful": "hope", "goodness": "good",
        "revival": "reviv", "allowance": "allow", "inference": "infer", "airliner": "airlin",
        "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens",
        "irritant": "irrit", "replacement": "replac", "adjustment": "adjust", "dependent": "depend",
        "adoption": "adopt", "homologou": "homolog", "communism": "commun", "activate": "activ",
        "angulariti": "angular", "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler",
        "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
        "generalizations": "gener", "oscillators": "oscil",
    }
    for word, want in cases.items():
        assert stem(word) == want, (word, stem(word), want)


def test_stemming_never_lowers_rouge1(spark, sf_small):
    plain = {r.gen_id: r.rouge1 for r in jobs.rouge_per_row(spark, sf_small).collect()}
    stemmed = {r.gen_id: r.rouge1 for r in jobs.rouge_stemmed(spark, sf_small).collect()}
    assert set(plain) == set(stemmed)
    # F1 can move either way when p and r change; hits cannot drop, so check via a weaker law.
    assert sum(stemmed.values()) >= sum(plain.values()) - 1e-9


def test_custom_tokenizer_keeps_case_and_punctuation(spark):
    df = spark.createDataFrame([(1, "Cat sat.", "cat sat")], "id int, prediction string, reference string")
    tok = rg.ColumnTokenizer(__import__("infereval.functions.text", fromlist=["x"]).whitespace_tokens)
    (row,) = rg.rouge_scores(df, tokenizer=tok).collect()
    assert row.rouge1 == pytest.approx(0.0)
    py = rg.PythonTokenizer(str.split)
    (row2,) = rg.rouge_scores(df, tokenizer=py).collect()
    assert row2.rouge1 == pytest.approx(0.0) and row2.rougeLsum == pytest.approx(0.0)


def _stats(spark, tables):
    per = jobs.rouge_per_row(spark, tables).join(jobs.pairs(spark, tables).select("gen_id", "run_id"), "gen_id")
    by = {}
    for r in per.collect():
        by.setdefault(r.run_id, []).append(r)
    return by


@pytest.mark.parametrize("job,factor", [(jobs.rouge_bootstrap, 0.25), (jobs.rouge_poisson_bootstrap, 0.5)])
def test_bootstrap_within_stated_error(spark, sf_small, job, factor):
    by = _stats(spark, sf_small)
    got = {r.run_id: r for r in job(spark, sf_small).collect()}
    assert set(got) == set(by)
    for run, rows in by.items():
        for t in rg.ROUGE_TYPES:
            xs = [getattr(r, t) for r in rows]
            mean = statistics.fmean(xs)
            s = statistics.stdev(xs) if len(xs) > 1 else 0.0
            assert abs(getattr(got[run], t) - mean) <= factor * s / math.sqrt(len(xs)) + 1e-9, (run, t)


def test_bootstrap_is_repeatable(spark, sf_small):
    a = sorted(tuple(r) for r in jobs.rouge_bootstrap(spark, sf_small, resamples=50).collect())
    b = sorted(tuple(r) for r in jobs.rouge_bootstrap(spark, sf_small, resamples=50).collect())
    assert a == b


def test_corpus_mean(spark, sf_small):
    by = _stats(spark, sf_small)
    got = {r.run_id: r for r in jobs.rouge_corpus_mean(spark, sf_small).collect()}
    for run, rows in by.items():
        assert got[run].pairs == len(rows)
        for t in rg.ROUGE_TYPES:
            assert getattr(got[run], t) == pytest.approx(statistics.fmean(getattr(r, t) for r in rows))


def _toy_scores(spark, sizes):
    """Groups of the given sizes with scores spread over [0, 1], one null per group of 5 or more."""
    rows = []
    for g, n in enumerate(sizes):
        for i in range(n):
            v = None if (n >= 5 and i == 3) else ((i * 37 + g * 11) % 101) / 100.0
            rows.append((g, g * 100_000 + i, v, 1.0 - (v or 0.0)))
    return spark.createDataFrame(rows, "grp long, key long, a double, b double")


def test_every_resample_draws_n_rows(spark):
    sizes = [1, 2, 7, 300]
    scores = _toy_scores(spark, sizes)
    means = rg.bootstrap_means(scores, by="grp", types=["a", "b"], resamples=40)
    by = {}
    for r in means.collect():
        by.setdefault(r.grp, []).append(r)
    assert sorted(by) == [0, 1, 2, 3]
    for g, n in enumerate(sizes):
        assert sorted(r._b for r in by[g]) == list(range(40))
        # b never holds a null, so every draw is counted for it.
        assert all(r._draws == n for r in by[g])
        assert all(0.0 <= r.a <= 1.0 and 0.0 <= r.b <= 1.0 for r in by[g])
    # A single row is drawn n times in every resample: its mean is its own value.
    assert {r.a for r in by[0]} == {0.0}


def test_bootstrap_same_under_any_partitioning(spark):
    scores = _toy_scores(spark, [300, 40])
    a = rg.bootstrap_median(scores.repartition(1), by="grp", types=["a", "b"], resamples=200)
    b = rg.bootstrap_median(scores.repartition(7, "key"), by="grp", types=["a", "b"], resamples=200)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    # Whatever else is resampled with it, the median stays near the plain mean.
    for rows in (a.collect(), rg.bootstrap_median(scores, by="grp", types=["a"], resamples=200).collect()):
        for r in rows:
            vals = [x.a for x in scores.where(scores.grp == r.grp).collect() if x.a is not None]
            s = statistics.stdev(vals)
            assert abs(r.a - statistics.fmean(vals)) <= 0.25 * s / math.sqrt(len(vals))


def test_resample_means_follow_the_sampling_distribution(spark):
    """Spread of the resample means: s / sqrt(n), for many equal scores as for few; both bootstraps agree."""
    n = 40_000
    scores = spark.range(n).selectExpr("1 AS grp", "double(id % 4) / 4 AS a", "double(id) / 40000 AS b")
    means = rg.bootstrap_means(scores, by="grp", types=["a", "b"], resamples=600).collect()
    for t, s in (("a", statistics.pstdev([0, 0.25, 0.5, 0.75])), ("b", 1 / math.sqrt(12))):
        xs = [getattr(r, t) for r in means]
        assert statistics.stdev(xs) == pytest.approx(s / math.sqrt(n), rel=0.15)
    (exact,) = rg.bootstrap_median(scores, by="grp", types=["a"]).collect()
    (weighted,) = rg.poisson_bootstrap_median(scores, by="grp", types=["a"]).collect()
    assert exact.a == pytest.approx(0.375, abs=5e-4) and weighted.a == pytest.approx(0.375, abs=5e-4)


def test_interval_brackets_the_median_and_matches_numpy(spark):
    import numpy as np

    scores = _toy_scores(spark, [300, 40])
    kw = dict(by="grp", types=["a", "b"], resamples=200)
    means = rg.bootstrap_means(scores, **kw).collect()
    interval = {(r.grp, r.rouge_type): r for r in rg.bootstrap_interval(scores, **kw).collect()}
    median = {r.grp: r for r in rg.bootstrap_median(scores, **kw).collect()}
    assert len(interval) == 4
    for (g, t), r in interval.items():
        xs = np.array([getattr(m, t) for m in means if m.grp == g])
        assert [r.low, r.mid, r.high] == pytest.approx(list(np.percentile(xs, [2.5, 50, 97.5])))
        assert r.low <= r.mid <= r.high
        assert r.mid == pytest.approx(getattr(median[g], t))


def test_python_tokens_equal_jvm_tokens(spark, odd_dir):
    from pyspark.sql import functions as F

    from infereval.functions.text import rouge_tokens, split_lines

    gens = spark.read.parquet(f"{odd_dir}/generations.parquet").select("prompt", "reference")
    tok = rg.RougeTokenizer()
    rows = gens.select(
        "reference",
        rouge_tokens(F.col("reference")).alias("flat"),
        F.transform(split_lines(F.col("reference")), lambda s: rouge_tokens(s)).alias("lines"),
    ).collect()
    for r in rows:
        lines = tok.python_lines(r.reference)
        assert [t for line in lines for t in line] == list(r.flat)
        assert lines == [list(x) for x in r.lines]


def test_run_summary_writes_one_report_per_run(spark, sf_small, tmp_path):
    import glob
    import json
    import os

    target = str(tmp_path / "reports")
    summary = {r.run_id: r for r in jobs.generation_run_summary(spark, sf_small, report_dir=target, resamples=50).collect()}
    folders = sorted(glob.glob(os.path.join(target, "run_id=*")))
    assert sorted(int(f.rsplit("=", 1)[1]) for f in folders) == sorted(summary)
    for folder in folders:
        run = int(folder.rsplit("=", 1)[1])
        lines = [line for p in glob.glob(os.path.join(folder, "*.json")) for line in open(p) if line.strip()]
        assert len(lines) == 1
        report = json.loads(lines[0])
        assert set(report) == {"elapsed_time", "num_requests", "total_num_tokens", "requests_per_second", "tokens_per_second"}
        assert report["num_requests"] == summary[run].num_requests
        assert report["total_num_tokens"] == summary[run].total_num_tokens
        assert report["elapsed_time"] == pytest.approx(summary[run].elapsed_time)


def test_poisson_bootstrap_ignores_partitioning(spark):
    scores = _toy_scores(spark, [300, 40, 1])
    a = rg.poisson_bootstrap_median(scores.repartition(1), by="grp", types=["a", "b"], resamples=100)
    b = rg.poisson_bootstrap_median(scores.repartition(6, "key"), by="grp", types=["a", "b"], resamples=100)
    # The weights depend only on (seed, key, resample); double sums may differ in the last bits.
    for x, y in zip(sorted(a.collect()), sorted(b.collect())):
        assert x.grp == y.grp
        assert (x.a, x.b) == pytest.approx((y.a, y.b), abs=1e-12)


def test_long_runs_of_y_can_be_stemmed():
    from infereval.functions.porter import stem

    assert stem("y" * 1500 + "e")


def test_long_tokens_are_stemmed_quickly():
    import time

    from infereval.functions.porter import stem

    start = time.perf_counter()
    assert stem("y" * 12_000) and stem("ay" * 6_000 + "ing")
    assert time.perf_counter() - start < 0.5
