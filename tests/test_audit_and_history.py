"""Each problem of a made-up evaluation set, and run comparisons against plain Python."""

import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from infereval.plans import audit, history
from infereval.plans.generations import generation_throughput
from infereval.plans.logs import classifier_run_summary
from infereval.plans.rouge import rouge_corpus_mean
from infereval.sources.files import read_class_names, read_ground_truth
from infereval.sources.tables import read_table
from infereval.streaming import jobs as st


def test_every_problem_is_found(spark):
    files = [("a", b"1"), ("b", b"1"), ("c", b"2"), ("d", b"2"), ("e", b"3"), ("E", b"3"), ("f", b""), ("g", b""), ("h", b"4")]
    lines = [
        "a 1", "b 2", " c\t007 \r", "d 7", "e 3", "gone 1", "far 12", "h 1", "h 01", "f 5", "f -0", "g 0", "one", "", "x y 3",
        "x 1.5", "x +1", "w 1\x0b", "gone 99999999999999999999999",
    ]
    got = audit.audit_labels(
        spark.createDataFrame(files + files[:2], "file_name string, content binary"),
        spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"),
        spark.createDataFrame([(i, "class") for i in range(9)], "line_no long, line string"),
    ).collect()
    assert sorted(map(tuple, got)) == sorted([
        ("missing_label", "E"), ("unused_label", "gone"), ("unused_label", "far"), ("unknown_class", "far"),
        ("unknown_class", "gone"), ("relabelled", "gone"), ("relabelled", "f"),
        ("conflicting_copies", "a"), ("conflicting_copies", "b"), *[("bad_line", str(n)) for n in range(12, 18)],
    ])


def plain_history(spark, tables):
    figures = {r.run_id: (r.throughput, r.accuracy) for r in classifier_run_summary(spark, tables).collect()}
    rouge = {r.run_id: r.rougeL for r in rouge_corpus_mean(spark, tables).collect()}
    speed = {r.run_id: r.tokens_per_second for r in generation_throughput(spark, tables).collect()}
    last, rows = {}, {}
    runs = read_table(spark, tables, "bench_runs").collect()
    for r in sorted(runs, key=lambda r: (r.started_at, r.run_id)):
        now = figures.get(r.run_id, (None, None)) if r.kind == "classifier" else (speed.get(r.run_id), rouge.get(r.run_id))
        before, old = last.get((r.kind, r.model_name, r.mode), (None, (None, None)))
        rows[r.run_id] = (before, *now, *[a / b if a is not None and b else None for a, b in zip(now, old)])
        last[r.kind, r.model_name, r.mode] = (r.run_id, now)
    return rows


@pytest.mark.parametrize("ties", [False, True])
def test_run_history(spark, odd_dir, ties):
    tables = tempfile.mkdtemp(prefix="history-")
    for name in ("batch_log", "generations", "bench_runs"):
        rows = pq.read_table(os.path.join(odd_dir, f"{name}.parquet"))
        # One model and mode for all, so that runs have earlier ones; with ties, one start as well.
        for column in ("model_name", "mode", *["started_at"] * ties) if name == "bench_runs" else ():
            at = rows.schema.get_field_index(column)
            rows = rows.set_column(at, rows.schema.field(at), rows[column].take([0] * rows.num_rows))
        pq.write_table(rows, os.path.join(tables, f"{name}.parquet"))
    want = plain_history(spark, tables)
    got = {r.run_id: tuple(r)[1:] for r in history.run_history(spark, tables).collect()}
    assert set(got) == set(want) and any(row[3] for row in want.values())
    for run, row in want.items():
        assert got[run] == pytest.approx(row), run


def test_photos_in_any_chunks(spark, sf_small):
    """Photos arrive one file at a time, some twice, with a stop in between; the table equals a single pass."""
    want = sorted(map(tuple, st.stream_photo_predictions(spark, sf_small).collect()))
    names = {r.class_id: r.class_name for r in read_class_names(read_table(spark, sf_small, "class_list")).collect()}
    assert len(want) == read_table(spark, sf_small, "photos").count() and all(names[row[2]] == row[3] for row in want)

    tables, out = tempfile.mkdtemp(prefix="photos-"), tempfile.mkdtemp(prefix="photos-")
    for name in ("model_files", "class_list"):
        pq.write_table(pq.read_table(os.path.join(sf_small, f"{name}.parquet")), os.path.join(tables, f"{name}.parquet"))
    folder = os.path.join(tables, "photos.parquet")
    os.makedirs(folder)
    photos = pq.read_table(os.path.join(sf_small, "photos.parquet"))
    for i, start in enumerate((14, 0, 7, 12)):
        pq.write_table(photos.slice(start, 7 if i < 3 else 99), os.path.join(folder, f"{i}.parquet"))
        if i in (1, 3):
            got = st.stream_photo_predictions(spark, tables, output_dir=out, max_files=1).collect()
            assert len(got) == (14 if i == 1 else len(want))
    assert sorted(map(tuple, got)) == want
    with pytest.raises(ValueError, match="resnet"):
        st.stream_photo_predictions(spark, tables, "resnet")


def test_sign_test():
    assert history.sign_test(1, 6) == pytest.approx(0.21875) and history.sign_test(0, 0) == 1.0 == history.sign_test(5, 10)
    for d in (1, 7, 40, 301):
        for m in range(d + 1):
            exact = min(1.0, 2 * sum(math.comb(d, i) for i in range(min(m, d - m) + 1)) / 2**d)
            assert history.sign_test(min(m, d - m), d) == pytest.approx(exact, rel=1e-9)
    assert history.sign_test(499_000, 1_000_000) == pytest.approx(0.0456, abs=2e-4)


@pytest.fixture(scope="module")
def made_up_scores():
    """Three models that are right on different images; some images are scored twice or have no label."""
    tables = tempfile.mkdtemp(prefix="scores-")
    scores = []
    for i in range(40):
        for run, every in ((1, 2), (2, 3), (3, 5), (4, 2)):
            for again in range(1 + (i % 7 == 0)):
                right = (i % every == 0) != bool(again)
                logits = None if i == 9 else [float(right), 0.5]
                scores.append({"score_id": 100 * i + 10 * run + again, "run_id": run, "file_name": f"{i}.png", "logits": logits})
    runs = [{"run_id": run, "model_name": name} for run, name in ((1, "b"), (2, "a"), (3, "B"))]  # run 4 is unknown
    lines = [{"line_no": i, "line": f"{i}.png 0"} for i in range(38)]
    for name, rows in (("image_scores", scores), ("bench_runs", runs), ("label_lines", lines)):
        pq.write_table(pa.Table.from_pylist(rows), os.path.join(tables, f"{name}.parquet"))
    return tables


@pytest.mark.parametrize("scale", ["made up", "sf0.01", "odd"])
def test_compare_classifiers(spark, data_root, made_up_scores, scale):
    tables = made_up_scores if scale == "made up" else os.path.join(data_root, scale)
    labels = {r.name: r.label for r in read_ground_truth(read_table(spark, tables, "label_lines")).collect()}
    models = {r.run_id: r.model_name for r in read_table(spark, tables, "bench_runs").collect()}
    last = {}
    for r in sorted(read_table(spark, tables, "image_scores").collect(), key=lambda r: r.score_id):
        if r.run_id in models and r.file_name in labels:
            right = r.logits is not None and r.logits.index(max(r.logits)) == labels[r.file_name]
            last.setdefault(r.file_name, {})[models[r.run_id]] = right
    want = {}
    for answers in last.values():
        for a in answers:
            for b in answers:
                if a.encode() < b.encode():
                    counts = want.setdefault((a, b), [0] * 4)
                    counts[2 * (not answers[a]) + (not answers[b])] += 1
    got = {tuple(r)[:2]: r for r in history.compare_classifiers(spark, tables).collect()}
    assert set(got) == set(want) and (scale != "made up" or all(all(counts) for counts in want.values()))
    for pair, counts in want.items():
        assert list(got[pair])[2:7] == [sum(counts), *counts]
        assert got[pair].p_value == pytest.approx(history.sign_test(min(counts[1:3]), sum(counts[1:3])))
