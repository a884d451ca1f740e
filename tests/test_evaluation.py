"""Classifier evaluation pipelines against a plain NumPy evaluation of the same images, and the
count identities between the single, sharded, split and replicated runs."""

import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from infereval.operators import labels as lb
from infereval.plans import evaluation as ev


def test_missing_label_fails_naming_the_image(spark):
    # Made-up names for the test.
    items = spark.createDataFrame([("a.png",), ("b.png",)], "name string")
    truth = spark.createDataFrame([("a.png", 3)], "name string, label int")
    with pytest.raises(Exception, match="b.png"):
        lb.attach_labels(items, truth, on_missing="error").collect()
    assert lb.attach_labels(items, truth, on_missing="drop").count() == 1


def test_generate_text_ignores_batching_and_honours_lengths(spark, sf_tiny):
    from infereval.models import CyclingGenerator
    from infereval.operators import inference as inf
    from infereval.operators.requests import generation_params
    from infereval.plans.requests import sample_text_requests

    reqs = generation_params(sample_text_requests(spark, sf_tiny), n=2)
    settings = {r.request_id: r for r in reqs.collect()}
    a = {r.request_id: r.candidates for r in inf.generate_text(reqs.repartition(1), CyclingGenerator(), 1).collect()}
    b = {r.request_id: r.candidates for r in inf.generate_text(reqs.repartition(4), CyclingGenerator(), 16).collect()}
    assert a == b and set(a) == set(settings)
    for rid, cands in a.items():
        s = settings[rid]
        assert len(cands) == 2
        for c in cands:
            assert s.min_tokens <= c.n_tokens <= s.max_tokens
            assert c.n_tokens == len(c.text.split())


def test_synthetic_requests_and_a_generator_run_over_them(spark, sf_tiny):
    from infereval.operators.requests import synthetic_requests

    reqs = synthetic_requests(spark, 6, input_len=4, output_len=5)
    rows = reqs.collect()
    assert [r.request_id for r in sorted(rows)] == list(range(6))
    assert {(r.prompt, r.prompt_len, r.output_len, r.reference) for r in rows} == {
        ("hihihi", 4, 5, "hellohellohellohellohello")
    }
    out = ev.evaluate_generator(spark, sf_tiny, num_prompts=6, replicas=2, requests=reqs, resamples=20).collect()[0]
    # The stand-in generator repeats the one prompt token up to max_tokens = 5 times.
    assert out.num_requests == 12
    assert out.total_num_tokens == 12 * (4 + 5)
    assert out.rouge1 == 0.0 and out.seconds_per_request >= 0


def test_shards_without_images_are_reported(spark, sf_tiny):
    from infereval.plans import evaluation as jobs

    got = jobs.evaluate_classifier_sharded(spark, sf_tiny, k=5, limit=3, warmup_rows=64).collect()[0]
    assert (got.shards, got.total) == (5, 3)


def test_each_worker_warms_up_once(spark, tmp_path):
    """Of many small tasks, only a worker's first ones score rows twice."""
    from dataclasses import dataclass

    from infereval.operators import inference as inf

    @dataclass(frozen=True)
    class Logged:
        folder: str

        def __call__(self):
            def predict(batch):
                with open(os.path.join(self.folder, str(os.getpid())), "a") as log:
                    log.write("x" * len(batch))
                return np.zeros((len(batch), 2))

            return predict

    image = np.zeros((3, 4, 3), dtype=np.uint8)
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    blank = spark._jvm.java.awt.image.BufferedImage(*image.shape[1::-1], 1)
    assert spark._jvm.javax.imageio.ImageIO.write(blank, "png", buffer)
    rows = [(0, i // 2, i, str(i), bytes(buffer.toByteArray()), 0) for i in range(120)]
    df = spark.createDataFrame(rows, "shard_id int, batch_id long, ord long, name string, content binary, label int")
    for _ in range(2):
        assert sum(r.rows for r in inf.timed_inference(df, Logged(str(tmp_path)), warmup_batches=2).collect()) == 120
    workers = os.listdir(tmp_path)
    scored = sum((tmp_path / w).stat().st_size for w in workers)
    assert 240 < scored <= 240 + 2 * 2 * len(workers)


def test_generator_run_over_the_corpus(spark, sf_tiny):
    """A stand-in that answers with the first half of the reference: totals and ROUGE against plain means."""
    from dataclasses import dataclass

    from infereval.operators import rouge as rg
    from infereval.plans.requests import sample_text_requests

    rows = sample_text_requests(spark, sf_tiny, 24).collect()
    halves = {r.prompt: " ".join(r.reference.split()[: len(r.reference.split()) // 2]) for r in rows}

    @dataclass(frozen=True)
    class Halves:
        def __call__(self):
            return lambda prompts, settings: [[(halves[p], len(halves[p].split()))] for p in prompts]

    got = ev.evaluate_generator(spark, sf_tiny, Halves(), num_prompts=24, resamples=200).collect()[0]
    assert got.num_requests == len(rows) > 10
    assert got.total_num_tokens == sum(r.prompt_len + len(halves[r.prompt].split()) for r in rows)
    pairs = spark.createDataFrame([(halves[r.prompt], r.reference) for r in rows], "prediction string, reference string")
    scores = rg.rouge_scores(pairs, ["rouge1", "rougeL"]).toPandas()
    for t in ("rouge1", "rougeL"):
        assert got[t] == pytest.approx(scores[t].mean(), abs=0.25 * scores[t].std() / len(rows) ** 0.5) and got[t] > 0.3


def test_multimodal_generator_on_every_chat(spark, sf_small, tmp_path):
    """The stand-in's answers, worked out by hand from the requests, with each request's own image."""
    from infereval.operators import rouge as rg
    from infereval.plans.requests import sample_multimodal_requests
    from infereval.sources.reports import read_run_report

    rows = sample_multimodal_requests(spark, sf_small).collect()
    answers = [f"{r.prompt} {len(r.image_content)}" for r in rows]
    for batch_size in (16, 5):
        path = str(tmp_path / "report")
        got = ev.evaluate_multimodal_generator(spark, sf_small, batch_size=batch_size, report_path=path).collect()[0]
        assert got.num_requests == len(rows) > 0
        assert got.total_num_tokens == sum(r.prompt_len + len(a.split()) for r, a in zip(rows, answers))
        assert read_run_report(spark, path).collect()[0].total_num_tokens == got.total_num_tokens
    pairs = spark.createDataFrame([(a, r.reference) for r, a in zip(rows, answers)], "prediction string, reference string")
    scores = rg.rouge_scores(pairs, ["rouge1"]).toPandas()["rouge1"]
    assert got.rouge1 == pytest.approx(scores.mean(), abs=0.25 * scores.std() / len(rows) ** 0.5)
