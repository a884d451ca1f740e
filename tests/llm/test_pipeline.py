"""Every stage of the corpus pipeline on real documents with odd rows and clashing columns added."""

import os

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
EXTRA = ["n_words", "kept", "score", "predicted", "component_id", "held_out"]


@pytest.fixture(scope="module")
def docs(spark, sf_small):
    """Documents with columns named like those of the operators, some rows twice, and odd texts and keys."""
    from pyspark.sql import functions as F

    table = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    odd = spark.createDataFrame(
        [(-1, None, None, None, None), (-2, "", "en", "web", 0), (None, "few words", "en", None, 9), (None, None, None, None, None)],
        table.schema,
    )
    rows = table.unionByName(table.where("doc_id % 10 = 3")).unionByName(odd)
    for name in EXTRA:
        rows = rows.withColumn(name, F.concat(F.lit(name), F.coalesce("doc_id", F.lit(0)).cast("string")))
    path = corpus_pipeline.stored(rows, "odd-documents")
    return path


@pytest.mark.parametrize("name", ["quality rules", "quality classifier", "near copies", "source mix"])
def test_stage_keeps_rows_as_they_are(spark, sf_small, docs, name):
    kept = STAGES[name](spark, docs, sf_small)
    assert kept.columns == docs.columns and kept.schema.simpleString() == docs.schema.simpleString()
    rows, given = list(map(tuple, kept.collect())), list(map(tuple, docs.collect()))
    assert set(rows) <= set(given) and len(given) / 2 < len(rows) < len(given)
    if name == "near copies":
        keys = [r[0] for r in rows if r[0] is not None]
        assert len(keys) == len(set(keys)) and sum(r[0] is None for r in rows) == 2
        assert {-1, -2} <= set(keys)  # without words they are nobody's copies
    elif name != "source mix":
        assert all(rows.count(r) == given.count(r) for r in set(rows))
    assert STAGES[name](spark, docs.limit(0), sf_small).count() == 0


def test_repeated_table_leaves_each_document_once(spark, sf_small):
    few = spark.createDataFrame([(i, f"word{i} " * 3 + f"other{i} text{i} end{i}") for i in range(5)] * 2, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, few, sf_small).collect()) == [0, 1, 2, 3, 4]


def test_packing_covers_every_row(spark, sf_small, docs):
    pieces = STAGES["packing"](spark, docs, sf_small).collect()
    starts = [p for p in pieces if p.start == 0]
    assert len(starts) == docs.count() and sum(p.doc_tokens for p in starts) == sum(p.length for p in pieces)
