"""Turns raw documents into packed training sequences, stage by stage.

``STAGES`` lists the stages as (name, function); each function takes ``(spark, docs, sf_dir)``,
where ``sf_dir`` is the folder of tables that also holds ``labels``, and returns a DataFrame. Every
stage's result is written as Parquet and read again as the next stage's ``docs``, so a lost
executor never costs more than the stage at hand. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infereval.llm import jaccard_join, jobs, line_labels, mixing, packing, quality_ranking
from infereval.llm.sampling import holdout
from infereval.llm.storage import stored
from infereval.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that none can clash with an operator's own."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_document"))


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col(c if c == "text" else f"_document.`{c}`").alias(c) for c in columns])


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are mostly boilerplate lines.

    A null or blank text is too short. Rows that repeat are judged alike.
    """
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    model = line_labels.fit_line_model(docs, labels)
    judged = line_labels.with_verdict(line_labels.label_documents(_packed(docs), model))
    return _unpacked(judged.where("kept"), docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose learned quality score is below the threshold; a null text scores like an empty one."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    scored = quality_ranking.score_quality(_packed(docs), labels, holdout("doc_id", 4, 2), keep_columns=True)
    return _unpacked(scored.where("predicted = 1"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Rows that share an id are versions of one document, of which one row stays. Rows without an id all stay.
    """
    groups = jaccard_join.near_copies(docs, shingle_words=5, percent=80)
    keys = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("versions")
    )
    touched = stored(keys.where("component_id != doc_id or versions > 1"), "copies")
    first = touched.where("component_id = doc_id").select("doc_id")
    untouched = docs.join(touched.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    return untouched.unionByName(docs.join(first, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose three quarters of the words by target weights, each document at most once.

    Null languages and sources count as one of their own; a null text has no words.
    """
    return mixing.mix_sources(
        docs, levels=jobs.mix_levels(), weights=jobs.MIX_WEIGHTS, budget_share=0.75, max_epochs=1, epoch=None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token sequences that hold every token of the remaining documents once."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_content),
    ("quality classifier", keep_quality),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is stored in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
