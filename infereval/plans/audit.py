"""Checks of an evaluation set before a run: what in the folder and the label file would spoil it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infereval.sources.tables import read_table


def audit_labels(files: DataFrame, label_lines: DataFrame, class_lines: DataFrame) -> DataFrame:
    """Problems of an image folder and its label file, as distinct ``problem, subject`` rows.

    ``files`` has the columns ``file_name, content``, the other two ``line_no, line``. The subject is a
    file name, or a line number for ``bad_line``:

    * ``bad_line``: a label line that is not a name and a whole number;
    * ``missing_label``: a file without a label;
    * ``unused_label``: a labelled name that is no file;
    * ``unknown_class``: a labelled name whose label is no line number of the class file;
    * ``relabelled``: a name that several lines give different labels;
    * ``conflicting_copies``: a file whose content equals that of a file with another label.

    Copies are found by the digest of their content, so no file's bytes are shuffled.
    """
    fields = F.regexp_extract_all("line", F.lit(r"[^ \t\r\n]+"), F.lit(0))
    lines = label_lines.select("line_no", fields.alias("_f"))
    good = (F.size("_f") == 2) & F.get("_f", F.lit(1)).rlike(r"\A-?[0-9]+\z")
    bad = lines.where(~good).select(F.lit("bad_line").alias("problem"), F.col("line_no").cast("string").alias("subject"))

    # Labels are compared as digits without leading zeros, which holds for numbers of any size.
    digits = F.regexp_replace(F.get("_f", F.lit(1)), r"^(-?)0+(?=[0-9])", "$1")
    label = F.when(digits == "-0", "0").otherwise(digits)
    labels = (
        lines.where(good).select("line_no", F.get("_f", F.lit(0)).alias("subject"), label.alias("label"))
        .groupBy("subject").agg(
            F.max_by("label", "line_no").alias("label"), (F.min("label") != F.max("label")).alias("relabelled")
        )
    )
    classes = class_lines.select(F.col("line_no").cast("string").alias("label"), F.lit(True).alias("known")).distinct()
    labels = labels.join(classes, "label", "left")

    digests = files.select(F.col("file_name").alias("subject"), F.sha2("content", 256).alias("digest"))
    named = digests.join(labels, "subject", "full_outer")
    is_file, is_labelled = F.col("digest").isNotNull(), F.col("label").isNotNull()
    found = F.array_compact(F.array(
        F.when(~is_labelled, "missing_label"), F.when(~is_file, "unused_label"),
        F.when(is_labelled & F.col("known").isNull(), "unknown_class"), F.when(F.col("relabelled"), "relabelled"),
    ))
    per_name = named.select(F.explode(found).alias("problem"), "subject")

    labelled = named.where(is_file & is_labelled)
    differing = labelled.groupBy("digest").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    copies = labelled.join(differing, "digest", "left_semi").select(F.lit("conflicting_copies").alias("problem"), "subject")
    return bad.unionByName(per_name).unionByName(copies).distinct()


def audit_evaluation_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem of the evaluation folder and its label file; a clean set gives no rows."""
    files, lines, classes = (read_table(spark, tables_dir, t) for t in ("val_images", "label_lines", "class_list"))
    return audit_labels(files, lines, classes)


AUDIT_EVALUATION_SET_SQL = r"""
WITH f AS (SELECT line_no, regexp_extract_all(line, '[^ \t\r\n]+') AS f FROM label_lines),
     ok AS (SELECT line_no, f[1] AS name, CAST(f[2] AS HUGEINT) AS label FROM f
            WHERE len(f) = 2 AND regexp_full_match(f[2], '-?[0-9]+')),
     l AS (SELECT name, arg_max(label, line_no) AS label, count(DISTINCT label) AS labels FROM ok GROUP BY name),
     v AS (SELECT file_name AS name, content, label FROM val_images LEFT JOIN l ON file_name = name)
SELECT 'bad_line' AS problem, CAST(line_no AS VARCHAR) AS subject FROM f WHERE line_no NOT IN (SELECT line_no FROM ok)
UNION SELECT 'missing_label', name FROM v WHERE label IS NULL
UNION SELECT 'unused_label', name FROM l WHERE name NOT IN (SELECT file_name FROM val_images)
UNION SELECT 'unknown_class', name FROM l WHERE label NOT IN (SELECT line_no FROM class_list)
UNION SELECT 'relabelled', name FROM l WHERE labels > 1
UNION SELECT 'conflicting_copies', a.name FROM v a JOIN v b ON a.content = b.content AND a.label != b.label
"""
