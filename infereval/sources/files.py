"""Label files, class lists and image folders.

Each reader takes the raw rows of a text file (``line_no``, ``line``) or a folder listing
(``file_path``, ``file_name``, ``modified_at``, ``byte_length``, ``content``) as a DataFrame, so
the same code serves files read with :func:`read_text_lines` / :func:`read_image_folder` and
tables that already hold those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infereval.functions.jvm import list_folder, read_file, write_file
from infereval.functions.text import whitespace_tokens
from infereval.session import shuffle_partitions

#: The white space trimmed from both ends of label and class lines: space, tab, CR, LF.
EDGE_SPACE = "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as ``(line_no, line)`` with exact 0-based line numbers.

    Lines are numbered by file, split start and position with :func:`with_ordinal`, so large
    files are read in parallel and still numbered in file order. Only a line feed ends a line.
    """
    from infereval.operators.ordering import with_ordinal

    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered = with_ordinal(raw, ["_file", "_block", "_pos"], ord_col="line_no")
    return numbered.select("line_no", "line")


def read_class_names(class_lines: DataFrame) -> DataFrame:
    """``(class_id, class_name)``: the line number is the id, the trimmed line the name.

    Names may repeat under different ids; they are kept apart and never merged.
    """
    return class_lines.select(
        F.col("line_no").cast("int").alias("class_id"),
        F.regexp_replace("line", EDGE_SPACE, "").alias("class_name"),
    )


def read_ground_truth(label_lines: DataFrame, limit: int | None = None) -> DataFrame:
    """``(name, label)`` from ``<name> <label>`` lines; the last line for a name wins.

    ``limit`` keeps only the first ``limit`` lines before anything else. A line that is not
    exactly two white-space separated fields with an integer second field fails the job,
    naming the line.
    """
    lines = label_lines
    if limit is not None:
        if limit < 0:
            raise ValueError(f"limit must be non-negative, got {limit}")
        lines = lines.where(F.col("line_no") < F.lit(limit))
    fields = whitespace_tokens(F.regexp_replace("line", EDGE_SPACE, ""))
    parsed = lines.select("line_no", "line", fields.alias("_f"))
    ok = (F.size("_f") == 2) & F.get("_f", 1).rlike("^[+-]?[0-9]+$")
    bad_line = F.raise_error(
        F.concat(
            F.lit("label line "),
            F.col("line_no").cast("string"),
            F.lit(" is not '<name> <integer label>': "),
            F.coalesce(F.col("line"), F.lit("<null>")),
        )
    )
    checked = parsed.select(
        "line_no",
        F.when(ok, F.get("_f", 0)).otherwise(bad_line.cast("string")).alias("name"),
        F.when(ok, F.get("_f", 1).cast("int")).otherwise(bad_line.cast("int")).alias("label"),
    )
    # max_by is a partial aggregate: a name repeated on many lines is combined map-side.
    return checked.groupBy("name").agg(F.max_by("label", "line_no").alias("label"))


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write ``line_no, line`` rows in order as one text file, in a new folder at ``path``."""
    lines.select("line_no", "line").repartition(1).sortWithinPartitions("line_no").select("line").write.text(path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, file_name, modified_at, byte_length`` of a file, or of all files directly in a folder."""
    return spark.range(1, numPartitions=1).select(F.inline(list_folder(spark, F.lit(path))))


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """List a folder (no recursion, no extension filter) with each file's bytes.

    Returns the listing schema: ``file_path, file_name, modified_at, byte_length, content``. Every
    file is listed, also one whose name starts with ``_`` or ``.``, which Spark's own file sources
    skip, and an empty one.
    """
    # One task lists the folder; the names are then dealt out, and every task reads its own files.
    dealt = list_files(spark, path).repartition(max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark)))
    return dealt.withColumn("content", read_file(spark, F.col("file_path")))


def write_image_folder(files: DataFrame, path: str, name: str = "file_name", content: str = "content") -> int:
    """Write every row's bytes as the file ``name`` in the folder ``path``; returns the number written.

    A retried task writes the same files again. Rows that share a name are an error.
    """
    spark = files.sparkSession
    twice = files.groupBy(name).count().where("count > 1").first()
    if twice:
        raise ValueError(f"several files are named {twice[0]!r}")
    size = write_file(spark, F.lit(path), F.col(name), F.col(content))
    return files.select(size.alias("size")).agg(F.count("size")).first()[0]


def scan_image_dir(listing: DataFrame) -> DataFrame:
    """One row per file of a folder listing: ``name, path, byte_length, content``."""
    return listing.select(
        F.col("file_name").alias("name"),
        F.col("file_path").alias("path"),
        F.col("byte_length").cast("bigint").alias("byte_length"),
        "content",
    )


def read_labelled_folder(spark: SparkSession, image_dir: str, label_file: str, class_file: str) -> DataFrame:
    """``name, label, class_name, byte_length, content`` of every file of an evaluation folder.

    Fails on a label line that is not a name and a number, and on a file without a label. The class
    name is null if the class file has no such line.
    """
    from infereval.operators.labels import attach_labels

    listing = read_image_folder(spark, image_dir).select(F.col("file_name").alias("name"), "byte_length", "content")
    labelled = attach_labels(listing, read_ground_truth(read_text_lines(spark, label_file)))
    classes = read_class_names(read_text_lines(spark, class_file)).withColumnRenamed("class_id", "label")
    return labelled.join(classes, "label", "left").select("name", "label", "class_name", "byte_length", "content")
