"""Question/answer and image-chat corpora as ordered DataFrames."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from infereval.functions.jvm import cut_json, scan_json
from infereval.operators.ordering import with_ordinal
from infereval.operators.rouge import spread
from infereval.sources.files import list_files

#: An image-chat record with its nested turns.
CHAT_RECORD_SCHEMA = "id string, image string, conversations array<struct<`from`:string,value:string>>"
#: Bytes of a JSON array that one task reads.
STRETCH_BYTES = 32 << 20


def read_qa_pairs(qa: DataFrame) -> DataFrame:
    """``(ord, row_id, prompt, reference)`` in ascending ``row_id``; nothing dropped.

    ``ord`` is the exact 0-based position over the whole table. Text is passed through
    unchanged, white space and nulls included.
    """
    pairs = qa.select(
        "row_id", F.col("question").alias("prompt"), F.col("response").alias("reference")
    )
    return with_ordinal(pairs, ["row_id"]).select("ord", "row_id", "prompt", "reference")


def read_chat_records(chats: DataFrame) -> DataFrame:
    """``(ord, id, image, conversations)`` in ascending ``record_no``; nothing dropped."""
    rows = chats.select("record_no", "id", "image", "conversations")
    return with_ordinal(rows, ["record_no"]).select("ord", "id", "image", "conversations")


def read_chat_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read chat files in JSON Lines form, one record a line, as ``chat_records`` rows.

    Large files are split over tasks; ``record_no`` follows file path and line order. A line
    that is not a JSON record fails the job.
    """
    records = spark.read.schema(CHAT_RECORD_SCHEMA).option("mode", "FAILFAST").json(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "id", "image", "conversations",
    )
    numbered = with_ordinal(records, ["_file", "_block", "_pos"], ord_col="record_no")
    return numbered.select("record_no", "id", "image", "conversations")


def _enter_stretches(scans: pd.DataFrame) -> pd.DataFrame:
    """State, depth and number of objects before each stretch of one file, from those of the earlier ones."""
    state = depth = before = 0
    rows = []
    for scan in scans.sort_values("offset").itertuples():
        end = scan.ends[state]
        rows.append((scan.file, scan.offset, scan.length, state, depth, before))
        before += dict(end["opened"]).get(1 - depth, 0)
        state, depth = end["state"], depth + end["depth"]
    return pd.DataFrame(rows, columns=["file", "offset", "length", "state", "depth", "before"])


def read_chat_json(spark: SparkSession, path: str, stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """Read chat files holding one JSON array each as ``chat_records`` rows.

    ``path`` is a file or a folder of files, those named ``_...`` or ``....`` aside; ``record_no`` follows file path and array position. Several
    tasks share a large file: each reads a stretch of it, once to learn how nesting and strings
    stand at its end and, when that is known for all stretches before it, once more to cut out the
    records that begin there. So an array may be laid out in lines or not. Text that is not a valid
    JSON array of objects fails the job, naming the file.
    """
    visible = ~F.col("file_name").rlike("^[_.]")  # skips what Spark itself writes beside its output
    listed = list_files(spark, path).where(visible).select(F.col("file_path").alias("file"), F.col("byte_length").alias("length"))
    size = F.lit(stretch_bytes).cast("bigint")
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("length"), size)
    stretches = spread(listed.select("file", F.explode(starts).alias("offset"), size.alias("length")))
    scans = stretches.withColumn("ends", scan_json(spark, F.col("file"), F.col("offset"), F.col("length")))
    entered = scans.groupBy("file").applyInPandas(
        _enter_stretches, "file string, offset long, length long, state int, depth int, before long"
    )
    records = spread(entered).select(
        "file", "before",
        F.posexplode(cut_json(spark, *map(F.col, ["file", "offset", "length", "state", "depth"]))).alias("_pos", "_json"),
    )
    strict = {"mode": "FAILFAST", "allowSingleQuotes": "false"}
    chats = records.select(
        "file", (F.col("before") + F.col("_pos")).alias("record_no"),
        F.from_json("_json", CHAT_RECORD_SCHEMA, strict).alias("_chat"),
    ).select("file", "record_no", "_chat.*")
    files = listed.count()
    if files > 1:
        chats = with_ordinal(chats, ["file", "record_no"], ord_col="_all").withColumn("record_no", F.col("_all"))
    return chats.select("record_no", "id", "image", "conversations")


def write_chats(chats: DataFrame, path: str, layout: str = "lines") -> None:
    """Write ``record_no, id, image, conversations`` rows in order as one JSON file in a new folder.

    ``layout`` is ``array`` for one JSON array or ``lines`` for one record a line. ``record_no`` itself is
    not written; nulls are.
    """
    if layout not in ("array", "lines"):
        raise ValueError(f"layout must be 'array' or 'lines', got {layout!r}")
    record = F.to_json(F.struct("id", "image", "conversations"), {"ignoreNullFields": "false"})
    rows = chats.select(F.lit(1).alias("part"), "record_no", record.alias("value"))
    if layout == "array":
        first = chats.agg(F.min("record_no")).first()[0]
        comma = F.when(F.col("record_no") > F.lit(first), ",").otherwise("")
        frame = chats.sparkSession.createDataFrame([(0, 0, "["), (2, 0, "]")], "part int, record_no long, value string")
        rows = rows.withColumn("value", F.concat(comma, "value")).unionByName(frame)
    rows.repartition(1).sortWithinPartitions("part", "record_no").select("value").write.text(path)
