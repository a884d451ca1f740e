"""Small JVM functions as column expressions: decoding images, single files, stretches of JSON arrays.

Their Java sources lie in ``java/``. They are compiled once per application with the compiler that
Spark carries for generated code, and Spark ships the classes to the executors, so there is nothing
to build or install. Files are reached through Hadoop's file systems with the session's settings,
so every path that Spark can open will do.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from importlib.resources import files

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Java class, what it returns, and whether it needs the settings of Hadoop's file systems.
FUNCTIONS = {
    "infereval_decode_image": ("DecodeImage", "struct<height:int,width:int,data:binary,seconds:double>", False),
    "infereval_list_folder": (
        "ListFolder", "array<struct<file_path:string,file_name:string,modified_at:timestamp,byte_length:bigint>>", True,
    ),
    "infereval_read_file": ("ReadFile", "binary", True),
    "infereval_write_file": ("WriteFile", "bigint", True),
    "infereval_scan_json": ("ScanJson", "array<struct<state:int,depth:int,opened:map<int,bigint>>>", True),
    "infereval_cut_json": ("CutJson", "array<string>", True),
}


def _compile(spark: SparkSession) -> None:
    """Compile all sources into one archive and hand it to Spark."""
    jvm = spark._jvm
    jar = os.path.join(tempfile.mkdtemp(prefix="infereval-"), f"infereval-{spark.sparkContext.applicationId}.jar")
    with zipfile.ZipFile(jar, "w") as archive:
        for source, _, _ in FUNCTIONS.values():
            compiler = jvm.org.codehaus.janino.SimpleCompiler()
            compiler.setParentClassLoader(jvm.java.lang.Thread.currentThread().getContextClassLoader())
            compiler.cook(files("infereval.functions").joinpath("java", f"{source}.java").read_text())
            for name, code in compiler.getBytecodes().items():
                archive.writestr(name.replace(".", "/") + ".class", bytes(code))
    spark.sql(f"ADD JAR '{jar}'")


def _register(spark: SparkSession) -> None:
    _compile(spark)
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    settings = jvm.org.apache.spark.util.SerializableConfiguration(spark._jsparkSession.sessionState().newHadoopConf())
    loader = spark._jsparkSession.sharedState().jarClassLoader()
    for name, (source, kind, needs_settings) in FUNCTIONS.items():
        values = gateway.new_array(jvm.java.lang.Object, int(needs_settings))
        if needs_settings:
            values[0] = settings
        function = loader.loadClass(f"infereval.{source}").getConstructors()[0].newInstance(values)
        spark._jsparkSession.udf().register(name, function, jvm.org.apache.spark.sql.types.DataType.fromDDL(kind))


def _call(spark: SparkSession, name: str, *args: Column) -> Column:
    if not spark.catalog.functionExists(name):
        _register(spark)
    return F.call_function(name, *args)


def decode_image(spark: SparkSession, content: Column) -> Column:
    """``struct<height, width, data, seconds>`` of an image file's bytes; null if it cannot be decoded.

    ``data`` holds RGB bytes row by row, ``seconds`` the time that decoding took. Any format that the
    JVM reads will do: JPEG, PNG, GIF, BMP, TIFF.
    """
    return _call(spark, "infereval_decode_image", content)


def list_folder(spark: SparkSession, folder: Column) -> Column:
    """``array<struct<file_path, file_name, modified_at, byte_length>>`` of all files directly in a folder."""
    return _call(spark, "infereval_list_folder", folder)


def read_file(spark: SparkSession, path: Column) -> Column:
    """The bytes of the file at ``path``."""
    return _call(spark, "infereval_read_file", path)


def write_file(spark: SparkSession, folder: Column, name: Column, content: Column) -> Column:
    """Write ``content`` as the file ``name`` in ``folder`` and return its size."""
    return _call(spark, "infereval_write_file", folder, name, content)


def scan_json(spark: SparkSession, path: Column, offset: Column, length: Column) -> Column:
    """How a stretch of a JSON file changes a reader's state, for each state it may enter in.

    States are 0 outside strings, 1 inside, 2 behind a backslash there. The element of each state holds
    the ``state`` and relative ``depth`` at the end, and the objects ``opened`` at each relative depth.
    """
    return _call(spark, "infereval_scan_json", path, offset, length)


def cut_json(spark: SparkSession, path: Column, offset: Column, length: Column, state: Column, depth: Column) -> Column:
    """The objects of a JSON array that begin in a stretch of its file, entered in ``state`` and ``depth``."""
    return _call(spark, "infereval_cut_json", path, offset, length, state, depth)
