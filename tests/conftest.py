"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = [
    "class_list", "label_lines", "val_images", "image_scores", "qa_corpus", "chat_records",
    "chat_images", "bench_runs", "batch_log", "generations",
]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="infereval-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("infereval-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    from pyspark.sql import Row

    if isinstance(v, Row):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def assert_same_rows(spark_df, expected: list[tuple], rel: float = 1e-9) -> None:
    """Compare a Spark result with expected rows as multisets, floats with a tolerance."""
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"

    def key(row):
        return tuple(
            (0, "") if v is None else (1, f"{v:.4f}" if isinstance(v, float) else str(_norm(v)))
            for v in row
        )

    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            a, b = _norm(a), _norm(b)
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, e)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)


def plain_pixels(spark, content: bytes):
    """The pixels of an 8-bit grey or colour image, read sample by sample on the driver."""
    import numpy as np

    jvm = spark.sparkContext._jvm
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(content)).getRaster()
    w, h, bands = image.getWidth(), image.getHeight(), image.getNumBands()
    none = spark.sparkContext._gateway.new_array(jvm.int, w * h)
    planes = [list(image.getSamples(0, 0, w, h, band if bands > 2 else 0, none)) for band in range(3)]
    return np.array(planes, dtype=np.uint8).T.reshape(h, w, 3)
