"""Stored classifiers over photos against the same models run image by image on the driver."""

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from infereval.models import ChannelMeanClassifier
from infereval.operators.images import decode_images, raster
from infereval.plans import evaluation as ev
from infereval.sources.files import read_ground_truth
from infereval.sources.tables import read_table


@pytest.fixture(scope="module")
def photos(spark, sf_small):
    """Name, pixels and label of every photo."""
    labels = {r.name: r.label for r in read_ground_truth(read_table(spark, sf_small, "photo_labels")).collect()}
    rows = decode_images(read_table(spark, sf_small, "photos"), "file_name").collect()
    return [(r.name, raster(r.height, r.width, r.data), labels[r.name]) for r in rows]


def test_photos_without_labels_or_pixels_fail(spark):
    # Made-up files for the test.
    lines = spark.createDataFrame([(0, "a.png 1")], "line_no long, line string")
    schema = "name string, content binary"
    models = {"m": ChannelMeanClassifier()}
    broken = ev.LabelledFolder(spark.createDataFrame([("a.png", b"no image")], schema), lines)
    with pytest.raises(Exception, match="a.png"):
        ev.evaluate_classifier_onnx(spark, broken, models).collect()
    none = ev.LabelledFolder(spark.createDataFrame([], schema), lines)
    (row,) = ev.evaluate_classifier_onnx(spark, none, models).collect()
    assert tuple(row) == ("m", 0, 0, None)
    with pytest.raises(ValueError, match="models"):
        ev.evaluate_classifier_onnx(spark, none)
