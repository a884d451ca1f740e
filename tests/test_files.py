"""Jobs that start from real files: image folders with label files, and chat corpora in JSON."""

import json

import numpy as np
import pytest
from infereval.operators import images as im
from infereval.sources import corpus


def _encoded(spark, fmt: str, colour: tuple[int, int, int]) -> bytes:
    """A made-up picture of one colour, written by the JVM's image writers."""
    jvm = spark.sparkContext._jvm
    img = jvm.java.awt.image.BufferedImage(20, 12, jvm.java.awt.image.BufferedImage.TYPE_INT_RGB)
    r, g, b = colour
    for y in range(12):
        for x in range(20):
            img.setRGB(x, y, (r << 16) | (g << 8) | b)
    out = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(img, fmt, out)
    return bytes(out.toByteArray())


def test_broken_photo_is_named(spark):
    # A made-up broken file for the test.
    bad = spark.createDataFrame([("broken.jpg", b"\xff\xd8\xff not a photo")], "name string, content binary")
    with pytest.raises(Exception, match="broken.jpg"):
        im.decode_images(bad).collect()


def test_chats_as_array_and_as_lines(spark, tmp_path):
    # Made-up chats for the test.
    chats = [
        {"id": str(i), "image": None if i == 2 else f"{i}.png",
         "conversations": [{"from": "human", "value": f"question {i}"}, {"from": "gpt", "value": "two\nlines"}]}
        for i in range(5)
    ]
    (tmp_path / "chats.json").write_text(json.dumps(chats, indent=1))
    (tmp_path / "chats.jsonl").write_text("".join(json.dumps(c) + "\n" for c in chats))
    for got in (
        corpus.read_chat_json(spark, str(tmp_path / "chats.json")),
        corpus.read_chat_lines(spark, str(tmp_path / "chats.jsonl")),
    ):
        rows = [r.asDict(recursive=True) for r in got.orderBy("record_no").collect()]
        assert [r.pop("record_no") for r in rows] == list(range(5))
        assert rows == chats
