"""Folders and chat corpora written as files and loaded again, with odd names and broken files made up here."""

import json

import pytest

from infereval.sources import corpus, files

NAMES = ["a.png", "_hidden.png", ".dot", "no ending", "white  space%20.jpg", "é漢#?.gif", "A.png", "copy.png", "semi;colon+.x"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Paths of an image folder, its label file and its class file."""
    root = tmp_path_factory.mktemp("import")
    rows = [(n, b"" if n == ".dot" else f"bytes of {n}".encode()) for n in NAMES if n != "copy.png"]
    rows.append(("copy.png", rows[0][1]))
    images = spark.createDataFrame(rows, "file_name string, content binary")
    assert files.write_image_folder(images, str(root / "images")) == len(NAMES)
    labels = [f"{n.replace(' ', '_')} 1" for n in NAMES] + ["no_file\t5", " a.png   7 \r", "A.png 3", "copy.png 9"]
    files.write_text_lines(spark.createDataFrame(list(enumerate(labels)), "line_no long, line string"), str(root / "labels"))
    classes = [(i, f" class {i}\r") for i in range(8)]
    files.write_text_lines(spark.createDataFrame(classes[::-1], "line_no long, line string"), str(root / "classes"))
    return root, dict(rows)


def test_every_file_of_a_folder_is_listed(spark, folder):
    root, want = folder
    rows = files.read_image_folder(spark, str(root / "images")).collect()
    assert {r.file_name: bytes(r.content) for r in rows if not r.file_name.endswith(".crc")} == want
    assert all(r.byte_length == len(r.content) for r in rows)


def test_text_lines_come_back_in_order(spark, folder):
    lines = files.read_text_lines(spark, str(folder[0] / "classes")).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == [(i, f" class {i}\r") for i in range(8)]


def test_labelled_folder(spark, tmp_path, folder):
    root, want = folder
    plain = tmp_path / "images"
    plain.mkdir()
    for name in ("a.png", "A.png", "copy.png", "_hidden.png"):
        (plain / name).write_bytes(want[name])
    rows = files.read_labelled_folder(spark, str(plain), str(root / "labels"), str(root / "classes")).collect()
    assert {(r.name, r.label, r.class_name) for r in rows} == {
        ("a.png", 7, "class 7"), ("A.png", 3, "class 3"), ("copy.png", 9, None), ("_hidden.png", 1, "class 1"),
    }
    (plain / "new.png").write_bytes(b"")
    with pytest.raises(Exception, match="new.png"):
        files.read_labelled_folder(spark, str(plain), str(root / "labels"), str(root / "classes")).collect()
    (tmp_path / "labels.txt").write_text("a.png 1\nA.png 2 3\n")
    with pytest.raises(Exception, match="label line 1"):
        files.read_labelled_folder(spark, str(plain), str(tmp_path / "labels.txt"), str(root / "classes")).collect()


def test_names_that_cannot_be_written(spark, tmp_path):
    for names in (["a", "a"], ["up/../../a"], [None]):
        rows = spark.createDataFrame([(n, b"x") for n in names], "file_name string, content binary")
        with pytest.raises(Exception):
            files.write_image_folder(rows, str(tmp_path / "out"))


#: Made-up chats whose texts look like the ends of records, strings and escapes.
CHATS = [
    {"id": str(i), "image": None if i % 2 else "é.png",
     "conversations": None if i == 7 else [{"from": 'a\\"{[', "value": "x\\" * (i % 5) + "}]\n\r\t é漢 \\"}] * (i % 3)}
    for i in range(30)
]


def read_back(df):
    rows = [r.asDict(recursive=True) for r in df.orderBy("record_no").collect()]
    assert [r.pop("record_no") for r in rows] == list(range(len(rows)))
    return rows


@pytest.mark.parametrize("stretch", [7, 100, 1 << 20])
def test_json_arrays_of_any_layout(spark, tmp_path, stretch):
    """However small the stretches that tasks read, records come whole, once and in order."""
    layouts = {
        "line": json.dumps(CHATS), "indented": json.dumps(CHATS, indent=3), "marked": "﻿ " + json.dumps(CHATS, ensure_ascii=False) + "\n",
    }
    for name, text in layouts.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
        assert read_back(corpus.read_chat_json(spark, str(tmp_path / name), stretch)) == CHATS
    (tmp_path / "indented").unlink()
    assert read_back(corpus.read_chat_json(spark, str(tmp_path), stretch)) == CHATS * 2
    (tmp_path / "none").write_text(" [ ] ")
    assert read_back(corpus.read_chat_json(spark, str(tmp_path / "none"), stretch)) == []


WHOLE = json.dumps(CHATS[:3])


@pytest.mark.parametrize("text", [
    "", WHOLE[:-1], WHOLE[:-2] + "]", WHOLE + "x", WHOLE + WHOLE, WHOLE[1:], WHOLE[:-1] + ",]", WHOLE.replace("}, {", "} {", 1),
    WHOLE.replace("}, {", "},, {", 1), "[1]", '{"id": "1"}', '[{"id": "1"]]', "[{'id': '1'}]", '[{"id": "a\nb"}]', '[{"id"}]',
])
def test_broken_json_fails(spark, tmp_path, text):
    (tmp_path / "chat.json").write_text(text)
    for stretch in (5, 1 << 20):
        with pytest.raises(Exception, match="JSON|Malformed"):
            corpus.read_chat_json(spark, str(tmp_path / "chat.json"), stretch).collect()


def test_both_layouts_round_trip(spark, tmp_path):
    chats = spark.createDataFrame([(3 * i, *c.values()) for i, c in enumerate(CHATS)], f"record_no long, {corpus.CHAT_RECORD_SCHEMA}")
    for layout, read in (("array", corpus.read_chat_json), ("lines", corpus.read_chat_lines)):
        corpus.write_chats(chats.repartition(4), str(tmp_path / layout), layout)
        assert read_back(read(spark, str(tmp_path / layout))) == CHATS
        corpus.write_chats(chats.limit(0), str(tmp_path / f"no-{layout}"), layout)
        assert read_back(read(spark, str(tmp_path / f"no-{layout}"))) == []
    with pytest.raises(ValueError, match="layout"):
        corpus.write_chats(chats, str(tmp_path / "x"), "csv")
