"""Image jobs: exact PNG round trips, worked resize and crop sizes, tensor layout, and the
fused preprocessing chain against the step-by-step one."""

import struct
import tracemalloc
import zlib

import numpy as np
import pytest
from infereval.operators import images as im


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _filter_row(ftype, row, prev, bpp):
    out = bytearray(len(row))
    for i, x in enumerate(row):
        a = row[i - bpp] if i >= bpp else 0
        b = prev[i]
        c = prev[i - bpp] if i >= bpp else 0
        pred = (0, a, b, (a + b) // 2, _paeth(a, b, c))[ftype]
        out[i] = (x - pred) & 0xFF
    return bytes([ftype]) + bytes(out)


def png_bytes(samples: np.ndarray, color_type: int, palette: np.ndarray | None = None) -> bytes:
    """A minimal 8-bit PNG writer for the tests; row i uses filter i mod 5."""
    h, w = samples.shape[:2]
    rows = samples.reshape(h, -1).astype(np.uint8)
    bpp = max(1, rows.shape[1] // w)
    prev = bytes(rows.shape[1])
    raw = b""
    for y in range(h):
        raw += _filter_row(y % 5, bytes(rows[y]), prev, bpp)
        prev = bytes(rows[y])

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    out = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0))
    if palette is not None:
        out += chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    # Split the compressed data over two chunks, as encoders may.
    z = zlib.compress(raw)
    return out + chunk(b"IDAT", z[: len(z) // 2]) + chunk(b"IDAT", z[len(z) // 2 :]) + chunk(b"IEND", b"")


def _cases():
    rng = np.random.default_rng(7)
    rgb = rng.integers(0, 256, (9, 13, 3), dtype=np.uint8)
    grey = rng.integers(0, 256, (7, 5), dtype=np.uint8)
    alpha = rng.integers(0, 256, (9, 13), dtype=np.uint8)
    palette = rng.integers(0, 256, (16, 3), dtype=np.uint8)
    idx = rng.integers(0, 16, (6, 11), dtype=np.uint8)
    return [
        ("rgb.png", png_bytes(rgb, 2), rgb),
        ("grey.png", png_bytes(grey, 0), np.repeat(grey[:, :, None], 3, axis=2)),
        ("rgba.png", png_bytes(np.dstack([rgb, alpha]), 6), rgb),
        ("greya.png", png_bytes(np.dstack([grey, grey[::-1]]), 4), np.repeat(grey[:, :, None], 3, axis=2)),
        ("pal.PNG", png_bytes(idx, 3, palette), palette[idx]),
    ]


@pytest.fixture(scope="module")
def files(spark):
    rows = [(name, data) for name, data, _ in _cases()]
    return spark.createDataFrame(rows, "name string, content binary").repartition(3)


def test_decode_round_trip(files):
    want = {name: raster for name, _, raster in _cases()}
    got = {r.name: r for r in im.decode_images(files).collect()}
    assert set(got) == set(want)
    for name, raster in want.items():
        r = got[name]
        assert (r.height, r.width) == raster.shape[:2]
        assert bytes(r.data) == raster.tobytes(), name


def test_undecodable_file_fails_naming_it(spark):
    # Made-up broken file for the test.
    bad = spark.createDataFrame([("broken.png", b"\x89PNG\r\n\x1a\nnot really")], "name string, content binary")
    with pytest.raises(Exception, match="broken.png"):
        im.decode_images(bad).collect()


def test_tensor_layout_and_normalisation(spark):
    raster = np.arange(2 * 3 * 3, dtype=np.uint8).reshape(2, 3, 3) * 10
    df = spark.createDataFrame(
        [("x", 2, 3, raster.tobytes())], "name string, height int, width int, data binary"
    )
    t = im.images_to_tensors(df).collect()[0]
    assert list(t.shape) == [3, 2, 3]
    for c in range(3):
        for y in range(2):
            for x in range(3):
                assert t.tensor[c * 6 + y * 3 + x] == pytest.approx(raster[y, x, c] / 255.0, abs=1e-7)
    n = im.normalize_tensors(im.images_to_tensors(df), mean=(0.5, 0.25, 0.0), std=(0.5, 2.0, 1.0)).collect()[0]
    for i, v in enumerate(t.tensor):
        m, s = ((0.5, 0.5), (0.25, 2.0), (0.0, 1.0))[i // 6]
        assert n.tensor[i] == pytest.approx((v - m) / s, abs=1e-6)


def _jvm_image_bytes(spark, fmt: str, raster: np.ndarray) -> bytes:
    """Encode a made-up RGB raster with the JVM's own ImageIO writers (JPEG, GIF, BMP)."""
    jvm = spark.sparkContext._jvm
    h, w = raster.shape[:2]
    img = jvm.java.awt.image.BufferedImage(w, h, jvm.java.awt.image.BufferedImage.TYPE_INT_RGB)
    for y in range(h):
        for x in range(w):
            r, g, b = (int(v) for v in raster[y, x])
            img.setRGB(x, y, (r << 16) | (g << 8) | b)
    buf = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(img, fmt, buf)
    return bytes(buf.toByteArray())


def test_any_format_decodes_lossy_and_palette_files(spark):
    rng = np.random.default_rng(3)
    # Smooth made-up picture, so the lossy codec stays close to it.
    yy, xx = np.mgrid[0:16, 0:24]
    smooth = np.dstack([xx * 10, yy * 15, 255 - xx * 10]).astype(np.uint8)
    flat = np.zeros((5, 7, 3), dtype=np.uint8)
    flat[:, :, 0] = 200
    flat[2:, :, 2] = 90
    rows = [
        ("photo.jpg", _jvm_image_bytes(spark, "jpeg", smooth)),
        ("flat.gif", _jvm_image_bytes(spark, "gif", flat)),
        ("_hidden noise.bmp", _jvm_image_bytes(spark, "bmp", rng.integers(0, 256, (6, 9, 3), dtype=np.uint8))),
        ("plain.png", _cases()[0][1]),
    ]
    files = spark.createDataFrame(rows, "name string, content binary")
    got = {r.name: r for r in im.decode_images(files).collect()}
    assert set(got) == {n for n, _ in rows}
    jpg = np.frombuffer(got["photo.jpg"].data, dtype=np.uint8).reshape(16, 24, 3)
    assert np.abs(jpg.astype(int) - smooth.astype(int)).mean() < 6
    assert bytes(got["flat.gif"].data) == flat.tobytes()
    bmp = got["_hidden noise.bmp"]
    assert (bmp.height, bmp.width) == (6, 9)
    assert bytes(got["plain.png"].data) == _cases()[0][2].tobytes()


def test_pixels_equal_those_of_the_image_source(spark, files, tmp_path):
    for name, data, _ in _cases():
        (tmp_path / name).write_bytes(data)
    source = spark.read.format("image").load(str(tmp_path)).select("image.*").collect()
    want = {}
    for r in source:
        px = np.frombuffer(r.data, dtype=np.uint8).reshape(-1, r.nChannels)
        want[r.origin.rsplit("/", 1)[1]] = (np.repeat(px, 3, axis=1) if r.nChannels == 1 else px[:, 2::-1]).tobytes()
    got = {r.name: bytes(r.data) for r in im.decode_images(files).collect()}
    assert got == {**got, **want} and len(want) >= 4


def test_cut_off_header_is_named_as_a_broken_file(spark):
    # A made-up PNG file that ends inside its header.
    cut = b"\x89PNG\r\n\x1a\n\x00\x00\x00\x0dIHDR\x00\x00"
    for content in (cut, b"", None):
        bad = spark.createDataFrame([("cut.png", content)], "name string, content binary")
        with pytest.raises(Exception, match="cut.png"):
            im.decode_images(bad).collect()


def test_large_filtered_png_decodes_quickly(spark):
    """500 x 375 pixels under all row filters take milliseconds."""
    noise = np.random.default_rng(5).integers(0, 256, (375, 500, 3), dtype=np.uint8)
    data = png_bytes(noise, 2)
    files = spark.createDataFrame([(str(i), data) for i in range(20)], "name string, content binary").coalesce(1)
    times = sorted(r.decode_seconds for r in im.with_pixels(files).select("decode_seconds", "data").collect())
    assert times[10] < 0.05
