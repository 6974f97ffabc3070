"""Pixel helpers: PNG decoding, bilinear resizing and seeded warps."""

import struct
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.operators.pixels import (augment_udf, bytes_to_unit_floats, decode_png, resize_bilinear, uniform_draws,
                                      warp_affine)
from tessera.plans.images import image_resize


def png(width, height, colour, rows, filter_type=0):
    """Build a PNG file from raw scanlines (made up for the test)."""
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    raw = b"".join(bytes([filter_type]) + bytes(r) for r in rows)
    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw))
            + chunk(b"IEND", b""))


def test_decode_rgb_grey_alpha_and_broken():
    h, w, c, rgb = decode_png(png(1, 1, 2, [[10, 20, 30]]))
    assert (h, w, c) == (1, 1, 3) and rgb.tobytes() == bytes([10, 20, 30])
    h, w, c, rgb = decode_png(png(2, 1, 0, [[7, 9]]))
    assert c == 1 and rgb.tobytes() == bytes([7, 7, 7, 9, 9, 9])
    h, w, c, rgb = decode_png(png(1, 1, 6, [[1, 2, 3, 200]]))
    assert c == 4 and rgb.tobytes() == bytes([1, 2, 3])
    whole = png(2, 2, 2, [[1, 2, 3, 4, 5, 6], [7, 8, 9, 10, 11, 12]])
    assert decode_png(whole[:-20]) is None
    assert decode_png(b"") is None and decode_png(None) is None
    assert decode_png(b"RIFF\x00\x00\x00\x00WEBPVP8 ") is None


def test_decode_sub_and_paeth_filters():
    # Sub filter: each byte adds the byte one pixel to the left.
    h, w, c, rgb = decode_png(png(2, 1, 0, [[5, 3]], filter_type=1))
    assert rgb[0, :, 0].tolist() == [5, 8]
    # Paeth on the first row predicts from the left neighbour, like Sub.
    h, w, c, rgb = decode_png(png(3, 1, 0, [[5, 3, 2]], filter_type=4))
    assert rgb[0, :, 0].tolist() == [5, 8, 10]


def test_resize_example_and_constant():
    row = np.array([[0.0, 100.0]]).reshape(1, 2, 1)
    out = resize_bilinear(row, 1, 4)
    assert out.reshape(-1).tolist() == [0.0, 25.0, 75.0, 100.0]
    const = np.full((32, 32, 3), 0.25)
    assert np.allclose(resize_bilinear(const, 224, 224), 0.25)


def test_warp_is_repeatable_and_in_range(spark):
    df = spark.createDataFrame([(1, 1), (1, 2)], "image_id long, copy int")
    draws = [r.d for r in df.select(uniform_draws(42, F.col("image_id"), F.col("copy")).alias("d")).collect()]
    assert draws[0] != draws[1] and all(0 <= x < 1 for d in draws for x in d)
    img = np.random.default_rng(0).random((32, 32, 3))
    a, b = warp_affine(img, draws[0]), warp_affine(img, draws[0])
    assert np.array_equal(a, b) and a.min() >= 0 and a.max() <= 1
    assert not np.array_equal(warp_affine(img, draws[0]), warp_affine(img, draws[1]))


def test_resized_images_are_read_a_few_at_a_time(spark, sf001):
    files = Path(urlparse(image_resize(spark, sf001).inputFiles()[0]).path).parent.glob("*.parquet")
    groups = [meta.row_group(i).num_rows for meta in map(pq.read_metadata, files) for i in range(meta.num_row_groups)]
    assert sum(groups) > 32 >= max(groups)


def test_floats_of_many_images_leave_python_in_small_batches():
    images = pa.array([bytes([0, 51, 255]), None] * 500)  # made up for the test
    got = list(bytes_to_unit_floats.func(iter([images])))
    assert max(map(len, got)) <= 256
    assert pa.concat_arrays(got).to_pylist()[:2] == [[0.0, float(np.float32(0.2)), 1.0], None]


def test_warped_images_leave_python_in_small_batches():
    draws = pa.array([[0.5] * 7] * 600)
    got = list(augment_udf(1, 1, 3).func(iter([(pa.array([bytes([0, 51, 255])] * 600), draws)])))
    assert sum(map(len, got)) == 600 and max(map(len, got)) <= 256
