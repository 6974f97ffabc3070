"""Pixel work that has no built-in Spark expression: decoding, resizing, warping.

Each function is an Arrow-batched UDF applied per row inside the
task that holds the row: nothing is shuffled, and the NumPy work runs on one
image at a time. Images travel to Python as their stored bytes, and results,
which are many times larger, go back a few rows at a time, so a worker's
memory doesn't depend on how many images it is given.
Random parameters are hashed by Spark from ``(seed, id, copy)`` before they
reach Python, so results do not depend on partitioning.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import Tuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel of each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}

DECODED = T.StructType([
    T.StructField("decodable", T.BooleanType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("rgb", T.BinaryType()),
])


def slices(batches, rows: int) -> Iterator[tuple[pd.Series, ...]]:
    """The columns of every batch, at most ``rows`` rows at a time."""
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        for low in range(0, len(columns[0]), rows):
            yield tuple(column.slice(low, rows).to_pandas() if isinstance(column, pa.Array) else column.iloc[low:low + rows]
                        for column in columns)


def float_lists(rows: list[np.ndarray | None]) -> pa.Array:
    """Flat single-precision arrays as an Arrow array of lists, without a step per value."""
    ends = np.cumsum([0] + [0 if row is None else len(row) for row in rows])
    flat = np.concatenate([np.empty(0, np.float32)] + [row for row in rows if row is not None])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat), mask=pa.array([row is None for row in rows]))


def unit_floats(pixels) -> np.ndarray:
    """Flat single-precision values of an image: a byte v is v / 255, numbers stay as they are."""
    if isinstance(pixels, (bytes, bytearray)):
        return np.frombuffer(pixels, dtype=np.uint8).astype(np.float32) / np.float32(255.0)
    return np.asarray(pixels, dtype=np.float32)


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray | None:
    """Undo the per-scanline PNG filters (None, Sub, Up, Average, Paeth)."""
    rows = raw.reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.int64)
    for y in range(height):
        kind = int(rows[y, 0])
        line = rows[y, 1:].astype(np.int64)
        if kind == 0:
            cur = line
        elif kind == 1:
            cur = np.cumsum(line.reshape(-1, bpp), axis=0).reshape(-1) % 256
        elif kind == 2:
            cur = (line + prior) % 256
        elif kind in (3, 4):
            cur = line.tolist()
            up = prior.tolist()
            for x in range(stride):
                left = cur[x - bpp] if x >= bpp else 0
                if kind == 3:
                    pred = (left + up[x]) >> 1
                else:
                    pred = _paeth(left, up[x], up[x - bpp] if x >= bpp else 0)
                cur[x] = (cur[x] + pred) & 0xFF
            cur = np.asarray(cur, dtype=np.int64)
        else:
            return None
        out[y] = cur
        prior = cur
    return out


def decode_png(data: bytes | None) -> tuple[int, int, int, np.ndarray] | None:
    """``(height, width, channels, rgb)`` of a complete 8-bit PNG, else None.

    The file must carry its signature, a header, intact chunks (checked by
    CRC) and the end chunk; anything else (empty, truncated, other formats)
    is undecodable. ``rgb`` is (height, width, 3) uint8: grey repeats in all
    three channels, palettes are expanded and alpha is dropped unblended.
    """
    if not data or data[:8] != PNG_SIGNATURE:
        return None
    pos, header, palette, parts, ended = 8, None, None, [], False
    while pos + 12 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > len(data):
            return None
        body = data[pos + 8:pos + 8 + length]
        if zlib.crc32(kind + body) != int.from_bytes(data[end - 4:end], "big"):
            return None
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            parts.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos = end
    if not ended or header is None:
        return None
    width, height, depth, colour, _, _, interlace = header
    if depth != 8 or interlace != 0 or colour not in PNG_CHANNELS or width == 0 or height == 0:
        return None
    samples = PNG_CHANNELS[colour]
    try:
        raw = zlib.decompress(b"".join(parts))
    except zlib.error:
        return None
    stride = width * samples
    if len(raw) != height * (stride + 1):
        return None
    pixels = _unfilter(np.frombuffer(raw, dtype=np.uint8), height, stride, samples)
    if pixels is None:
        return None
    pixels = pixels.reshape(height, width, samples)
    if colour == 3:
        if palette is None or int(pixels.max()) >= len(palette):
            return None
        rgb = palette[pixels[:, :, 0]]
        stored = 3
    elif samples in (1, 2):
        rgb = np.repeat(pixels[:, :, :1], 3, axis=2)
        stored = samples
    else:
        rgb = pixels[:, :, :3]
        stored = samples
    return height, width, stored, np.ascontiguousarray(rgb, dtype=np.uint8)


@F.pandas_udf(DECODED)
def decode_image(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Decode file bytes into ``struct(decodable, height, width, channels, rgb)``."""
    for content, in slices(batches, 16):
        rows = []
        for data in content:
            got = decode_png(data)
            if got is None:
                rows.append((False, None, None, None, None))
            else:
                h, w, c, rgb = got
                rows.append((True, h, w, c, rgb.tobytes()))
        yield pd.DataFrame(rows, columns=["decodable", "height", "width", "channels", "rgb"])


@F.arrow_udf(T.ArrayType(T.FloatType()))
def bytes_to_unit_floats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Every byte v as the single-precision value v / 255, in order."""
    for data, in slices(batches, 256):
        yield float_lists([None if b is None else unit_floats(b) for b in data])


def _axis_weights(n_in: int, n_out: int):
    """Source indices and weights of bilinear resampling with half-pixel centres."""
    src = (np.arange(n_out, dtype=np.float64) + 0.5) * n_in / n_out - 0.5
    src = np.clip(src, 0.0, n_in - 1)
    lo = np.floor(src).astype(np.int64)
    hi = np.minimum(lo + 1, n_in - 1)
    return lo, hi, (src - lo)


def resize_bilinear(image: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Resize (h, w, c) to (out_h, out_w, c), ignoring aspect ratio, no antialiasing."""
    h, w = image.shape[:2]
    rlo, rhi, rw = _axis_weights(h, out_h)
    clo, chi, cw = _axis_weights(w, out_w)
    img = image.astype(np.float64)
    rows = img[rlo] * (1.0 - rw)[:, None, None] + img[rhi] * rw[:, None, None]
    out = rows[:, clo] * (1.0 - cw)[None, :, None] + rows[:, chi] * cw[None, :, None]
    return out


def resize_udf(height: int, width: int, channels: int, out_h: int, out_w: int):
    """An Arrow UDF resizing flat (height, width, channels) images, given as floats or as bytes to scale into [0, 1]."""

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def resize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def one(p):
            if p is None:
                return None
            img = unit_floats(p).reshape(height, width, channels)
            return resize_bilinear(img, out_h, out_w).astype(np.float32).reshape(-1)
        for pixels, in slices(batches, 16):
            yield float_lists([one(p) for p in pixels])

    return resize


# Ranges of the random training-image transforms.
ROTATION_DEGREES = 15.0
SHIFT_FRACTION = 0.1
SHEAR_DEGREES = 0.1
ZOOM_RANGE = (0.9, 1.1)


def uniform_draws(seed: int, key: Column, copy: Column, n: int = 7) -> Column:
    """``n`` repeatable uniforms in [0, 1) from SHA-256 of '<seed>:<key>:<copy>'."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), key.cast("string"), copy.cast("string")), 256)
    return F.array(*[
        (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("double") / F.lit(2.0 ** 32))
        for i in range(n)])


def warp_affine(image: np.ndarray, draws) -> np.ndarray:
    """Rotate, shift, shear, zoom and maybe flip one (h, w, c) image.

    ``draws`` holds seven uniforms in [0, 1). Sampling is bilinear, and
    coordinates beyond the border repeat the edge pixels.
    """
    h, w, _ = image.shape
    u = [float(x) for x in draws]
    theta = np.deg2rad((2 * u[0] - 1) * ROTATION_DEGREES)
    ty = (2 * u[1] - 1) * SHIFT_FRACTION * h
    tx = (2 * u[2] - 1) * SHIFT_FRACTION * w
    shear = np.deg2rad((2 * u[3] - 1) * SHEAR_DEGREES)
    zy = ZOOM_RANGE[0] + u[4] * (ZOOM_RANGE[1] - ZOOM_RANGE[0])
    zx = ZOOM_RANGE[0] + u[5] * (ZOOM_RANGE[1] - ZOOM_RANGE[0])
    flip = u[6] < 0.5
    rotate = np.array([[np.cos(theta), -np.sin(theta)], [np.sin(theta), np.cos(theta)]])
    shearing = np.array([[1.0, -np.sin(shear)], [0.0, np.cos(shear)]])
    zoom = np.array([[zy, 0.0], [0.0, zx]])
    m = rotate @ shearing @ zoom
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    yy, xx = np.meshgrid(np.arange(h, dtype=np.float64), np.arange(w, dtype=np.float64), indexing="ij")
    coords = np.stack([yy.ravel() - cy, xx.ravel() - cx])
    src = m @ coords
    sy = np.clip(src[0] + cy + ty, 0, h - 1)
    sx = np.clip(src[1] + cx + tx, 0, w - 1)
    y0 = np.floor(sy).astype(np.int64)
    x0 = np.floor(sx).astype(np.int64)
    y1 = np.minimum(y0 + 1, h - 1)
    x1 = np.minimum(x0 + 1, w - 1)
    fy = (sy - y0)[:, None]
    fx = (sx - x0)[:, None]
    img = image.astype(np.float64)
    top = img[y0, x0] * (1 - fx) + img[y0, x1] * fx
    bottom = img[y1, x0] * (1 - fx) + img[y1, x1] * fx
    out = (top * (1 - fy) + bottom * fy).reshape(h, w, -1)
    if flip:
        out = out[:, ::-1]
    return out


def augment_udf(height: int, width: int, channels: int):
    """An Arrow UDF warping flat images (floats, or bytes to scale into [0, 1]) by their per-row random draws."""

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def augment(batches: Iterator[Tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pixels, draws in slices(batches, 256):
            yield float_lists([
                np.clip(warp_affine(unit_floats(p).reshape(height, width, channels), d), 0.0, 1.0)
                .astype(np.float32).reshape(-1) for p, d in zip(pixels, draws)])

    return augment
