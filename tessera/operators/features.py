"""Frozen feature extractors applied to batches of images.

A backbone is a factory returning a NumPy function from a batch of flat
images ``(batch, height * width * channels)`` to feature rows
``(batch, n_features)``. Spark ships the factory to each Python worker once,
feeds it Arrow batches of a fixed size and never moves images between tasks.
A caller with an exported network passes a factory that opens it (for
example an ONNX Runtime session); :func:`filter_bank` is the built-in,
parameter-free backbone: colour statistics plus oriented-gradient energies,
pooled over the whole image (global average pooling), which capture colour
and stripe direction at any image size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Tuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.pixels import resize_bilinear, slices, unit_floats

HISTOGRAM_BINS = 4


def filter_bank(height: int, width: int, channels: int = 3) -> Callable[[], Callable]:
    """Factory of the built-in backbone for images of the given shape."""

    def make():
        def features(batch: np.ndarray) -> np.ndarray:
            imgs = batch.reshape(-1, height, width, channels).astype(np.float32)
            flat = imgs.reshape(len(imgs), -1, channels)
            mean = flat.mean(axis=1)
            std = flat.std(axis=1)
            dx = np.abs(np.diff(imgs, axis=2)).mean(axis=(1, 2))
            dy = np.abs(np.diff(imgs, axis=1)).mean(axis=(1, 2))
            d1 = np.abs(imgs[:, 1:, 1:] - imgs[:, :-1, :-1]).mean(axis=(1, 2))
            d2 = np.abs(imgs[:, 1:, :-1] - imgs[:, :-1, 1:]).mean(axis=(1, 2))
            edges = np.concatenate([dx, dy, d1, d2], axis=1)
            ratio = (dx.sum(axis=1, keepdims=True) + 1e-6) / (dy.sum(axis=1, keepdims=True) + 1e-6)
            bins = np.clip((flat * HISTOGRAM_BINS).astype(np.int64), 0, HISTOGRAM_BINS - 1)
            hist = np.stack([(bins[:, :, c:c + 1] == np.arange(HISTOGRAM_BINS)).mean(axis=1)
                             for c in range(channels)], axis=1).reshape(len(imgs), -1)
            return np.concatenate([mean, std, edges, np.log(ratio), hist], axis=1).astype(np.float32)
        return features

    return make


def apply_network(pixels: Column, make: Callable[[], Callable], return_type: T.DataType, batch_size: int = 64) -> Column:
    """The outputs of a network for every flat image in ``pixels``: floats, or bytes to scale into [0, 1]."""

    @F.pandas_udf(return_type)
    def outputs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        network = make()
        for images, in slices(batches, batch_size):
            yield pd.Series(list(network(np.stack([unit_floats(image) for image in images]))))

    return outputs(pixels)


def extract_features(pixels: Column, height: int, width: int, channels: int = 3,
                     backbone: Callable[[], Callable] | None = None, batch_size: int = 64) -> Column:
    """Feature vector (array<float>) of every flat image in ``pixels``."""
    return apply_network(pixels, backbone or filter_bank(height, width, channels), T.ArrayType(T.FloatType()), batch_size)


def resized_features(pixels: Column, height: Column, width: Column, size: int,
                     backbone: Callable[[], Callable] | None = None, batch_size: int = 16) -> Column:
    """Feature vector (array<float>) of every image after resizing it to ``size`` x ``size``.

    ``pixels`` holds flat floats in [0, 1] or RGB bytes; null gives null. At
    most ``batch_size`` resized images exist at a time, and only their
    features leave the task's Python worker.
    """
    make = backbone or filter_bank(size, size)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def features(batches: Iterator[Tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        extract = make()
        for columns in slices(batches, batch_size):
            out = pd.Series([None] * len(columns[0]), dtype=object)
            images = [resize_bilinear(unit_floats(data).reshape(int(h), int(w), -1), size, size).astype(np.float32).ravel()
                      for data, h, w in zip(*columns) if data is not None]
            if images:
                for i, vector in zip(np.flatnonzero(columns[0].notna()), extract(np.stack(images))):
                    out.iat[i] = vector
            yield out

    return features(pixels, height, width)
