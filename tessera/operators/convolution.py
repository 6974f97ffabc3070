"""Convolutional networks exported as a table of layers, applied to batches of images."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from tessera.operators.features import apply_network


def _conv(images: np.ndarray, weights: np.ndarray, bias: np.ndarray, stride: int) -> np.ndarray:
    """3x3 windows centred on every ``stride``-th pixel, zeros outside the picture, negative results cut to 0.

    The nine pixels of a window are added one after the other, so the largest
    working array is as large as the result, not nine times the picture.
    """
    count, height, width, channels = images.shape
    padded = np.pad(images, ((0, 0), (1, 1), (1, 1), (0, 0)))
    rows, columns = -(-height // stride), -(-width // stride)
    out = np.broadcast_to(bias, (count, rows * columns, len(bias))).copy()
    for y in range(3):
        for x in range(3):
            seen = padded[:, y:y + height:stride, x:x + width:stride]
            out += seen.reshape(count, rows * columns, channels) @ weights[y, x]
    return np.maximum(out, 0).reshape(count, rows, columns, -1)


def _pool(images: np.ndarray) -> np.ndarray:
    """Maximum of each whole 2x2 block."""
    count, height, width, channels = images.shape
    blocks = images[:, :height // 2 * 2, :width // 2 * 2].reshape(count, height // 2, 2, width // 2, 2, channels)
    return blocks.max(axis=(2, 4))


def exported_network(layers: DataFrame, height: int, width: int, channels: int = 3) -> Callable[[], Callable]:
    """Factory of the function from flat images ``(count, height * width * channels)`` to the network's outputs.

    ``layers`` holds position, kind (conv, pool, mean or dense), stride, shape,
    weights and bias of one network; it does not grow with the images. Every
    image passes through products of its own, so equal images get equal outputs
    whatever else is in their batch.
    """
    steps = [(r.kind, r.stride, np.array(r.weights, np.float64).reshape(r.shape) if r.weights else None,
              np.array(r.bias, np.float64))
             for r in layers.dropDuplicates(["position"]).orderBy("position").collect()]

    def make():
        def outputs(batch: np.ndarray) -> np.ndarray:
            x = batch.reshape(-1, height, width, channels).astype(np.float64)
            for kind, stride, weights, bias in steps:
                if kind == "conv":
                    x = _conv(x, weights, bias, stride)
                elif kind == "pool":
                    x = _pool(x)
                elif kind == "mean":
                    x = x.mean(axis=(1, 2))
                elif kind == "dense":
                    x = (x.reshape(len(x), 1, -1) @ weights)[:, 0] + bias
                else:
                    raise ValueError(f"unknown layer {kind}")
            return x
        return outputs

    return make


def network_probabilities(pixels: Column, network: Callable[[], Callable], batch_size: int = 64) -> Column:
    """Class probabilities (array<double>) of flat images: the softmax of the network's outputs."""
    def make():
        outputs = network()

        def probabilities(batch: np.ndarray) -> np.ndarray:
            values = outputs(batch)
            values = np.exp(values - values.max(axis=1, keepdims=True))
            return values / values.sum(axis=1, keepdims=True)
        return probabilities

    return apply_network(pixels, make, T.ArrayType(T.DoubleType()), batch_size)
