"""Convolutional scores against plain loops over small made-up networks, and the given images."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.convolution import exported_network
from tessera.plans import models
from tessera.plans.image_scoring import backbone, image_network_scoring
from tessera.plans.images import valid_images


def plain_pass(image, layers):
    """The network's outputs for one image, cell by cell."""
    x = image
    for kind, stride, weights, bias in layers:
        h, w = (*x.shape, 0)[:2]
        if kind == "conv":
            out = np.zeros((-(-h // stride), -(-w // stride), len(bias)))
            for i in range(out.shape[0]):
                for j in range(out.shape[1]):
                    for k in range(len(bias)):
                        total = bias[k]
                        for y in range(3):
                            for z in range(3):
                                r, c = i * stride + y - 1, j * stride + z - 1
                                if 0 <= r < h and 0 <= c < w:
                                    total += sum(x[r, c, m] * weights[y, z, m, k] for m in range(x.shape[2]))
                        out[i, j, k] = max(total, 0)
            x = out
        elif kind == "pool":
            x = np.array([[x[i:i + 2, j:j + 2].max(axis=(0, 1)) for j in range(0, w - 1, 2)] for i in range(0, h - 1, 2)])
        elif kind == "mean":
            x = x.mean(axis=(0, 1))
        else:
            x = x.ravel() @ weights + bias
    return x


def table(spark, layers):
    rows = [(i, kind, stride, list(np.shape(weights)), np.ravel(weights).tolist(), list(map(float, bias)))
            for i, (kind, stride, weights, bias) in enumerate(layers)]
    return spark.createDataFrame(rows[::-1] + rows[:1], "position int, kind string, stride int, shape array<int>, "
                                                        "weights array<double>, bias array<double>")


@pytest.mark.parametrize("stride", [1, 2, 4])
def test_small_network_equals_plain_loops(spark, stride):
    draw = np.random.default_rng(stride)
    layers = [("conv", stride, draw.normal(size=(3, 3, 2, 3)), draw.normal(size=3)), ("conv", 1, draw.normal(
        size=(3, 3, 3, 4)), draw.normal(size=4)), ("mean", 1, [], []), ("dense", 1, draw.normal(size=(4, 5)), draw.normal(size=5))]
    if stride == 1:
        layers.insert(1, ("pool", 2, [], []))
    images = draw.random((6, 9, 7, 2))
    images[4] = images[1]
    got = exported_network(table(spark, layers), 9, 7, 2)()(images.reshape(6, -1))
    assert np.allclose(got, [plain_pass(image, layers) for image in images], atol=1e-10)
    assert (got[4] == got[1]).all()


def test_scores_of_the_given_images(spark, sf001, odd):
    for data_dir in (sf001, odd):
        rows = image_network_scoring(spark, data_dir).collect()
        images = {r.image_id: r for r in valid_images(spark, data_dir).collect()}
        assert sorted(r.image_id for r in rows) == sorted(images)
        seen = {}
        for r in rows:
            assert len(r.probs) == 10 and abs(sum(r.probs) - 1) < 1e-9
            assert r.pred_label == r.probs.index(max(r.probs)) and r.confidence == max(r.probs) * 100
            assert (r.split, r.label) == (images[r.image_id].split, images[r.image_id].label) and r.class_name
            assert seen.setdefault(bytes(images[r.image_id].image.data), r.probs) == r.probs


def test_backbone_gives_one_vector_per_image(spark, sf001):
    features = models.backbone_features(
        spark.createDataFrame([(1, [0.5] * 12), (2, None)], "id int, pixels array<float>"), 2, 2, backbone(spark, sf001))
    one, none = features.orderBy("id").collect()
    assert len(one.features) == 32 and np.isfinite(one.features).all() and none.features is None
    assert features.where(F.size("features") > 0).count() == 1
