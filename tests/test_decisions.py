"""Top-k classes: the worked example, ties, and a brute-force check over the scored images."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions.decisions import argmax, top_k_pct
from tessera.plans import evaluation


def one_decimal(x):
    """100·p rounded half away from zero, taken from the shortest decimal form of the double."""
    return float(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def brute_top_k(probs, k=3):
    pct = [one_decimal(p * 100.0) for p in probs]
    order = sorted(range(len(probs)), key=lambda i: (-pct[i], i))
    return [(i, pct[i]) for i in order[:k]]


def test_rounded_tie_goes_to_lower_label(spark):
    df = spark.createDataFrame([([0.4001, 0.4003, 0.1996],)], "probs array<double>")
    r = df.select(top_k_pct(F.col("probs")).alias("top"), argmax(F.col("probs")).alias("best")).first()
    assert [(s.label, s.pct) for s in r.top] == [(0, 40.0), (1, 40.0), (2, 20.0)]
    assert r.best == 1


def test_fewer_classes_than_k_and_half_way_values(spark):
    df = spark.createDataFrame([([0.125, 0.875],), ([0.00049, 0.99951],)], "probs array<double>")
    rows = df.select(top_k_pct(F.col("probs")).alias("top")).collect()
    assert [(s.label, s.pct) for s in rows[0].top] == [(1, 87.5), (0, 12.5)]
    assert [(s.label, s.pct) for s in rows[1].top] == [(1, 100.0), (0, 0.0)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_top_k_classes_match_brute_force(spark, data_root, which):
    data_dir = os.path.join(data_root, which)
    names = {r.label: r.class_name for r in evaluation.object_classes(spark, data_dir).collect()}
    scores = evaluation._ok_image_scores(spark, data_dir).select("model", "image_id", "probs").collect()
    expected = {(r.model, r.image_id): [(i, names.get(i), p) for i, p in brute_top_k(r.probs)]
                for r in scores}
    got = {(r.model, r.image_id): [(s.label, s.class_name, s.pct) for s in r.top3]
           for r in evaluation.top_k_classes(spark, data_dir).collect()}
    assert len(got) == len(scores)
    assert got == expected
