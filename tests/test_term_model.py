"""Text models that no partitioning changes, on made-up reviews and the given ones."""

import os
import random

import numpy as np
from tessera.plans import models
from tessera.plans.common import ok_reviews_of, processed_reviews


def made_up_reviews(spark):
    """Terms 0-9 stand in positive rows, 10-19 in negative ones, 20-39 in both."""
    draw = random.Random(4)
    rows = [("val" if i % 5 == 0 else "train", i % 2, draw.choices(range(10 - 10 * (i % 2), 20 - 10 * (i % 2)), k=3)
             + draw.choices(range(20, 40), k=draw.randint(0, 30)), 1.0) for i in range(400)] + [("train", 1, [], 1.0)]
    return spark.createDataFrame(rows, "part string, label int, terms array<int>, share double")


def test_vectors_tell_positive_from_negative_test_reviews(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    table = models.sentiment_word_vectors(spark, data_dir)
    polarity = {r.word: r.polarity for r in table.collect()}
    assert table.where("size(vector) != 128 or token_id >= 20000").count() == 0 and "<OOV>" in polarity
    test = processed_reviews(spark, data_dir, ok_reviews_of(spark, data_dir, "test")).select("label", "lemmatized").collect()
    scored = [(np.mean([polarity.get(w, polarity["<OOV>"]) for w in r.lemmatized or ["<OOV>"]]), r.label) for r in test]
    good, bad = (np.array([s for s, label in scored if label == k]) for k in (1, 0))
    assert (good[:, None] > bad).mean() >= 0.70
