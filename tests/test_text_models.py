"""Sentiment models trained on the given reviews: exact counts and quality on held-out reviews."""

import os

from tessera.plans import models
from tessera.plans.common import ok_reviews_of


def test_text_models_learn(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    rows = {r.model: r for r in models.sentiment_text_models(spark, data_dir).collect()}
    assert set(rows) == {"bag_of_words", "ngram", "mean_embedding"}
    train, test = (ok_reviews_of(spark, data_dir, split).count() for split in ("train", "test"))
    for r in rows.values():
        assert (r.n_train + r.n_val, r.n_test) == (train, test)
        assert r.test_auc >= 0.75 and r.test_accuracy >= 0.70


def test_new_texts_agree_with_their_labels(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    scored = models.new_text_sentiment(spark, data_dir)
    assert scored.count() == ok_reviews_of(spark, data_dir).count()
    test = ok_reviews_of(spark, data_dir, "test").select("review_id", "label")
    agree = scored.join(test, "review_id").selectExpr("avg(int((sentiment = 'POSITIVE') = (label = 1)))").first()[0]
    assert agree >= 0.70
