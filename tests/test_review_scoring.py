"""Recurrent scores against a plain step-by-step pass over small made-up networks and the given tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.recurrent import recurrent_score
from tessera.plans import review_scoring
from tessera.plans.common import ok_reviews_of
from tessera.sources.tables import read_table


def plain_score(ids, vectors, weights, bias, out, out_bias):
    state = np.zeros(len(bias))
    for i in (list(ids) + [0] * 200)[:200]:
        x = vectors.get(i, np.zeros(len(weights) - len(bias)))
        state = np.tanh(np.concatenate([x, state]) @ weights + bias)
    return 1 / (1 + math.exp(-(state @ out + out_bias)[0]))


def test_scores_of_a_small_network(spark):
    draw = np.random.default_rng(3)
    weights, bias = draw.normal(size=(5, 2)), draw.normal(size=2)
    out, out_bias = draw.normal(size=(2, 1)), draw.normal(size=1)
    vectors = {i: draw.normal(size=3) for i in (4, 7, 9)}
    layers = spark.createDataFrame(
        [("recurrent", [5, 2], weights.ravel().tolist(), bias.tolist()),
         ("dense", [2, 1], out.ravel().tolist(), out_bias.tolist())],
        "kind string, shape array<int>, weights array<double>, bias array<double>")
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "token_id int, vector array<double>")
    texts = [[], [4], [7, 5, 9, 100], [9] * 199 + [4], [9] * 200 + [4, 7], [9] * 200]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, ids array<int>")
    got = {r.id: r.score for r in df.select("id", recurrent_score(F.col("ids"), layers, table).alias("score")).collect()}
    for i, ids in enumerate(texts):
        assert got[i] == pytest.approx(plain_score(ids, vectors, weights, bias, out, out_bias), abs=1e-12)
    assert got[4] == got[5]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_encoded_review_is_scored(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = review_scoring.review_batch_scoring(spark, data_dir).collect()
    expected = {r.review_id: r.ids for r in read_table(spark, data_dir, "encoded_reviews").collect()}
    assert sorted(r.review_id for r in rows) == sorted(expected)
    layers = {r.kind: r for r in read_table(spark, data_dir, "network_layers").where("network = 'reviews_rnn'").collect()}
    cell, dense = layers["recurrent"], layers["dense"]
    ranks = {r.word: r["rank"] + 3 for r in read_table(spark, data_dir, "word_index").collect()}
    vectors = {ranks[r.word]: np.array(r.vector) for r in read_table(spark, data_dir, "word_vectors").collect()
               if r.word in ranks}
    for r in rows[:20]:
        score = plain_score(expected[r.review_id], vectors, np.array(cell.weights).reshape(cell.shape),
                            np.array(cell.bias), np.array(dense.weights).reshape(dense.shape), np.array(dense.bias))
        assert r.score == pytest.approx(score, abs=1e-9)
        assert r.sentiment == ("POSITIVE" if r.score > 0.5 else "NEGATIVE")
        assert r.confidence == pytest.approx(max(r.score, 1 - r.score))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_title_report_counts_every_ok_review_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = review_scoring.title_sentiment_report(spark, data_dir).collect()
    assert len({(r.title_id, r.month) for r in rows}) == len(rows)
    assert sum(r.n_reviews for r in rows) == ok_reviews_of(spark, data_dir).count()
    assert all(r.month is None or r.month.day == 1 for r in rows)
    assert all(0 <= r.n_positive <= r.n_reviews and 0 < r.mean_score < 1 for r in rows)
