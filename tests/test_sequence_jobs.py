"""Padding and the model-ready export agree with the encoded reviews, padded in plain Python."""

import os

import pytest

from tessera.plans import reviews, sequences
from tessera.plans.common import ok_reviews_of

MAX_LEN = 200


def padded(ids):
    return (list(ids) + [0] * MAX_LEN)[:MAX_LEN]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def jobs(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    encoded = {r.review_id: (r.split, r.label, r.ids)
               for r in sequences.review_encode(spark, data_dir).collect()}
    return data_dir, encoded


def test_padding_keeps_first_ids_and_fills_zeros(spark, jobs):
    data_dir, encoded = jobs
    got = {r.review_id: r.padded for r in sequences.sequence_padding(spark, data_dir).collect()}
    assert got == {i: padded(ids) for i, (_, _, ids) in encoded.items()}
    assert all(len(p) == MAX_LEN for p in got.values())


def test_export_holds_every_labeled_review_once(spark, jobs):
    data_dir, encoded = jobs
    rows = sequences.padded_sequence_export(spark, data_dir).collect()
    ids = [r.review_id for r in rows]
    assert len(ids) == len(set(ids))
    labeled = {r.review_id: r.split for r in ok_reviews_of(spark, data_dir, "train", "test").collect()}
    assert set(ids) == set(labeled)
    split = {r.review_id: r.part for r in reviews.stratified_split(spark, data_dir).collect()}
    for r in rows:
        expected_part = "test" if labeled[r.review_id] == "test" else split[r.review_id]
        assert r.part == expected_part
        assert r.label == encoded[r.review_id][1]
        assert r.padded == padded(encoded[r.review_id][2])
