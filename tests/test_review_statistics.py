"""Word pairs and merged profiles against plain counts, on made-up texts and the given reviews."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators.corpus import with_tokens
from tessera.operators.text_profiles import profile_growth, store_profiles
from tessera.operators.word_pairs import log_likelihood, scored_pairs
from tessera.plans import reviews
from tessera.plans.common import ok_reviews_of, processed_reviews


def plain_score(n, a, b, total):
    if total in (a, b):
        return 0.0
    cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
    return 2 * sum(o * math.log(o * total / e) for o, e in cells if o > 0)


def plain_pairs(texts):
    pairs, singles = defaultdict(Counter), defaultdict(Counter)
    for label, words in texts:
        singles[label].update(words or [])
        pairs[label].update(zip(words or [], (words or [])[1:]))
    return {(label, *pair): (n, plain_score(n, singles[label][pair[0]], singles[label][pair[1]], singles[label].total()))
            for label, counts in pairs.items() for pair, n in counts.items()}


def test_score_of_a_perfect_pair(spark):
    counts = spark.createDataFrame([(5, 5, 5, 1000), (3, 4, 4, 4)], "n long, a long, b long, total long")
    got = [r[0] for r in counts.select(log_likelihood(F.col("n"), F.col("a"), F.col("b"), F.col("total"))).collect()]
    assert got == [pytest.approx(62.96, abs=0.005), 0.0]


def test_pairs_equal_plain_counts(spark):
    texts = [(1, ["a", "a", "a", "b"]), (1, ["b"]), (1, []), (1, None), (0, ["a", "b", "a", "b"]), (0, ["c"]), (2, ["z", "z"])]
    got = {(r.label, r.first_word, r.second_word): (r.n, r.score) for r in scored_pairs(
        spark.createDataFrame(texts, "label int, words array<string>"), "label", "words").collect()}
    want = plain_pairs(texts)
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_pairs_of_the_given_reviews(spark, sf001):
    train = processed_reviews(spark, sf001, ok_reviews_of(spark, sf001, "train")).select("label", "lemmatized").collect()
    want = {k: v for k, v in plain_pairs(map(tuple, train)).items() if v[1] > 30}
    got = {tuple(r)[:3]: (r.n, r.score) for r in reviews.word_pairs_by_class(spark, sf001).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_profiles_merge_without_old_texts(spark, tmp_path):
    path = str(tmp_path / "profiles")
    texts = [("x", 2001, ["a", "b"]), ("x", 2001, None), ("x", None, ["c"] * 7), ("x", 2003, ["a", "d", "e"]), ("y", None, ["q"])]
    for batch in ("first", "second", "second"):  # the second batch is stored twice, as after a failure
        some = texts[:2] if batch == "first" else texts[2:]
        store_profiles(spark.createDataFrame(some, "g string, year int, words array<string>"), ["g", "year"], "words", path, batch)
    got = sorted(map(tuple, profile_growth(spark, path, "g", "year", {"half": 0.5, "most": 0.9}).collect()))
    assert got == [("x", 2001, 3, 3, 2, 7), ("x", 2003, 4, 5, 2, 7)]


def test_growth_of_the_given_reviews(spark, sf001):
    rows = with_tokens(ok_reviews_of(spark, sf001)).select("split", F.year("posted_at").alias("year"), "tokens").collect()
    got = reviews.review_profile_growth(spark, sf001).collect()
    assert {(r.split, r.year) for r in got} == {(r.split, r.year) for r in rows if r.year}
    for r in got:
        upto = [x.tokens or [] for x in rows if x.split == r.split and (x.year is None or x.year <= r.year)]
        lengths, words = sorted(map(len, upto)), len(set().union(*upto))
        assert r.n_reviews == len(upto) and abs(r.approx_distinct_words - words) <= 0.05 * words
        assert r.median_words == lengths[math.ceil(0.5 * len(upto)) - 1]
        assert r.p90_words == lengths[math.ceil(0.9 * len(upto) - 1e-9) - 1]
    assert got
