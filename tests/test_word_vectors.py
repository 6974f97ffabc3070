"""Vectors learned from neighbouring words: which words get one, closeness, and independence of partitioning."""

import numpy as np
import pytest

from tessera.operators.word_vectors import learn_word_vectors, neighbour_pairs


def test_neighbours_of_a_short_text(spark):
    texts = spark.createDataFrame([(["c", "a", "b", "c"],), (["x"],), ([],)], "words array<string>")
    rows = texts.select(neighbour_pairs("words", 2).alias("pairs")).collect()
    assert [sorted((p.a, p.b, p.near) for p in r.pairs) for r in rows] == [
        [("a", "b", 2), ("a", "c", 1), ("a", "c", 2), ("b", "c", 1), ("b", "c", 2)], [], []]


@pytest.fixture(scope="module")
def topics():
    """Made-up topics that share no words."""
    return [[f"{topic}{i}" for i in range(6)] for topic in ("sea", "bread", "stone")]


@pytest.fixture(scope="module")
def texts(spark, topics):
    draw = np.random.default_rng(4)
    rows = [(draw.choice(topics[i % 3], 12).tolist(),) for i in range(300)]
    return spark.createDataFrame(rows + [(["rare"] * 4,), ([],), (None,), *[(["alone"],)] * 5], "words array<string>")


def test_words_of_one_topic_are_closer(texts, topics):
    got = {r.word: np.array(r.vector) for r in learn_word_vectors(texts, "words", size=100).collect()}
    assert set(got) == {w for t in topics for w in t} | {"alone"}
    assert all(len(v) == 100 and np.isclose(np.linalg.norm(v), 1, atol=1e-5) for v in got.values())
    unit = np.stack([got[w] for t in topics for w in t])
    topic = np.repeat(np.arange(3), 6)
    same = topic[:, None] == topic
    assert (unit @ unit.T)[same].min() > (unit @ unit.T)[~same].max()


def test_partitioning_leaves_vectors_equal(texts):
    runs = [{r.word: r.vector for r in learn_word_vectors(texts.repartition(n), "words").collect()} for n in (3, 17)]
    assert runs[0] == runs[1]
    other = {r.word: r.vector for r in learn_word_vectors(texts, "words", seed=1).collect()}
    assert set(other) == set(runs[0]) and other != runs[0]
