"""Vocabulary fitting, encoding and decoding on small corpora built here."""

from tessera.operators.vocabulary import (decode_sequences, encode_sequences, fit_vocabulary, lookup_sequence,
                                          word_index_table)


def test_fit_vocabulary_ties_go_to_first_seen(spark):
    docs = spark.createDataFrame([(2, ["b", "a", "c"]), (1, ["c", "a"]), (3, [])],
                                 "id long, words array<string>")
    vocab = {r.word: (r.token_id, r.freq) for r in fit_vocabulary(docs, "id", "words").collect()}
    # a and c occur twice; c is seen first (doc 1, position 0)
    assert vocab == {"<OOV>": (1, None), "c": (2, 2), "a": (3, 2), "b": (4, 1)}


def test_encode_example(spark):
    vocab = spark.createDataFrame([("<OOV>", 1, None), ("plot", 2, 5), ("film", 3, 4), ("actor", 4, 3)],
                                  "word string, token_id int, freq long")
    docs = spark.createDataFrame([(1, ["plot", "film", "actor", "plot", "film"]), (2, []), (3, ["zzz"])],
                                 "id long, words array<string>")
    got = {r.id: r.ids for r in encode_sequences(docs, "id", "words", vocab, num_words=4).collect()}
    assert got == {1: [2, 3, 1, 2, 3], 2: [], 3: [1]}


def test_decode_example(spark):
    index = spark.createDataFrame([("the", 1), ("film", 2)], "word string, rank int")
    table = word_index_table(index)
    docs = spark.createDataFrame([(1, [1, 4, 5, 2, 99]), (2, [])], "id long, ids array<int>")
    got = {r.id: r.text for r in decode_sequences(docs, "id", "ids", table).collect()}
    assert got == {1: "<START> the film <UNK> ?", 2: ""}


def test_small_and_large_tables_give_equal_lookups(spark):
    table = spark.createDataFrame([("a", 5), ("b", 6)], "word string, code int")
    docs = spark.createDataFrame([(1, ["b", None, "zz", "a", "a"], "x"), (2, [], None), (3, None, "y"), (4, [None], "")],
                                 "id long, words array<string>, other string").repartition(3)
    small, large = ({r.id: (r.other, r.codes) for r in lookup_sequence(
        docs, "id", "words", table, "word", "code", -1, "codes", bounded=bounded, keep=("other",)).collect()}
        for bounded in (True, False))
    assert small == large == {1: ("x", [6, -1, -1, 5, 5]), 2: (None, []), 3: ("y", None), 4: ("", [-1])}
