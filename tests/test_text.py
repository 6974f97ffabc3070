"""Text functions on small rows built here, including odd ones (null, empty, junk)."""

from pyspark.sql import functions as F

from tessera.functions.porter import porter_stem
from tessera.functions.text import STOP_WORDS, clean_text, pad_sequence, remove_stopwords, tokenize
from tessera.operators.words import NounLemmatizer, stem_tokens


def one_col(spark, values, ddl):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id int, v {ddl}")


def test_clean_text_examples(spark):
    rows = ["Great<br />film, 10/10!", "Café déjà-vu", "1 < 2 but 3 > 2 ok", None, "",
            "see http://x.y/z now", "a b c", "!!!"]
    df = one_col(spark, rows, "string").select("id", clean_text(F.col("v")).alias("c"))
    got = {r.id: r.c for r in df.collect()}
    assert got[0] == "greatfilm"
    assert got[1] == "caf djvu"
    assert got[2] == "ok"
    assert got[3] is None
    assert got[4] == ""
    assert got[5] == "see now"
    assert got[6] == "a b c"
    assert got[7] == ""


def test_clean_text_is_idempotent(spark):
    rows = ["Great<br />film, 10/10!", "  Don't   GO  www.site.com here ", "x<y>z"]
    df = one_col(spark, rows, "string").select(clean_text(F.col("v")).alias("c"))
    twice = df.select("c", clean_text(F.col("c")).alias("cc")).collect()
    assert all(r.c == r.cc for r in twice)


def test_tokenize_splits_six_forms(spark):
    rows = ["cannot wait gonna go", "", None, "wannabe gimme lemme gotta"]
    got = {r.id: r.t for r in one_col(spark, rows, "string")
           .select("id", tokenize(F.col("v")).alias("t")).collect()}
    assert got[0] == ["can", "not", "wait", "gon", "na", "go"]
    assert got[1] == []
    assert got[2] is None
    assert got[3] == ["wannabe", "gim", "me", "lem", "me", "got", "ta"]


def test_stop_words_keep_order_and_repeats(spark):
    assert len(STOP_WORDS) == 153 and "not" in STOP_WORDS and "would" not in STOP_WORDS
    rows = [["i", "dont", "like", "it", "not", "good", "like"], [], None]
    got = {r.id: r.t for r in one_col(spark, rows, "array<string>")
           .select("id", remove_stopwords(F.col("v")).alias("t")).collect()}
    assert got[0] == ["dont", "like", "good", "like"]
    assert got[1] == []
    assert got[2] is None


def test_pad_sequence_examples(spark):
    rows = [[2, 3, 1, 2, 3], [2, 3], []]
    got = {r.id: r.p for r in one_col(spark, rows, "array<int>")
           .select("id", pad_sequence(F.col("v"), 4).alias("p")).collect()}
    assert got == {0: [2, 3, 1, 2], 1: [2, 3, 0, 0], 2: [0, 0, 0, 0]}


def test_porter_examples():
    cases = {"caresses": "caress", "ponies": "poni", "hopping": "hop", "relational": "relat",
             "cats": "cat", "feed": "feed", "agreed": "agre", "motoring": "motor", "happy": "happi",
             "generalization": "gener", "electrical": "electr", "adjustment": "adjust",
             "controlling": "control", "rolling": "roll", "a": "a"}
    for word, stem in cases.items():
        assert porter_stem(word) == stem, word


def test_stems_keep_order_null_and_empty(spark):
    rows = [["ponies", "hopping", "ponies"], [], None]
    df = one_col(spark, rows, "array<string>")
    got = {r.id: r.stems for r in stem_tokens(df, "id", "v", "stems").collect()}
    assert got == {0: ["poni", "hop", "poni"], 1: [], 2: None}


def _lexicon(spark):
    # A tiny lexicon made up for the test: five lemmas and one irregular form.
    rows = [("movie", "movie"), ("story", "story"), ("box", "box"), ("mouse", "mouse"),
            ("row", "row"), ("mice", "mouse")]
    return spark.createDataFrame(rows, "word string, lemma string")


def test_lemmatizer_keeps_order_and_nulls(spark):
    lex = NounLemmatizer(_lexicon(spark))
    rows = [["movies", "stories", "boxes", "mice", "acted", "movies"], [], None]
    df = one_col(spark, rows, "array<string>")
    got = {r.id: r.out for r in lex.transform(df, "id", "v", "out").collect()}
    assert got == {0: ["movie", "story", "box", "mouse", "acted", "movie"], 1: [], 2: None}
