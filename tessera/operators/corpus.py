"""Review text preparation: clean, tokenize, drop stop words, lemmatize, join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import clean_text, join_words, remove_stopwords, tokenize
from tessera.operators.words import NounLemmatizer


def with_tokens(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``clean_text`` and ``tokens`` (the cleaned text's words)."""
    return (df.withColumn("clean_text", clean_text(F.col(text_col)))
            .withColumn("tokens", tokenize(F.col("clean_text"))))


def preprocess(df: DataFrame, lemmatizer: NounLemmatizer, id_col: str = "review_id",
               text_col: str = "text") -> DataFrame:
    """Add ``original_tokens``, ``lemmatized`` and ``processed_text``.

    ``original_tokens`` are the words left after stop-word removal,
    ``lemmatized`` their noun lemmas (same length and order) and
    ``processed_text`` the lemmas joined by spaces, which is what the text
    models read. Null text gives null in all three.
    """
    df = with_tokens(df, text_col).withColumn("original_tokens",
                                              remove_stopwords(F.col("tokens")))
    df = lemmatizer.transform(df, id_col, "original_tokens", "lemmatized")
    return df.withColumn("processed_text", join_words(F.col("lemmatized")))
