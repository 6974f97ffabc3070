"""Jobs that score reviews with the exported recurrent sentiment network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.decisions import binary_confidence, binary_pred, sentiment_name
from tessera.operators.recurrent import SEQUENCE_LENGTH, recurrent_score
from tessera.operators.vocabulary import UNKNOWN_ID, lookup_sequence, word_index_table
from tessera.plans.common import ok_reviews_of, processed_reviews
from tessera.sources.reviews import ingest_reviews, ok_reviews
from tessera.sources.tables import read_table


def _network_score(spark: SparkSession, data_dir: str, ids: Column) -> Column:
    layers = (read_table(spark, data_dir, "network_layers").where("network = 'reviews_rnn'")
              .dropDuplicates(["position"]))
    index = word_index_table(read_table(spark, data_dir, "word_index"))
    return recurrent_score(ids, layers, index.join(read_table(spark, data_dir, "word_vectors"), "word"))


def review_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, sentiment and confidence of every encoded review."""
    score = _network_score(spark, data_dir, F.col("ids"))
    pred = binary_pred(F.col("score"))
    return (read_table(spark, data_dir, "encoded_reviews").select("review_id", score.alias("score"))
            .select("review_id", "score", sentiment_name(pred).alias("sentiment"),
                    binary_confidence(F.col("score"), pred).alias("confidence")))


def text_scores(spark: SparkSession, data_dir: str, reviews: DataFrame, *keep: str) -> DataFrame:
    """review_id, the columns ``keep`` and ``score``, which the network gives to the text of each ingested review."""
    words = processed_reviews(spark, data_dir, reviews).select(
        "review_id", *keep, F.slice("lemmatized", 1, SEQUENCE_LENGTH).alias("words"))
    index = read_table(spark, data_dir, "word_index").select("word", (F.col("rank") + 3).alias("token_id"))
    ids = lookup_sequence(words, "review_id", "words", index, "word", "token_id", UNKNOWN_ID, "ids", keep=keep)
    return ids.select("review_id", *keep, _network_score(spark, data_dir, F.col("ids")).alias("score"))


def raw_review_scores(spark: SparkSession, data_dir: str, reviews: DataFrame) -> DataFrame:
    """Score, sentiment and confidence of raw ``reviews`` that pass the ingest checks, one row per review_id.

    The dictionaries and the network come from ``data_dir``.
    """
    pred = binary_pred(F.col("score"))
    return text_scores(spark, data_dir, ok_reviews(ingest_reviews(reviews)), "title_id").select(
        "review_id", "title_id", "score", sentiment_name(pred).alias("sentiment"),
        binary_confidence(F.col("score"), pred).alias("confidence"))


def title_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, positive share and mean score of each title by month (UTC), from the texts alone.

    Reviews without a date form a group of their own with month null.
    """
    utc = F.to_utc_timestamp("posted_at", F.current_timezone())
    ok = ok_reviews_of(spark, data_dir).withColumn("month", F.trunc(utc, "month"))
    return (text_scores(spark, data_dir, ok, "title_id", "month").groupBy("title_id", "month")
            .agg(F.count("*").alias("n_reviews"), F.count_if(F.col("score") > 0.5).alias("n_positive"),
                 F.avg("score").alias("mean_score"))
            .select("title_id", "month", "n_reviews", "n_positive",
                    (F.col("n_positive") * 100.0 / F.col("n_reviews")).alias("positive_pct"), "mean_score"))
