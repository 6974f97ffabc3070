"""Inputs shared by several jobs, derived from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.corpus import preprocess
from tessera.operators.words import NounLemmatizer
from tessera.sources.reviews import ingest_reviews, normalize_split, ok_reviews
from tessera.sources.tables import read_table


def ingested_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_reviews(read_table(spark, data_dir, "reviews"))


def ok_reviews_of(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Ingested reviews with status ok, restricted to ``splits`` when given.

    Copies of a review are equal rows, so they share their split: the split
    filter is applied before the deduplication shuffle, which then carries
    only the wanted splits.
    """
    reviews = read_table(spark, data_dir, "reviews")
    if splits:
        reviews = reviews.where(normalize_split(F.col("split")).isin(*splits))
    return ok_reviews(ingest_reviews(reviews), *splits)


def lemmatizer(spark: SparkSession, data_dir: str) -> NounLemmatizer:
    return NounLemmatizer(read_table(spark, data_dir, "lexicon"))


def processed_reviews(spark: SparkSession, data_dir: str, ingested: DataFrame | None = None) -> DataFrame:
    """Ingested reviews with the full text preparation columns."""
    if ingested is None:
        ingested = ingested_reviews(spark, data_dir)
    return preprocess(ingested, lemmatizer(spark, data_dir))
