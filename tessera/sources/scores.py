"""Validation of exported model scores (sigmoid scores and class probabilities)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_CLASSES = 10


def validate_review_scores(scores: DataFrame) -> DataFrame:
    """One row per (model, review_id) with ``status`` and ``reason``."""
    df = scores.dropDuplicates(["model", "review_id"])
    s = F.col("score")
    reason = F.when(s.isNull(), "null_score").when((s < 0) | (s > 1), "out_of_range")
    return (df.withColumn("reason", reason)
            .withColumn("status", F.when(reason.isNull(), "ok").otherwise("quarantined")))


def validate_image_scores(scores: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """One row per (model, image_id) with ``status`` and ``reason``; sums are not checked."""
    df = scores.dropDuplicates(["model", "image_id"])
    p = F.col("probs")
    bad_value = F.exists(p, lambda x: x.isNull() | (x < 0) | (x > 1))
    reason = (F.when(p.isNull(), "null_score")
              .when(F.size(p) != num_classes, "bad_length")
              .when(bad_value, "out_of_range"))
    return (df.withColumn("reason", reason)
            .withColumn("status", F.when(reason.isNull(), "ok").otherwise("quarantined")))


def score_status(review_scores: DataFrame, image_scores: DataFrame) -> DataFrame:
    """``(kind, model, item_id, status, reason)`` over both score tables."""
    reviews = validate_review_scores(review_scores).select(
        F.lit("review").alias("kind"), "model", F.col("review_id").alias("item_id"),
        "status", "reason")
    images = validate_image_scores(image_scores).select(
        F.lit("image").alias("kind"), "model", F.col("image_id").alias("item_id"),
        "status", "reason")
    return reviews.unionByName(images)
