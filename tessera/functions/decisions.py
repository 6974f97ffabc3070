"""Turning scores into decisions: binary thresholds, argmax and top-k classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_pred(score: Column, threshold: float = 0.5) -> Column:
    """1 only when the score is strictly above the threshold."""
    return F.when(score > F.lit(threshold), 1).otherwise(0)


def sentiment_name(pred: Column) -> Column:
    return F.when(pred == 1, "POSITIVE").otherwise("NEGATIVE")


def binary_confidence(score: Column, pred: Column) -> Column:
    """The score for a positive decision, one minus it otherwise."""
    return F.when(pred == 1, score).otherwise(F.lit(1.0) - score)


def argmax(probs: Column) -> Column:
    """0-based position of the largest value; the first maximum wins."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def top_k_pct(probs: Column, k: int = 3) -> Column:
    """The ``k`` best classes as ``struct(label, pct)``, pct rounded to one decimal.

    Order is by rounded percentage descending, equal percentages by lower
    label, so the first entry can differ from the argmax.
    """
    indexed = F.transform(probs, lambda p, i: F.struct(
        (-F.round(p * 100.0, 1)).alias("neg_pct"), i.cast("int").alias("label")))
    best = F.slice(F.array_sort(indexed), 1, k)
    return F.transform(best, lambda s: F.struct(s["label"].alias("label"),
                                                (-s["neg_pct"]).alias("pct")))


def clipped(p: Column, eps: float = 1e-7) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
