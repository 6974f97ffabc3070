"""Profiles of text collections that are stored once and merged later.

A profile holds a sketch of the distinct words and the exact number of texts of
each length, so merged profiles describe all their texts without reading them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 14  # log2 of the sketch's buckets; the error of a count is about 0.7%


def store_profiles(texts: DataFrame, keys: list[str], words: str, path: str, batch: str) -> None:
    """Write one profile per value of ``keys`` for the texts of one batch; writing a batch again replaces it."""
    lengths = (texts.groupBy(*keys, F.coalesce(F.size(words), F.lit(0)).alias("length")).agg(F.count("*").alias("n"))
               .groupBy(*keys).agg(F.collect_list(F.struct("length", "n")).alias("lengths")))
    sketches = (texts.select(*keys, F.explode_outer(words).alias("word"))
                .groupBy(*keys).agg(F.hll_sketch_agg("word", F.lit(SKETCH_SIZE)).alias("words")))
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    (lengths.alias("l").join(sketches.alias("s"), same).select("l.*", "s.words")
     .write.mode("overwrite").parquet(f"{path}/batch={batch}"))


def profile_growth(spark: SparkSession, path: str, group: str, step: str, quantiles: dict[str, float]) -> DataFrame:
    """Per ``group`` and ``step``: figures of all texts up to that step, from the stored profiles alone.

    Profiles whose step is null count in every row of their group. Returns
    n_texts, approx_distinct_words and one length per entry of ``quantiles``:
    the smallest that at least this share of the texts does not exceed.
    """
    profiles = spark.read.parquet(path).select(group, step, "lengths", "words")
    steps = profiles.select(group, F.col(step).alias("_until")).dropna().distinct()
    upto = profiles.join(steps, group).where(F.col(step).isNull() | (F.col(step) <= F.col("_until")))
    words = upto.groupBy(group, "_until").agg(
        F.hll_sketch_estimate(F.hll_union_agg("words")).alias("approx_distinct_words"))
    counts = (upto.select(group, "_until", F.inline("lengths")).groupBy(group, "_until", "length").agg(F.sum("n").alias("n")))
    row = Window.partitionBy(group, "_until")
    counts = (counts.withColumn("n_texts", F.sum("n").over(row))
              .withColumn("reached", F.sum("n").over(row.orderBy("length"))))
    lengths = counts.groupBy(group, "_until").agg(F.first("n_texts").alias("n_texts"), *(
        F.min(F.when(F.col("reached") >= share * F.col("n_texts"), F.col("length"))).alias(name)
        for name, share in quantiles.items()))
    return lengths.join(words, [group, "_until"]).select(
        group, F.col("_until").alias(step), "n_texts", "approx_distinct_words", *quantiles)
