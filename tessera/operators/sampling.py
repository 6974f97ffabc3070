"""Repeatable splits, previews and batch numbering, all seeded by hashing.

Random draws are MD5 digests of ``seed`` and row keys rather than ``rand()``,
whose values depend on partitioning; the same seed therefore gives the same
rows on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import ranked_by_key, seeded_md5


def class_quotas(df: DataFrame, label_col: str, fraction: float,
                 counts: DataFrame | None = None) -> DataFrame:
    """``(label, quota)``: ceil(fraction * n) rows shared by largest remainder.

    Each label gets the floor of its exact share; leftover rows go one each to
    the labels with the largest remainders, ties to the lower label. Works on
    the per-label count table only (one row per class); ``counts`` may give
    that table ``(label, n_label)`` directly.
    """
    if counts is None:
        counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_label"))
    everything = Window.partitionBy()
    total = F.sum("n_label").over(everything)
    target = F.ceil(F.lit(fraction) * total)
    exact = F.col("_target") * F.col("n_label")
    whole = "decimal(19,0)"  # products of two row counts do not fit a long
    shares = (counts.withColumn("n_label", F.col("n_label").cast(whole))
              .withColumn("_total", total.cast(whole))
              .withColumn("_target", target.cast(whole))
              .withColumn("_floor", F.expr("cast((_target * n_label) div _total as decimal(19,0))"))
              .withColumn("_rem", exact - F.col("_floor") * F.col("_total")))
    leftover = F.col("_target") - F.sum("_floor").over(everything)
    order = Window.orderBy(F.col("_rem").desc(), F.col(label_col).asc())
    return (shares.withColumn("_leftover", leftover)
            .withColumn("_pos", F.row_number().over(order))
            .select(label_col, (F.col("_floor") + F.when(F.col("_pos") <= F.col("_leftover"), 1)
                                .otherwise(0)).cast("long").alias("quota")))


def stratified_split(df: DataFrame, id_col: str, label_col: str, fraction: float = 0.2,
                     seed: int = 42, part_col: str = "part") -> DataFrame:
    """Add ``part_col`` ('train' / 'val') with exact per-class validation quotas.

    Within a label, the rows with the smallest MD5 of ``'<seed>:<id>'`` go to
    validation. The per-class quota table is tiny (one row per class) and
    is derived from the ranking's bucket counts, so the rows are read once.
    """
    keyed = df.withColumn("_key", seeded_md5(seed, id_col))
    ranked, buckets = ranked_by_key(keyed, [label_col], "_key", id_col, "_rank", with_counts=True)
    per_label = buckets.groupBy(label_col).agg(F.sum("_n").alias("n_label"))
    quotas = class_quotas(df, label_col, fraction, per_label)
    return (ranked.join(quotas, label_col)
            .withColumn(part_col, F.when(F.col("_rank") <= F.col("quota"), "val").otherwise("train"))
            .drop("_key", "_rank", "quota"))


def seeded_preview(df: DataFrame, id_col: str, n: int = 25, seed: int = 42) -> DataFrame:
    """The ``n`` rows with the smallest MD5 of ``'<seed>:<id>'`` (a top-k, not a sort)."""
    return (df.withColumn("_key", seeded_md5(seed, id_col))
            .orderBy("_key", id_col).limit(n).drop("_key"))


def assign_batches(df: DataFrame, id_col: str, batch_size: int = 64, epochs: int = 3,
                   seed: int = 42) -> DataFrame:
    """``(epoch, id, batch, position)``: a seeded shuffle into batches per epoch.

    Each epoch orders rows by MD5 of ``'<seed>:<epoch>:<id>'``; consecutive
    runs of ``batch_size`` form batches, the last one possibly shorter.
    """
    epoch_rows = df.select(id_col).withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    keyed = epoch_rows.withColumn("_key", seeded_md5(seed, "epoch", id_col))
    ranked = ranked_by_key(keyed, ["epoch"], "_key", id_col, "_rank")
    zero = F.col("_rank") - 1
    return ranked.select(
        F.col("epoch").cast("int").alias("epoch"), id_col,
        F.floor(zero / batch_size).cast("int").alias("batch"),
        (zero % batch_size).cast("int").alias("position"))
