"""Dataset profiling: counts, class shares, length statistics and top terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def class_distribution(df: DataFrame, group_cols: list[str], label_col: str = "label") -> DataFrame:
    """Count and percentage of each label within each group."""
    counts = df.groupBy(*group_cols, label_col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*group_cols))
    return counts.withColumn("pct", F.lit(100.0) * F.col("n") / total)


def top_terms(words: DataFrame, group_col: str, word_col: str = "word", k: int = 100) -> DataFrame:
    """``(group, rank, word, n)``: the ``k`` most frequent words per group.

    Ties go to the word in code-point order. The rank filter lets Spark keep
    only the top ``k`` per group in each task before the final shuffle.
    """
    counts = words.groupBy(group_col, word_col).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(group_col).orderBy(F.col("n").desc(), F.col(word_col).asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select(group_col, F.col("rank").cast("int").alias("rank"),
                    F.col(word_col).alias("word"), "n"))


def length_stats(df: DataFrame, group_col: str, length: Column) -> DataFrame:
    """``(group, n, mean_len, median_len)`` with an exact interpolated median."""
    return (df.groupBy(group_col)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(length).alias("mean_len"),
                 F.percentile(length, 0.5).alias("median_len")))


def length_histogram(lengths: DataFrame, length_col: str = "length", bins: int = 50) -> DataFrame:
    """Equal-width bins from minimum to maximum; the last bin holds the maximum.

    Every bin appears, empty ones with ``n = 0``. When all lengths are equal,
    every row falls in bin 0 and the width is 0. The rows are read once, into
    counts per distinct length (a small table, materialized in the checkpoint
    folder); the minimum and maximum are two scalars read from that table,
    and the bins are summed from it.
    """
    spark = lengths.sparkSession
    per_length = cut_lineage(lengths.groupBy(F.col(length_col).alias("_len"))
                             .agg(F.count(F.lit(1)).alias("_n")))
    bounds = per_length.agg(F.min("_len").alias("lo"), F.max("_len").alias("hi")).first()
    lo, hi = F.lit(bounds["lo"]), F.lit(bounds["hi"])
    span = hi - lo
    index = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("_len") - lo) * F.lit(bins) / span), F.lit(bins - 1)))
    counts = per_length.groupBy(index.cast("int").alias("bin")).agg(F.sum("_n").alias("n"))
    width = span / F.lit(bins)
    return (spark.range(bins).select(F.col("id").cast("int").alias("bin"))
            .join(counts, "bin", "left")
            .select("bin",
                    (lo + F.col("bin") * width).cast("double").alias("lower"),
                    (lo + (F.col("bin") + 1) * width).cast("double").alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def box_stats(df: DataFrame, group_col: str, length_col: str = "length") -> DataFrame:
    """Per group: interpolated quartiles, Tukey whiskers and outlier count.

    The rows are read once, into counts per (group, length); lengths are
    whole numbers with few distinct values, so everything after that pass
    runs on the small count table. Quartiles are exact percentiles weighted
    by those counts, taken over each group's count rows as a window, and one
    grouping then gives the whiskers and outliers. A value is below the low
    whisker exactly when it is below the low fence (the whisker is the
    smallest value at or above the fence), so both come from one pass.
    """
    counts = df.groupBy(group_col, F.col(length_col).alias("_len")).agg(F.count(F.lit(1)).alias("_n"))
    quartiles = F.percentile(F.col("_len"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_n"))
    q = counts.withColumn("_q", quartiles.over(Window.partitionBy(group_col)))
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    value = F.col("_len")
    return q.groupBy(group_col).agg(
        F.first(q1).alias("q1"), F.first(F.col("_q")[1]).alias("median"), F.first(q3).alias("q3"),
        F.min(F.when(value >= lo, value)).cast("int").alias("whisker_low"),
        F.max(F.when(value <= hi, value)).cast("int").alias("whisker_high"),
        F.sum(F.when((value < lo) | (value > hi), F.col("_n")).otherwise(0)).cast("long").alias("n_outliers"))


def coverage(lengths: DataFrame, thresholds: list[int], length_col: str = "length") -> DataFrame:
    """``(threshold, pct)``: percentage of rows with length <= threshold.

    One pass counts rows per distinct length; over that small table merged
    with the thresholds, a running sum gives the rows at or below each
    threshold and a plain sum gives the total, so the rows are read once.
    With no rows at all the percentages are null.
    """
    spark = lengths.sparkSession
    per_length = lengths.groupBy(F.col(length_col).alias("len")).agg(F.count(F.lit(1)).alias("n"))
    marks = spark.createDataFrame([(int(t),) for t in thresholds], "len long")
    merged = (per_length.select(F.col("len").cast("long"), F.col("n"), F.lit(False).alias("mark"))
              .unionByName(marks.select("len", F.lit(0).cast("long").alias("n"),
                                        F.lit(True).alias("mark"))))
    running = Window.orderBy("len", "mark").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy("len", "mark").rowsBetween(Window.unboundedPreceding,
                                                           Window.unboundedFollowing)
    return (merged.withColumn("_cum", F.sum("n").over(running))
            .withColumn("_total", F.sum("n").over(everything))
            .where("mark")
            .select(F.col("len").cast("int").alias("threshold"),
                    F.try_divide(F.lit(100.0) * F.col("_cum"), F.col("_total")).alias("pct")))
