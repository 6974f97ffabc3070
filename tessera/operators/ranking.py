"""Exact global ranks by a hash order, computed in parallel.

Ranking every row of a group with one window would put each group in a
single task, and a classification set has only a few groups (two labels).
Instead, rows are spread over ``4096`` buckets by the leading hex digits of
their sort key; each (group, bucket) is ranked by its own window task, and a
running sum over the small per-bucket count table turns local ranks into
global ones. Because the bucket is a prefix of the key, bucket order equals
key order, so the ranks are exactly those of a single global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

PREFIX_DIGITS = 3


def seeded_md5(seed, *parts: Column | str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<part>:...'``; the same string in any engine."""
    pieces = [F.lit(str(seed))]
    for p in parts:
        pieces.append(F.col(p).cast("string") if isinstance(p, str) else p.cast("string"))
    return F.md5(F.concat_ws(":", *pieces))


def ranked_by_key(df: DataFrame, group_cols: list[str], key_col: str, tie_col: str,
                  rank_col: str = "rank", with_counts: bool = False):
    """Add ``rank_col`` (1-based) ordering rows by ``key_col`` then ``tie_col`` per group.

    ``key_col`` must be a hex string (such as an MD5 digest). The per-bucket
    counts are read off the ranked rows themselves (the largest local rank of
    each bucket), so the input is scanned and shuffled once. With
    ``with_counts`` the count table ``group_cols + (_bucket, _n)`` (at most
    4,096 rows per group) is returned as well.
    """
    bucketed = df.withColumn("_bucket", F.substring(F.col(key_col), 1, PREFIX_DIGITS))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(key_col, tie_col)
    numbered = bucketed.withColumn("_local", F.row_number().over(local))
    counts = numbered.groupBy(*group_cols, "_bucket").agg(F.max("_local").cast("long").alias("_n"))
    running = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_bucket",
                            F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    ranked = (numbered.join(offsets, [*group_cols, "_bucket"])
              .withColumn(rank_col, F.col("_offset") + F.col("_local"))
              .drop("_bucket", "_local", "_offset"))
    return (ranked, counts) if with_counts else ranked


def global_row_number(df: DataFrame, order_cols: list[Column], rank_col: str = "rank",
                      num_ranges: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` in the total order of ``order_cols``, in parallel.

    Rows are range-partitioned on the order (a sampled, distributed sort) and
    sorted within each range; a row's position in its range comes from
    ``monotonically_increasing_id`` in that same pass. The numbered rows are
    materialized once, because the sampled range bounds are only stable
    within one evaluation; a running sum over the per-range counts (one row
    per range) then shifts local positions into global ranks. The order
    columns must make the order total.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    numbered = cut_lineage(
        df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
        .withColumn("_range", part)
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33) + 1))
    counts = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_range")
            .withColumn(rank_col, F.col("_offset") + F.col("_local"))
            .drop("_range", "_local", "_offset"))
