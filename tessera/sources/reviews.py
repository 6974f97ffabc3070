"""Review ingest: one copy per review, normalized split, quarantined bad rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_CLASS

VALID_SPLITS = ("train", "test", "unsup")
LABELED_SPLITS = ("train", "test")

REVIEW_COLUMNS = ("review_id", "title_id", "split", "text", "rating", "label",
                  "posted_at", "status", "reason")


def strip_whitespace(c: Column) -> Column:
    """Remove Unicode white space from both ends."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def normalize_split(c: Column) -> Column:
    return F.lower(strip_whitespace(c))


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id (rows sharing an id are copies) with split normalized."""
    return (reviews.dropDuplicates(["review_id"])
            .withColumn("split", normalize_split(F.col("split"))))


def review_reason(split: Column, text: Column, label: Column) -> Column:
    """First failing check of a review with normalized split, else null."""
    blank = text.isNull() | (F.length(strip_whitespace(text)) == 0)
    labeled = split.isin(*LABELED_SPLITS)
    bad_label = ((labeled & (label.isNull() | ~label.isin(0, 1)))
                 | ((split == "unsup") & label.isNotNull()))
    return (F.when(~split.isin(*VALID_SPLITS) | split.isNull(), "bad_split")
            .when(blank, "missing_text")
            .when(bad_label, "bad_label"))


def ingest_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct reviews with ``status`` ('ok' / 'quarantined') and ``reason``.

    Text is kept exactly as given. Output has one row per distinct review_id.
    Rows are checked before copies are dropped, so a job that needs no text
    does not shuffle any.
    """
    df = reviews.withColumn("split", normalize_split(F.col("split")))
    reason = review_reason(F.col("split"), F.col("text"), F.col("label"))
    return (df.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("quarantined"))
            .select(*REVIEW_COLUMNS).dropDuplicates(["review_id"]))


def ok_reviews(ingested: DataFrame, *splits: str) -> DataFrame:
    """Rows that passed ingest, optionally restricted to ``splits``."""
    out = ingested.where(F.col("status") == "ok")
    if splits:
        out = out.where(F.col("split").isin(*splits))
    return out


def write_review_tables(ingested: DataFrame, out_dir: str) -> DataFrame:
    """Write clean rows partitioned by split and quarantined rows with reasons.

    Both tables are overwritten, so a rerun replaces rather than appends.
    Returns the combined table read back from storage.
    """
    ingested = ingested.persist()
    (ingested.where(F.col("status") == "ok")
     .write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/clean"))
    (ingested.where(F.col("status") != "ok")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    ingested.unpersist()
    read = ingested.sparkSession.read.schema(ingested.schema)  # either table may hold no file
    clean = read.parquet(f"{out_dir}/clean").select(*REVIEW_COLUMNS)
    quarantine = read.parquet(f"{out_dir}/quarantine").select(*REVIEW_COLUMNS)
    return clean.unionByName(quarantine)
