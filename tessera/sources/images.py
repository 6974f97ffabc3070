"""Image table ingest: one copy per image, quarantined rows of wrong shape or label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IMAGE_HEIGHT, IMAGE_WIDTH, IMAGE_CHANNELS = 32, 32, 3
NUM_CLASSES = 10
IMAGE_SPLITS = ("train", "test")


def image_reason(image, label, split, height=IMAGE_HEIGHT, width=IMAGE_WIDTH,
                 channels=IMAGE_CHANNELS, num_classes=NUM_CLASSES):
    """First failing check of an image row, else null."""
    data = image["data"]
    bad_shape = ((image["height"] != height) | (image["width"] != width)
                 | (image["channels"] != channels)
                 | (F.length(data) != height * width * channels))
    return (F.when(image.isNull() | data.isNull(), "missing_image")
            .when(F.coalesce(bad_shape, F.lit(True)), "bad_shape")
            .when(label.isNull() | (label < 0) | (label >= num_classes), "bad_label")
            .when(~split.isin(*IMAGE_SPLITS), "bad_split"))


def ingest_images(images: DataFrame) -> DataFrame:
    """Distinct images with ``status`` and ``reason``; the image column is kept.

    Rows are checked before copies are dropped, so a job that needs no pixels
    does not shuffle any.
    """
    reason = image_reason(F.col("image"), F.col("label"), F.col("split"))
    return (images.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("quarantined"))
            .dropDuplicates(["image_id"]))


def ok_images(ingested: DataFrame, *splits: str) -> DataFrame:
    out = ingested.where(F.col("status") == "ok")
    if splits:
        out = out.where(F.col("split").isin(*splits))
    return out


def write_image_tables(ingested: DataFrame, out_dir: str) -> DataFrame:
    """Write valid images partitioned by split and quarantined rows with reasons.

    Returns ``(image_id, split, label, status, reason)`` read back from storage.
    """
    ingested = ingested.persist()
    (ingested.where(F.col("status") == "ok").drop("status", "reason")
     .write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/valid"))
    (ingested.where(F.col("status") != "ok").select("image_id", "split", "label", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    ingested.unpersist()
    read = ingested.sparkSession.read.schema(ingested.schema)  # either table may hold no file
    valid = read.parquet(f"{out_dir}/valid").select(
        "image_id", "split", "label", F.lit("ok").alias("status"),
        F.lit(None).cast("string").alias("reason"))
    quarantine = read.parquet(f"{out_dir}/quarantine").select(
        "image_id", "split", "label", F.lit("quarantined").alias("status"), "reason")
    return valid.unionByName(quarantine)
