"""Image jobs: tensors for training, augmentation, batching, profiling and photo folders."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.pictures import picture_sizes
from tessera.operators.pixels import (augment_udf, bytes_to_unit_floats, float_lists, resize_bilinear,
                                      resize_udf, slices, uniform_draws)
from tessera.operators.ranking import global_row_number
from tessera.operators.sampling import assign_batches, stratified_split
from tessera.plans.common import ok_reviews_of
from tessera.session import job_dir
from tessera.sources.images import (IMAGE_CHANNELS, IMAGE_HEIGHT, IMAGE_WIDTH, NUM_CLASSES,
                                    ingest_images, ok_images)
from tessera.sources.pictures import below_root, decode_pictures, empty_files
from tessera.sources.tables import read_table

RESIZED = 224
SEED = 42
# Parquet readers hold up to thousands of rows at once, but never more than a row group. Interpolated values hardly repeat.
WIDE_ROWS = {"parquet.block.row.count.limit": "32", "parquet.enable.dictionary": "false"}


def valid_images(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    return ok_images(ingest_images(read_table(spark, data_dir, "images")), *splits)


def stored_pixels(images: DataFrame) -> DataFrame:
    """``(image_id, split, label, pixels)`` with the pixels as bytes, a quarter of the size of floats."""
    return images.select("image_id", "split", "label", F.col("image.data").alias("pixels"))


def normalized(images: DataFrame) -> DataFrame:
    """``stored_pixels`` with every byte scaled into [0, 1]."""
    return stored_pixels(images).withColumn("pixels", bytes_to_unit_floats("pixels"))


def one_hot(label, num_classes: int = NUM_CLASSES):
    """A float indicator vector with 1.0 at position ``label``."""
    return F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)),
                       lambda i: F.when(i == label, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))


def pixel_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images as 3,072 floats in [0, 1]."""
    return normalized(valid_images(spark, data_dir))


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid image labels as ten-element indicator vectors."""
    return valid_images(spark, data_dir).select("image_id", "label",
                                                one_hot(F.col("label")).alias("one_hot"))


def image_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images resized bilinearly to 224 x 224, written once for reuse."""
    resize = resize_udf(IMAGE_HEIGHT, IMAGE_WIDTH, IMAGE_CHANNELS, RESIZED, RESIZED)
    resized = stored_pixels(valid_images(spark, data_dir)).select(
        "image_id", "label", resize(F.col("pixels")).alias("pixels"))
    out = f"{job_dir(spark, 'image_resize', data_dir)}/resized"
    resized.write.mode("overwrite").options(**WIDE_ROWS).parquet(out)
    return spark.read.parquet(out)


def augment(images: DataFrame, copies: int = 1, seed: int = SEED) -> DataFrame:
    """``copies`` randomly warped versions of each image, repeatable from ``seed``."""
    warp = augment_udf(IMAGE_HEIGHT, IMAGE_WIDTH, IMAGE_CHANNELS)
    expanded = images.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    draws = uniform_draws(seed, F.col("image_id"), F.col("copy"))
    return expanded.select("image_id", F.col("copy").cast("int").alias("copy"), "label",
                           warp(F.col("pixels"), draws).alias("pixels"))


def image_augmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One augmented copy of every valid training image (seed 42)."""
    return augment(stored_pixels(valid_images(spark, data_dir, "train")), 1, SEED)


def batch_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid training images shuffled into batches of 64 for epochs 1-3 (seed 42)."""
    train = valid_images(spark, data_dir, "train").select("image_id")
    return assign_batches(train, "image_id", 64, 3, SEED).select("epoch", "image_id", "batch", "position")


def augmented_training_set_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the from-scratch image model's inputs: samples by part, and batches per epoch.

    Training images are split 80/20 by label (seed 42); the training part is
    augmented once, the validation part kept as is. Batches of 64 are drawn
    per epoch over the augmented training samples. Returns the samples table.
    """
    out = job_dir(spark, "augmented_training_set_export", data_dir)
    train = stored_pixels(valid_images(spark, data_dir, "train"))
    parts = stratified_split(train, "image_id", "label", 0.2, SEED)
    fit = augment(parts.where(F.col("part") == "train"), 1, SEED).withColumn("part", F.lit("train"))
    val = parts.where(F.col("part") == "val").select(
        "image_id", F.lit(0).alias("copy"), "label", bytes_to_unit_floats("pixels").alias("pixels"), "part")
    samples = fit.unionByName(val).withColumn("one_hot", one_hot(F.col("label")))
    samples.write.mode("overwrite").partitionBy("part").parquet(f"{out}/samples")
    stored = spark.read.parquet(f"{out}/samples")
    keyed = (stored.where(F.col("part") == "train")
             .select(F.concat_ws(":", "image_id", "copy").alias("sample")))
    batches = assign_batches(keyed, "sample", 64, 3, SEED)
    batches.write.mode("overwrite").parquet(f"{out}/batches")
    return stored.select("image_id", "copy", "part", "label", "one_hot", "pixels")


def image_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: images, valid and quarantined rows, and the shapes seen."""
    ingested = ingest_images(read_table(spark, data_dir, "images"))
    img = F.col("image")
    shape = F.when(img.isNotNull(), F.concat_ws("x", img["height"], img["width"], img["channels"]))
    return ingested.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count_if(F.col("status") == "ok").alias("n_valid"),
        F.count_if(F.col("status") != "ok").alias("n_quarantined"),
        F.array_sort(F.collect_set(shape)).alias("shapes"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label per split, for valid reviews and valid images."""
    reviews = ok_reviews_of(spark, data_dir, "train", "test").select(
        F.lit("reviews").alias("dataset"), "split", "label")
    images = valid_images(spark, data_dir).select(F.lit("images").alias("dataset"), "split", "label")
    both = reviews.unionByName(images)
    counts = both.groupBy("dataset", "split", "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("dataset", "split"))
    return counts.select("dataset", "split", "label", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


# -- photo folders ---------------------------------------------------------

def photo_listing(files: DataFrame, *others: str) -> DataFrame:
    """``(path, split, class_name, content)`` of a '<root>/<split>/<class>/<file>' listing.

    Files whose name starts with '.' or '_' are left out, as file readers do.
    Split and class come from the last three path segments, so both relative
    paths and full URIs work. ``others`` are further columns to keep.
    """
    parts = F.split(F.col("path"), "/")
    name = F.element_at(parts, -1)
    return (files.where(~(name.startswith(".") | name.startswith("_")))
            .select("path", F.element_at(parts, -3).alias("split"),
                    F.element_at(parts, -2).alias("class_name"), "content", *others))


def read_photo_folder(spark: SparkSession, root: str) -> DataFrame:
    """``(path, content, file)`` of every file '<root>/<split>/<class>/<file>'.

    ``path`` starts with the last segment of ``root``; ``file`` is the name
    that all file sources share. Spark's sources skip files of length zero, so
    those are listed beside them.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(below_root(F.col("path")).alias("path"), "content", F.col("_metadata.file_path").alias("file")))
    return files.unionByName(empty_files(spark, root), allowMissingColumns=True)


def index_classes(listing: DataFrame) -> DataFrame:
    """``(label, class_name)``: training class names in code-point order, numbered from 0."""
    names = listing.where(F.col("split") == "train").select("class_name").distinct()
    ranked = global_row_number(names, [F.col("class_name")], "_n")
    return ranked.select((F.col("_n") - 1).cast("int").alias("label"), "class_name")


def photo_files_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return photo_listing(read_table(spark, data_dir, "photo_files"))


def class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the car classes found in the training folder."""
    return index_classes(photo_files_listing(spark, data_dir))


def scan_photos(listing: DataFrame, classes: DataFrame) -> DataFrame:
    """Decode every listed photo and attach its class number (null for unknown classes)."""
    return decode_pictures(listing).join(classes, "class_name", "left").select(
        "path", "split", "class_name", "label", "decoded.*")


def photo_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled car photos with the size of the stored picture; undecodable files stay visible."""
    listing = photo_files_listing(spark, data_dir)
    sized = listing.withColumn("_size", picture_sizes(F.col("content"))).drop("content")
    return sized.join(index_classes(listing), "class_name", "left").select(
        "path", "split", "class_name", "label", F.col("_size.height").isNotNull().alias("decodable"), "_size.*")


def _resized_pictures(size: int):
    """An Arrow UDF turning decoded pictures (grey, BGR or BGRA bytes) into ``size`` x ``size`` RGB values, a few at a time."""

    @F.arrow_udf("array<float>")
    def resize(batches: Iterator[Tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in slices(batches, 16):
            pixels = []
            for data, height, width, channels in zip(*columns):
                image = np.frombuffer(data, np.uint8).reshape(height, width, channels)
                rgb = np.repeat(image, 3, axis=2) if channels == 1 else image[:, :, 2::-1]
                pixels.append(resize_bilinear(rgb, size, size).astype(np.float32).ravel())
            yield float_lists(pixels)
    return resize


def load_photo_folder(spark: SparkSession, root: str, size: int = RESIZED, encoded: bool = False) -> DataFrame:
    """Training images from a real folder '<root>/<split>/<class>/<file>' of PNG, JPEG, GIF and BMP photos.

    One row per file: path (from the last segment of ``root`` on), split,
    class_name, label, decodable, height, width and ``pixels``, the picture as
    ``size`` x ``size`` RGB values from 0 to 255. Spark's image source decodes
    the files; those that are incomplete or no pictures have null sizes and
    pixels. Names starting with '.' or '_' are left out. ``encoded`` says that
    names are percent-encoded on disk, which machines without a UTF-8 locale need.
    """
    files = read_photo_folder(spark, root)
    listing = photo_listing(files.withColumn("path", F.url_decode("path")) if encoded else files, "file")
    whole = listing.select("file", picture_sizes(F.col("content"))["height"].isNotNull().alias("whole")).where("whole")
    pictures = (spark.read.format("image").option("recursiveFileLookup", "true").option("dropInvalid", "true")
                .option("ignoreCorruptFiles", "true").load(root)
                .select(F.col("_metadata.file_path").alias("file"), "image.height", "image.width", "image.nChannels",
                        "image.data"))
    pictures = pictures.join(whole, "file", "left_semi")
    # Resized values are far larger than files, and Spark can't foresee it. So they take part in no join: a picture's
    # row comes from its own name, and only names tell which files are left.
    path = below_root(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))))
    shown = photo_listing(pictures.withColumn("path", F.url_decode(path) if encoded else path).withColumn("content", F.lit(None)),
                          "height", "width", "nChannels", "data")
    others = listing.join(pictures.select("file"), "file", "left_anti")
    classes = F.broadcast(index_classes(listing))  # one row per class
    keys = ["path", "split", "class_name", "label"]
    return (shown.join(classes, "class_name", "left")
            .select(*keys, F.lit(True).alias("decodable"), "height", "width",
                    _resized_pictures(size)("data", "height", "width", "nChannels").alias("pixels"))
            .unionByName(others.join(classes, "class_name", "left").select(*keys, F.lit(False).alias("decodable")),
                         allowMissingColumns=True))


def image_decode_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car photos as three-channel RGB bytes; undecodable files have rgb null."""
    listing = photo_files_listing(spark, data_dir)
    return scan_photos(listing, index_classes(listing)).select(
        "path", "label", "decodable", "height", "width", "rgb")
