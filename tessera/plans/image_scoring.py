"""Jobs that run the exported convolutional networks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.decisions import argmax
from tessera.operators.convolution import exported_network, network_probabilities
from tessera.plans.evaluation import class_name_literal, object_classes
from tessera.plans.images import RESIZED, stored_pixels, valid_images
from tessera.sources.images import IMAGE_CHANNELS, IMAGE_HEIGHT, IMAGE_WIDTH
from tessera.sources.tables import read_table


def network(spark: SparkSession, data_dir: str, name: str, height: int, width: int) -> Callable[[], Callable]:
    layers = read_table(spark, data_dir, "network_layers").where(F.col("network") == name)
    return exported_network(layers, height, width, IMAGE_CHANNELS)


def backbone(spark: SparkSession, data_dir: str) -> Callable[[], Callable]:
    """The pretrained feature extractor for images of 224 x 224 pixels."""
    return network(spark, data_dir, "backbone", RESIZED, RESIZED)


def image_network_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities, class and confidence of every valid image from the exported network."""
    scored = stored_pixels(valid_images(spark, data_dir)).select(
        "image_id", "split", "label",
        network_probabilities(F.col("pixels"), network(spark, data_dir, "objects_cnn", IMAGE_HEIGHT, IMAGE_WIDTH)
                              ).alias("probs"))
    names = class_name_literal(object_classes(spark, data_dir))
    return scored.withColumn("pred_label", argmax(F.col("probs"))).select(
        "image_id", "split", "label", "probs", "pred_label", F.element_at(names, F.col("pred_label")).alias("class_name"),
        (F.array_max("probs") * 100.0).alias("confidence"))
