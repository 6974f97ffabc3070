"""Classifying uploaded car photos with the saved car model."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.decisions import argmax, top_k_pct
from tessera.functions.files import reject_reason, safe_filename
from tessera.plans.evaluation import class_name_literal
from tessera.plans.image_scoring import backbone
from tessera.plans.models import car_features, car_model
from tessera.plans.uploads import distinct_uploads
from tessera.sources.pictures import decode_pictures
from tessera.sources.tables import read_table

RESULT_COLUMNS = ["upload_id", "safe_name", "status", "reject_reason", "class_name", "confidence", "top3"]


def classified(photos: DataFrame, model, classes: DataFrame, network) -> DataFrame:
    """Add class_name, confidence and top3 to decoded ``photos`` (rgb, height, width).

    Photos are resized, passed through the backbone ``network`` and the saved head.
    """
    names = class_name_literal(classes)
    feats = car_features(photos, network).withColumn("_f", array_to_vector("features"))
    probs = model.transform(feats).withColumn("probs", vector_to_array("probability", "float64"))
    return (probs.withColumn("class_name", F.element_at(names, argmax(F.col("probs"))))
            .withColumn("confidence", F.round(F.array_max("probs") * 100.0, 1))
            .withColumn("top3", F.transform(top_k_pct(F.col("probs"), 3), lambda s: F.struct(
                F.element_at(names, s["label"]).alias("class_name"), s["pct"].alias("pct"))))
            .select(*photos.columns, "class_name", "confidence", "top3").drop("rgb", "height", "width"))


def upload_results(uploads: DataFrame, model, classes: DataFrame, network) -> DataFrame:
    """One result row per upload: safe name, status, reason, and class for accepted files.

    Checks, first failure wins: missing file, empty name, bad extension,
    then content that is not a complete image (``undecodable``).
    """
    first = reject_reason(F.col("content"), F.col("filename"))
    checked = decode_pictures(uploads.withColumn("_first", first).withColumn(
        "safe_name", F.when(F.col("_first").isNull(), safe_filename(F.col("filename")))))
    reason = F.coalesce(F.col("_first"), F.when(~F.col("decoded.decodable"), F.lit("undecodable")))
    checked = checked.withColumn("reject_reason", reason).withColumn(
        "status", F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected"))
    named = ["upload_id", "safe_name", "status", "reject_reason"]
    accepted = checked.where(F.col("status") == "accepted").select(
        *named, "decoded.rgb", "decoded.height", "decoded.width")
    return classified(accepted, model, classes, network).unionByName(
        checked.where(F.col("status") == "rejected").select(*named), allowMissingColumns=True)


def upload_batch_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct upload of the table checked and classified at once with the saved car model.

    The batch form of the upload stream: the same checks, safe names and
    classes, one row per upload_id, for backfills and for comparing a
    stream's output with the whole table.
    """
    model, classes = car_model(spark, data_dir)
    uploads = distinct_uploads(read_table(spark, data_dir, "uploads"))
    return upload_results(uploads, model, classes, backbone(spark, data_dir))
