"""Jobs over exported model scores: validation, decisions and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.decisions import (argmax, binary_confidence, binary_pred, sentiment_name,
                                         top_k_pct)
from tessera.operators import metrics as M
from tessera.session import job_dir
from tessera.sources.images import ingest_images, ok_images
from tessera.sources.scores import score_status, validate_image_scores, validate_review_scores
from tessera.sources.tables import read_table
from tessera.plans.common import ok_reviews_of

BY_MODEL = ["model"]


def score_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every exported score; quarantined scores are written with reasons."""
    status = score_status(read_table(spark, data_dir, "review_scores"),
                          read_table(spark, data_dir, "image_scores"))
    out = f"{job_dir(spark, 'score_table_validation', data_dir)}/quarantine"
    status.where(F.col("status") != "ok").write.mode("overwrite").parquet(out)
    return status


def _ok_review_scores(spark, data_dir) -> DataFrame:
    scores = validate_review_scores(read_table(spark, data_dir, "review_scores"))
    return scores.where(F.col("status") == "ok").select("model", "review_id", "score")


def _ok_image_scores(spark, data_dir) -> DataFrame:
    scores = validate_image_scores(read_table(spark, data_dir, "image_scores"))
    return scores.where(F.col("status") == "ok").select("model", "image_id", "probs")


def binary_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, sentiment name and confidence of every valid review score."""
    scores = _ok_review_scores(spark, data_dir)
    pred = binary_pred(F.col("score"), 0.5)
    return scores.select("model", "review_id", "score", pred.alias("pred"),
                         sentiment_name(pred).alias("sentiment"),
                         binary_confidence(F.col("score"), pred).alias("confidence"))


def multiclass_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class (first maximum) and confidence in percent of every valid image score."""
    scores = _ok_image_scores(spark, data_dir)
    return scores.select("model", "image_id", argmax(F.col("probs")).alias("pred_label"),
                         (F.array_max("probs") * 100.0).alias("confidence"))


def object_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, class_name)`` of the ten object classes (a fixed, tiny table)."""
    return (read_table(spark, data_dir, "class_names").where(F.col("task") == "objects")
            .select("label", "class_name").dropDuplicates(["label"]))


def class_name_literal(names: DataFrame):
    """The class dictionary as a literal map column.

    A class dictionary holds one row per class and does not grow with the data.
    """
    rows = names.collect()
    if not rows:
        return F.create_map().cast("map<int,string>")
    return F.create_map(*[v for r in sorted(rows) for v in (F.lit(r["label"]), F.lit(r["class_name"]))])


def top_k_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best classes of every valid image score, with names."""
    scores = _ok_image_scores(spark, data_dir)
    names = object_classes(spark, data_dir)
    names_map = class_name_literal(names)
    top = top_k_pct(F.col("probs"), 3)
    return scores.select("model", "image_id", F.transform(top, lambda s: F.struct(
        s["label"].alias("label"), F.element_at(names_map, s["label"]).alias("class_name"),
        s["pct"].alias("pct"))).alias("top3"))


def image_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate images, quarantine bad rows, write valid images by split."""
    from tessera.sources.images import write_image_tables
    ingested = ingest_images(read_table(spark, data_dir, "images"))
    return write_image_tables(ingested, job_dir(spark, "image_table_load", data_dir))


def _reviewed_images(spark, data_dir) -> DataFrame:
    """Valid test-image scores with truth, prediction and probabilities."""
    scores = _ok_image_scores(spark, data_dir)
    test = ok_images(ingest_images(read_table(spark, data_dir, "images")), "test") \
        .select("image_id", F.col("label").alias("true_label"))
    return (scores.join(test, "image_id")
            .select("model", "image_id", "true_label", "probs",
                    argmax(F.col("probs")).alias("pred_label"),
                    (F.array_max("probs") * 100.0).alias("confidence")))


def image_prediction_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored valid test image: truth, prediction, names, confidence, correctness."""
    names = object_classes(spark, data_dir)
    true_names = names.select(F.col("label").alias("true_label"), F.col("class_name").alias("true_class"))
    pred_names = names.select(F.col("label").alias("pred_label"), F.col("class_name").alias("pred_class"))
    reviewed = _reviewed_images(spark, data_dir)
    return (reviewed.join(true_names, "true_label", "left")
            .join(pred_names, "pred_label", "left")
            .select("model", "image_id", "true_label", "true_class", "pred_label", "pred_class",
                    "confidence", (F.col("pred_label") == F.col("true_label")).alias("correct")))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(_reviewed_images(spark, data_dir), BY_MODEL, 10)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(confusion_matrix(spark, data_dir), BY_MODEL)


def multiclass_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.multiclass_evaluation(_reviewed_images(spark, data_dir), BY_MODEL)


def most_confused_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent (true, predicted) mistakes per image model, with names."""
    names = object_classes(spark, data_dir)
    top = M.most_confused(confusion_matrix(spark, data_dir), BY_MODEL, 10)
    return (top.join(names.select(F.col("label").alias("true_label"),
                                   F.col("class_name").alias("true_class")), "true_label", "left")
            .join(names.select(F.col("label").alias("pred_label"),
                                F.col("class_name").alias("pred_class")), "pred_label", "left")
            .select("model", "rank", "true_class", "pred_class", "n"))


def scored_test_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid review scores joined to ok test reviews: model, review_id, label, score, pred."""
    scores = _ok_review_scores(spark, data_dir)
    test = ok_reviews_of(spark, data_dir, "test").select("review_id", "label")
    return (scores.join(test, "review_id")
            .withColumn("pred", binary_pred(F.col("score"), 0.5)))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.binary_metrics(scored_test_reviews(spark, data_dir), BY_MODEL)


def binary_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.binary_log_loss(scored_test_reviews(spark, data_dir), BY_MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_curve(scored_test_reviews(spark, data_dir), BY_MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(scored_test_reviews(spark, data_dir), BY_MODEL)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc_binned(scored_test_reviews(spark, data_dir), BY_MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.threshold_sweep(scored_test_reviews(spark, data_dir), BY_MODEL)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (task, model): rates in percent and the loss, text and image models."""
    scored = scored_test_reviews(spark, data_dir).persist()
    rates = M.binary_metrics(scored, BY_MODEL)
    loss = M.binary_log_loss(scored, BY_MODEL)
    text = rates.join(loss, "model").select(
        F.lit("sentiment").alias("task"), "model",
        (F.col("accuracy") * 100).alias("accuracy_pct"), (F.col("precision") * 100).alias("precision_pct"),
        (F.col("recall") * 100).alias("recall_pct"), (F.col("f1") * 100).alias("f1_pct"),
        F.col("log_loss").alias("loss"))
    image = multiclass_evaluation(spark, data_dir).select(
        F.lit("objects").alias("task"), "model", (F.col("accuracy") * 100).alias("accuracy_pct"),
        F.lit(None).cast("double").alias("precision_pct"), F.lit(None).cast("double").alias("recall_pct"),
        F.lit(None).cast("double").alias("f1_pct"), F.col("cross_entropy").alias("loss"))
    return text.unionByName(image)
