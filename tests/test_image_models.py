"""Image models: counts, quality and changed inputs."""

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.features import extract_features, resized_features
from tessera.operators.pixels import resize_bilinear
from tessera.plans import models
from tessera.plans.images import valid_images
from tessera.sources.tables import table_version


def test_features_of_resized_images(spark):
    rng = np.random.default_rng(1)
    raw = rng.integers(0, 256, (5, 4, 3), dtype=np.uint8)
    large = resize_bilinear(raw / 255.0, 8, 8).astype(np.float32).ravel().tolist()
    df = spark.createDataFrame([(1, bytearray(raw.tobytes()), 5, 4, large), (2, None, None, None, large)],
                               "id int, rgb binary, h int, w int, large array<float>")
    rows = df.select(resized_features(F.col("rgb"), F.col("h"), F.col("w"), 8).alias("got"),
                     extract_features(F.col("large"), 8, 8).alias("want")).orderBy("id").collect()
    assert np.allclose(rows[0].got, rows[0].want, atol=1e-6)
    assert rows[1].got is None


def test_new_images_reach_the_stored_features(spark, sf001, tmp_path):
    images = spark.read.parquet(f"{sf001}/images.parquet")
    path = str(tmp_path / "data" / "images.parquet")
    images.where("image_id % 2 = 0").write.parquet(path)
    spark.read.parquet(f"{sf001}/network_layers.parquet").write.parquet(str(tmp_path / "data" / "network_layers.parquet"))
    data_dir = str(tmp_path / "data")
    before, version = models._stored_features(spark, data_dir), table_version(spark, data_dir, "images")
    assert before.count() == valid_images(spark, data_dir).count()
    assert table_version(spark, data_dir, "images") == version
    images.where("image_id % 2 = 1").write.mode("append").parquet(path)
    after = models._stored_features(spark, data_dir)
    assert after.count() == valid_images(spark, data_dir).count() > before.count()


def test_trained_head_classifies_test_images(spark, sf001):
    history = models.transfer_head_training(spark, sf001).orderBy("round").collect()
    assert [r["round"] for r in history] == list(range(1, len(history) + 1)) and sum(r.is_best for r in history) == 1
    classified = models.image_batch_classification(spark, sf001).select("image_id", "pred_label")
    test = valid_images(spark, sf001).where("split = 'test'").select("image_id", "label")
    both = classified.join(test, "image_id")
    assert classified.count() == test.count() == both.count()
    assert both.where("pred_label = label").count() >= 0.8 * both.count()
