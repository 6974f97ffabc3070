"""Streams of picture files and reviews made up for the test, stopped and started again."""

import os

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tessera.plans import models
from tessera.sources.tables import SCHEMAS
from tessera.streaming.ingest import classify_upload_stream
from tessera.streaming.scoring import classify_photo_stream, read_photo_results, score_review_stream
from tests.test_pictures import bmp
from tests.test_pixels import png
from tests.test_streaming import review, upload, write_file


class LargestColour:
    """Stands in for a trained head: the share of each colour is the chance of its class."""

    def transform(self, photos):
        total = F.aggregate("features", F.lit(0.0), lambda a, b: a + b)
        return photos.withColumn("probability", array_to_vector(F.transform("features", lambda f: f / total)))


def mean_colour():
    return lambda batch: batch.reshape(len(batch), -1, 3).mean(axis=1)


def test_photo_files_give_one_row_each_across_restarts(spark, tmp_path):
    inbox, out, ck = (str(tmp_path / name) for name in ("cars", "out", "ck"))
    classes = spark.createDataFrame([(0, "red"), (1, "green"), (2, "blue")], "label int, class_name string")

    def arrive(files):
        for name, data in files.items():
            path = tmp_path / "cars" / "test" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(data)
        classify_photo_stream(spark, inbox, out, ck, LargestColour(), classes, mean_colour, files_per_batch=2)

    blue = bmp(3, 2, [200, 20, 30])
    arrive({"red/a [1].png": blue, "red/b.gif": blue, "red/cut.jpg": blue[:-3], "red/empty.png": b"", "red/_no.png": blue})
    arrive({"red/a {2}.JPG": png(1, 1, 2, [[10, 200, 30]]), "red/text.png": b"no picture", "x y/empty.gif": b""})
    arrive({})
    rows = read_photo_results(spark, inbox, out).collect()
    got = {r.path.removeprefix("cars/test/"): (r.status, r.reject_reason, r.class_name, r.confidence) for r in rows}
    bad = lambda reason: ("rejected", reason, None, None)
    assert len(rows) == len(got) and got == {
        "red/a [1].png": ("accepted", None, "blue", 80.0), "red/a {2}.JPG": ("accepted", None, "green", 83.3),
        "red/b.gif": bad("bad_extension"), "x y/empty.gif": bad("bad_extension"), "red/cut.jpg": bad("undecodable"),
        "red/empty.png": bad("undecodable"), "red/text.png": bad("undecodable")}
    assert [c.class_name for r in rows if r.path.endswith("[1].png") for c in r.top3] == ["blue", "red", "green"]


def test_photo_features_are_found_before_any_join(spark, tmp_path, monkeypatch):
    """After a join Spark would deal few bytes, but many photos, to one task."""
    for name, bgr in {"A/a.bmp": [0, 0, 255], "B/b.bmp": [255, 0, 0]}.items():
        path = tmp_path / "cars" / "train" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(bmp(3, 2, bgr))
    given = []
    monkeypatch.setattr(models, "train_car_model", lambda photos, *_: given.append(photos))
    monkeypatch.setattr(models, "load_with_classes", lambda *_: None)
    models.photo_folder_model(spark, str(tmp_path / "cars"), mean_colour, str(tmp_path / "model"))
    assert {r.path: (r.label, r.features) for r in given[0].collect()} == {
        "cars/train/A/a.bmp": (0, [1.0, 0.0, 0.0]), "cars/train/B/b.bmp": (1, [0.0, 0.0, 1.0])}
    plan = given[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan[:plan.index("ArrowEvalPython [features(")]


def test_late_copies_of_reviews_add_nothing(spark, tmp_path):
    inbox, out, ck = (str(tmp_path / name) for name in ("in", "out", "ck"))
    os.makedirs(inbox)
    length = lambda batch: batch.select("review_id", F.length("text").alias("score"))
    for i, rows in enumerate([[review(1), review(1), review(2)], [review(3)], [review(1), review(4), review(3)], [review(2)]]):
        write_file(spark, rows, SCHEMAS["reviews"], f"{inbox}/{i}")
        if i != 1:
            score_review_stream(spark, inbox, out, ck, length)
    assert sorted(r.review_id for r in spark.read.parquet(f"{out}/scores").collect()) == [1, 2, 3, 4]


def test_uploads_are_classified_in_two_parts_per_core(spark, tmp_path):
    inbox, out, ck = (str(tmp_path / name) for name in ("in", "out", "ck"))
    os.makedirs(inbox)
    write_file(spark, [upload(i % 30, "a.png", 5) for i in range(60)], SCHEMAS["uploads"], f"{inbox}/0")
    parts, before = [], spark.conf.get("spark.sql.shuffle.partitions")

    def classify(batch):
        parts.append(batch.rdd.getNumPartitions())
        return batch.select("upload_id")

    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        classify_upload_stream(spark, inbox, out, ck, classify)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert parts == [2 * spark.sparkContext.defaultParallelism]
    assert sorted(r.upload_id for r in spark.read.parquet(f"{out}/results").collect()) == list(range(30))
