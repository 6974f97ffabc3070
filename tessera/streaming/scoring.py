"""Streams that classify picture files and score reviews as they arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.files import reject_reason
from tessera.functions.pictures import picture_sizes
from tessera.plans.car_uploads import classified
from tessera.sources.pictures import below_root, empty_files, read_pictures
from tessera.sources.tables import SCHEMAS
from tessera.streaming.ingest import first_arrivals, read_record_stream, run_until_drained, write_batch

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
PHOTO_RESULT = ("path string, status string, reject_reason string, class_name string, confidence double, "
                "top3 array<struct<class_name: string, pct: double>>")


def _file_reason(content, path):
    """bad_extension, else undecodable for what is no complete picture, else null."""
    bad_name = reject_reason(F.lit(b""), F.element_at(F.split(path, "/"), -1))
    return F.coalesce(bad_name, F.when(picture_sizes(content)["height"].isNull(), "undecodable"))


def classify_photo_stream(spark: SparkSession, inbox: str, out_dir: str, checkpoint_dir: str, model, classes: DataFrame,
                          network, encoded: bool = False, files_per_batch: int = 1000) -> None:
    """Classify the photos '<inbox>/<folder>/<folder>/<file>' that have arrived since the last run.

    Every file is read once and gives one row of the results table. Folder
    names play no part in the answer. ``encoded`` says that names are
    percent-encoded on disk. The driver holds the names of one micro-batch,
    as Spark's file stream does.
    """
    files = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", str(files_per_batch)).load(inbox)
             .select("path", "content", F.col("_metadata.file_path").alias("file")))

    def write(batch: DataFrame, batch_id: int) -> None:
        path = below_root(F.col("path"))
        checked = batch.select(F.col("path").alias("stored"), "file", (F.url_decode(path) if encoded else path).alias("path"),
                               "content").withColumn("reject_reason", _file_reason(F.col("content"), F.col("path")))
        checked = checked.drop("content").persist()
        whole = [row.stored for row in checked.where("reject_reason is null").select("stored").collect()]
        results = checked.select("path", "reject_reason")
        if whole:
            pictures = read_pictures(spark, *whole).select("file", "rgb", "height", "width")
            answers = classified(pictures, model, classes, network)
            results = checked.select("file", "path", "reject_reason").join(answers, "file", "left").drop("file").withColumn(
                "reject_reason", F.coalesce("reject_reason", F.when(F.col("class_name").isNull(), "undecodable")))
        write_batch(results, f"{out_dir}/results", batch_id)
        checked.unpersist()

    run_until_drained(files, checkpoint_dir, "photo_inbox", write)


def read_photo_results(spark: SparkSession, inbox: str, out_dir: str, encoded: bool = False) -> DataFrame:
    """One row per photo that has arrived: path, status, reject_reason, class_name, confidence, top3.

    Files without any content, which no stream delivers, are rejected here.
    """
    empty = empty_files(spark, inbox)
    empty = empty.withColumn("path", F.url_decode("path")) if encoded else empty
    name = F.element_at(F.split("path", "/"), -1)
    empty = (empty.where(~(name.startswith(".") | name.startswith("_")))
             .select("path", _file_reason(F.lit(None).cast("binary"), F.col("path")).alias("reject_reason")))
    written = spark.read.schema(PHOTO_RESULT.replace("status string, ", "")).parquet(f"{out_dir}/results").drop("batch_id")
    status = F.when(F.col("reject_reason").isNull(), "accepted").otherwise("rejected")
    return (written.unionByName(empty, allowMissingColumns=True).withColumn("status", status)
            .select("path", "status", "reject_reason", "class_name", "confidence", "top3"))


def score_review_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        score: Callable[[DataFrame], DataFrame], files_per_batch: int | None = 1) -> None:
    """Append the scores of arriving reviews, once per review_id.

    ``score`` maps raw reviews to result rows with review_id. A copy adds
    nothing, however late it arrives: ids are looked up in the scores written
    so far, so that the stream keeps no state of its own.
    """
    stream = read_record_stream(spark, source_dir, SCHEMAS["reviews"], files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(score(first_arrivals(batch, "review_id", batch_id, f"{out_dir}/scores")), f"{out_dir}/scores", batch_id)

    run_until_drained(stream, checkpoint_dir, "review_scores", write)
