"""Upload intake jobs: validation, safe names and the stored-files table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.files import reject_reason, safe_filename
from tessera.operators.stored_files import merge_stored_files
from tessera.session import job_dir
from tessera.sources.tables import read_table


def distinct_uploads(uploads: DataFrame) -> DataFrame:
    """One row per upload_id (rows sharing an id are copies)."""
    return uploads.dropDuplicates(["upload_id"])


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (null when accepted) and ``accepted``."""
    reason = reject_reason(F.col("content"), F.col("filename"))
    return (uploads.withColumn("reject_reason", reason)
            .withColumn("accepted", F.col("reject_reason").isNull()))


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each distinct upload with the first failing reason."""
    checked = validate_uploads(read_table(spark, data_dir, "uploads"))
    return distinct_uploads(checked.select("upload_id", "accepted", "reject_reason"))


def upload_filename_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The safe stored name of every distinct upload that has a filename."""
    uploads = distinct_uploads(read_table(spark, data_dir, "uploads")).where(
        F.col("filename").isNotNull())
    return uploads.select("upload_id", "filename", safe_filename(F.col("filename")).alias("safe_name"))


def storable_uploads(uploads: DataFrame) -> DataFrame:
    """Accepted uploads with a non-empty safe name, ready for the stored-files table."""
    checked = validate_uploads(distinct_uploads(uploads)).where(F.col("accepted"))
    named = checked.withColumn("safe_name", safe_filename(F.col("filename")))
    return named.where(F.length("safe_name") > 0).select(
        "upload_id", "safe_name", "path", "content", "uploaded_at")


def stored_uploads_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all accepted uploads into the stored-files table and return it.

    The uploads are merged as one batch; ``merge_stored_files`` gives the
    same table for any split into batches, and rerunning the job merges the
    same batch again, which changes nothing.
    """
    table_dir = f"{job_dir(spark, 'stored_uploads_upsert', data_dir)}/stored_files"
    batch = storable_uploads(read_table(spark, data_dir, "uploads"))
    return merge_stored_files(spark, table_dir, batch)



def intake_outcome(uploads: DataFrame) -> DataFrame:
    """Add ``outcome``: 'accepted' or the upload's first failing check."""
    return validate_uploads(uploads).withColumn(
        "outcome", F.coalesce(F.col("reject_reason"), F.lit("accepted")))
