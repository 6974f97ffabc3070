"""The stored-files table: accepted uploads kept under their safe names.

Two append-only tables make it up: ``uploads`` names every upload merged so
far (id, safe name, time), and ``contents`` holds the files that were the
latest of their name when they arrived. A merge appends its own files and
names and rewrites nothing. Files are written before names, and both skip
what is already there, so a merge interrupted between the two can simply be
repeated.

For each safe name the winner is the upload with the greatest
``uploaded_at``, ties by greater ``upload_id``; ``versions`` counts the
distinct uploads that ever carried the name. Winners are chosen from names and
times alone with an ordinary ``max`` aggregate, so a name carried by a large
share of all uploads is reduced inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UPLOADS = "upload_id bigint, safe_name string, uploaded_at timestamp"
CONTENTS = "upload_id bigint, path string, content binary"
STORED_COLUMNS = ["safe_name", "upload_id", "path", "content", "uploaded_at", "versions"]


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty before its first write."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _latest(uploads: DataFrame) -> DataFrame:
    """The winning upload of every safe name and the number of its uploads."""
    return (uploads.groupBy("safe_name")
            .agg(F.max(F.struct("uploaded_at", "upload_id")).alias("last"), F.count("*").alias("versions"))
            .select("safe_name", "last.upload_id", "last.uploaded_at", "versions"))


def read_stored_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest file of every safe name; no rows before the first merge."""
    latest = _latest(_read(spark, f"{table_dir}/uploads", UPLOADS))
    return latest.join(_read(spark, f"{table_dir}/contents", CONTENTS), "upload_id").select(*STORED_COLUMNS)


def merge_stored_files(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch(upload_id, safe_name, path, content, uploaded_at)`` into the table.

    Returns the whole table. Merging batches in any order or number, or the
    same batch again, gives the same table. Rows sharing an upload_id are
    copies.
    """
    known = _read(spark, f"{table_dir}/uploads", UPLOADS).select("upload_id")
    held = _read(spark, f"{table_dir}/contents", CONTENTS).select("upload_id")
    new = (batch.select("upload_id", "safe_name", "uploaded_at").dropDuplicates(["upload_id"])
           .join(known, "upload_id", "left_anti"))
    wanted = _latest(new).select("upload_id").join(held, "upload_id", "left_anti")
    (batch.select("upload_id", "path", "content").join(wanted, "upload_id", "left_semi")
     .dropDuplicates(["upload_id"]).write.mode("append").parquet(f"{table_dir}/contents"))
    new.select("upload_id", "safe_name", "uploaded_at").write.mode("append").parquet(f"{table_dir}/uploads")
    return read_stored_files(spark, table_dir)
