"""Structured Streaming jobs over arriving reviews and uploads.

Every job reads a folder of Parquet record files as a file stream, keeps
one row per key across all micro-batches, and runs until the folder is
drained (``availableNow``). Progress lives in the checkpoint folder, so a
stopped job restarts where it left off. Jobs that write a row per key look
new keys up in their own output and need no stream state, which would grow
with every key ever seen; the intake counts keep theirs in RocksDB.

Outputs are written per micro-batch into ``batch_id=<n>`` folders with
overwrite: if a batch is replayed after a failure it replaces its own
earlier output, so no row is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.reviews import REVIEW_COLUMNS, normalize_split, review_reason
from tessera.sources.tables import SCHEMAS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def read_record_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                       files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet record files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source_dir)


def run_until_drained(df: DataFrame, checkpoint_dir: str, name: str,
                      batch_fn: Callable[[DataFrame, int], None] | None = None,
                      output_mode: str = "append") -> None:
    """Run a streaming query over everything available now, then stop."""
    writer = (df.writeStream.queryName(name).option("checkpointLocation", checkpoint_dir)
              .outputMode(output_mode).trigger(availableNow=True))
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")


def write_batch(df: DataFrame, table_dir: str, batch_id: int, partition_by: list[str] | None = None):
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table_dir}/batch_id={batch_id}")


def first_arrivals(batch: DataFrame, key: str, batch_id: int, *tables: str) -> DataFrame:
    """One row per ``key`` (a long) of ``batch``, without keys that an earlier batch wrote to one of ``tables``.

    Only the key column of the tables is read, where it lies: Spark broadcasts the keys of the batch, unless they
    are too many. Rows of this and later batches don't count, so a batch that is run again gives the same rows.
    """
    fresh = batch.dropDuplicates([key])
    if batch_id == 0:
        return fresh
    read = batch.sparkSession.read.schema(f"{key} long, batch_id long")
    known = reduce(DataFrame.union, (read.parquet(table).select(key, "batch_id") for table in tables))
    known = known.where(F.col("batch_id") < batch_id).join(batch.select(key), key, "left_semi").select(key)
    return fresh.join(known, key, "left_anti")


# -- reviews -----------------------------------------------------------------

def ingest_review_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         files_per_batch: int | None = 1) -> None:
    """Append arriving reviews to ``clean`` and ``quarantine`` tables, once per review_id."""
    stream = read_record_stream(spark, source_dir, SCHEMAS["reviews"], files_per_batch)
    checked = (stream.withColumn("split", normalize_split(F.col("split")))
               .withColumn("reason", review_reason(F.col("split"), F.col("text"), F.col("label")))
               .withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("quarantined"))
               .select(*REVIEW_COLUMNS))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = first_arrivals(batch, "review_id", batch_id, f"{out_dir}/clean", f"{out_dir}/quarantine").persist()
        write_batch(batch.where(F.col("status") == "ok"), f"{out_dir}/clean", batch_id, ["split"])
        write_batch(batch.where(F.col("status") != "ok"), f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    run_until_drained(checked, checkpoint_dir, "review_stream_ingest", write)


def read_ingested_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """Clean and quarantined rows written so far, in the ingest table's columns."""
    clean = spark.read.parquet(f"{out_dir}/clean").select(*REVIEW_COLUMNS)
    quarantine = spark.read.parquet(f"{out_dir}/quarantine").select(*REVIEW_COLUMNS)
    return clean.unionByName(quarantine)


# -- upload intake counts ----------------------------------------------------

def count_upload_intake(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        outcome: Callable[[DataFrame], DataFrame], files_per_batch: int | None = 1) -> None:
    """Maintain hourly counts of distinct uploads by outcome as uploads arrive.

    ``outcome(df)`` adds an ``outcome`` column. Each upload counts in the UTC
    hour of its own ``uploaded_at`` however late it arrives: no watermark
    drops anything, and the per-hour counts are the only aggregation state.
    The complete table is rewritten after every micro-batch.
    """
    use_rocksdb_state(spark)
    stream = read_record_stream(spark, source_dir, SCHEMAS["uploads"], files_per_batch)
    counts = (outcome(stream.dropDuplicates(["upload_id"]))
              .groupBy(F.window("uploaded_at", "1 hour").alias("w"), "outcome")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), "outcome", "n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/counts")

    run_until_drained(counts, checkpoint_dir, "upload_intake_counts", write, output_mode="complete")


# -- upload classification ---------------------------------------------------

def classify_upload_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                           classify: Callable[[DataFrame], DataFrame],
                           store: Callable[[DataFrame], None] | None = None,
                           files_per_batch: int | None = 1) -> None:
    """Validate, store and classify arriving uploads; one result row per upload_id.

    ``classify(batch)`` maps a micro-batch of distinct uploads to result rows;
    ``store(batch)`` receives the same batch to keep accepted files (it must
    be idempotent, as a replayed batch is stored again). Pictures cost time
    rather than bytes, so a batch lies in two parts per core: each part starts
    networks of its own, whether it holds any picture or not.
    """
    parts = 2 * spark.sparkContext.defaultParallelism
    stream = read_record_stream(spark, source_dir, SCHEMAS["uploads"], files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = first_arrivals(batch, "upload_id", batch_id, f"{out_dir}/results").coalesce(parts).persist()
        if store is not None:
            store(batch)
        write_batch(classify(batch), f"{out_dir}/results", batch_id)
        batch.unpersist()

    run_until_drained(stream, checkpoint_dir, "upload_classification", write)
