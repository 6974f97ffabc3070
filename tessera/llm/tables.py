"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import shared_dir

BATCH_BYTES = 4 << 20  # of texts that pass between the JVM and a Python worker at once


def bound_batches(spark: SparkSession) -> None:
    """Pass rows to Python workers in batches of ``BATCH_BYTES``, unless the session already chose a size.

    Both sides hold whole batches, and Python workers keep most of the memory that they once took for later stages.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(BATCH_BYTES))


def stored(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it back.

    Later steps then survive lost executors without repeating earlier work,
    and Spark plans them by the table's true size.
    """
    path = f"{shared_dir(df.sparkSession)}/tessera-llm/{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
