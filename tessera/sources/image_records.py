"""Labeled images in binary files of fixed-length records: a label byte, then all red, green and blue values."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tessera.sources.images import IMAGE_CHANNELS, IMAGE_HEIGHT, IMAGE_WIDTH

RECORD_BYTES = 1 + IMAGE_HEIGHT * IMAGE_WIDTH * IMAGE_CHANNELS


@F.pandas_udf(BinaryType())
def _interleaved(record: pd.Series) -> pd.Series:
    """The colour planes after the label byte as one colour triple per pixel."""
    return record.map(lambda r: np.frombuffer(r, np.uint8)[1:].reshape(IMAGE_CHANNELS, -1).T.tobytes())


def read_image_records(spark: SparkSession, path: str) -> DataFrame:
    """``(split, record, label, rgb)`` of every record of the files ``<split>.bin`` in a folder.

    ``record`` counts from 0 within its file. Files are divided between tasks at
    record bounds, through any file system that Spark reads. A file whose size
    is no multiple of the record size is rejected by the reader.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(path).select("path").collect()

    def records(file: str) -> DataFrame:
        rows = spark.sparkContext.newAPIHadoopFile(
            file, "org.apache.spark.input.FixedLengthBinaryInputFormat", "org.apache.hadoop.io.LongWritable",
            "org.apache.hadoop.io.BytesWritable",
            conf={"org.apache.spark.input.FixedLengthBinaryInputFormat.recordLength": str(RECORD_BYTES)})
        split = file.rsplit("/", 1)[1].removesuffix(".bin")
        return spark.createDataFrame(rows, "record long, data binary").select(F.lit(split).alias("split"), "record", "data")

    none = spark.createDataFrame([], "split string, record long, data binary")
    return reduce(DataFrame.unionByName, (records(r.path) for r in files), none).select(
        "split", "record", F.conv(F.hex(F.substring("data", 1, 1)), 16, 10).cast("int").alias("label"),
        _interleaved("data").alias("rgb"))
