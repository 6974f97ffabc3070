"""Files for training outside Spark: shuffled shards and fixed-length image records, made up for the test."""

import glob
import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.operators.shards import write_shards
from tessera.sources.image_records import RECORD_BYTES, read_image_records


def test_shards_hold_whole_batches_in_order(spark, tmp_path):
    rows = spark.range(103).withColumnRenamed("id", "key").withColumn("text", F.col("key").cast("string"))
    path, copies = str(tmp_path / "shards"), []
    for parts in (1, 6):  # the second write replaces the first
        got = write_shards(rows.repartition(parts), "key", path, 10, 7, batches_per_shard=3)
        copies.append(sorted((r.shard, r.batch, r.position, r.key, r.text) for r in got.collect()))
    assert copies[0] == copies[1] and len(copies[0]) == 103
    assert [c[:3] for c in copies[0]] == [(i // 30, i // 10, i % 10) for i in range(103)]
    assert [c[3] for c in copies[0]] != sorted(c[3] for c in copies[0]) and all(str(c[3]) == c[4] for c in copies[0])
    for shard in range(4):
        file, = glob.glob(f"{path}/shard={shard}/*.parquet")
        table = pq.ParquetFile(file).read()
        places = list(zip(table["batch"].to_pylist(), table["position"].to_pylist()))
        assert places == [c[1:3] for c in copies[0] if c[0] == shard]


def test_records_read_in_parts(spark, tmp_path):
    draw = random.Random(1)
    records = {"train": [(i * 37 % 256, draw.randbytes(RECORD_BYTES - 1)) for i in range(50)], "test": [(3, bytes(range(256)) * 12)]}
    for split, rows in records.items():
        (tmp_path / f"{split}.bin").write_bytes(b"".join(bytes([label]) + planes for label, planes in rows))
    spark.sparkContext._jsc.hadoopConfiguration().set("mapreduce.input.fileinputformat.split.maxsize", "20000")
    try:
        table = read_image_records(spark, str(tmp_path))
        assert table.rdd.getNumPartitions() > 8
        got = table.collect()
    finally:
        spark.sparkContext._jsc.hadoopConfiguration().unset("mapreduce.input.fileinputformat.split.maxsize")
    assert len(got) == 51
    for r in got:
        label, planes = records[r.split][r.record]
        assert r.label == label
        assert bytes(r.rgb) == b"".join(bytes(p) for p in zip(*np.frombuffer(planes, np.uint8).reshape(3, -1).tolist()))
