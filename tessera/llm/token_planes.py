"""Store token ids as compressed byte planes.

A file row is one chunk of whole documents. Its ids are cut into blocks of
``BLOCK`` ids, each block is transposed so that all lowest bytes stand
together, then all second bytes and so on, and every plane is compressed with
zstandard. Next to the planes stand the documents and where they start: the
index by which a reader finds a document without decoding other chunks.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.hashing import text_slices
from tessera.llm.tokens import encoded, tokenizer_file
from tessera.session import shared_dir

BLOCK = 1 << 16
CHUNK_SCHEMA = ("shard int, chunk int, chunk_tokens long, doc_ids array<long>, lengths array<long>, "
                "blocks array<array<binary>>")


def to_planes(ids: np.ndarray, level: int = 3) -> list[list[bytes]]:
    """Blocks of compressed byte planes, lowest byte first."""
    pack = zstandard.ZstdCompressor(level=level).compress
    return [[pack(plane.tobytes()) for plane in np.ascontiguousarray(ids[i:i + BLOCK], "<u4").view(np.uint8).reshape(-1, 4).T]
            for i in range(0, len(ids), BLOCK)]


def from_planes(blocks: list[list[bytes]]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    return np.concatenate([np.empty(0, "<u4")] + [
        np.stack([np.frombuffer(unpack(plane), np.uint8) for plane in planes], 1).reshape(-1).view("<u4")
        for planes in blocks])


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text and write the ids in ascending doc_id order to a new folder ``path``.

    A null text is an empty document that holds only ``end_id``. Rows with
    the same doc_id stay separate documents; other columns are ignored; rows
    without doc_id are left out.
    """
    def chunks(batches):
        shard = TaskContext.get().partitionId()
        for i, batch in enumerate(text_slices(batches)):
            ids = encoded(batch["text"].to_pylist(), tokenizer, end_id)
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "chunk": i, "chunk_tokens": sum(map(len, ids)), "doc_ids": batch["doc_id"].to_pylist(),
                "lengths": list(map(len, ids)), "blocks": to_planes(np.concatenate(ids))}], pa.schema([
                    ("shard", pa.int32()), ("chunk", pa.int32()), ("chunk_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("blocks", pa.list_(pa.list_(pa.binary())))]))

    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    # Range partitions are not resized at run time, so their number follows the size of the input.
    ranges = max(2 * docs.rdd.getNumPartitions(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (docs.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(chunks, CHUNK_SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it) and its ids as little-endian bytes."""
    files = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    sizes = files.groupBy("shard", "chunk").agg(F.sum("chunk_tokens").alias("tokens"))
    shards = sizes.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    before = lambda window: F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before(Window.orderBy("shard")).alias("shard_from"))
    starts = (sizes.withColumn("chunk_from", before(Window.partitionBy("shard").orderBy("chunk"))).join(shards, "shard")
              .select("shard", "chunk", F.expr("shard_from + chunk_from").alias("first")))

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                ids = from_planes(one["blocks"][0].as_py())
                lengths = np.asarray(one["lengths"].flatten())
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    one["doc_ids"].flatten(), pa.array(ends - lengths + one["first"][0].as_py()),
                    pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, lengths)], pa.binary())], ["doc_id", "start", "ids"])

    # Chunks meet their starts while they are still compressed.
    return (files.join(starts, ["shard", "chunk"]).select("doc_ids", "lengths", "blocks", "first")
            .mapInArrow(documents, "doc_id long, start long, ids binary"))


def token_file_digest(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents, write them as byte planes and describe what the files give back."""
    path = f"{shared_dir(spark)}/tessera-llm/{uuid.uuid4().hex}"
    write_token_ids(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                    tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_ids(spark, path).select(
        "doc_id", "start", F.expr("cast(length(ids) / 4 as bigint)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
