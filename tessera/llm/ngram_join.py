"""Join documents whose sets of word n-grams are nearly equal.

Only the rarest n-grams of a document (its prefix) can be the first that it
shares with a near copy, so documents meet on prefix n-grams alone. Length,
position and suffix bounds discard pairs before any full set is compared, and
each remaining pair is verified once.

Documents with equal sets count as one. In a group of near copies each member
is first compared with the group's plainest member; only documents that still
lie in different components are then compared with each other. All links
between components are found, without writing out every pair of a large group.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.hashing import hashed_words, run_hashes, text_slices
from tessera.llm.tables import stored

COUNTERS = 1 << 16  # n-gram frequencies are counted in this many cells, whatever the corpus size
BINS = 16


def _gram_sets(texts: pa.Array, size: int):
    """The sorted distinct n-gram hashes of each row; a shorter text is one n-gram, an empty one has none."""
    words, ends = hashed_words(texts, fold=True)
    grams = run_hashes(words, size)
    for start, end in zip(ends[:-1], ends[1:]):
        if end - start >= size:
            yield np.unique(grams[start:end - size + 1])
        else:
            yield run_hashes(words[start:end], end - start) if end > start else words[:0]


def _count(size: int):
    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in text_slices(batches):
            for grams in _gram_sets(batch["text"], size):
                total += np.bincount(grams & np.uint64(COUNTERS - 1), minlength=COUNTERS)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])
    return count


def _prefixes(size: int, percent: int, frequency: np.ndarray):
    def prefixes(batches):
        for batch in text_slices(batches):
            rows = []
            for doc_id, grams in zip(batch["doc_id"].to_pylist(), _gram_sets(batch["text"], size)):
                n = len(grams)
                order = np.lexsort((grams, frequency[grams & np.uint64(COUNTERS - 1)]))
                kept = n - -(-n * percent // 100) + 1 if n else 0
                rows.append({"doc_id": doc_id, "n": n, "same": hashlib.md5(grams.tobytes()).digest(),
                             "prefix": grams[order[:kept]].view(np.int64),
                             "bins": np.bincount(grams >> np.uint64(60), minlength=BINS)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("n", pa.int64()), ("same", pa.binary()),
                ("prefix", pa.list_(pa.int64())), ("bins", pa.list_(pa.int32()))]))
    return prefixes


def _possible(percent: int) -> Column:
    """Length and position bounds for a pair that shares an n-gram at places ``a_at`` and ``b_at``."""
    most = 1 + F.least(F.expr("a_n - a_at"), F.expr("b_n - b_at"))
    return ((F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent)
            & (most * (100 + percent) >= F.expr("a_n + b_n") * percent))


def _verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose n-gram sets are similar enough."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n").alias(f"{name}_n"),
                                    F.col("bins").alias(f"{name}_bins"))
    shared = F.aggregate(F.zip_with("a_bins", "b_bins", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    pairs = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                   .where(shared * (100 + percent) >= F.expr("a_n + b_n") * percent).select("a", "b"))
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())

    def packed(batches):
        pack = zstandard.ZstdCompressor().compress
        for batch in text_slices(batches):
            texts = [pack(t.as_buffer()) for t in batch["text"].cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary())], ["doc_id", "packed"])

    def similar(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            kept = []
            for a, b in zip(batch["a_packed"], batch["b_packed"]):
                a, b = _gram_sets(pa.array([unpack(x.as_buffer()).decode() for x in (a, b)], pa.large_string()), size)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                kept.append(common * 100 >= (len(both) - common) * percent)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    full = docs.join(wanted, "doc_id", "left_semi").mapInArrow(packed, "doc_id long, packed binary")
    return (pairs.join(full.toDF("a", "a_packed"), "a").join(full.toDF("b", "b_packed"), "b")
            .mapInArrow(similar, "a long, b long"))


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id.

    Two documents link when their sets of distinct ``size``-word n-grams (A-Z
    as a-z) have at least ``percent`` per cent of their union in common;
    ``component_id`` is the smallest doc_id reachable by links. A shorter
    text is one n-gram; null and empty texts have none and stay alone. Repeated
    and extra columns do not matter; rows without doc_id are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    frequency = np.zeros(COUNTERS, np.int64)
    for cell, n in docs.mapInArrow(_count(size), "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        frequency[cell] = n
    sets = stored(docs.mapInArrow(_prefixes(size, percent, frequency),
                                  "doc_id long, n long, same binary, prefix array<long>, bins array<int>"))
    first = stored(sets.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("first")))
    places = (sets.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
              .select(F.col("doc_id").alias("b"), F.col("n").cast("int").alias("b_n"), F.posexplode("prefix").alias("b_at", "gram"))
              .withColumn("b_at", F.col("b_at") + 1))
    met = stored(places.withColumn("lead", F.min(F.struct("b_at", "b", "b_n")).over(Window.partitionBy("gram")))
                 .withColumn("others", F.count("*").over(Window.partitionBy("gram"))).where("others > 1")
                 .drop("others"))
    to_lead = stored(met.select("b", "b_n", "b_at", F.col("lead.b").alias("a"), F.col("lead.b_n").alias("a_n"),
                                F.col("lead.b_at").alias("a_at"))
                     .where(F.expr("a <> b") & _possible(percent))
                     .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = stored(_verified(docs, sets, to_lead, size, percent))
    found = stored(components(links))
    met = (met.drop("lead").join(found.withColumnRenamed("node", "b"), "b", "left")
           .withColumn("part", F.coalesce("component_id", "b")).drop("component_id"))
    split = met.groupBy("gram").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    met = met.join(split.select("gram"), "gram", "left_semi")
    rest = (met.toDF("gram", "a", "a_n", "a_at", "a_part").join(met.withColumnRenamed("part", "b_part"), "gram")
            .where(F.expr("a_part < b_part") & _possible(percent))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(to_lead, ["a", "b"], "left_anti"))
    found = components(found.toDF("a", "b").union(_verified(docs, sets, rest, size, percent)))
    return (sets.select("doc_id", "n", "same").join(first, "same", "left")
            .join(found.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "first", "doc_id").alias("component_id")))


def near_copy_components(spark, data_dir: str) -> DataFrame:
    """Components of documents that share at least 90% of their three-word shingles."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=90)
