"""Find near-equal embeddings with cross-polytope hashing.

A vector is rotated pseudo-randomly by sign flips and fast Hadamard
transforms; its bucket names the axis it then lies closest to. Several
rotations make one table and several tables are used; each vector also enters
the bucket of its second-best axis (multiprobe). Vectors that share a bucket
are compared exactly, and each pair counts in one bucket only. Large buckets
are compared in blocks, so no task holds a whole bucket. Vectors that point the
same way count as one with a number of copies, so many copies cost no pairs.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.tables import stored
from tessera.llm.top_search import _usable

BLOCK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the width is a power of two."""
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
        half *= 2
    return x / math.sqrt(x.shape[1])


def buckets(unit: np.ndarray, tables: int, rotations: int, seed: int = 0) -> np.ndarray:
    """Two bucket keys per row and table: the closest axes, and the same with the most doubtful one replaced."""
    width = 1 << max(1, (unit.shape[1] - 1).bit_length())
    draw = np.random.default_rng(seed)
    padded = np.zeros((len(unit), width))
    padded[:, :unit.shape[1]] = unit
    keys = np.empty((len(unit), tables, 2), np.int64)
    row = np.arange(len(unit))
    for table in range(tables):
        home = np.full(len(unit), table, np.int64)
        axes, seconds, margins = [], [], []
        for _ in range(rotations):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * draw.choice([-1.0, 1.0], width))
            size = np.abs(turned)
            two = np.argpartition(-size, 1, axis=1)[:, :2]
            two = np.where((size[row, two[:, 0]] >= size[row, two[:, 1]])[:, None], two, two[:, ::-1])
            signed = two * 2 + (turned[row[:, None], two] < 0)
            axes.append(signed[:, 0])
            seconds.append(signed[:, 1])
            margins.append(size[row, two[:, 0]] - size[row, two[:, 1]])
        doubtful = np.argmin(margins, axis=0)
        other = home.copy()
        for i in range(rotations):
            home = home * (2 * width) + axes[i]
            other = other * (2 * width) + np.where(doubtful == i, seconds[i], axes[i])
        keys[:, table, 0], keys[:, table, 1] = home, other
    return keys


def table_count(width: int, rotations: int, cosine: float, miss: float) -> int:
    """How many tables it takes so that at most ``miss`` of the pairs right at ``cosine`` never share a bucket.

    The chance to meet in one table is the lower one of the known estimate for
    one rotation, raised to their number, and the share of random pairs that
    meet: with several rotations the estimate is too high.
    """
    draw, tried = np.random.default_rng(1), 16
    a, b = draw.normal(size=(2, 512, max(2, width)))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = cosine * a + math.sqrt(1 - cosine ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    a, b = (buckets(side, tried, rotations) for side in (a, b))
    met = (a[..., None] == b[:, :, None]).any((2, 3)).mean()
    gap = 2 - 2 * cosine  # squared distance of unit vectors
    padded = 1 << max(1, (width - 1).bit_length())
    estimate = math.exp(-gap / (4 - gap) * math.log(padded)) ** rotations * 0.7
    return math.ceil(math.log(miss) / math.log(1 - min(estimate, max(met, 1 / (512 * tried)))))


def _first_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first key that each pair of rows shares, by table and then by size."""
    found = np.full(len(a), -1, np.int64)
    for table in range(a.shape[1]):
        low = np.full(len(a), np.iinfo(np.int64).max)
        for i in (0, 1):
            for j in (0, 1):
                low = np.where(a[:, table, i] == b[:, table, j], np.minimum(low, a[:, table, i]), low)
        found = np.where((found < 0) & (low < np.iinfo(np.int64).max), low, found)
    return found


def near_vectors(vectors: DataFrame, cosine: float = 0.95, miss: float = 1e-3) -> DataFrame:
    """Per vector: vec_id, n_links, component_id, kept.

    Links join vectors whose cosine is at least ``cosine`` in double
    precision. ``miss`` is the share of pairs right at that limit that hashing
    may overlook; closer pairs are missed far less. ``vec_id`` must be unique
    and ``embedding`` of one length; null and zero vectors and those with null
    or non-finite entries link with nothing. ``kept`` marks the smallest
    vec_id of each component.
    """
    all_ids = vectors.select("vec_id").where("vec_id is not null")
    usable = vectors.where(_usable("embedding") & F.expr("vec_id is not null and exists(embedding, x -> x <> 0)"))
    usable = usable.select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    first = usable.select(F.size("x").alias("width"), "x").first()
    width = 1 << max(1, ((first.width if first else 2) - 1).bit_length())
    rotations = max(1, round(math.log(max(2, usable.count())) / math.log(2 * width)))
    tables = table_count(first.width if first else 2, rotations, cosine, miss)

    def keyed(batches):
        for batch in batches:
            if batch.num_rows:
                x = np.stack(batch["x"].to_numpy(False))
                x = x / np.abs(x).max(1, keepdims=True)
                unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                keys = buckets(unit, tables, rotations)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(list(unit), pa.list_(pa.float64())),
                     pa.array(list(keys.reshape(len(x), -1)), pa.list_(pa.int64())),
                     pa.array([hashlib.md5(u.tobytes()).digest() for u in unit], pa.binary())],
                    ["vec_id", "unit", "keys", "same"])

    rows = stored(usable.mapInArrow(keyed, "vec_id long, unit array<double>, keys array<long>, same binary"))
    copies = stored(rows.groupBy("same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    rows_of_first = rows.drop("same").join(copies.select(F.col("first").alias("vec_id"), "copies"), "vec_id")
    members = rows_of_first.select("vec_id", F.explode(F.array_distinct("keys")).alias("key"))
    crowds = members.groupBy("key").count().where("count > 1").select(
        "key", F.expr(f"cast((count - 1) div {BLOCK} + 1 as int)").alias("blocks"))
    placed = (members.join(crowds, "key").withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("key", "vec_id", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .join(rows_of_first, "vec_id"))

    def linked(key, table):
        key, low, high = (k.as_py() for k in key)
        ids, own, copies = (np.asarray(table[c]) for c in ("vec_id", "own", "copies"))
        unit, keys = (np.stack(table[c].to_numpy()) for c in ("unit", "keys"))
        keys = keys.reshape(len(ids), tables, 2)
        close = np.triu(unit @ unit.T >= cosine, 1)
        if low != high:
            close &= own[:, None] != own
        a, b = np.nonzero(close)
        mine = np.concatenate([np.empty(0, bool)] + [
            _first_common(keys[a[i:i + 65536]], keys[b[i:i + 65536]]) == key for i in range(0, len(a), 65536)])
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, a[mine], copies[b[mine]])
        np.add.at(links, b[mine], copies[a[mine]])
        label = ids.copy()
        while True:  # the smallest id that links inside this block lead to
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, before[a])
            if (label == before).all():
                break
        some = (links > 0) | (label != ids)
        return pa.table([pa.array(c[some]) for c in (ids, links, label)], ["vec_id", "links", "label"])

    found = stored(placed.groupBy("key", "low", "high").applyInArrow(linked, "vec_id long, links long, label long"))
    parts = components(found.select(F.col("vec_id").alias("a"), F.col("label").alias("b")))
    of_first = (copies.join(found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
                .join(parts.withColumnRenamed("node", "first"), "first", "left")
                .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component_id", "first").alias("component_id")))
    return (all_ids.join(rows.select("vec_id", "same").join(stored(of_first), "same").drop("same"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.expr("vec_id = component_id")))


def embedding_near_copies(spark, data_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
