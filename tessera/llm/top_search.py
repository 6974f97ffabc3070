"""Exact top-k search by inner product over an impact-ordered index.

Vectors are stored as integers. Each block of candidates keeps its entries
(postings) in segments by quantised size, largest first. A query adds up
whole segments in that order; after each one, the length of what is left of a
candidate bounds how far its score can still move. Processing stops once the
bounds prove that only a few candidates can be among the best, and those are
scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = (96, 64, 48, 32, 24, 16, 12, 8, 5, 3, 1)  # lower ends of the quantised sizes, for entries scaled to 256
QUERIES_AT_ONCE = 128


class ImpactIndex:
    """The segments of one block of integer vectors and what is left of each vector after them."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        size = np.abs(vectors)
        top = max(1.0, size.max(initial=0) / 256)
        self.segments, self.rest, high = [], [], np.inf
        for low in [level * top for level in LEVELS] + [0]:
            self.segments.append(np.where((size >= low) & (size < high), vectors, 0).T)
            self.rest.append(np.linalg.norm(np.where(size < low, vectors, 0), axis=1))
            high = low

    def search(self, queries: np.ndarray, k: int, own: np.ndarray):
        """(query row, vector row, score) of at least the ``k`` best of each query; ``own`` marks pairs to skip."""
        score = np.where(own, -np.inf, 0.0)
        reach = np.linalg.norm(queries, axis=1)[:, None]
        k = min(k, score.shape[1])
        for segment, rest in zip(self.segments, self.rest):
            score += queries @ segment
            slack = reach * rest * (1 + 1e-12)
            sure = np.partition(score - slack, -k, axis=1)[:, -k, None]
            possible = (score + slack >= sure) & ~own
            if possible.sum() <= 4 * k * len(queries):
                break
        query, vector = np.nonzero(possible)
        return query, vector, np.einsum("ij,ij->i", queries[query], self.vectors[vector])


def _usable(column: str):
    return F.expr(f"{column} is not null and size({column}) > 0 and "
                  f"forall({column}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 5, block: int = 4096) -> DataFrame:
    """The ``k`` best matches of each query: query_id, rank, vec_id, score.

    Both tables have vec_id and ``vector``, arrays of whole numbers of one
    length. A vector is never its own match; equal scores go to the smaller
    vec_id; a query with fewer candidates gets them all. Null vec_ids are left out.
    """
    numbers = lambda df: df.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where("vec_id is not null")
    queries, vectors = numbers(queries), numbers(vectors)
    across, down = queries.count() // block + 1, vectors.count() // block + 1
    place = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = queries.withColumn("q", place(across)).withColumn("v", every(down))
    right = vectors.withColumn("v", place(down)).withColumn("q", every(across))

    def matches(asked, held):
        rows = [(np.asarray(t["vec_id"]), np.stack(t["vector"].to_numpy())) if t.num_rows else None for t in (asked, held)]
        found = [np.empty((4, 0), np.int64)]
        if all(rows):
            (query_ids, asked), (ids, held) = rows
            order = np.argsort(ids, kind="stable")
            ids, index = ids[order], ImpactIndex(held[order])
            for start in range(0, len(asked), QUERIES_AT_ONCE):
                some = query_ids[start:start + QUERIES_AT_ONCE]
                query, vector, score = index.search(asked[start:start + QUERIES_AT_ONCE], k, some[:, None] == ids)
                best = np.lexsort((vector, -score, query))
                query, vector, score = query[best], vector[best], score[best]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                kept = rank < k
                found.append(np.stack([some[query], rank, ids[vector], score])[:, kept].astype(np.int64))
        found = np.concatenate(found, 1)
        return pa.table([pa.array(found[i]) for i in (0, 2, 3)], ["query_id", "vec_id", "score"])

    near = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInArrow(
        matches, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_top_matches(spark, data_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every 50th embedding among all others."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(_usable("embedding"))
    vectors = table.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors)
