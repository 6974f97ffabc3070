"""Rank all documents for each query text by the words they share.

Only the words of the queries matter for a score, so a document is reduced to
its bag: how often each of these words occurs, and its length norm. Documents
with equal bags have equal scores. They form one class, which is scored once;
its members, in ascending order of doc_id, then take the class's places.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.hashing import text_slices
from tessera.llm.plain_words import plain_words
from tessera.llm.tables import stored

AT_ONCE = 1000  # about so many queries are ranked in one pass over the documents
CELLS = 1 << 21  # scores that a task holds at once


def _bags(words: dict[bytes, int]):
    def bags(batches):
        for batch in text_slices(batches):
            sizes, places, ids, counts = [], [0], [], []
            for text in batch["text"].cast(pa.large_binary()).to_pylist():
                found = plain_words(text)
                bag = Counter(found)
                known = sorted((words[word], bag[word]) for word in bag.keys() & words.keys())
                sizes.append(len(found))
                ids += [word for word, _ in known]
                counts += [count for _, count in known]
                places.append(len(ids))
            places = pa.array(places, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(places, pa.array(ids, pa.int32())),
                 pa.ListArray.from_arrays(places, pa.array(counts, pa.int64()))], ["doc_id", "n", "words", "counts"])
    return bags


class BestClasses:
    """The ``k`` best classes of each query so far: highest score first, then smallest first member."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.zeros(queries, np.int64)
        self.query, self.score, self.first, self.members = np.empty((3, 0), np.int64).tolist() + [[]]

    def offer(self, scores: np.ndarray, first: np.ndarray, members: list[list[int]]) -> None:
        """Take the positive entries of ``scores`` (classes x queries) that can still be among the best."""
        rows, query = np.nonzero((scores >= self.least) & (scores > 0))
        query, score = np.r_[self.query, query].astype(np.int64), np.r_[self.score, scores[rows, query]].astype(np.int64)
        first = np.r_[self.first, first[rows]].astype(np.int64)
        members = self.members + [members[row] for row in rows]
        order = np.lexsort((first, -score, query))
        starts = np.searchsorted(query[order], np.arange(len(self.least)))
        rank = np.arange(len(order)) - starts[query[order]]
        last = order[rank == self.k - 1]
        self.least[query[last]] = score[last]
        kept = order[rank < self.k]
        self.query, self.score, self.first = query[kept], score[kept], first[kept]
        self.members = [members[i] for i in kept]


def _score(weights: np.ndarray, starts: np.ndarray, holders: np.ndarray, queries: np.ndarray, k: int):
    """Score classes against the queries; ``holders[starts[w]:starts[w + 1]]`` are the queries that hold word w."""
    def score(batches):
        best = BestClasses(len(queries), k)
        for batch in batches:
            for low in range(0, batch.num_rows, max(1, CELLS // len(queries))):
                some = batch.slice(low, max(1, CELLS // len(queries)))
                words, counts = np.asarray(some["words"].flatten()), np.asarray(some["counts"].flatten())
                row = np.repeat(np.arange(some.num_rows), np.asarray(some["words"].value_lengths()))
                worth = weights[words] * (1_000_000_000 * counts // (1000 * counts + 8 * np.asarray(some["m"])[row]))
                held = starts[words + 1] - starts[words]
                entry = np.repeat(np.arange(len(words)), held)
                query = holders[np.arange(len(entry)) - np.repeat(np.cumsum(held) - held, held) + starts[words][entry]]
                scores = np.zeros((some.num_rows, len(queries)), np.int64)
                np.add.at(scores, (row[entry], query), worth[entry])
                members = some["members"].to_pylist()
                best.offer(scores, np.array([m[0] for m in members], np.int64), members)
        rows = [(queries[q], doc_id, s) for q, s, members in zip(best.query, best.score, best.members) for doc_id in members]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((),) * 3)],
                                         ["item_id", "doc_id", "score"])
    return score


def _ranked(docs: DataFrame, items: list, k: int) -> DataFrame:
    """Candidates (item_id, doc_id, score) for the given queries, the ``k`` best of each included."""
    held = {}
    for item in items:
        held.setdefault(item.item_id, set()).update(plain_words((item.text or "").encode()))
    queries = np.array(sorted(held), np.int64)
    words = {word: i for i, word in enumerate(sorted(set().union(*held.values())))}
    pairs = np.array(sorted((words[word], q) for q, item in enumerate(queries.tolist()) for word in held[item]),
                     np.int64).reshape(-1, 2)
    starts = np.searchsorted(pairs[:, 0], np.arange(len(words) + 1))

    bags = stored(docs.mapInArrow(_bags(words), "doc_id long, n long, words array<int>, counts array<long>"))
    total = bags.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    weights = np.zeros(len(words), np.int64)
    for row in bags.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # the queries' words only
        weights[row["word"]] = np.floor(1000 * np.log((2 * total.docs + 2) / (2 * row["count"] + 1)))

    norm = F.expr(f"100 - 90 + (90 * n * {total.docs}L) div {max(total.words, 1)}L")
    bag = ["hash", "m", "words", "counts"]  # the hash spreads and sorts; the rest makes sure that bags are equal
    order = Window.partitionBy(*bag).orderBy("doc_id")
    classes = (bags.where(F.size("words") > 0).withColumn("m", norm)
               .withColumn("hash", F.xxhash64("m", "words", "counts"))
               .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
               .groupBy(*bag).agg(F.array_sort(F.collect_list("doc_id")).alias("members")))
    return classes.select("m", "words", "counts", "members").mapInArrow(
        _score(weights, starts, pairs[:, 1], queries, k), "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring rows of ``docs`` for each of ``items``: item_id, rank (from 1), doc_id, score.

    With N documents that have words, a word held by df of them weighs
    floor(1000 ln((2N + 2) / (2 df + 1))). A document of n words, L in all,
    has the norm m = 10 + 90 n N div L, and a word that occurs tf times adds
    its weight times (10^9 tf) div (1000 tf + 8 m) to the score. Equal scores rank by ascending doc_id, and only scores above 0
    count. Null and empty texts match nothing; rows with one item_id are one
    query with all their words; rows without id are left out; repeated rows of
    ``docs`` rank one after the other; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null")
    parts = items.count() // AT_ONCE + 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    found = reduce(DataFrame.union, (_ranked(docs, items.where(part == i).collect(), k) for i in range(parts)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
