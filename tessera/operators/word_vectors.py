"""Word vectors learned from the words that stand around each word.

Words that keep the same company get similar vectors. For every pair of
neighbours the data says how much more often they meet than chance explains
(positive pointwise mutual information). A word's vector is the sum of one
fixed random sign vector per neighbour, weighted by that figure, which keeps
the angles between the full rows of the neighbour table.

All sums are over whole numbers, so the same texts and seed give equal vectors
for any partitioning, and the vocabulary never passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

UNIT = 1 << 16  # weights are whole multiples of 1 / UNIT
BITS = 64  # signs that one hash gives


def neighbour_pairs(words: str, window: int) -> Column:
    """Structs (a, b, near) of all words at most ``window`` places apart; adjacent ones count ``window``, the farthest 1."""
    at = lambda gap: F.zip_with(words, F.slice(words, gap + 1, F.size(words)), lambda a, b: F.struct(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), b.isNotNull().alias("whole"),
        F.lit(window + 1 - gap).alias("near")))
    return F.filter(F.concat(*(at(gap) for gap in range(1, window + 1))), lambda p: p["whole"])


def _neighbour_counts(texts: DataFrame, words: str, frequent: DataFrame, window: int) -> DataFrame:
    """``(word, other, n)`` in both directions, for pairs of frequent words."""
    pairs = (texts.where(F.size(words) > 1).select(F.explode(neighbour_pairs(words, window)).alias("p"))
             .groupBy("p.a", "p.b").agg(F.sum("p.near").alias("n"))
             .join(frequent.select(F.col("word").alias("a")), "a", "left_semi")
             .join(frequent.select(F.col("word").alias("b")), "b", "left_semi"))
    pairs = cut_lineage(pairs.select("a", "b", "n"))
    return pairs.union(pairs.select("b", "a", "n")).toDF("word", "other", "n")


def _vectors(size: int):
    """Add up the weighted signs of each word; rows arrive sorted by word, and one sum is carried between batches."""
    def unit(words, sums):
        sums = sums.astype(np.float64)
        sums /= np.maximum(np.sqrt((sums * sums).sum(1, keepdims=True)), 1)
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(sums.astype(np.float32)),
                                                                                 pa.list_(pa.float32()))], ["word", "vector"])

    def vectors(batches):
        last, carried = None, np.zeros(size, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = pc.run_end_encode(batch["word"])
            words, ends = runs.values.to_pylist(), np.asarray(runs.run_ends)
            bits = np.unpackbits(np.asarray(batch["signs"].flatten()).view(np.uint8).reshape(batch.num_rows, -1), axis=1)
            signed = np.where(bits[:, :size], 1, -1) * np.asarray(batch["weight"])[:, None]
            sums = np.add.reduceat(signed, np.r_[0, ends[:-1]])
            if words[0] == last:
                sums[0] += carried
            elif last is not None:
                yield unit([last], carried[None])
            yield unit(words[:-1], sums[:-1])
            last, carried = words[-1], sums[-1]
        if last is not None:
            yield unit([last], carried[None])
    return vectors


def learn_word_vectors(texts: DataFrame, words: str, size: int = 128, min_count: int = 5, window: int = 5,
                       seed: int = 42) -> DataFrame:
    """``(word, vector)``: unit vectors of ``size`` floats for every word that occurs ``min_count`` times or more.

    ``words`` is an array column of ``texts`` without null elements; null and
    empty arrays add nothing. A word that never has a telling neighbour keeps
    its own sign vector. ``texts`` is read twice.
    """
    frequent = cut_lineage(texts.select(F.explode(words).alias("word")).groupBy("word").count()
                           .where(F.col("count") >= min_count).select("word"))
    counts = _neighbour_counts(texts, words, frequent, window)
    sums = cut_lineage(counts.groupBy("word").agg(F.sum("n").alias("n_word")))
    total = sums.agg(F.sum("n_word")).first()[0] or 0
    surprise = F.log(F.col("n") * F.lit(float(total)) / (F.col("n_word").cast("double") * F.col("n_other")))
    weighted = (counts.join(sums, "word").join(sums.toDF("other", "n_other"), "other")
                .select("word", "other", F.round(surprise * UNIT).cast("long").alias("weight")).where("weight > 0")
                .union(frequent.select("word", "word", F.lit(1).cast("long"))))
    signs = F.array(*(F.xxhash64("other", F.lit(seed), F.lit(i)) for i in range(-(-size // BITS))))
    return (weighted.repartition("word").select("word", "weight", signs.alias("signs")).sortWithinPartitions("word")
            .mapInArrow(_vectors(size), "word string, vector array<float>"))
