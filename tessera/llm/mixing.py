"""Mix the sources of a corpus to target weights, exact to the word.

Every document gets a hash-random key. Ordered by that key within its source,
documents are taken until the source's budget of words is used up; a budget
above the source's size repeats whole epochs first. Positions come from
two-level prefix sums: sums per source and key range, then running sums inside
each range, so no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
RANGE_BITS = 12  # each source's keys are cut into 4,096 ranges


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3) -> DataFrame:
    """Add ``target`` to a table of source and source_size.

    Sources in code point order, null last, take the weights in turn and share
    the corpus size by weight. No source gets more than ``epochs`` times its
    size; what it cannot take goes to the others by weight.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
                                  F.lit(len(weights))) + 1).cast("int")).cast("double")
    most = F.col("source_size") * F.lit(float(epochs))
    tightest = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # Sources fill up in the order of most / weight. The first whose share fits sets the level for all later ones,
    # and shares only fall after it.
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sources.withColumn("weight", weight).withColumn("most", most)
            .withColumn("full_at", F.expr("most / weight")).withColumn("share", share)
            .withColumn("level", F.max(F.when(F.expr("share <= full_at"), F.col("share"))).over(everything))
            .withColumn("target", F.least("most", F.expr("coalesce(level, full_at) * weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3, seed: int = 0) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target and ``taken``, its words in the mix.

    Sizes are counts of words; null and empty texts have none and are never
    taken. A document is taken whole once per epoch; in the last epoch of a
    source exactly one document may be taken in part. Null is a source of its
    own, repeated rows are ordinary rows, other columns are ignored. The same
    input and seed give the same mix.
    """
    return _taken(docs, weights, epochs, seed)


def _taken(docs: DataFrame, weights: tuple[int, ...], epochs: int, seed: int, *carried: Column) -> DataFrame:
    """The rows of ``mix_sources``, each with the column ``row`` if ``carried`` makes one."""
    key = F.xxhash64("doc_id", F.lit(seed))
    # ``of`` is never null, so rows are shuffled once for both their window and their join
    sized = (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *carried)
             .withColumn("of", F.struct("source")).withColumn("key", key).withColumn("part", F.shiftrightunsigned("key", 64 - RANGE_BITS)))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, epochs)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_from", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    parts = (parts.withColumn("of", F.struct("source")).drop("source")
             .join(targets.withColumn("of", F.struct("source")).drop("source"), "of"))
    inside = Window.partitionBy("of", "part").orderBy("key", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    whole = F.expr("if(source_size = 0, 0L, cast(floor(target / source_size) as bigint))")
    return (placed.join(parts, ["of", "part"])
            .withColumn("whole", whole)
            .withColumn("left", F.expr("cast(floor(target) as bigint) - whole * source_size - part_from - before"))
            .withColumn("taken", F.expr("whole * size + greatest(0L, least(size, left))"))
            .select("doc_id", "source", "size", "source_size", "target", "taken", *(["row"] if carried else [])))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3,
                    seed: int = 0) -> DataFrame:
    """The documents of the mix with their own columns, one row for each time that one is taken.

    A document taken in part keeps its first words, joined by single spaces.
    Repeated rows are documents of their own.
    """
    taken = (_taken(docs, weights, epochs, seed, F.struct(*docs.columns).alias("row")).where("taken > 0")
             .select("row", "size", "taken"))
    words = F.filter(F.split("row.text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    part = F.expr("least(size, taken - (copy - 1) * size)")
    rows = taken.withColumn("copy", F.explode(F.expr("sequence(1L, cast(ceil(taken / size) as bigint))")))
    text = F.when(part == F.col("size"), F.col("row.text")).otherwise(
        F.array_join(F.slice(words, 1, part.cast("int")), " "))
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def corpus_mix(spark, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weights 1, 2, 3 takes."""
    return (mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .select("doc_id", "size", "source_size", "target", "taken"))
