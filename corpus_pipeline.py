"""Turn raw documents into packed training sequences.

Five stages run in order; each reads what the one before it wrote:

1. quality: drop documents that the quality classifier rejects;
2. near_copies: keep the first document of each group of near copies;
3. repeats: cut passages that an earlier document already has;
4. mix: take documents from all sources by weight;
5. pack: tokenize and place everything into sequences of 2,048 ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.mixing import mixed_documents
from tessera.llm.ngram_join import near_copies
from tessera.llm.packing import pack_documents
from tessera.llm.quality import CUT, held_out, learn_quality, quality_of
from tessera.llm.substring_dedup import remove_repeats
from tessera.llm.tables import bound_batches, stored
from tessera.llm.tokens import tokenizer_file

REMEMBERED = 200_000  # words per worker in the last stage; the executors still hold memory of the stages before it


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labels beside them, scores at or above the cut."""
    bound_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return docs.where(quality_of("text", learn_quality(docs, labels)) >= CUT)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group that shares 80% of its five-word shingles.

    Of rows with the same id and text one stays. Documents without id get one from their text, above all others
    (2^62 and up), so that this and the later stages treat them like the rest.
    """
    bound_batches(spark)
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", made))
    first = stored(near_copies(docs).where("component_id = doc_id").groupBy("doc_id").count())
    once = docs.join(first.where("count = 1"), "doc_id", "left_semi")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    again = (docs.join(first.where("count > 1"), "doc_id", "left_semi")
             .groupBy("doc_id", "text").agg(F.min(F.struct(F.lit(0).alias("text"), *others)).alias("rest"))
             .select("doc_id", "text", *(F.col("rest")[c].alias(c) for c in others)))
    return once.unionByName(again)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the 13-word runs that an earlier one has; emptied documents go."""
    bound_batches(spark)
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    return (remove_repeats(docs, carry=others).where("n_removed < n_words or n_words = 0")
            .select("doc_id", "text", "carried.*").withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many words as before, shared among the sources by weight; one row each time a document is taken."""
    return mixed_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    bound_batches(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, remembered=REMEMBERED)


STAGES = [("quality", keep_good), ("near_copies", keep_first_copies), ("repeats", cut_repeats), ("mix", mix),
          ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
