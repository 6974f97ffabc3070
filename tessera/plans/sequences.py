"""Encoded-corpus jobs: word ids, vocabulary, encoding, padding, lengths, embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import pad_sequence
from tessera.operators import profile as P
from tessera.operators.embeddings import mean_embeddings, project
from tessera.operators.sampling import stratified_split
from tessera.operators.shards import write_shards
from tessera.operators.vocabulary import (cap_ids, decode_sequences, encode_sequences, fit_vocabulary,
                                          word_index_table)
from tessera.plans.common import ok_reviews_of, processed_reviews
from tessera.session import cut_lineage, job_dir
from tessera.sources.tables import read_table

NUM_WORDS = 20000
MAX_LEN = 200


def encoded_corpus_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded reviews with ids >= 20,000 replaced by the unknown id 2."""
    enc = read_table(spark, data_dir, "encoded_reviews")
    return enc.select("review_id", "split", "label", cap_ids(F.col("ids"), NUM_WORDS).alias("ids"),
                      F.size("ids").cast("int").alias("n_ids"))


def word_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(token_id, word)``: rank + 3 for every word plus the four reserved ids."""
    return word_index_table(read_table(spark, data_dir, "word_index"))


def review_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded reviews turned back into text through the word index."""
    corpus = encoded_corpus_load(spark, data_dir)
    return decode_sequences(corpus, "review_id", "ids", word_index_build(spark, data_dir), NUM_WORDS,
                            keep=("split", "label"))


def _ok_processed(spark, data_dir, *splits) -> DataFrame:
    ok = ok_reviews_of(spark, data_dir, *splits)
    return processed_reviews(spark, data_dir, ok)


def fitted_vocabulary(spark: SparkSession, data_dir: str, processed: DataFrame | None = None) -> DataFrame:
    """The vocabulary of the ok training reviews' lemmas (not persisted)."""
    train = (_ok_processed(spark, data_dir, "train") if processed is None
             else processed.where(F.col("split") == "train"))
    return fit_vocabulary(train, "review_id", "lemmatized")


def _save_vocabulary(spark: SparkSession, data_dir: str, processed: DataFrame | None = None) -> DataFrame:
    out = f"{job_dir(spark, 'vocabulary_fit', data_dir)}/vocabulary"
    fitted_vocabulary(spark, data_dir, processed).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def vocabulary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the vocabulary on training reviews and save it for later scoring."""
    return _save_vocabulary(spark, data_dir)


def _encoded(spark, data_dir) -> DataFrame:
    """``(review_id, split, label, ids)`` of every ok review, vocabulary from train.

    The processed corpus feeds both the vocabulary fit and the encoding, so
    it is materialized once in the checkpoint folder rather than recomputed.
    """
    ok = cut_lineage(_ok_processed(spark, data_dir).select("review_id", "split", "label", "lemmatized"))
    vocab = _save_vocabulary(spark, data_dir, ok)
    return encode_sequences(ok, "review_id", "lemmatized", vocab, NUM_WORDS, keep=("split", "label"))


def review_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed reviews as word ids, capped at 20,000."""
    return _encoded(spark, data_dir)


def sequence_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded reviews cut or zero-padded at the end to exactly 200 ids."""
    return _encoded(spark, data_dir).select(
        "review_id", pad_sequence(F.col("ids"), MAX_LEN).alias("padded"))


def padded_sequence_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready padded sequences by part (train / val / test), with the vocabulary beside."""
    out = job_dir(spark, "padded_sequence_export", data_dir)
    ok = cut_lineage(_ok_processed(spark, data_dir, "train", "test").select(
        "review_id", "split", "label", "lemmatized"))
    fitted_vocabulary(spark, data_dir, ok).write.mode("overwrite").parquet(f"{out}/vocabulary")
    vocab = spark.read.parquet(f"{out}/vocabulary")
    rows = encode_sequences(ok, "review_id", "lemmatized", vocab, NUM_WORDS, keep=("split", "label"))
    train = stratified_split(rows.where(F.col("split") == "train"), "review_id", "label", 0.2, 42)
    test = rows.where(F.col("split") == "test").withColumn("part", F.lit("test"))
    parts = train.unionByName(test).select(
        "review_id", "part", "label", pad_sequence(F.col("ids"), MAX_LEN).alias("padded"))
    parts.write.mode("overwrite").partitionBy("part").parquet(f"{out}/sequences")
    return spark.read.parquet(f"{out}/sequences").select("review_id", "part", "label", "padded")


def text_training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the padded training reviews as shuffled batches of 128 in shard files, and read them back."""
    train = padded_sequence_export(spark, data_dir).where(F.col("part") == "train").drop("part")
    shards = write_shards(train, "review_id", f"{job_dir(spark, 'text_training_shards', data_dir)}/shards", 128, 42)
    return shards.select("review_id", "shard", "batch", "position", "label", "padded")


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 lowest ids of the fitted vocabulary, '<OOV>' included."""
    return (fitted_vocabulary(spark, data_dir).orderBy("token_id").limit(100)
            .select("token_id", "word", "freq"))


def review_mean_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pretrained vector of each ok review's processed words."""
    ok = _ok_processed(spark, data_dir)
    return mean_embeddings(ok, "review_id", "lemmatized", read_table(spark, data_dir, "word_vectors"))


def _lengths(spark, data_dir) -> DataFrame:
    enc = read_table(spark, data_dir, "encoded_reviews")
    return enc.select("review_id", "split", "label", F.size("ids").alias("length"))


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: count, mean and exact median length of the encoded reviews."""
    return P.length_stats(_lengths(spark, data_dir), "split", F.col("length"))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of training review lengths."""
    train = _lengths(spark, data_dir).where(F.col("split") == "train")
    return P.length_histogram(train, "length", 50)


def length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: quartiles, whiskers and outliers of training review lengths."""
    train = _lengths(spark, data_dir).where(F.col("split") == "train")
    return P.box_stats(train, "label", "length")


COVERAGE_THRESHOLDS = list(range(50, 501, 10))


def length_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of encoded training reviews no longer than each threshold 50..500.

    Encoding maps every word to exactly one id, so an encoded review is as
    long as its processed word list; the lengths are taken from the words,
    without fitting a vocabulary.
    """
    train = _ok_processed(spark, data_dir, "train")
    return P.coverage(train.select(F.size("lemmatized").alias("length")), COVERAGE_THRESHOLDS)


def embedding_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two principal components of the vectors of the 100 best-ranked words."""
    words = read_table(spark, data_dir, "word_index")
    vectors = read_table(spark, data_dir, "word_vectors")
    top = (words.join(vectors, "word").orderBy("rank").limit(100)
           .select("word", "rank", "vector"))
    projected, ev = project(top, "vector", 2)
    return projected.select("word", "rank", "pc1", "pc2", F.lit(ev[0]).alias("ev1"),
                            F.lit(ev[1]).alias("ev2"))
