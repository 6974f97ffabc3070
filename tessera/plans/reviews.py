"""Review jobs: ingest, text preparation, profiling and word statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_text, remove_stopwords, tokenize
from tessera.operators.corpus import with_tokens
from tessera.operators.profile import top_terms
from tessera.operators.sampling import seeded_preview, stratified_split as split_rows
from tessera.operators.text_profiles import profile_growth, store_profiles
from tessera.operators.word_pairs import scored_pairs
from tessera.operators.words import stem_tokens
from tessera.plans.common import ingested_reviews, lemmatizer, ok_reviews_of, processed_reviews
from tessera.session import cut_lineage, job_dir
from tessera.sources.reviews import distinct_reviews, write_review_tables
from tessera.sources.tables import read_table


def review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, normalize split, quarantine invalid rows, write both tables."""
    ingested = ingested_reviews(spark, data_dir)
    return write_review_tables(ingested, job_dir(spark, "review_ingest", data_dir))


def _distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_reviews(read_table(spark, data_dir, "reviews"))


def review_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(review_id, clean_text)`` for every distinct review."""
    return _distinct(spark, data_dir).select("review_id", clean_text(F.col("text")).alias("clean_text"))


def review_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(review_id, tokens)``: words of the cleaned text."""
    return _distinct(spark, data_dir).select(
        "review_id", tokenize(clean_text(F.col("text"))).alias("tokens"))


def stopword_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(review_id, tokens)`` without English stop words."""
    return _distinct(spark, data_dir).select(
        "review_id", remove_stopwords(tokenize(clean_text(F.col("text")))).alias("tokens"))


def porter_stemming(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(review_id, stems)``: Porter stems of the stop-word-filtered tokens."""
    tokens = stopword_removal(spark, data_dir)
    return stem_tokens(tokens, "review_id", "tokens", "stems")


def noun_lemmatization(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(review_id, lemmas)``: noun lemmas of the stop-word-filtered tokens."""
    tokens = stopword_removal(spark, data_dir)
    return (lemmatizer(spark, data_dir).transform(tokens, "review_id", "tokens", "lemmas")
            .select("review_id", "lemmas"))


def review_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full text preparation of every distinct review; writes the processed corpus."""
    reviews = _distinct(spark, data_dir)
    processed = processed_reviews(spark, data_dir, reviews).select(
        "review_id", "original_tokens", "lemmatized", "processed_text")
    out = f"{job_dir(spark, 'review_preprocess', data_dir)}/processed"
    processed.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _train_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, word)`` for every lemma occurrence of ok train reviews."""
    train = ok_reviews_of(spark, data_dir, "train")
    processed = processed_reviews(spark, data_dir, train)
    return processed.select("label", F.explode("lemmatized").alias("word"))


def top_terms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent processed words per label of the training reviews."""
    return top_terms(_train_words(spark, data_dir), "label", "word", 100)


MIN_PAIR_SCORE = 30.0


def word_pairs_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word pairs of the training reviews, per label, whose count chance does not explain."""
    words = cut_lineage(processed_reviews(spark, data_dir, ok_reviews_of(spark, data_dir, "train")).select(
        "label", "lemmatized"))
    return scored_pairs(words, "label", "lemmatized").where(F.col("score") > MIN_PAIR_SCORE)


def review_profile_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and year: number, vocabulary and lengths of all reviews posted so far.

    Each split and year has one stored profile; a row merges those up to its year.
    """
    path = f"{job_dir(spark, 'review_profile_growth', data_dir)}/profiles"
    utc = F.to_utc_timestamp("posted_at", F.current_timezone())
    reviews = with_tokens(ok_reviews_of(spark, data_dir)).withColumn("year", F.year(utc))
    store_profiles(reviews, ["split", "year"], "tokens", path, "all")
    return profile_growth(spark, path, "split", "year", {"median_words": 0.5, "p90_words": 0.9}).select(
        "split", "year", F.col("n_texts").alias("n_reviews"), "approx_distinct_words", "median_words", "p90_words")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(review_id, label, part)``: 20% of ok train reviews to validation, per label."""
    train = ok_reviews_of(spark, data_dir, "train").select("review_id", "label")
    return split_rows(train, "review_id", "label", 0.2, 42).select("review_id", "label", "part")


def sample_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded preview of 25 ok reviews with text cut to 200 characters."""
    ok = ok_reviews_of(spark, data_dir)
    return seeded_preview(ok, "review_id", 25, 42).select(
        "review_id", "split", "label", F.substring("text", 1, 200).alias("snippet"))


def title_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: reviews, labeled reviews, positive reviews and the positive share.

    Counts are algebraic, so a title holding a large share of all rows is
    pre-aggregated in every task before the shuffle.
    """
    reviews = _distinct(spark, data_dir)
    labeled = F.col("label").isin(0, 1)
    return (reviews.groupBy("title_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count_if(labeled).alias("n_labeled"),
                 F.count_if(F.col("label") == 1).alias("n_positive"))
            .withColumn("positive_share",
                        F.when(F.col("n_labeled") > 0,
                               F.col("n_positive") / F.col("n_labeled"))))


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a train and a test review with equal, non-empty cleaned text.

    An equi-join on the cleaned text; adaptive execution splits a text that
    recurs very often (a hot key) across several tasks.
    """
    ok = with_tokens(ok_reviews_of(spark, data_dir, "train", "test"))
    texts = ok.where(F.length("clean_text") > 0).select("review_id", "split", "clean_text")
    train = texts.where(F.col("split") == "train").select(
        F.col("review_id").alias("train_review_id"), "clean_text")
    test = texts.where(F.col("split") == "test").select(
        F.col("review_id").alias("test_review_id"), "clean_text")
    return train.join(test, "clean_text").select(
        "train_review_id", "test_review_id", F.length("clean_text").alias("n_chars"))


def _tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_tokens(_distinct(spark, data_dir))


def review_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: reviews, labeled reviews, word-count range and distinct words.

    One pass over the reviews: each review becomes one row per word (or one
    empty row), and its first row carries the review's own counts. Grouping by
    (split, word) and then by split yields every figure, with map-side partial
    aggregation, so a very common word does not land whole in one task.
    """
    df = _tokenized(spark, data_dir)
    n_words = F.when(F.col("text").isNotNull(), F.size("tokens"))
    rows = df.select("split", "label", n_words.alias("n_words"),
                     F.posexplode_outer("tokens").alias("pos", "word"))
    head = F.col("pos").isNull() | (F.col("pos") == 0)
    per_word = rows.groupBy("split", "word").agg(
        F.count_if(head).alias("n_reviews"),
        F.count_if(head & F.col("label").isNotNull()).alias("n_labeled"),
        F.min(F.when(head, F.col("n_words"))).alias("min_words"),
        F.max(F.when(head, F.col("n_words"))).alias("max_words"))
    return per_word.groupBy("split").agg(
        F.sum("n_reviews").alias("n_reviews"),
        F.sum("n_labeled").alias("n_labeled"),
        F.min("min_words").cast("int").alias("min_words"),
        F.max("max_words").cast("int").alias("max_words"),
        F.count("word").alias("distinct_words"))


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: HyperLogLog++ estimate of distinct words (relative error ~1%)."""
    df = _tokenized(spark, data_dir)
    return (df.select("split", F.explode_outer("tokens").alias("word"))
            .groupBy("split")
            .agg(F.approx_count_distinct("word", 0.01).alias("approx_distinct_words")))


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and quantile: an approximate review length in words (rank error 1e-4)."""
    df = _tokenized(spark, data_dir).where(F.col("text").isNotNull())
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = df.groupBy("split").agg(
        F.percentile_approx(F.size("tokens"), qs, 10000).alias("_values"))
    return values.select(
        "split",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))),
    ).select("split", F.col("q").cast("double"), F.col("value").cast("int"))


HEAVY_SHARE = 0.001


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: every processed training word holding more than 0.1% of the label's words.

    One pass of partial counts (each task pre-reduces its words before the
    shuffle) gives counts per (label, word); the per-label totals come from
    that count table, not from a second pass over the corpus. A word above
    the share is reported with its count, so at most 1/0.001 = 1,000 words
    per label appear and the counts carry no error. The shuffle carries one
    row per distinct word per task, bounded by the vocabulary, however large
    the corpus.
    """
    counts = _train_words(spark, data_dir).groupBy("label", "word").agg(
        F.count(F.lit(1)).alias("approx_n"))
    totals = counts.groupBy("label").agg(F.sum("approx_n").alias("_total"))
    return (counts.join(totals, "label")
            .where(F.col("approx_n") > F.lit(HEAVY_SHARE) * F.col("_total"))
            .select("label", "word", F.col("approx_n").cast("long")))
