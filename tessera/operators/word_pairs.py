"""Adjacent word pairs that occur together more often, or less often, than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def log_likelihood(n, first, second, total):
    """Dunning's log-likelihood ratio of a pair seen ``n`` times, given the counts of its words and of all words."""
    a, b, n, total = (c.cast("double") for c in (first, second, n, total))
    cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
    terms = [F.when(seen > 0, seen * F.ln(seen * total / product)).otherwise(0.0) for seen, product in cells]
    return F.when((a == total) | (b == total), 0.0).otherwise(2 * sum(terms[1:], terms[0]))


def scored_pairs(texts: DataFrame, group: str, words: str) -> DataFrame:
    """``(group, first_word, second_word, n, score)`` for every ordered pair of neighbours in a text.

    Every occurrence counts; pairs never span two texts. ``texts`` is read twice.
    """
    pair = F.explode(F.zip_with(words, F.slice(words, 2, F.size(words)),  # the last word has no second one
                                lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word"))))
    pairs = (texts.where(F.size(words) > 1).select(group, pair.alias("p")).select(group, "p.*").dropna()
             .groupBy(group, "first_word", "second_word").agg(F.count("*").alias("n")))
    singles = texts.select(group, F.explode(words).alias("word")).groupBy(group, "word").agg(F.count("*").alias("count"))
    totals = singles.groupBy(group).agg(F.sum("count").alias("total"))
    first = singles.select(group, F.col("word").alias("first_word"), F.col("count").alias("n_first"))
    second = singles.select(group, F.col("word").alias("second_word"), F.col("count").alias("n_second"))
    return (pairs.join(first, [group, "first_word"]).join(second, [group, "second_word"]).join(totals, group)
            .select(group, "first_word", "second_word", "n",
                    log_likelihood(F.col("n"), F.col("n_first"), F.col("n_second"), F.col("total")).alias("score")))
