"""Word ids: the source word index, a fitted vocabulary, encoding and decoding."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrays import map_elements
from tessera.operators.ranking import global_row_number

RESERVED_IDS = ((0, "<PAD>"), (1, "<START>"), (2, "<UNK>"), (3, "<UNUSED>"))
OOV_WORD, OOV_ID = "<OOV>", 1
UNKNOWN_ID = 2


def cap_ids(ids, num_words: int = 20000, unknown: int = UNKNOWN_ID):
    """Every id >= num_words becomes ``unknown``; order and length are kept."""
    return F.transform(ids, lambda x: F.when(x >= num_words, F.lit(unknown)).otherwise(x))


def word_index_table(word_index: DataFrame, offset: int = 3) -> DataFrame:
    """``(token_id, word)``: rank + offset for every word, plus the reserved ids."""
    spark = word_index.sparkSession
    words = word_index.select((F.col("rank") + offset).cast("int").alias("token_id"), "word")
    reserved = spark.createDataFrame(list(RESERVED_IDS), "token_id int, word string")
    return words.unionByName(reserved)


def bounded_lookup(seq: Column, table: DataFrame, key: str, value: str, default) -> Column:
    """Every element of ``seq`` looked up in ``table(key, value)`` inside its row, without a shuffle.

    The table travels with the tasks, so the caller guarantees a small size.
    Elements missing from it become ``default``; a null array stays null.
    """
    rows = table.select(key, value).toArrow()
    keys, values = (rows[name].combine_chunks() for name in (key, value))
    values = pa.concat_arrays([values, pa.array([default], values.type)])

    def look_up(elements):
        found = pc.index_in(elements, keys, skip_nulls=True)
        return values.take(pc.fill_null(found, len(keys)))

    return map_elements(seq, look_up, table.schema[value].dataType)


def lookup_sequence(df: DataFrame, id_col: str, seq_col: str, table: DataFrame, key: str,
                    value: str, default, out_col: str, bounded: bool = False,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Map every element of ``seq_col`` through ``table(key, value)``; ``(id, out_col)``.

    Elements missing from the table become ``default``; ``keep`` columns
    (functions of the id) ride along instead of being joined back. Order and length are
    kept, an empty array stays empty and a null array stays null. With
    ``bounded`` (the caller guarantees a small table) elements are looked up
    inside their row; else they are exploded, joined and regrouped per row in
    position order.
    """
    if bounded:
        return df.select(id_col, *keep, bounded_lookup(F.col(seq_col), table, key, value, default).alias(out_col))
    exploded = df.select(id_col, *keep, F.posexplode_outer(seq_col).alias("_pos", "_key"),
                         F.col(seq_col).isNull().alias("_null"))
    side = table.select(F.col(key).alias("_key"), F.col(value).alias("_value"))
    joined = exploded.join(side, "_key", "left")
    grouped = joined.groupBy(id_col, *keep).agg(
        F.max("_null").alias("_null"),
        F.array_sort(F.collect_list(F.when(
            F.col("_pos").isNotNull(),
            F.struct("_pos", F.coalesce("_value", F.lit(default)).alias("_v"))))).alias("_pairs"))
    return grouped.select(id_col, *keep, F.when(~F.col("_null"), F.transform("_pairs", lambda p: p["_v"]))
                          .alias(out_col))


def decode_sequences(df: DataFrame, id_col: str, ids_col: str, id_table: DataFrame,
                     num_words: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, text)``: ids turned into words joined by spaces; unknown ids become '?'.

    With ``num_words`` (ids already capped below it) only the table's first
    ``num_words`` ids can occur, so the lookup table is bounded by the cap
    and broadcast without a size check.
    """
    if num_words is not None:
        id_table = id_table.where(F.col("token_id") < num_words)
    words = lookup_sequence(df, id_col, ids_col, id_table, "token_id", "word", "?", "_words",
                            bounded=num_words is not None, keep=keep)
    return words.select(id_col, *keep, F.array_join("_words", " ").alias("text"))


def fit_vocabulary(docs: DataFrame, id_col: str, words_col: str) -> DataFrame:
    """``(word, token_id, freq)`` ranked by frequency; '<OOV>' is id 1, words start at 2.

    Frequency ties go to the word that occurs first when documents are read by
    ascending id and words by position. Nothing is capped. Ranking is a
    distributed range sort over the distinct words.
    """
    spark = docs.sparkSession
    occurrences = docs.select(id_col, F.posexplode(words_col).alias("pos", "word"))
    stats = occurrences.groupBy("word").agg(
        F.count(F.lit(1)).alias("freq"),
        F.min(F.struct(F.col(id_col).alias("doc"), F.col("pos"))).alias("_first"))
    ordered = stats.select("word", "freq", F.col("_first.doc").alias("_doc"),
                           F.col("_first.pos").alias("_pos"))
    ranked = global_row_number(ordered, [F.col("freq").desc(), F.col("_doc"), F.col("_pos")], "_rank")
    words = ranked.select("word", (F.col("_rank") + 1).cast("int").alias("token_id"),
                          F.col("freq").cast("long"))
    oov = spark.createDataFrame([(OOV_WORD, OOV_ID, None)], "word string, token_id int, freq long")
    return oov.unionByName(words)


def encode_sequences(df: DataFrame, id_col: str, words_col: str, vocabulary: DataFrame,
                     num_words: int = 20000, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, ids)``: words to vocabulary ids below ``num_words``, everything else 1.

    Only the ``num_words - 2`` real entries below the cap can appear, so the
    lookup table is bounded by the cap, not by the corpus.
    """
    capped = vocabulary.where((F.col("token_id") < num_words) & (F.col("word") != OOV_WORD))
    return lookup_sequence(df, id_col, words_col, capped, "word", "token_id", OOV_ID, "ids",
                           bounded=True, keep=keep)
