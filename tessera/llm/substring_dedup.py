"""Remove word runs that an earlier document already has.

Seed and extend: every run of ``length`` words selects one short anchor (the
smallest hash of the ``SEED``-word runs in it), so two documents that share a
run also share its anchor. Anchors found in two documents are extended to
both sides up to full runs, and overlapping shared runs join into the maximal
repeats that are removed.

Each task first settles what its own documents repeat among themselves, and
sends one row for such a repeat instead of one per document; a passage that a
third of all documents share thus never gathers in one place.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.hashing import hashed_words, mix, run_hashes, text_slices

SEED = 5
WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")  # with the white space after it


def _runs(texts: pa.Array, length: int):
    """For each run of ``length`` words within a row: its row, first word, anchor and all word hashes."""
    words, ends = hashed_words(texts)
    if len(words) < length:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64), words, ends)
    seeds = run_hashes(words, SEED)
    best = seeds[:len(words) - length + 1]
    for i in range(1, length - SEED + 1):
        best = np.minimum(best, seeds[i:i + len(best)])
    row = np.repeat(np.arange(len(texts)), np.diff(ends))
    start = np.flatnonzero(row[:len(best)] == row[length - 1:])
    return row[start], start, best[start], words, ends


def _text_keys(texts: pa.Array) -> np.ndarray:
    """A checksum per text, which tells rows apart that share a doc_id."""
    return np.array([zlib.crc32(text.as_buffer() or b"") >> 1 for text in texts.cast(pa.large_binary())], np.int64)


def _settled(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The smallest of ``docs`` that has each hash, repeated for every position."""
    order = np.lexsort((docs, hashes))
    new = np.r_[True, hashes[order][1:] != hashes[order][:-1]] if len(order) else np.empty(0, bool)
    first = np.empty(len(order), docs.dtype)
    first[order] = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else docs
    return first


def _seeds(length: int):
    def seeds(batches):
        for batch in text_slices(batches):
            row, _, anchor, _, _ = _runs(batch["text"], length)
            new = np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])] if len(row) else np.empty(0, bool)
            doc, anchor = np.asarray(batch["doc_id"])[row[new]], anchor[new]
            low = _settled(anchor, doc)
            shared = np.isin(anchor, anchor[doc != low])
            lone = doc == low  # one row for all documents here that have the anchor
            yield pa.RecordBatch.from_arrays([
                pa.array(np.r_[anchor[lone], anchor[shared]].view(np.int64)), pa.array(np.r_[doc[lone], doc[shared]]),
                pa.array(np.r_[np.zeros(lone.sum(), np.int64), 2 * doc[shared] + 1])], ["anchor", "doc_id", "known"])
    return seeds


def _extend(length: int):
    def extend(batches):
        for batch in text_slices(batches):
            row, start, anchor, words, ends = _runs(batch["text"], length)
            of = batch["anchors"]
            wanted = mix(np.repeat(np.arange(len(of), dtype=np.uint64), np.asarray(pc.list_value_length(of)))
                         + np.asarray(of.flatten()).view(np.uint64))
            kept = np.isin(mix(row.astype(np.uint64) + anchor), wanted)
            row, start = row[kept], start[kept]
            run = run_hashes(words, length)[start]
            doc = np.asarray(batch["doc_id"])[row]
            known = np.where(_settled(run, doc) < doc, 2 * doc + 1, 0)
            yield pa.RecordBatch.from_arrays([
                pa.array(run.view(np.int64)), pa.array(doc), pa.array(_text_keys(batch["text"])[row] << 32 | start - ends[row]),
                pa.array(known)], ["run", "doc_id", "start", "known"])
    return extend


def repeated_runs(docs: DataFrame, length: int = 13) -> DataFrame:
    """Per doc_id that repeats earlier ones: doc_id and ``starts``, the first words of all repeated runs.

    A run counts when a document with a smaller ``doc_id`` has the same words
    in a row. A start holds a checksum of its text in the upper 32 bits, since
    several rows may share the doc_id. Rows without doc_id are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    seeds = docs.mapInArrow(_seeds(length), "anchor long, doc_id long, known long")
    group = Window.partitionBy("anchor", "known")
    shared = (seeds.withColumn("low", F.min("doc_id").over(group)).withColumn("high", F.max("doc_id").over(group))
              .where("known <> 0 or low <> high")
              .groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    runs = (docs.join(shared, "doc_id")
            .mapInArrow(_extend(length), "run long, doc_id long, start long, known long"))
    return (runs.withColumn("low", F.min("doc_id").over(Window.partitionBy("run", "known")))
            .where("known <> 0 or low < doc_id")
            .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))


def _cut(length: int):
    def cut(batches):
        for batch in text_slices(batches):
            texts, counts, removed = [], [], []
            keys = _text_keys(batch["text"])
            for text, key, starts in zip(batch["text"].cast(pa.large_binary()), keys, batch["starts"]):
                text = text.as_py()
                words = WORD.findall(text or b"")
                gone = np.zeros(len(words) + 1, np.int64)
                if starts.is_valid:
                    begin = np.asarray(starts.values)
                    begin = begin[begin >> 32 == key] & 0xFFFFFFFF
                    np.add.at(gone, begin, 1)
                    np.add.at(gone, begin + length, -1)
                gone = np.cumsum(gone[:-1]) > 0
                texts.append(b"".join(w for w, out in zip(words, gone) if not out) if gone.any() else text)
                counts.append(len(gone))
                removed.append(int(gone.sum()))
            kept = pa.array(texts, pa.large_binary()).cast(pa.large_string()).cast(batch["text"].type)
            carried = [name for name in batch.schema.names if name == "carried"]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], kept, pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 *(batch[name] for name in carried)], ["doc_id", "text", "n_words", "n_removed", *carried])
    return cut


def remove_repeats(docs: DataFrame, length: int = 13, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per document: doc_id, text, n_words, n_removed.

    Every word inside a run of ``length`` words that also starts in a
    document with a smaller doc_id is removed with the white space after it;
    runs are judged on the input, so removals never affect each other, and the
    first document keeps all. Texts without such runs, null and empty ones
    included, stay as they are. Rows that share a doc_id are judged each by its
    own text and never repeat each other. The columns named by ``carry`` come back in
    the struct ``carried``, others are ignored; rows without doc_id are left out.
    """
    carried = [F.struct(*carry).alias("carried")] if carry else []
    docs = docs.select(F.col("doc_id").cast("long"), "text", *carried).where("doc_id is not null")
    schema = StructType().add("doc_id", "long").add("text", "string").add("n_words", "long").add("n_removed", "long")
    for field in docs.schema[2:]:
        schema = schema.add(field)
    return docs.join(repeated_runs(docs, length), "doc_id", "left").mapInArrow(_cut(length), schema)


def repeated_text_removal(spark, data_dir: str) -> DataFrame:
    """Word counts and a digest of the kept words of every document after removing 13-word repeats."""
    spaces = r"[\x20\x09-\x0D]+"
    words = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), spaces, " "), r"^ | \z", "")
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))
