"""Pack tokenized documents into fixed-size training sequences with little padding.

Documents are first cut into full windows; what remains of each is placed by
best-fit decreasing: longest first, always into the open sequence with the
least room that still suffices. A segment tree over the possible amounts of
room finds that sequence in a few steps.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import text_slices
from tessera.llm.tokens import KNOWN, encoded, tokenizer_file

GROUP = 50_000  # about so many documents are packed together


class OpenSequences:
    """Open sequences by remaining room; ``take`` finds the tightest one that fits."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.held = [[] for _ in range(window + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        if room:
            self.held[room].append(sequence)
            self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the smallest room >= ``least``."""
        node = least + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.held[room].pop()


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; pieces have 1 to ``window`` ids."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened, rooms = 0, OpenSequences(window)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = rooms.take(length)
        if found is None:
            found, opened = (window, opened), opened + 1
        room, sequence[i] = found
        offset[i] = window - room
        rooms.put(room - length, int(sequence[i]))
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, remembered: int = KNOWN) -> DataFrame:
    """Per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Each id of a document, ``end_id`` included, lies in exactly one piece.
    ``start`` counts the document's ids before the piece, ``offset`` the ids
    before it in its sequence; ``ids_crc32`` is a checksum of its ids as
    little-endian 32-bit integers. A null or empty text is one piece with
    only ``end_id``. Rows with the same doc_id are packed as separate
    documents; other columns are ignored. Documents are spread by hash over
    groups of bounded size that are packed independently. Each Python worker
    keeps the ids of up to ``remembered`` words; fewer save memory and cost time.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    groups = docs.count() // GROUP + 1

    def pieces(batches):
        for batch in text_slices(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded(batch["text"].to_pylist(), tokenizer, end_id,
                                                                                  remembered)):
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window].tobytes()
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    def placed(key, table):
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "start", "length", "ids_crc32")])
        sequence, offset = best_fit(table["length"].to_numpy(), window)
        return table.drop(["part"]).append_column("sequence_id", pa.array(sequence * groups + key[0].as_py())).append_column(
            "offset", pa.array(offset))

    cut = docs.mapInArrow(pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
    return (cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(groups)))
            .groupBy("part").applyInArrow(placed, "doc_id long, start long, length long, ids_crc32 long, "
                                                  "doc_tokens long, sequence_id long, offset long"))


def packed_sequences(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies when the corpus is packed into sequences of 2,048 ids."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          tokenizer or tokenizer_file("word_bpe_49k.json"), end_id=1)
