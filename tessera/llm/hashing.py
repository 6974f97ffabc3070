"""Word and word-run hashes of whole Arrow string columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes have 64 bits and depend on nothing but the
words, so any task on any machine computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20  # text that a task works on at once
BLOCK_WORDS = 1 << 15  # words hashed at once; the working arrays hold 8 bytes for every byte of them
_random = np.random.default_rng(20_11)
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[[32, 9, 10, 11, 12, 13]] = 0
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _BASE
    return x ^ (x >> np.uint64(32))


def text_slices(batches, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum([0, *pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(False)])
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def hashed_words(texts: pa.Array, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all rows in order, and where each row's words start (one entry more than rows).

    ``fold`` treats A-Z as a-z. Null texts have no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, places, data = texts.buffers()
    ends = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    table = _FOLDED if fold else _BYTES
    filled = (table != 0)[data]
    first = filled.copy()
    first[1:] &= ~filled[:-1]
    heads = ends[:-1][ends[:-1] < len(data)]
    first[heads] |= filled[heads]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    for low in range(0, len(starts), BLOCK_WORDS):
        begin = starts[low:low + BLOCK_WORDS]
        end = starts[low + BLOCK_WORDS] if low + BLOCK_WORDS < len(starts) else len(data)
        lengths = np.diff(begin, append=end)
        powers = np.cumprod(np.full(lengths.max(), _BASE, np.uint64))
        values = table[data[begin[0]:end]]
        values *= powers[np.arange(len(values)) - np.repeat(begin - begin[0], lengths)]
        hashes[low:low + BLOCK_WORDS] = mix(np.add.reduceat(values, begin - begin[0]))
    return hashes, np.searchsorted(starts, ends)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive entries of ``words``."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i:i + n]
    return mix(total)
