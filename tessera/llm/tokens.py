"""Token ids of whole texts with a tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

PIECE = re.compile(r" (?=\S)")
BLANKS = re.compile(r" (?:\s|$)")
KNOWN = 1_000_000  # pieces remembered by a worker before it starts afresh, about 200 MB
AT_ONCE = 4096  # pieces given to the tokenizer in one call
MARK = "|"
ENDINGS = ".,;:!?%$#&*)\""
ODD = re.compile(r"\s")  # white space inside a word


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer in ``folder``, or in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _encoder(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return tokenizer, {}, [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _learn(tokenizer, known: dict[str, bytes], pieces: list[str]) -> None:
    """Add the ids of ``pieces`` to ``known``.

    A call of the tokenizer costs more than a word, so words are encoded as one
    text with a mark between them, a symbol that none of them holds. What
    follows a word's last letter is encoded by itself and shared by all words.
    """
    plain, parts, others = set(), [], []
    for piece in pieces:
        word = piece.rstrip(ENDINGS)
        if word[:1] == " " and MARK not in piece and word[-1:].isalpha() and not ODD.search(word, 1):
            end = piece[len(word):]
            parts.append((piece, word, end))
            plain.add(word)
            if end and end not in known:
                others.append(end)
        else:
            others.append(piece)
    plain, others = [word for word in plain if word not in known], [*dict.fromkeys(others)]
    mark = tokenizer.encode(" " + MARK, add_special_tokens=False).ids
    for low in range(0, len(plain), AT_ONCE):  # the tokenizer's own results are far larger than the ids
        some = plain[low:low + AT_ONCE]
        ids = np.array(tokenizer.encode_batch_fast([f" {MARK}".join(some)], add_special_tokens=False)[0].ids, "<u4")
        ends, ids, start = np.flatnonzero(ids == mark[0]).tolist(), ids.tobytes(), 0
        for word, end in zip(some, [*ends, len(ids) // 4], strict=True):
            known[word] = ids[4 * start:4 * end]
            start = end + 1
    for low in range(0, len(others), AT_ONCE):
        some = others[low:low + AT_ONCE]
        for piece, got in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
            known[piece] = array("I", got.ids).tobytes()
    for piece, word, end in parts:
        if end:
            known[piece] = known[word] + known[end]


def _pieces(text: str, names: list[str]) -> list[str]:
    """Parts of ``text`` that can be encoded one by one; each of the tokenizer's special ``names`` is one."""
    if any(name in text for name in names):
        parts = re.split(f"({'|'.join(map(re.escape, names))})", text)
        return [piece for part in parts for piece in ([part] if part in names else _pieces(part, []))]
    head, *rest = PIECE.split(text) if BLANKS.search(text) else text.split(" ")
    return [head, *map(" ".__add__, rest)]


def encoded(texts: list[str | None], path: str, end_id: int, remembered: int = KNOWN) -> list[np.ndarray]:
    """The ids of each text followed by ``end_id``; a null text is empty.

    As in a plain call of the tokenizer, the name of a special token in a text gives that token's id.

    These tokenizers never join text across a space that a word follows, nor a
    letter with punctuation after it, so words are encoded once and remembered,
    until there are more than ``remembered``.
    """
    tokenizer, known, names = _encoder(path)
    if len(known) > remembered:
        known.clear()
    pieces = [_pieces(text or "", names) for text in texts]
    _learn(tokenizer, known, [piece for piece in set().union(*pieces) if piece not in known])
    end = np.array([end_id], "<u4").tobytes()
    return [np.frombuffer(b"".join([*map(known.__getitem__, p), end]), "<u4") for p in pieces]
