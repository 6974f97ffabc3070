"""Lower-case words of whole texts, without white space, punctuation and symbols.

A word is a run of ASCII letters, digits and characters beyond ASCII. Only A-Z
are lower-cased, so the words are the same in every locale.
"""

from __future__ import annotations

_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; a null text has none."""
    return (text or b"").translate(_PLAIN).split()
