"""Checks and safe names for user-submitted files."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# File name extensions accepted for classification (compared lower-cased).
ALLOWED_EXTENSIONS = ("png", "jpg", "jpeg", "webp")


def reject_reason(content: Column, filename: Column,
                  allowed: tuple[str, ...] = ALLOWED_EXTENSIONS) -> Column:
    """First failing check of an upload, else null.

    Checks in order: no file sent (null content; empty content is a file),
    no name (null or ''), and an extension after the last '.' outside
    ``allowed`` in any letter case (a name without '.' has none).
    """
    extension = F.lower(F.substring_index(filename, ".", -1))
    return (F.when(content.isNull(), "missing_file")
            .when(filename.isNull() | (filename == ""), "empty_name")
            .when(~filename.contains(".") | ~extension.isin(*allowed), "bad_extension"))


@F.pandas_udf(T.StringType())
def ascii_fold(names: pd.Series) -> pd.Series:
    """Compatibility decomposition (NFKD) with every non-ASCII character dropped.

    Accented letters keep their base letter and other scripts vanish. The JVM
    has no Unicode normalization function, so this one step runs in Python,
    on Arrow batches of names.
    """
    return names.map(lambda s: None if s is None else
                     unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii"))


# ASCII white space as Python's str.split() sees it.
ASCII_WHITESPACE = r"[\t-\r\x1c-\x20]"


def safe_filename(filename: Column) -> Column:
    """A name safe to store: ASCII, no directories, no blanks, no leading dots.

    After ASCII folding: '/' becomes a space; runs of white space, trimmed at
    both ends, become '_'; characters outside A-Z a-z 0-9 _ . - are deleted
    (so backslashes vanish); '.' and '_' are stripped from both ends. The
    result may be empty; applying the rule again changes nothing.
    """
    out = F.regexp_replace(ascii_fold(filename), "/", " ")
    out = F.regexp_replace(out, f"^{ASCII_WHITESPACE}+|{ASCII_WHITESPACE}+$", "")
    out = F.regexp_replace(out, f"{ASCII_WHITESPACE}+", "_")
    out = F.regexp_replace(out, r"[^A-Za-z0-9_.\-]", "")
    return F.regexp_replace(out, r"^[._]+|[._]+$", "")
