"""Review text cleaning, tokenizing, stop-word removal and padding.

All functions map Columns to Columns with built-in expressions, so they run
inside whole-stage code generation (or the JVM's interpreted higher-order
functions) and never ship text to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character (the set Python's str.isspace accepts):
# the ASCII controls \t-\r and \x1c-\x1f, space, NEL (\x85) and the separator
# categories Zs, Zl, Zp (no-break space, U+2028, U+2029, ...). Spark's \s only
# knows six of them, so the class is spelled out.
WHITESPACE_CLASS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
TAG_PATTERN = r"<[^>]+>"
URL_PATTERN = r"(http|www)[^ ]+"
NON_LETTER_PATTERN = r"[^a-z ]"

# English stop words: the letters-only entries of the widely used English stop
# list (179 words with its contractions), 153 words in the list's own order.
# It contains "not" and "no" but not "cannot", "could", "ought" or "would".
STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves "
    "he him his himself she her hers herself it its itself they them their "
    "theirs themselves what which who whom this that these those am is are "
    "was were be been being have has had having do does did doing a an the "
    "and but if or because as until while of at by for with about against "
    "between into through during before after above below to from up down in "
    "out on off over under again further then once here there when where why "
    "how all any both each few more most other some such no nor not only own "
    "same so than too very s t can will just don should now d ll m o re ve y "
    "ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan "
    "shouldn wasn weren won wouldn"
).split()

# Run-together forms a word tokenizer splits in two, as (whole word, first
# part, second part).
SPLIT_FORMS = (
    ("cannot", "can", "not"),
    ("gimme", "gim", "me"),
    ("gonna", "gon", "na"),
    ("gotta", "got", "ta"),
    ("lemme", "lem", "me"),
    ("wanna", "wan", "na"),
)


def clean_text(text: Column) -> Column:
    """Lower-case, blank all white space, drop tags, URLs and non-letters, squeeze.

    Deletions insert nothing: ``Great<br />film`` becomes ``greatfilm``. Null
    stays null; the result may be empty. Cleaning twice changes nothing.
    """
    out = F.lower(text)
    out = F.regexp_replace(out, WHITESPACE_CLASS, " ")
    out = F.regexp_replace(out, TAG_PATTERN, "")
    out = F.regexp_replace(out, URL_PATTERN, "")
    out = F.regexp_replace(out, NON_LETTER_PATTERN, "")
    out = F.regexp_replace(out, " +", " ")
    return F.trim(out)


def tokenize(clean: Column) -> Column:
    """Split cleaned text into words; the six run-together forms become two words.

    One regular-expression pass inserts a space after the first part of each
    whole run-together word (a look-ahead checks the second part and the word
    end). Empty text gives an empty array and null gives null.
    """
    forms = "|".join(f"{first}(?={second}\\b)" for _, first, second in SPLIT_FORMS)
    split = F.regexp_replace(clean, f"\\b(?:{forms})", "$0 ")
    return F.regexp_extract_all(split, F.lit("[a-z]+"), 0)


def remove_stopwords(tokens: Column, stop_words=STOP_WORDS) -> Column:
    """Drop stop words, keeping order and repeats; null stays null.

    The membership test compiles to a hash-set lookup (``IN`` over literals),
    so its cost does not grow with the list.
    """
    stop = [F.lit(w) for w in stop_words]
    return F.filter(tokens, lambda t: ~t.isin(*stop))


def pad_sequence(ids: Column, max_len: int = 200, value: int = 0) -> Column:
    """Keep the first ``max_len`` ids and pad the end with ``value``."""
    padding = F.array_repeat(F.lit(value), max_len)
    return F.slice(F.concat(ids, padding), 1, max_len)


def join_words(tokens: Column) -> Column:
    """Words joined by single spaces; an empty array gives ''."""
    return F.array_join(tokens, " ")
