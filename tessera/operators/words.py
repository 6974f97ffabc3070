"""Word-level rewrites of token arrays: noun lemmas and Porter stems.

Both keep token order and repeats and pass null arrays through.

Lemmatization runs entirely inside the JVM. The lexicon is a fixed reference
table (it does not grow with the corpus), so its lemma set and irregular forms
become literal sets in the plan; each token is then resolved by a handful of
suffix rewrites and hash-set lookups, with no shuffle of the corpus.

Stems are computed inside each row as well: a batch of rows is reduced to its
distinct words, and each task remembers the stems of words it has seen.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.arrays import map_elements
from tessera.functions.porter import porter_stem

# Plural rewrites tried on a word without irregular forms: (suffix, replacement).
NOUN_SUFFIX_RULES = (
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
)


def _sql_str(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class NounLemmatizer:
    """Maps words to noun lemmas from a ``lexicon(word, lemma)`` table.

    Lemmas are the distinct ``lemma`` values. A word's candidates are the word
    itself plus its irregular lemmas when the lexicon lists any (rows with
    ``word`` = the word and a different ``lemma``), otherwise its plural
    rewrites. The shortest candidate that is a lemma wins, ties by code-point
    order; with none, the word stays.
    """

    def __init__(self, lexicon: DataFrame):
        rows = lexicon.select("word", "lemma").collect()  # a dictionary; it does not grow with the texts
        irregular: dict[str, set[str]] = {}
        for r in rows:
            if r["word"] != r["lemma"]:
                irregular.setdefault(r["word"], set()).add(r["lemma"])
        self._lemmas = sorted({r["lemma"] for r in rows})
        self._irregular = {w: sorted(v) for w, v in sorted(irregular.items())}

    def lemma_sql(self, word: str) -> str:
        """SQL expression giving the lemma of the string expression ``word``.

        Built as text and parsed once by Spark: the lemma set becomes a single
        hash-set membership test, however many lemmas the lexicon lists.
        """
        rewrites = ", ".join(
            f"CASE WHEN {word} LIKE '%{suffix}' "
            f"THEN concat(substr({word}, 1, length({word}) - {len(suffix)}), '{repl}') END"
            for suffix, repl in NOUN_SUFFIX_RULES)
        candidates = f"array({word}, {rewrites})"
        if self._irregular:
            forms = ", ".join(_sql_str(w) for w in self._irregular)
            table = ", ".join(f"{_sql_str(w)}, array({', '.join(_sql_str(x) for x in ls)})"
                              for w, ls in self._irregular.items())
            candidates = (f"CASE WHEN {word} IN ({forms}) "
                          f"THEN concat(array({word}), element_at(map({table}), {word})) "
                          f"ELSE {candidates} END")
        lemmas = ", ".join(_sql_str(w) for w in self._lemmas) or "NULL"
        hits = (f"filter(transform({candidates}, c -> named_struct('n', length(c), 'w', c)), "
                f"x -> x.w IS NOT NULL AND x.w IN ({lemmas}))")
        return f"coalesce(array_min({hits}).w, {word})"

    def transform(self, df: DataFrame, id_col: str, tokens_col: str, out_col: str) -> DataFrame:
        """Add ``out_col``: the lemma of every token of ``tokens_col``."""
        return df.withColumn(out_col, F.expr(f"transform(`{tokens_col}`, tok -> {self.lemma_sql('tok')})"))


remembered_stem = lru_cache(maxsize=200_000)(porter_stem)


def _stems(words: pa.Array) -> pa.Array:
    """The Porter stem of every word, computed once per distinct word."""
    coded = words.dictionary_encode()
    stems = [remembered_stem(word) for word in coded.dictionary.to_pylist()]
    return pa.array(stems, words.type).take(coded.indices)


def stem_tokens(df: DataFrame, id_col: str, tokens_col: str, out_col: str = "stems") -> DataFrame:
    """``(id, out_col)``: every token replaced by its Porter stem."""
    return df.select(id_col, map_elements(F.col(tokens_col), _stems, T.StringType()).alias(out_col))
