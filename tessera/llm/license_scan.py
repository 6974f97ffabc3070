"""Find license notices and license names in texts with ordered signature rules.

The rules in ``license_rules.txt`` are tried in order, each only on texts that
hold all its keywords. A match that lies inside a match of an earlier rule
says nothing new and is dropped, so "gnu lesser general public license version
2.1" gives one label instead of three.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from importlib.resources import files
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import text_slices
from tessera.llm.plain_words import plain_words

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
HITS = "array<struct<label: string, first: long, last: long, sureness: double, phrase: boolean>>"
HIT_TYPE = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                               ("sureness", pa.float64()), ("phrase", pa.bool_())]))


class Rule(NamedTuple):
    label: str
    sureness: float
    keywords: frozenset[bytes]
    pattern: str


def _expanded(pattern: str) -> str:
    """Write out the shorthands of the rule file and let matches start and end at word bounds only."""
    pattern = re.sub(r"<([^.>]+)\.(\d)>", lambda v: rf"(?:version |v ?)?{v[1]}" + (
        "(?: 0)?" if v[2] == "0" else f" {v[2]}"), pattern)
    return rf"(?<![^ ]){pattern.replace(' ~ ', '(?: [^ ]+){0,5} ')}(?![^ ])"


def read_rules(text: str | None = None) -> list[Rule]:
    """The rules of ``text`` in order of priority, by default those that come with the library."""
    rules, sureness = [], 1.0
    for line in (text or files("tessera.llm").joinpath("license_rules.txt").read_text("utf-8")).splitlines():
        if line.startswith("["):
            sureness = float(line.strip("[]"))
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(" | ")
            rules.append(Rule(label, sureness, frozenset(keywords.encode().split()), _expanded(pattern)))
    return rules


def uncovered(found: list[list[tuple[int, int]]]) -> list[list[tuple[int, int]]]:
    """Of each rule's (first, last) word places, those that lie in no place kept for an earlier rule."""
    kept, starts, reach, out = [], [], [], []
    for places in found:
        new = [(first, last) for first, last in places
               if not (at := bisect_right(starts, first)) or reach[at - 1] < last]
        if new:
            kept = sorted(kept + new)
            starts = [first for first, _ in kept]
            reach = list(accumulate((last for _, last in kept), max))
        out.append(new)
    return out


def _scanner(rules: list[Rule], phrases: dict[str, str]):
    phrase_rules = [Rule(label, 0.0, frozenset(p.encode().split()), rf"(?<![^ ])(?=({re.escape(p)})(?![^ ]))")
                    for p, label in phrases.items()]

    def scan(batches):
        compiled = [(rule, re.compile(rule.pattern.encode())) for rule in [*phrase_rules, *rules]]
        keywords = frozenset().union(*(rule.keywords for rule, _ in compiled))
        for batch in text_slices(batches):
            counts, hits = [], []
            for text in batch["text"].cast(pa.large_binary()).to_pylist():
                words = plain_words(text)
                present = keywords.intersection(words)
                tried = [(rule, pattern) for rule, pattern in compiled if rule.keywords <= present]
                joined = b" ".join(words) if tried else b""
                spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
                found = []
                for _, pattern in tried:
                    spans = np.array([m.span(m.lastindex or 0) for m in pattern.finditer(joined)], np.int64).reshape(-1, 2)
                    found.append(list(map(tuple, np.searchsorted(spaces, spans).tolist())))
                named = sum(rule.sureness == 0 for rule, _ in tried)
                found[named:] = uncovered(found[named:])
                counts.append(len(words))
                hits.append([{"label": rule.label, "first": first, "last": last, "sureness": rule.sureness,
                              "phrase": i < named}
                             for i, (rule, _) in enumerate(tried) for first, last in found[i]])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(hits, HIT_TYPE)],
                                             ["doc_id", "n_words", "hits"])
    return scan


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words and ``hits``, every place that names or grants a license.

    A hit has a label, its first and last word (from 0) and how sure its rule
    is. Each place of one of ``phrases`` is a hit with ``phrase`` true, whatever
    the rules say about it. Null, empty and wordless texts have no hits; rows
    with equal or null doc_id each get their own result; other columns are
    ignored.
    """
    scan = _scanner(read_rules() if rules is None else rules, PHRASES if phrases is None else phrases)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, n_words long, hits {HITS}")


def document_licenses(spark, data_dir: str) -> DataFrame:
    """License labels of every document, where plain license names stand in it, and how sure the rules are.

    ``score`` is the chance that at least one rule is right, if each label's
    surest hit is right independently with its sureness.
    """
    hits = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    hits = hits.withColumn("base", F.filter("hits", lambda h: h["phrase"]))
    labels = lambda column: F.array_sort(F.array_distinct(F.transform(column, lambda h: h["label"])))
    surest = lambda label: F.array_max(F.transform(F.filter("hits", lambda h: h["label"] == label), lambda h: h["sureness"]))
    return hits.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first").alias("first_word"), F.array_max("base.first").alias("last_word"),
        F.array_join(labels("base"), ",").alias("base_labels"), F.array_join(labels("hits"), ",").alias("labels"),
        F.aggregate(labels("hits"), F.lit(1.0), lambda doubt, label: doubt * (1 - surest(label)),
                    lambda doubt: 1 - doubt).alias("score"))
