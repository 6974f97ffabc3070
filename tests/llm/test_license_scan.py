"""License scan against a plain word-by-word search, and the rules' order. All texts are made up for the test."""

import re

from tessera.llm import license_scan
from tessera.llm.license_scan import PHRASES, read_rules, scan_licenses, uncovered

TEXTS = {
    1: "Licensed under the Apache License, Version 2.0. (Apache-License!)",
    2: "GNU Lesser General Public License version 2.1, not the gnu\ngeneral PUBLIC license; MIT  license",
    3: "cc by cc by-sa 4.0 CC BY xcc by",
    4: None, 5: "", 6: " \t.,;",
    7: "MIT licenses, permit license; mit-license",
    8: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
       "documentation files (the \"Software\") " + "word " * 30_000 + "SPDX-License-Identifier: GPL-3.0-or-later",
}


def plain_search(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), places


def test_digest_equals_plain_search(spark, tmp_path):
    rows = [(i, text, "x") for i, text in TEXTS.items()] + [(1, TEXTS[1], "again")]
    spark.createDataFrame(rows, "doc_id long, text string, hits string").write.parquet(str(tmp_path / "documents.parquet"))
    got = license_scan.document_licenses(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        n_words, places = plain_search(TEXTS[r.doc_id])
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base) == (n_words, len(places))
        assert (r.first_word, r.last_word) == (min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        labels = r.labels.split(",")
        assert labels == sorted(set(labels)) and {label for _, label in places} <= set(labels)
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    labels = {r.doc_id: r.labels for r in got}
    assert labels[1] == "apache,apache-2.0"
    assert labels[2] == "gpl,lgpl-2.1,mit"
    assert labels[8] == "gpl-3.0-or-later,mit"
    assert labels[4] == labels[5] == labels[6] == ""


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_earlier_rules_hide_what_lies_inside():
    assert uncovered([[(3, 7), (20, 22)], [(2, 7), (4, 5), (3, 7)], [(2, 3), (6, 8), (21, 21)]]) == [
        [(3, 7), (20, 22)], [(2, 7)], [(6, 8)]]


def test_every_rule_can_match():
    """The shortest text that fits a rule's pattern is found and holds the rule's keywords."""
    rules = read_rules()
    assert len(rules) > 200
    for rule in rules:
        text = rule.pattern.removeprefix("(?<![^ ])").removesuffix("(?![^ ])").replace("(?: [^ ]+){0,5} ", " ")
        text = re.sub(r"\[(.)[^]]*\]", r"\1", text)
        while "(?:" in text:
            text = re.sub(r"\(\?:([^()|]*)[^()]*\)(\??)", lambda m: "" if m[2] else m[1], text)
        text = re.sub(r".\?", "", text)
        assert re.search(rule.pattern, text) and rule.keywords <= set(text.encode().split()), (rule, text)
