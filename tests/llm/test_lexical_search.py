"""Lexical search against scoring every document for every query. All texts are made up for the test."""

import math
import random
import re
from collections import Counter

from tessera.llm import lexical_search
from tessera.llm.lexical_search import best_documents


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def scored_one_by_one(docs, items, k):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    n_docs, length = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    having = Counter(word for _, bag in bags for word in bag)
    out = []
    for item_id, text in items:
        ranked = []
        for doc_id, bag in bags:
            if bag:
                m = 10 + 90 * bag.total() * n_docs // length
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[w] + 1)))
                            * (1_000_000_000 * bag[w] // (1000 * bag[w] + 8 * m)) for w in set(terms(text)) & bag.keys())
                ranked.append((-score, doc_id))
        out += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(ranked)[:k]) if score]
    return sorted(out)


def test_equals_scoring_one_by_one(spark, monkeypatch):
    draw = random.Random(5)
    words = ["sea", "Ship", "wave", "ÉTÉ", "bread", "oven", "x1", "über", "the", "the", "the"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 12))) + draw.choice(["", "!", " sea-ship"]) for _ in range(150)]
    docs = list(enumerate(texts * 2)) + [(7, texts[7]), (400, None), (401, ""), (402, "\t.,"), (None, "sea"),
                                         (403, "wave " * 20_000), *((500 + i, "sea oven") for i in range(60))]
    items = [(1, "the SEA, the ship"), (2, "oven"), (3, None), (4, "nowhere"), (5, "ÉTÉ über été"), (6, " ".join(words))]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(7)
    queries = spark.createDataFrame(items, "item_id int, text string")
    want = scored_one_by_one(docs, items, 10)
    assert sorted(map(tuple, best_documents(table, queries).collect())) == want
    monkeypatch.setattr(lexical_search, "AT_ONCE", 2)
    monkeypatch.setattr(lexical_search, "CELLS", 8)
    assert sorted(map(tuple, best_documents(table, queries).collect())) == want


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame(rows, f"{name} long, text string")
                   for rows, name in (([(1, "sea")], "doc_id"), ([(1, "sea")], "item_id")))
    assert best_documents(docs, items).count() == 1
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
