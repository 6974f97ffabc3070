"""Text jobs over the whole review table against a plain-Python statement of the rules."""

import collections
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from tessera.functions.text import STOP_WORDS
from tessera.plans import reviews, sequences, uploads

SPLIT_FORMS = {"cannot": "can not", "gimme": "gim me", "gonna": "gon na", "gotta": "got ta",
               "lemme": "lem me", "wanna": "wan na"}
RULES = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"), ("ches", "ch"),
         ("shes", "sh"), ("men", "man"), ("ies", "y")]


def py_clean(text):
    if text is None:
        return None
    t = "".join(" " if c.isspace() else c for c in text.lower())
    t = re.sub(r"<[^>]+>", "", t)
    t = re.sub(r"(http|www)[^ ]+", "", t)
    t = re.sub(r"[^a-z ]", "", t)
    return re.sub(" +", " ", t).strip(" ")


def py_tokens(clean):
    if clean is None:
        return None
    out = []
    for w in clean.split():
        out.extend(SPLIT_FORMS.get(w, w).split())
    return out


def lemma_rule(lexicon_rows):
    lemmas = {lemma for _, lemma in lexicon_rows}
    irregular = collections.defaultdict(set)
    for word, lemma in lexicon_rows:
        if word != lemma:
            irregular[word].add(lemma)

    def lemma(w):
        cands = [w] + (sorted(irregular[w]) if w in irregular else
                       [w[:-len(s)] + r for s, r in RULES if w.endswith(s)])
        hits = sorted((len(c), c) for c in cands if c in lemmas)
        return hits[0][1] if hits else w
    return lemma


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def distinct_reviews(data_dir):
    return {r["review_id"]: r for r in table(data_dir, "reviews")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def expected_processed(data_dir):
    lemma = lemma_rule([(r["word"], r["lemma"]) for r in table(data_dir, "lexicon")])
    stop = set(STOP_WORDS)
    out = {}
    for rid, r in distinct_reviews(data_dir).items():
        toks = py_tokens(py_clean(r["text"]))
        kept = None if toks is None else [t for t in toks if t not in stop]
        lem = None if kept is None else [lemma(t) for t in kept]
        out[rid] = (kept, lem, None if lem is None else " ".join(lem))
    return out


def test_review_preprocess_matches_python(spark, data_dir):
    got = {r.review_id: (r.original_tokens, r.lemmatized, r.processed_text)
           for r in reviews.review_preprocess(spark, data_dir).collect()}
    assert got == expected_processed(data_dir)


def ok_train_ids(data_dir):
    ids = []
    for rid, r in distinct_reviews(data_dir).items():
        split = (r["split"] or "").strip().lower()
        blank = r["text"] is None or r["text"].strip() == ""
        if split == "train" and not blank and r["label"] in (0, 1):
            ids.append((rid, r["label"]))
    return sorted(ids)


def test_vocabulary_and_top_terms_match_python(spark, data_dir):
    processed = expected_processed(data_dir)
    counts, first = collections.Counter(), {}
    per_label = collections.defaultdict(collections.Counter)
    for rid, label in ok_train_ids(data_dir):
        for pos, w in enumerate(processed[rid][1]):
            counts[w] += 1
            first.setdefault(w, (rid, pos))
            per_label[label][w] += 1
    order = sorted(counts, key=lambda w: (-counts[w], first[w]))
    expect = {"<OOV>": (1, None), **{w: (i + 2, counts[w]) for i, w in enumerate(order)}}
    got = {r.word: (r.token_id, r.freq) for r in sequences.vocabulary_fit(spark, data_dir).collect()}
    assert got == expect
    top = {(r.label, r.rank): (r.word, r.n) for r in reviews.top_terms_by_class(spark, data_dir).collect()}
    want = {}
    for label, c in per_label.items():
        for i, (w, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:100]):
            want[(label, i + 1)] = (w, n)
    assert top == want


def py_safe_name(name):
    t = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    t = "_".join(t.replace("/", " ").split())
    t = re.sub(r"[^A-Za-z0-9_.-]", "", t)
    return t.strip("._")


def test_safe_names_match_python(spark, data_dir):
    rows = {r["upload_id"]: r["filename"] for r in table(data_dir, "uploads") if r["filename"] is not None}
    got = {r.upload_id: r.safe_name for r in uploads.upload_filename_sanitize(spark, data_dir).collect()}
    assert got == {i: py_safe_name(n) for i, n in rows.items()}
