"""Training-data operators against brute force on small made-up rows, odd ones included."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import (chat_format, embedding_dedup, main_text, mixing, ngram_join, packing, quality,
                         substring_dedup, token_planes, top_search)
from tessera.llm.components import components
from tessera.llm.tokens import tokenizer_file

DOCS = "doc_id long, text string, source string, low string, known long"


def documents(spark, texts, sources=None):
    """Documents with two extra columns whose names the operators also use inside."""
    return spark.createDataFrame(
        [(i, t, (sources or {}).get(i), "x", 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, and null, empty, blank, short and long ones."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 5)))
    prose = lambda n: [word() for _ in range(n)]
    passage, base = prose(30), prose(200)
    near = [base[:k] + ["changed"] + base[k + 1:] for k in (0, 50, 120, 199)]
    rows = [prose(60) + passage + prose(9), passage, prose(5) + passage, base, base, *near, prose(12), prose(13), ["one"],
            ["ONE"], ["two", "words"], prose(4000), ["same"] * 40, ["same"] * 40]
    return [None, "", " \t\n", *(" ".join(r) for r in rows), "  lead\n\n " + " ".join(passage) + " \n"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_go_from_all_but_the_first_document(spark, texts):
    seen, want = {}, {}
    for i, text in enumerate(texts):
        own, gone = words(text), set()
        for k in range(len(own) - 12):
            if seen.setdefault(tuple(own[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        want[i] = ([w for k, w in enumerate(own) if k not in gone], len(own), len(gone))
    got = substring_dedup.remove_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (words(r.text), r.n_words, r.n_removed) for r in got} == want
    assert sum(n for _, _, n in want.values()) > 500
    assert next(r.text for r in got if r.doc_id == 0) is None


def test_rows_that_share_an_id_lose_their_own_repeats(spark, tmp_path):
    first, short, last = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 60), ("b", 3), ("c", 20)))
    rows = [(1, first + " " + last), (2, short), (2, first + " end"), (2, "new words " + last + " \u2028"), (3, last)]
    want = sorted([(1, first + " " + last), (2, short), (2, "end"), (2, "new words \u2028"), (3, "")])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, " ".join(words(r.text))) for r in substring_dedup.remove_repeats(docs).collect()) == want
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    digests = {(r.doc_id, r.kept_sha256) for r in substring_dedup.repeated_text_removal(spark, str(tmp_path)).collect()}
    assert digests == {(i, hashlib.sha256(text.encode()).hexdigest()) for i, text in want}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_copies_equal_all_pairs(spark, texts, size, percent):
    sets = []
    for text in texts:
        own = [w.lower() if w.isascii() else w for w in words(text)]
        sets.append({tuple(own[k:k + size]) for k in range(max(1, len(own) - size + 1))} if own else set())
    part = list(range(len(texts)))
    for _ in texts:
        for a in part:
            for b in range(len(texts)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    got = ngram_join.near_copies(documents(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), part[i]) for i, s in enumerate(sets)}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80), (90, 80)], "a long, b long")
    assert {r.node: r.component_id for r in components(links).collect()} == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_token_files_give_back_all_ids(spark, texts, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    texts = texts + ["a   b \n c<|endoftext|>", "a  <|endoftext|>  b<|endoftext|><|x|> ", " x", "x  "]
    token_planes.write_token_ids(documents(spark, texts), str(tmp_path / "ids"), path, end_id=2)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in token_planes.read_token_ids(spark, str(tmp_path / "ids")).collect()}
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, want)
        start += len(want)


def test_planes_round_trip():
    for n in (0, 1, token_planes.BLOCK, token_planes.BLOCK + 7):
        ids = np.random.default_rng(n).integers(0, 2 ** 32, n, dtype=np.uint32)
        assert (token_planes.from_planes(token_planes.to_planes(ids)) == ids).all()


def test_packing_places_every_id_once(spark, texts):
    path = tokenizer_file("word_bpe_49k.json")
    texts = texts + ["A <|startoftext|>  b,<|EndOfText|> <|endoftext|>"]
    pieces = packing.pack_documents(documents(spark, texts), path, end_id=1, window=64).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"), 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64


def test_best_fit_takes_the_tightest_room():
    sequence, offset = packing.best_fit(np.array([6, 7, 3, 4, 10]), 10)
    assert sequence[0] == sequence[3] and sequence[1] == sequence[2] and len(set(sequence)) == 3
    assert offset.tolist() == [0, 0, 7, 6, 0]


def test_mix_meets_each_budget(spark):
    sources = {i: [None, "a", "b", "é"][i % 4] if i > 2 else "tiny" for i in range(200)}
    docs = documents(spark, ["w " * (i % 7) if i % 50 else None for i in range(200)], sources)
    rows = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(rows, key=str) == sorted(again, key=str)
    for source in set(sources.values()):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert sum(r.taken for r in own) == int(own[0].target)
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    total = sum(r.size for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - total) < 1e-6
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(words(r.text)) for r in mixed) == sum(r.taken for r in rows)


def test_pipeline_keeps_one_of_repeated_rows(spark):
    """Texts made up for the test."""
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcd"]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1] * 3 + [(1, texts[1], "en", "books", len(texts[1]))],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_first_copies(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == list(enumerate(texts))
    assert sorted(r.doc_id for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()) == [0] * 4 + [1] * 2 + [2, 3]
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    assert {s: sum(len(words(r.text)) for r in mixed if r.source == s) for s in ("books", "web")} == {
        "books": 320 // 3, "web": 320 * 2 // 3}


def test_pipeline_keeps_documents_without_id(spark):
    """Texts made up for the test."""
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abc"]
    rows = [(7, texts[0], "web", 1), *((None, t, "web", 1) for t in (*texts, texts[1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    for stage in (corpus_pipeline.keep_first_copies, corpus_pipeline.cut_repeats, corpus_pipeline.mix):
        docs = stage(spark, docs, "")
        assert sorted(r.text for r in docs.collect()) == texts
    assert docs.where("doc_id = 7").first().text == texts[0]


def test_pipeline_hands_long_texts_to_python_in_small_batches(spark):
    """Texts made up for the test."""
    docs = spark.range(0, 40, 1, 1).selectExpr("id as doc_id", "repeat(concat('word', id, ' '), 100000) as text", "'web' as source")
    size = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches)
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(key)
    try:
        for chosen, most in ((None, 6 << 20), (1 << 20, 2 << 20)):
            if chosen:
                spark.conf.set(key, str(chosen))
            corpus_pipeline.cut_repeats(spark, docs, "")
            assert max(r.size for r in docs.mapInArrow(size, "size long").collect()) < most
    finally:
        spark.conf.unset(key)


def test_pipeline_keeps_columns_of_any_name(spark, data_root):
    docs = (spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
            .selectExpr("*", "doc_id * 2 as score", "doc_id * 3 as _", "doc_id as label"))
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_first_copies, corpus_pipeline.cut_repeats):
        kept = stage(spark, docs, os.path.join(data_root, "sf0.001"))
        assert kept.columns == docs.columns
        assert kept.count() and not kept.where("score <> doc_id * 2 or `_` <> doc_id * 3 or label <> doc_id").count()


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = (quality.quality_scores(spark, folder).where("held_out")
            .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect())
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_quality_learns_from_every_pair(spark):
    """Against Newton's method over the list of all pairs, with made-up features."""
    draw = np.random.default_rng(3)
    good = np.arange(300) % 4 > 0
    rows = draw.normal(size=(300, len(quality.GROUPS) + 8)) + 0.3 * good[:, None]
    model = quality.fit_preferences(spark.createDataFrame(
        [(bool(g), r.tolist()) for g, r in zip(good, rows)], "good boolean, features array<double>"))
    rows = (rows - rows.mean(0)) / (rows.std(0) + 1e-6)
    gap = (rows[good][:, None] - rows[~good]).reshape(-1, rows.shape[1])
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        lost = 1 / (1 + np.exp(gap @ weights))
        curve = (gap * (lost * (1 - lost))[:, None]).T @ gap / len(gap) + 2.5e-5 * np.eye(len(weights))
        weights += np.linalg.solve(curve, gap.T @ lost / len(gap) - 2.5e-5 * weights)
    assert np.abs(model.weights - weights).max() < 0.01 * np.abs(weights).max()
    assert (rows @ weights < model.cut).sum() == pytest.approx((~good).sum(), abs=2)


def test_quality_without_labels_keeps_all(spark, texts):
    docs = documents(spark, texts)
    model = quality.learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score_quality(docs, model).collect()} == {1.0}


@pytest.mark.parametrize("head, rest", [
    ("<head><title>x</title>", "<body><article><p>Story</p></article>"), ("<head><meta charset=utf-8>", "<p>Story</p>"),
    ("<head><title>x</title>", "<b>Story</b>"), ("<head><style>p{}</style>\n", "Story"),
    ("<head><noscript><img src=a><p>hidden</p></noscript><title>x</title>", "<main>Story</main>"),
    ("<head><noscript><link href=a>", "<body>Story</body>")])
def test_head_without_end_tag_ends_where_the_body_begins(head, rest):
    """Pages made up for the test."""
    assert [t for _, t, _ in main_text.Blocks(f"<html>{head}{rest}</html>").found] == ["Story"]
    assert main_text.Blocks(f"<html>{head}{rest}</html>").found[0][0][:2] != ("<html", "<head")


@pytest.mark.parametrize("html, texts", [
    ("<p>one <img src=x> two</p>", ["one two"]), ("<p>one <x-note>two</x-note> three", ["one two three"]),
    ("<p>one<script>no</script> two <button>no</button></p><p>three", ["one two", "three"]),
    ("<p>one <svg><title>no</title></svg>two</p>", ["one two"]), ("<div hidden><p>no</p></div><p>yes", ["yes"]),
    ("<p>one <span hidden>no <span>no</span> no</span>two</p>", ["one two"]), ("<p>one<button>no</p><p>two", ["one", "two"])])
def test_only_block_tags_end_a_block(html, texts):
    assert [t for _, t, _ in main_text.Blocks(html).found] == texts


def test_main_text_of_unseen_layout(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).select("page_id", "html")
    story = [f"This is paragraph {i} of a made-up story &amp; it runs on for a while." for i in range(6)]
    page = ("<html><head><title>t</title></head><body><header><p>Site name</p></header><div class='sidebar'><p>More</p></div>"
            "<div class='content'>" + "".join(f"<p>{s}</p>" for s in story) + "</div>"
            "<div class='comments'><p>Nice story!</p><p>I agree with this.</p></div><footer>Imprint</footer></body></html>")
    odd = spark.createDataFrame([(-1, page), (-2, None), (-3, "")], "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages.union(odd)).where("page_id < 0").collect()}
    assert got == {-1: "\n".join(story).replace("&amp;", "&"), -2: "", -3: ""}


def test_main_text_of_deeply_nested_layout(spark, data_root):
    """Pages made up for the test: ten boxes around all parts and ten more inside each."""
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).select("html").limit(250)
    model = main_text.train_labeller(sorted(r.html for r in pages.collect()))
    boxes = lambda name, html: "".join(f"<div class='{name}{chr(97 + i)} shell'>" for i in range(10)) + html + "</div>" * 10
    story = [f"This is paragraph {w} of a made-up story and it runs on for a while." for w in "abcdef"]
    remarks = [f"This is remark {w} about a made-up story and it runs on for a while." for w in "abcd"]
    part = lambda tag, texts: f"<{tag}>{boxes('in', ''.join(f'<p>{t}</p>' for t in texts))}</{tag}>"
    page = f"<body>{boxes('out', part('article', story) + part('aside', remarks))}</body>"
    assert main_text.main_text(model, [page]) == ["\n".join(story)]


def test_parts_inside_an_article_are_no_article_text():
    """A page made up for the test."""
    page = ("<body class='has-comments'><main class='comments-open'><h1>yes</h1><div class=text><p>yes</p></div><aside>no</aside>"
            "<nav>no</nav><form>no</form><footer>no</footer><div class='advert'>no</div><section id=comments><p>no</p></section>"
            "<article class=comment>no</article></main><aside><article>no</article></aside><p>no</p>")
    assert [(t, main_text.in_article(path)) for path, t, _ in main_text.Blocks(page).found] == [
        (t, t == "yes") for t in ["yes"] * 2 + ["no"] * 9]


@pytest.mark.parametrize("n", [3, 250])
def test_main_text_where_no_page_names_its_article(spark, data_root, n):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).orderBy("page_id").limit(n)
    html = [r.html for r in pages.collect()]
    plain = [h.replace("<article", "<div class='content'").replace("</article>", "</div>") for h in html]
    right = total = 0
    got = main_text.extract_main_text(spark.createDataFrame([(i, h) for i, h in enumerate(plain)], "page_id long, html string"))
    for r in got.collect():
        kept = set(r.text.split("\n"))
        for path, text, _ in main_text.Blocks(html[r.page_id]).found:
            right, total = right + ((text in kept) == ("<article" in path)), total + 1
    assert right > 0.95 * total


def test_all_words_of_a_block_count():
    one, other = main_text.describe([(("<p",), "word " * 60 + end, 0) for end in ("first", "other")])
    assert (one != other).any()


def unit_rows(n, width=64, seed=1):
    rows = np.random.default_rng(seed).normal(size=(n, width))
    rows[n // 2:n // 2 + 20] = rows[:20] + 0.1 * rows[40:60]
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def test_near_vectors_equal_all_pairs(spark):
    rows = unit_rows(200)
    odd = [(500, None), (501, [0.0] * 64), (502, [None] + [1.0] * 63), (503, [float("nan")] * 64)]
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    links = ((rows @ rows.T >= 0.95).sum(1) - 1).tolist() + [0] * 4
    got = sorted(embedding_dedup.near_vectors(df).collect())
    assert [r.n_links for r in got] == links and sum(links) == 40
    assert sum(r.kept for r in got) == 184


def test_copies_of_a_vector_link_like_all_others(spark):
    near = unit_rows(60)[:3]
    near[1] = near[0] + 0.01 * near[2]
    of = [0] * 50 + [1] * 30 + [2] * 2
    df = spark.createDataFrame([(90 - i, (near[k] * (1 + i % 2)).tolist()) for i, k in enumerate(of)],
                               "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_vectors(df).collect()}
    assert got == {90 - i: (79, 11, i == 79) if k < 2 else (1, 9, i == 81) for i, k in enumerate(of)}


@pytest.mark.parametrize("rotations", [1, 3, 4, 5])
def test_tables_suffice_for_pairs_at_the_limit(rotations):
    a, b = np.random.default_rng(3).normal(size=(2, 8000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.95 * a + (1 - 0.95 ** 2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    tables = embedding_dedup.table_count(64, rotations, 0.95, 1e-3)
    one, other = (embedding_dedup.buckets(side, tables, rotations, seed=9) for side in (a, b))
    missed = 1 - (one[..., None] == other[:, :, None]).any((1, 2, 3)).mean()
    assert missed < 2e-3


def test_top_matches_equal_all_scores(spark):
    rows = np.floor(unit_rows(300) * 256).astype(int)
    rows[7] = rows[8]
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, vector array<long>")
    got = top_search.top_matches(df.where("vec_id < 30"), df, k=4, block=100).collect()
    want = []
    for q in range(30):
        best = sorted((-int(rows[q] @ rows[v]), v) for v in range(300) if v != q)[:4]
        want += [(q, k + 1, v, -s) for k, (s, v) in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_chats_are_repaired_at_least_cost(spark):
    """Turns made up for the test."""
    turns = [(1, 0, "user", "q"), (1, 1, "assistant", "a"), (2, 0, "user", "q"), (2, 1, "user", "more"), (2, 1, "user", "more"),
             (2, 2, "assistant", "a<|end|>"), (3, 0, "user", "q"), (4, 0, None, None), (4, 5000, "assistant", "a"),
             (None, 0, "user", "lost")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = sorted(chat_format.format_chats(df).collect(), key=lambda r: (r.conv_id, r.part))
    text, cost = {}, {}
    for r in rows:
        text[r.conv_id], cost[r.conv_id] = text.get(r.conv_id, "") + r.text, r.cost
    assert cost == {1: 0, 2: 1, 3: 3, 4: 2}
    assert text[1] == "<|user|>\nq<|end|>\n<|assistant|>\na<|end|>\n"
    assert text[2] == "<|user|>\nq\nmore<|end|>\n<|assistant|>\na< |end|><|end|>\n"
    assert text[3] == "<|user|>\nq<|end|>\n<|assistant|>\n<|end|>\n"
    assert text[4] == "<|user|>\n<|end|>\n<|assistant|>\na<|end|>\n"


def test_chat_costs_equal_the_best_of_all_repairs(spark):
    """Every order of up to three made-up turns against every legal conversation and every way to fill it."""
    def best(roles):
        targets = [head + [1, 2] * pairs for head in ([], [0]) for pairs in range(1, len(roles) + 2)]
        return min(3 * (len(target) - len(set(places))) + len(places) - len(set(places))
                   + sum(2 * (target[place] != role) for place, role in zip(places, roles))
                   for target in targets
                   for places in itertools.combinations_with_replacement(range(len(target)), len(roles)))

    chats = [roles for n in (1, 2, 3) for roles in itertools.product(range(4), repeat=n)]
    names = ["system", "user", "assistant", None]
    rows = [(i, turn, names[role], "x") for i, roles in enumerate(chats) for turn, role in enumerate(roles)]
    got = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: r.cost for r in got.collect()} == {i: best(roles) for i, roles in enumerate(chats)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, vector array<long>")
    for result in (substring_dedup.remove_repeats(docs), ngram_join.near_copies(docs), mixing.mix_sources(docs),
                   mixing.mixed_documents(docs), packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 1),
                   embedding_dedup.near_vectors(vectors), top_search.top_matches(vectors, vectors),
                   main_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")),
                   chat_format.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))):
        assert result.count() == 0


def test_mixing_shuffles_texts_once(spark, texts):
    plan = mixing.mixed_documents(documents(spark, texts))._jdf.queryExecution().executedPlan().toString()
    way_of_texts = plan[:plan.index("Scan ")]  # the first branch of the plan, from the result down to the documents
    assert way_of_texts.count("Exchange ") == 1
