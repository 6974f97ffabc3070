"""Extract the main text of web pages with a small recurrent block labeller.

A page becomes a sequence of text blocks. Each block is described by hashed
names of the tags, classes and ids around it, hashed words and a few counts; a
bidirectional LSTM reads the whole sequence and marks the blocks that belong
to the article. It is trained on pages of the same corpus whose own mark-up
names the article, laid out anew in many made-up ways, so that it also knows
page parts that the sampled pages lack. Where no page names its article, the
made-up layouts alone teach it.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import hashed_words

SAMPLE = 300  # pages that the labeller is trained on
PAGE_BLOCKS, ARTICLE_BLOCKS = 200, 40  # blocks of such a page, and article texts of its made-up layouts, that teach it
# Tags that start and end a block; all others stand inside one.
BLOCK = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl",
         "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
         "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "optgroup", "option", "p", "pre", "search",
         "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "title", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SILENT = {"script", "style", "noscript", "template", "title", "head", "svg", "textarea", "select", "iframe", "object",
          "button", "audio", "video", "canvas"}
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "title", "style", "script", "noscript", "noframes", "template"}
NAME = re.compile(r"[A-Za-z]+")
PATH_WIDTH, WORD_WIDTH, HIDDEN = 256, 16, 12
WIDTH = PATH_WIDTH + WORD_WIDTH + 4


class Blocks(HTMLParser):
    """Collects (tag path, text, linked characters) of every visible text block, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open, self.text, self.linked, self.found = [], [], 0, []
        self.feed(html)
        self.close()
        self.flush()

    def flush(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((tuple(n for _, names, _ in self.open for n in names), text, self.linked))
        self.text, self.linked = [], 0

    def leave_head(self, tag: str = ""):
        """End a head without end tag where text or an element begins that cannot stand in it."""
        at = next((i for i, (name, *_) in enumerate(self.open) if name == "head"), None)
        if at is not None and (tag == "body" or tag not in IN_HEAD and at == len(self.open) - 1):
            del self.open[at:]

    def silent(self) -> bool:
        return bool(self.open) and self.open[-1][2]

    def handle_starttag(self, tag, attrs):
        self.leave_head(tag)
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCK and not self.silent():
            self.flush()
        if tag in VOID:
            return
        if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and self.open and self.open[-1][0] in (tag, "a"):
            self.open.pop()
        silent = self.silent() or tag in SILENT or any(k == "hidden" for k, _ in attrs)
        if tag in BLOCK:
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            self.open.append((tag, (f"<{tag}", *(n.lower() for n in NAME.findall(named))), silent))
        elif tag == "a" or silent:
            self.open.append((tag, (), silent))

    def handle_endtag(self, tag):
        at = next((i for i in reversed(range(len(self.open))) if self.open[i][0] == tag), len(self.open))
        if tag in BLOCK and not (at and self.open[at - 1][2]):
            self.flush()
        del self.open[at:]

    def handle_data(self, data):
        if data.strip():
            self.leave_head()
        if not self.silent():
            self.text.append(data)
            self.linked += len(data) * any(tag == "a" for tag, *_ in self.open)


@lru_cache(4096)
def _path_cells(path: tuple[str, ...]) -> np.ndarray:
    """All distinct names of a path, near and far ones alike; long paths weigh less each name, so that sums stay alike."""
    cells = np.zeros(PATH_WIDTH, np.float32)
    names = set(path)
    for name in names:
        code = zlib.crc32(name.encode())
        cells[code % PATH_WIDTH] += 1 - 2 * (code >> 31)
    return cells * min(1, (12 / max(1, len(names))) ** 0.5)


def describe(blocks: list[tuple]) -> np.ndarray:
    """One row of numbers per block."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    words, ends = hashed_words(pa.array([text for _, text, _ in blocks], pa.large_string()), fold=True)
    counts = np.diff(ends)
    cells = np.repeat(np.arange(len(blocks)) * WORD_WIDTH, counts) + (words % np.uint64(WORD_WIDTH)).astype(np.int64)
    signs = 1 - 2.0 * (words >> np.uint64(63))
    sums = np.bincount(cells, signs, len(blocks) * WORD_WIDTH).reshape(-1, WORD_WIDTH)
    out[:, PATH_WIDTH:-4] = sums / np.maximum(counts, 1)[:, None]
    for row, (path, text, linked) in zip(out, blocks):
        row[:PATH_WIDTH] = _path_cells(path)
        row[-4:] = np.log1p(len(text)) / 5, linked / len(text), text[-1] in ".!?", 1
    return out


class Labeller:
    """Bidirectional LSTM with one output per block; ``weights`` holds both directions and the output layer."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        make = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = [make(WIDTH + HIDDEN, 4 * HIDDEN), make(WIDTH + HIDDEN, 4 * HIDDEN), make(2 * HIDDEN, 1)]

    def _read(self, x: np.ndarray, weights: np.ndarray, kept: list | None = None) -> np.ndarray:
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        seen = (np.ascontiguousarray(x).reshape(-1, WIDTH) @ weights[:WIDTH]).reshape(*x.shape[:2], -1)
        out = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            gates = seen[t] + h @ weights[WIDTH:]
            i, f, o = np.split(1 / (1 + np.exp(-np.clip(gates[:, :3 * HIDDEN], -30, 30))), 3, 1)
            g, before, h_before = np.tanh(gates[:, 3 * HIDDEN:]), c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
            if kept is not None:
                kept.append((i, f, o, g, before, c, h_before))
        return out

    def chances(self, x: np.ndarray, kept=(None, None)) -> tuple[np.ndarray, np.ndarray]:
        """``x`` is (block, page, feature); shorter pages end in zero rows and are centred by the caller's mask."""
        both = np.concatenate([self._read(x, self.weights[0], kept[0]),
                               self._read(x[::-1], self.weights[1], kept[1])[::-1]], 2)
        return 1 / (1 + np.exp(-np.clip((both @ self.weights[2])[..., 0], -30, 30))), both

    def slopes(self, x: np.ndarray, truth: np.ndarray, mask: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean logistic loss over the masked blocks."""
        kept = ([], [])
        chance, both = self.chances(x, kept)
        wrong = ((chance - truth) * mask / mask.sum())[..., None].astype(np.float32)
        result = []
        for side, (inputs, states) in enumerate(((x, kept[0]), (x[::-1], kept[1]))):
            weights = self.weights[side]
            into = wrong * self.weights[2][side * HIDDEN:(side + 1) * HIDDEN, 0]
            into = into[::-1] if side else into
            slope, dh, dc = np.zeros_like(weights), 0, 0
            for t in reversed(range(len(x))):
                i, f, o, g, before, c, h_before = states[t]
                dh, bent = dh + into[t], np.tanh(c)
                dc = dc + dh * o * (1 - bent ** 2)
                gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o),
                                        dc * i * (1 - g ** 2)], 1)
                slope += np.concatenate([inputs[t], h_before], 1).T @ gates
                dh, dc = gates @ weights[WIDTH:].T, dc * f
            result.append(slope)
        return [*result, np.einsum("tph,tpk->hk", both, wrong)]


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Stack pages as (block, page, feature) with a mask of real blocks."""
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), WIDTH), np.float32), np.zeros((longest, len(pages)), np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i], mask[:len(page), i] = page, 1
    return x, mask


ARTICLES = ["<article>", "<main>", "<div class='content'>", "<div class='post-body'>", "<div id='article'>",
            "<section class='entry-content'>", "<div class='story text'>", "<div class='main-content'>"]
EXTRAS = ["<nav>", "<header>", "<footer>", "<aside>", "<form>", "<div class='ad'>", "<div class='advert banner'>",
          "<div class='sidebar'>", "<div class='menu'>", "<ul class='breadcrumbs'>", "<div class='cookie-notice'>",
          "<div class='notice'>", "<div class='related'>", "<section class='comments'>", "<div id='comments'>",
          "<div class='comment reply'>", "<div class='newsletter subscribe'>", "<div class='share social'>",
          "<div class='promo sponsored'>", "<div class='login'>", "<div class='popup modal'>", "<dialog>",
          "<div class='legal copyright'>", "<div class='widget'>", "<div class='author-bio'>"]


def nested(html: str, depth: int, draw: np.random.Generator) -> str:
    """``html`` inside ``depth`` boxes whose names tell nothing about it."""
    names = draw.integers(97, 123, (depth, 3, 5)).astype(np.uint8)
    return "".join(f"<div class='{' '.join(n.tobytes().decode() for n in some[:draw.integers(4)])}'>"
                   for some in names) + html + "</div>" * depth


def made_up_page(article: list[str], other: list[str], draw: np.random.Generator) -> tuple[list, list[bool]]:
    """Lay out article and other texts in a new page; returns its blocks and which belong to the article.

    Other parts may stand before, after and inside the article and may repeat its words. In every other page
    the parts lie in up to eight boxes each, and so does what they hold.
    """
    most = 9 * int(draw.integers(2))
    box = lambda html: nested(html, int(draw.integers(most)), draw) if most else html

    def wrap(outer: str, texts: list[str], marker: str) -> str:
        inner = {"<ul": "li", "<nav": "li"}.get(outer[:4], "p")
        linked = draw.random() < 0.4 and marker == "\x01"
        body = "".join(f"<{inner}>{marker}" + (f"<a>{t}</a>" if linked else t) + f"</{inner}>" for t in texts)
        return box(f"{outer}{box(body)}</{NAME.search(outer)[0]}>")

    def extra() -> str:
        texts = article if draw.random() < 0.5 else other or article
        at = int(draw.integers(len(texts)))
        return wrap(EXTRAS[draw.integers(len(EXTRAS))], texts[at:at + int(draw.integers(1, 5))], "\x01")

    some = lambda most: "".join(extra() for _ in range(draw.integers(0, most)))
    body = "".join(f"<{'h1' if not i else 'h2' if draw.random() < 0.05 else 'p'}>\x02{t}</p>" + (extra() if draw.random() < 0.04 else "")
                   for i, t in enumerate(article)).replace("</p>", "</h1>", 1)
    outer = ARTICLES[draw.integers(len(ARTICLES))]
    main = box(f"{outer}{box(body + some(2))}</{NAME.search(outer)[0]}>")
    blocks = Blocks(f"<body>{box(some(5) + main + some(5))}</body>").found
    return ([(p, t.replace("\x01", "").replace("\x02", "").strip() or "-", n) for p, t, n in blocks],
            ["\x02" in t for _, t, _ in blocks])


REMARKS = {"comment", "comments", "reply", "replies", "respond", "disqus", "ad", "ads", "advert", "adverts", "advertisement",
           "advertising", "sponsored", "promo"}


def in_article(path: tuple[str, ...]) -> bool:
    """Whether mark-up says that a block is article text: inside article or main, but in no part that only stands there.

    Class names of the whole page, and those of an article that says that it takes comments, do not make it a comment.
    """
    tag, inside = "", False
    for name in path:
        if name[0] == "<":
            tag = name
            inside |= tag in ("<article", "<main")
            if tag in ("<aside", "<nav", "<footer") or tag == "<form" and inside:
                return False
        elif name == "comment" if tag in ("<article", "<main") else name in REMARKS and tag not in ("<html", "<body"):
            return False
    return inside


def train_labeller(pages: list[str], rounds: int = 8, seed: int = 0, page_blocks: int = PAGE_BLOCKS,
                   article_blocks: int = ARTICLE_BLOCKS) -> Labeller:
    """Train on the article and other blocks of ``pages``, as they stand and in made-up layouts.

    Pages that do not name their article only count when none does. Then their texts fill the made-up layouts, those
    that are not mainly links as article. Few pages are laid out more often. Of longer pages, the first ``page_blocks``
    blocks teach, and the first ``article_blocks`` article texts fill the made-up layouts; this bounds the training.
    """
    draw, lessons = np.random.default_rng(seed), []
    found = [blocks for blocks in (Blocks(html).found[:page_blocks] for html in pages) if blocks]
    named = [(blocks, truth) for blocks in found if any(truth := [in_article(path) for path, _, _ in blocks])]
    guessed = [(blocks, [2 * linked < len(text) for _, text, linked in blocks]) for blocks in found]
    used = named or [(blocks, truth if any(truth) else [True] * len(truth)) for blocks, truth in guessed]
    for blocks, truth in used * max(1, SAMPLE // max(1, len(used))):
        article = [t for (_, t, _), own in zip(blocks, truth) if own][:article_blocks]
        other = [t for (_, t, _), own in zip(blocks, truth) if not own]
        escape = lambda texts: [t.replace("&", "&amp;").replace("<", "&lt;") for t in texts]
        lessons += [(blocks, truth)] * bool(named) + [made_up_page(escape(article), escape(other), draw) for _ in range(2)]
    lessons = [(describe(blocks), np.array(truth, np.float32)) for blocks, truth in lessons if blocks]
    model, moments = Labeller(seed), None
    lessons.sort(key=lambda lesson: len(lesson[0]))
    groups = [lessons[i:i + 32] for i in range(0, len(lessons), 32)]
    step = 0
    for _ in range(rounds):
        for g in draw.permutation(len(groups)):
            x, mask = padded([page for page, _ in groups[g]])
            truth = np.zeros_like(mask)
            for i, (_, own) in enumerate(groups[g]):
                truth[:len(own), i] = own
            slopes = model.slopes(x, truth, mask)
            moments = moments or [(np.zeros_like(s), np.zeros_like(s)) for s in slopes]
            step += 1
            for weight, slope, (mean, square) in zip(model.weights, slopes, moments):  # Adam
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                weight -= 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def main_text(model: Labeller, pages: list[str | None]) -> list[str]:
    """The article blocks of each page, joined by line feeds; pages of like length are read together."""
    found = [Blocks(html or "").found for html in pages]
    out = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if found[i]), key=lambda i: len(found[i]))
    for start in range(0, len(order), 64):
        some = order[start:start + 64]
        x, _ = padded([describe(found[i]) for i in some])
        chance, _ = model.chances(x)
        for column, i in enumerate(some):
            out[i] = "\n".join(t for (_, t, _), c in zip(found[i], chance[:, column]) if c >= 0.5)
    return out


def extract_main_text(pages: DataFrame, sample: int = SAMPLE, page_blocks: int = PAGE_BLOCKS,
                      article_blocks: int = ARTICLE_BLOCKS) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every page.

    The labeller is fitted on at most ``sample`` different pages, chosen by a
    hash; those that name their article by an article or main tag come first,
    and of each the first ``page_blocks`` blocks and ``article_blocks`` article
    texts teach. All blocks of all pages are labelled. Character references are
    decoded, white space inside a block becomes one space, and blocks are
    joined by line feeds. Null and empty pages, and pages without an article,
    have an empty text.
    """
    filled = pages.where(F.col("html").rlike(r"\S")).select("html", F.xxhash64("html").alias("hash"))
    keys = (filled.select("hash", F.col("html").rlike(r"(?i)<(article|main)[\s>]").alias("named")).distinct()
            .orderBy(F.desc("named"), "hash").limit(sample).collect())
    chosen = filled.where(F.col("hash").isin([key.hash for key in keys])).groupBy("hash").agg(F.first("html").alias("html"))
    model = train_labeller([row.html for row in chosen.orderBy("hash").collect()], page_blocks=page_blocks,
                           article_blocks=article_blocks)

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([t for i in range(0, len(html), 256) for t in main_text(model, html[i:i + 256].tolist())], dtype=object)

    return pages.withColumn("text", text("html"))


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
