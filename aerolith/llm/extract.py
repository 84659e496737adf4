"""Main text of web pages, chosen block by block with a recurrent network.

A page becomes the sequence of its text blocks. Each block is described by the
tags, classes and ids above it, by its words (both hashed) and by its length
and links. A bidirectional LSTM reads the whole sequence before it labels any
block, so the same words can be article text on one page and a menu on another.

There are no labelled pages to learn from, so training pages are made: blocks
of real pages are put together again in page layouts whose article is known.
The network is small and written in numpy; it trains in seconds on a bounded
sample and labels pages in batches on the executors.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.sources.tables import read_table

# Pages that training takes blocks from, how many different blocks it takes at
# most, and pages that it makes of them.
SAMPLE_PAGES = 200
SAMPLE_BLOCKS = 20_000
TRAINING_PAGES = 1200
EPOCHS = 6
PATH_SLOTS, WORD_SLOTS, NUMBERS = 256, 64, 3
INPUTS = PATH_SLOTS + WORD_SLOTS + NUMBERS
HIDDEN = 16

# Elements whose content is never shown as text.
_HIDDEN = "script|style|template|noscript|title|textarea|select|svg|iframe|object"
# Quotes count only after an equals sign; elsewhere they are part of a name or value.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/>]){_ATTRIBUTES}(?<=/)>"
    rf"|<({_HIDDEN})(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# These neither end a block nor say what it is.
_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img input ins kbd label mark q s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An element of these that starts while one is open ends that one.
_SIBLINGS = frozenset("p li dt dd tr td th option".split())


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    link_share: float


@lru_cache(maxsize=4096)
def _marks(tag: str, attributes: str) -> tuple[str, ...]:
    """The tag and the words of its class, id and role."""
    names = " ".join(m[1] for m in _NAMES.finditer(attributes)).lower()
    return tag, *re.findall(r"[a-z]+", names)


def blocks(page: str | None) -> list[Block]:
    """Text blocks of a page in order, with white space made single spaces.

    Character references are decoded. Unclosed and cut-off markup is accepted.
    """
    found: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    linked = at = 0
    in_link = False
    page = page or ""

    def end_block() -> None:
        nonlocal linked
        if joined := " ".join(html.unescape("".join(text)).split()):
            path = tuple(mark for _, marks in open_tags for mark in marks)
            found.append(Block(path, joined, min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at:token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            in_link = tag == "a" and not token[2] or in_link and tag != "a"
            if tag == "br":
                text.append(" ")
            continue
        end_block()
        if token[2] or tag in _SIBLINGS and open_tags and open_tags[-1][0] == tag:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == tag:
                    del open_tags[depth:]
                    break
        if not token[2] and tag not in _VOID and not token[4].endswith("/"):
            open_tags.append((tag, _marks(tag, token[4])))
    text.append(page[at:])
    end_block()
    return found


@lru_cache(maxsize=20_000)
def _path_slots(path: tuple[str, ...]) -> list[int]:
    return sorted({crc32(mark.encode()) % PATH_SLOTS for mark in path})


def features(page: list[Block]) -> np.ndarray:
    """One row of inputs per block."""
    x = np.zeros((len(page), INPUTS), np.float32)
    for row, block in zip(x, page):
        row[_path_slots(block.path)] = 1
        words = block.text.lower().encode().split()
        slots = np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_SLOTS
        row[PATH_SLOTS:-NUMBERS] = np.bincount(slots, minlength=WORD_SLOTS) / max(1, len(words))
        row[-NUMBERS:] = np.log1p(len(words)) / 5, block.link_share, block.text[-1] in ".!?:;\"'"
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Lstm:
    """One direction of the network. Inputs and outputs are (steps, pages, size)."""

    def __init__(self, rng: np.random.Generator):
        self.wx = (rng.standard_normal((INPUTS, 4 * HIDDEN)) * 0.1).astype(np.float32)
        self.wh = (rng.standard_normal((HIDDEN, 4 * HIDDEN)) * 0.2).astype(np.float32)
        self.b = np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        pre = x @ self.wx + self.b
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            z = pre[t] + h @ self.wh
            i, f, o = np.split(_sigmoid(z[:, :3 * HIDDEN]), 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN:])
            kept.append((i, f, o, g, c, h))
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
        return out, kept

    def backward(self, x: np.ndarray, kept: list, d_out: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``wx, wh, b`` for the gradient of the outputs."""
        dz = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        dwh = np.zeros_like(self.wh)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, c, h = kept[t]
            squashed = np.tanh(f * c + i * g)
            dh = dh + d_out[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz[t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f),
                                    dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
            dwh += h.T @ dz[t]
            dh, dc = dz[t] @ self.wh.T, dc * f
        flat = dz.reshape(-1, 4 * HIDDEN)
        return [x.reshape(-1, INPUTS).T @ flat, dwh, flat.sum(axis=0)]


class BlockLabeller:
    """Bidirectional network with one output per block: article text or not."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.ahead, self.back = Lstm(rng), Lstm(rng)
        self.out = np.zeros(2 * HIDDEN + 1, np.float32)

    @staticmethod
    def _batch(pages: list[np.ndarray], reverse: bool) -> np.ndarray:
        x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
        for column, page in enumerate(pages):
            x[:len(page), column] = page[::-1] if reverse else page
        return x

    @staticmethod
    def _turn(h: np.ndarray, sizes: list[int]) -> np.ndarray:
        """Reverse each page's own steps."""
        out = np.zeros_like(h)
        for column, size in enumerate(sizes):
            out[:size, column] = h[:size, column][::-1]
        return out

    def _run(self, pages: list[np.ndarray]) -> tuple:
        sizes = [len(p) for p in pages]
        xs = self._batch(pages, False), self._batch(pages, True)
        (a, kept_a), (b, kept_b) = self.ahead.forward(xs[0]), self.back.forward(xs[1])
        h = np.concatenate([a, self._turn(b, sizes)], axis=2)
        return xs, (kept_a, kept_b), h, h @ self.out[:-1] + self.out[-1], sizes

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which blocks are article text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        for at in range(0, len(order), 64):
            group = order[at:at + 64]
            margin = self._run([pages[i] for i in group])[3]
            for column, i in enumerate(group):
                out[i] = margin[:len(pages[i]), column] > 0
        return out

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = EPOCHS,
              rate: float = 0.01) -> None:
        """Fit by Adam on the mean cross-entropy of the blocks."""
        weights = [self.ahead.wx, self.ahead.wh, self.ahead.b, self.back.wx, self.back.wh, self.back.b, self.out]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        order, step = sorted(range(len(pages)), key=lambda i: len(pages[i])), 0
        groups = [order[at:at + 32] for at in range(0, len(order), 32)]
        rng = random.Random(1)
        for _ in range(epochs):
            rng.shuffle(groups)
            for group in groups:
                xs, kept, h, margin, sizes = self._run([pages[i] for i in group])
                y = self._batch([labels[i][:, None].astype(np.float32) for i in group], False)[:, :, 0]
                real = np.arange(len(y))[:, None] < np.array(sizes)
                d = ((_sigmoid(margin) - y) * real / real.sum()).astype(np.float32)
                dh = d[:, :, None] * self.out[:-1]
                gradients = [*self.ahead.backward(xs[0], kept[0], dh[:, :, :HIDDEN]),
                             *self.back.backward(xs[1], kept[1], self._turn(dh[:, :, HIDDEN:], sizes)),
                             np.r_[np.einsum("tp,tph->h", d, h), d.sum()]]
                step += 1
                for w, g, m, v in zip(weights, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)


# Layouts for training pages: what may hold the article, and what surrounds it.
ARTICLES = ("<article>", "<main>", "<main><article>", '<div class="content">', '<div id="main-content">',
            '<div class="post-body">', '<section class="article story">', '<div class="entry text">',
            '<div role="main">', '<div class="container"><article class="post">', '<div class="page"><main id="content">')
LISTS = ("<nav>", '<div class="menu">', '<ul class="nav-menu">', '<div class="breadcrumbs">',
         '<header><nav class="navigation">', '<div id="sidebar">', '<aside class="related-links">',
         '<div class="tags">', '<div class="share social">', '<footer class="links">')
AROUND = ("<header>", '<div class="header">', '<div class="ad">', '<div class="advert banner">',
          '<div class="ads sponsored">', '<div class="promo">', '<div class="advertisement">', "<aside>",
          '<aside class="sidebar">', '<div class="sidebar widget">', '<div class="cookie-notice">',
          '<div class="notice">', '<div id="cookie-banner" role="alert">', '<div class="consent popup">',
          '<form class="newsletter">', "<form>", '<div class="subscribe signup"><form>', '<form class="search">')
AFTER = ("<footer>", '<div class="footer">', '<div class="copyright legal">', '<section class="comments">',
         '<div id="comments">', '<div class="comment">', '<div class="reader-comments">',
         '<ol class="comment-list">', '<div class="user-comment reply">', '<div class="related">',
         '<aside class="recommended">', '<div class="author-bio">')


def _wrapped(opening: str, inner: str, rng: random.Random) -> str:
    closing = "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", opening)))
    return opening + inner + closing * (rng.random() < 0.95)


def made_page(texts: list[str], rng: random.Random) -> tuple[list[Block], np.ndarray]:
    """Blocks of a page put together from ``texts``, and which are its article.

    Article and surroundings draw from the same texts, so only the layout and
    the place of a block tell them apart.
    """
    def some(most: int, form: str) -> str:
        return "".join(form.format(html.escape(rng.choice(texts))) for _ in range(rng.randint(1, most)))

    def surroundings(kinds: tuple[str, ...], most: int) -> str:
        return "".join(_wrapped(rng.choice(kinds), some(3, rng.choice(["{}", "<p>{}</p>", "<div>{}</div>"])), rng)
                       for _ in range(rng.randint(0, most)))

    links = "".join(f"<li><a href='/'>{html.escape(rng.choice(texts).split()[0])}</a></li>"
                    for _ in range(rng.randint(2, 8)))
    mark = "\x02"  # starts each article block, and is removed below
    body = (some(1, rng.choice(["<h1>\x02{}</h1>", "<h2>\x02{}</h2>", "<header><h1>\x02{}</h1></header>", "<p>\x02{}</p>"]))
            + "".join(some(1, rng.choice(["<p>\x02{}</p>"] * 6 + ["<p>\x02<b>{}</b><br>", "<h2>\x02{}</h2>",
                                          "<ul><li>\x02{}</li></ul>", "<blockquote>\x02{}</blockquote>"]))
                      + (surroundings(AROUND, 1) if rng.random() < 0.08 else "") for _ in range(rng.randint(1, 12)))
            + (surroundings(AFTER, 1) if rng.random() < 0.2 else ""))
    page = ("<html><body>" + (_wrapped(rng.choice(LISTS), f"<ul>{links}</ul>", rng) if rng.random() < 0.8 else "")
            + surroundings(AROUND, 2) + _wrapped(rng.choice(ARTICLES), body, rng)
            + (_wrapped(rng.choice(LISTS), f"<ul>{links}</ul>", rng) if rng.random() < 0.3 else "")
            + surroundings(AFTER, 3))
    found = blocks(page)
    article = np.array([mark in block.text for block in found])
    return [block._replace(text=block.text.replace(mark, "") or " ") for block in found], article


def train_labeller(texts: list[str], pages: int = TRAINING_PAGES, seed: int = 7) -> BlockLabeller:
    """A labeller trained on layouts filled with ``texts``, the blocks of real pages."""
    texts = texts or ["text"]
    rng = random.Random(seed)
    made = [made_page(texts, rng) for _ in range(pages)]
    labeller = BlockLabeller(seed)
    labeller.train([features(page) for page, _ in made], [article for _, article in made])
    return labeller


def main_text(page: str | Column, labeller: BlockLabeller) -> Column:
    """``string`` main text of a column of HTML: its article blocks in page
    order, one to a line. Empty where a page is NULL, empty or has none."""
    shared = SparkSession.active().sparkContext.broadcast(labeller)

    def extracted(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for at in range(0, len(column), 256):
            pages = [blocks(p) for p in column.slice(at, 256).to_pylist()]
            chosen = shared.value.label([features(p) for p in pages])
            out += ["\n".join(b.text for b, keep in zip(p, keeps) if keep) for p, keeps in zip(pages, chosen)]
        return pa.array(out, pa.string())

    return F.arrow_udf(extracted, "string")(page)


def _block_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch.column(0).to_pylist():
            yield pa.RecordBatch.from_pydict({"text": pa.array([b.text for b in blocks(page)], pa.string())})


def labeller_for(pages: DataFrame, html_col: str = "html", id_col: str = "page_id") -> BlockLabeller:
    """Train on whole blocks of ``SAMPLE_PAGES`` of the given pages.

    The pages are cut into blocks on the executors; the driver gets at most
    ``SAMPLE_BLOCKS`` different ones.
    """
    rows = pages.select(F.col(id_col).alias("sampled"), F.col(html_col).alias("html"))
    ids = rows.select("sampled").distinct().orderBy(F.xxhash64("sampled"), "sampled").limit(SAMPLE_PAGES)
    texts = rows.join(F.broadcast(ids), "sampled").select("html").mapInArrow(_block_texts, "text string").distinct()
    return train_labeller([r.text for r in texts.orderBy(F.xxhash64("text"), "text").limit(SAMPLE_BLOCKS).collect()])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    pages = read_table(spark, root, "pages")
    texts = pages.select("page_id", "url", main_text("html", labeller_for(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
