"""Main text of web pages by a recurrent labeller of blocks.

A bidirectional LSTM reads a page's blocks in order, each as a vector of its tag path and
hashed words, and labels every block as article or not with the whole page in view.  It is
trained here, on pages put together from the texts of given ones: articles and the things
around them (menus, notices, adverts, comments and so on) in many kinds of markup, so that
it does not depend on the few tags that one site uses.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialpulse.llm.common import sample_about
from socialpulse.llm.html_blocks import Block, Place, html_blocks

#: Pages whose texts go into training pages, and how many of those are made.
SAMPLE_PAGES = 300
TRAINING_PAGES = 1800
#: Block texts collected from the sampled pages, and the characters kept of each.
SAMPLE_TEXTS, TEXT_CHARACTERS = 10_000, 2000
PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 192, 48, 16
#: Blocks labelled at a time, padding included.
BATCH_BLOCKS = 20_000

#: Surroundings of an article, from a page's body inwards.
ARTICLE_PATHS = [
    "article", "main article", "main", "div .content", "div .main .content", "div .post .body", "div .entry .content", "div .story",
    "section .article", "div .page div .text", "div .article .body", "div", "table tr td .content", "main div .prose",
]
ARTICLE_BLOCKS = ["p"] * 12 + ["h2", "h3", "ul li", "ol li", "blockquote p", "pre", "div", "figure figcaption", "table tr td", "section p"]
#: What stands around articles: where, in which markup, how many blocks and whose words.
AROUND = {
    "top": [
        ("header", ["h1 link", "p short", "div short"]), ("div .header", ["div short", "p short"]), ("div .masthead", ["div short"]),
        ("nav", ["ul li link", "link"]), ("div .menu", ["ul li link", "div link"]), ("div .navigation", ["ul li link"]), ("ul .nav", ["li link"]),
        ("div .breadcrumb", ["link", "span link"]), ("div .cookie .notice", ["p long", "button short"]), ("div .banner", ["p long", "div short"]),
        ("div .ad", ["text", "p text"]), ("div .advertisement", ["p text"]), ("div .notice", ["p long"]), ("div .alert", ["p long"]),
        ("form .search", ["label short", "button short"]), ("aside", ["p text", "ul li link"]), ("div .sidebar", ["p text", "ul li link", "h3 short"]),
    ],
    "inside": [
        ("aside", ["p text", "h3 short"]), ("div .ad", ["text", "p text"]), ("div .ads", ["p text"]), ("div .sponsored", ["p text"]), ("div .promo", ["p text"]),
        ("div .share", ["ul li link", "link"]), ("div .social", ["link"]), ("div .newsletter form", ["p long", "button short"]), ("form", ["label short", "p text"]),
        ("div .related", ["ul li link", "h3 short"]), ("nav .toc", ["ul li link"]), ("div .popup", ["p long"]),
    ],
    "bottom": [
        ("section .comments", ["div .comment p text", "h2 short"]), ("div .comments", ["p text", "ul li text"]), ("ol .comment .list", ["li .comment p text"]),
        ("div .comment", ["p text"]), ("div .replies", ["p text"]), ("div .disqus .thread", ["p text"]), ("footer", ["text", "p text", "p long", "ul li link"]),
        ("div .footer", ["p text", "p long", "ul li link"]), ("div .copyright", ["long"]), ("div .related", ["ul li link", "p text"]), ("aside", ["p text", "ul li link"]),
        ("div .sidebar", ["p text", "ul li link"]), ("div .widget", ["p text", "ul li link"]), ("form .subscribe", ["p long", "label short"]), ("div .ad", ["p text"]),
        ("nav", ["ul li link"]), ("div .pagination", ["link"]),
    ],
}
NOTICES = [
    "We use cookies to improve this site. Accept all", "© All rights reserved", "Subscribe to our newsletter", "Share this article", "Log in or sign up to comment",
    "Advertisement", "Wir verwenden Cookies", "Nous utilisons des cookies", "Utilizamos cookies", "Terms of use and privacy policy", "Read more", "Leave a reply",
]
_words = re.compile(r"\w+")


@lru_cache(maxsize=10_000)
def _place(*names: str) -> Place:
    return Place(None, names)


@lru_cache(maxsize=100_000)
def _name_buckets(outer: str, name: str) -> tuple[int, int]:
    return crc32(name.encode()) % PATH_BUCKETS, crc32(f"{outer}>{name}".encode()) % PATH_BUCKETS


def _path_vector(place: Place) -> np.ndarray:
    """Each name, and each with its parent; worked out from the element around it."""
    fresh, outer = [], place
    while outer is not None and outer.vector is None:
        fresh.append(outer)
        outer = outer.outer
    x, last = (np.zeros(PATH_BUCKETS, dtype=np.float32), "") if outer is None else (outer.vector, outer.names[-1])
    for element in reversed(fresh):
        x = x.copy()
        for name in element.names:
            own, with_outer = _name_buckets(last, name)
            x[own] = 1
            x[with_outer] += 0.3
            last = name
        element.vector = x
    return x


@lru_cache(maxsize=100_000)
def _word_bucket(word: str) -> int:
    return crc32(word.encode()) % WORD_BUCKETS


def block_vector(block: Block) -> np.ndarray:
    """Tag path (each name, and each with its parent), hashed words, and a few figures."""
    x = np.zeros(PATH_BUCKETS + WORD_BUCKETS + 5, dtype=np.float32)
    x[:PATH_BUCKETS] = _path_vector(block.path)
    words = _words.findall(block.text.lower())
    if words:
        counts = np.bincount(np.fromiter(map(_word_bucket, words), np.int64, len(words)), minlength=WORD_BUCKETS)
        x[PATH_BUCKETS:-5] = counts / np.sqrt(counts @ counts)
    stops = sum(map(block.text.count, ".,;:!?"))
    x[-5:] = 1, np.log1p(len(words)) / 4, block.linked, min(1.0, stops / (len(words) + 1)), len(words) < 5
    return x


def _around(rng: random.Random, place: str, outer: tuple[str, ...], texts: list[str]) -> list[Block]:
    path, kinds = rng.choice(AROUND[place])
    blocks = []
    for _ in range(rng.choice((1, 1, 2, 3, 6))):
        *inner, kind = rng.choice(kinds).split()
        text = rng.choice(texts)
        if kind in ("link", "short"):
            text = " ".join(text.split()[: rng.randint(1, 4)])
        elif kind == "long":
            text = rng.choice(NOTICES)
        blocks.append(Block(_place(*outer, *path.split(), *inner), text, float(kind == "link")))
    return blocks


def training_page(rng: random.Random, texts: list[str]) -> tuple[list[Block], list[int]]:
    """A made-up page and the labels of its blocks, 1 for the article's."""
    base = ("html", "body", *rng.choice(("", "", "div", "div .wrapper", "div .container")).split())
    own = (*base, *rng.choice(ARTICLE_PATHS).split())
    blocks, labels = [], []

    def add(new: list[Block], label: int) -> None:
        blocks.extend(new)
        labels.extend([label] * len(new))

    for _ in range(rng.randint(0, 4)):
        add(_around(rng, "top", base, texts), 0)
    if rng.random() < 0.8:
        heading = " ".join(rng.choice(texts).split()[: rng.randint(2, 14)])
        add([Block(_place(*own, *rng.choice(("h1", "h1", "header h1", "h2")).split()), heading, 0.0)], 1)
    for _ in range(rng.choice((1, 2, 4, 8, 14))):
        text = rng.choice(texts)
        if rng.random() < 0.25:
            text = " ".join(text.split()[: rng.randint(1, 5)])
        add([Block(_place(*own, *rng.choice(ARTICLE_BLOCKS).split()), text, float(rng.random() < 0.05))], 1)
        if rng.random() < 0.08:
            add(_around(rng, "inside", own, texts), 0)
    for _ in range(rng.randint(0, 4)):
        add(_around(rng, "bottom", own if rng.random() < 0.2 else base, texts), 0)
    return blocks, labels


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class BlockLabeller:
    """A bidirectional LSTM with one logistic output per block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        size, h = PATH_BUCKETS + WORD_BUCKETS + 5, HIDDEN
        self.weights = {"out": rng.normal(0, 0.1, 2 * h + 1).astype(np.float32)}
        for way in ("forward", "backward"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.1, (size, 4 * h)).astype(np.float32)
            self.weights[f"{way}_state"] = rng.normal(0, 0.2, (h, 4 * h)).astype(np.float32)

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray, learning: bool = False):
        """States of one direction over ``x`` (page, place, feature); padding keeps the state as it is.

        For learning, what each step worked out is returned too.
        """
        pages, length, _ = x.shape
        h = c = np.zeros((pages, HIDDEN), dtype=np.float32)
        given, recurrent = x @ self.weights[f"{way}_in"], self.weights[f"{way}_state"]
        states, steps = np.zeros((pages, length, HIDDEN), dtype=np.float32), []
        for t in range(length) if way == "forward" else range(length - 1, -1, -1):
            z = given[:, t] + h @ recurrent
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            g, m = np.tanh(z[:, 3 * HIDDEN :]), mask[:, t, None]
            new_c = f * c + i * g
            squashed = np.tanh(new_c)
            if learning:
                steps.append((t, h, c, i, f, o, g, squashed, m))
            h, c = m * o * squashed + (1 - m) * h, m * new_c + (1 - m) * c
            states[:, t] = h
        return states, steps

    def _learn(self, way: str, x: np.ndarray, steps: list, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction, from the last step it read to the first."""
        recurrent = self.weights[f"{way}_state"]
        dh = dc = np.zeros((len(x), HIDDEN), dtype=np.float32)
        dz_all, d_state = np.zeros((*x.shape[:2], 4 * HIDDEN), dtype=np.float32), np.zeros_like(recurrent)
        for t, h, c, i, f, o, g, squashed, m in reversed(steps):
            dh = dh + error[:, t]
            inner = m * (dc + dh * o * (1 - squashed**2))
            parts = inner * g * i * (1 - i), inner * c * f * (1 - f), m * dh * squashed * o * (1 - o), inner * i * (1 - g**2)
            dz = np.concatenate(parts, axis=1)
            dz_all[:, t] = dz
            d_state += h.T @ dz
            dh, dc = (1 - m) * dh + dz @ recurrent.T, (1 - m) * dc + inner * f
        flat = x.reshape(-1, x.shape[2])
        return {f"{way}_in": flat.T @ dz_all.reshape(len(flat), -1), f"{way}_state": d_state}

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(way, x, mask)[0] for way in ("forward", "backward")], axis=2)
        return _sigmoid(both @ self.weights["out"][:-1] + self.weights["out"][-1])

    def fit(self, pages: list[tuple[list[Block], list[int]]], rounds: int = 6, rate: float = 0.01, batch: int = 30) -> BlockLabeller:
        """Adam over batches of pages, each with pages of like length."""
        ready = sorted(((np.stack([block_vector(b) for b in blocks]), labels) for blocks, labels in pages), key=lambda p: len(p[1]))
        batches = [ready[i : i + batch] for i in range(0, len(ready), batch)]
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        rng, step = random.Random(1), 0
        for _ in range(rounds):
            rng.shuffle(batches)
            for chosen in batches:
                x, mask = padded([p[0] for p in chosen])
                y = np.zeros(mask.shape, dtype=np.float32)
                for row, (_, labels) in enumerate(chosen):
                    y[row, : len(labels)] = labels
                (ahead, a), (back, b) = self._read("forward", x, mask, True), self._read("backward", x, mask, True)
                both = np.concatenate([ahead, back], axis=2)
                p = _sigmoid(both @ self.weights["out"][:-1] + self.weights["out"][-1])
                error = (p - y) * mask / mask.sum()
                spread = error[:, :, None] * self.weights["out"][:-1]
                slopes = {"out": np.append(np.einsum("bt,bth->h", error, both), error.sum())}
                slopes |= self._learn("forward", x, a, spread[:, :, :HIDDEN]) | self._learn("backward", x, b, spread[:, :, HIDDEN:])
                step += 1
                for name, slope in slopes.items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope**2 - square)
                    move = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
                    self.weights[name] -= (rate * move).astype(np.float32)
        return self

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which blocks belong to the article."""
        found: list[np.ndarray] = [np.zeros(0, dtype=bool)] * len(pages)
        waiting: list[int] = []
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        for place, i in enumerate(order):
            waiting.append(i)
            following = len(pages[order[place + 1]]) if place + 1 < len(order) else BATCH_BLOCKS
            if (len(waiting) + 1) * following > BATCH_BLOCKS:
                x, mask = padded([np.stack([block_vector(b) for b in pages[j]]) for j in waiting])
                for j, p in zip(waiting, self.probabilities(x, mask)):
                    found[j] = p[: len(pages[j])] > 0.5
                waiting = []
        return found


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array (page, place, feature), and 1 where a block is."""
    length = max(map(len, pages))
    x, mask = np.zeros((len(pages), length, pages[0].shape[1]), dtype=np.float32), np.zeros((len(pages), length), dtype=np.float32)
    for row, page in enumerate(pages):
        x[row, : len(page)], mask[row, : len(page)] = page, 1
    return x, mask


def _block_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``place, text``: the longer block texts of whole pages, each with a random place in the order of all."""
    for batch in batches:
        for page in batch.column(0):
            html = page.as_py()
            name = crc32(html.encode())
            texts = [(crc32(f"{name} {n}".encode()), b.text[:TEXT_CHARACTERS]) for n, b in enumerate(html_blocks(html)) if len(b.text.split()) > 3]
            yield pa.RecordBatch.from_arrays([pa.array([t[i] for t in texts], kind) for i, kind in enumerate((pa.int64(), pa.string()))], names=["place", "text"])


def fit_labeller(pages: DataFrame, html: str = "html", sample: int = SAMPLE_PAGES, made: int = TRAINING_PAGES) -> BlockLabeller:
    """A labeller trained on made-up pages with texts from about ``sample`` of ``pages``; equal pages count once."""
    chosen = sample_about(pages.where(F.length(html) > 0).select(html), html, sample).distinct()
    found = chosen.mapInArrow(_block_texts, "place long, text string").orderBy("place", "text").limit(SAMPLE_TEXTS)
    texts = [row["text"] for row in found.collect()] or NOTICES
    rng = random.Random(4)
    return BlockLabeller().fit([training_page(rng, texts) for _ in range(made)])


def main_texts(pages: DataFrame, labeller: BlockLabeller, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per row of ``pages``: ``key, url, text, n_chars``.

    ``text`` joins the article's blocks by line feeds; it is empty, not null, for null and
    empty pages and for pages without an article.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                blocks = [html_blocks(page.as_py()) for page in part.column(2)]
                texts = ["\n".join(b.text for b, own in zip(page, chosen) if own) for page, chosen in zip(blocks, labeller.label(blocks))]
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[key, url, "text", "n_chars"])

    kind = pages.schema[key].dataType.simpleString()
    return pages.select(key, url, html).mapInArrow(extract, f"`{key}` {kind}, `{url}` string, text string, n_chars long")
