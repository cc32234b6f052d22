"""Main text of web pages by a recurrent block labeller.

A page becomes the sequence of its text blocks.  Each block is read as hashed
vectors of its tag path (tags, classes, ids) and of its words, and a
bidirectional LSTM, which sees the whole page before and after it, says whether
the block belongs to the article.

The model is trained on a bounded number of the given pages.  Their labels come
from markup that speaks for itself (an ``article`` element, a ``nav``, a class
``comments``); made-up sections and renamed containers are added and markup is
hidden at random, so that the model also learns from words and neighbours.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from almanac.llm.texts import packed
from almanac.session import ship_library

# Comments, empty images, elements whose content is never text, other markup, tags.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|title|textarea|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<attributes>(?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+|[^<>]*)>",
    re.I | re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = set("a abbr acronym b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES_ITSELF = set("p li dt dd tr td th option".split())

# Markup that speaks for itself, for labels of training pages.
_OUTSIDE = set("nav footer aside form header menu sidebar ad ads advert advertisement sponsored promo banner "
               "cookie notice alert popup comments comment reply replies share social related newsletter subscribe "
               "breadcrumbs breadcrumb toolbar widget navigation login search copyright".split())
_INSIDE = set("article main content post entry story body-text".split())
_SECTIONS = ("aside.sidebar", "aside", "div.sidebar", "header", "div.header", "header.site-header", "div.menu",
             "ul.menu", "div.navigation", "form", "form.search", "form.newsletter", "div.cookie-notice", "div.notice",
             "div.alert", "div.popup", "section.comments", "div.comments", "div#comments", "div.comment", "ol.replies",
             "div.ad", "div.advert", "div.ads", "div.sponsored", "div.promo", "div.banner", "div.related", "div.share",
             "div.widget", "div.login", "div.breadcrumbs", "footer", "div.footer")
_ARTICLES = ("article", "article", "article", "main", "div.content", "div.post", "div.entry-content", "div#main",
             "section.story")
_PATH, _WORDS = 96, 32
N_FEATURES = _PATH + _WORDS + 5


class Block:
    __slots__ = ("path", "parts", "linked")

    def __init__(self, path: tuple[str, ...]) -> None:
        self.path, self.parts, self.linked = path, [], 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def blocks_of(page: str | None) -> list[tuple[tuple[str, ...], str, float]]:
    """A page's text blocks in order: tag path (with classes and ids), text
    with white space joined, share of it inside links."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    current, at, page = None, 0, page or ""
    links = 0

    def say(text: str) -> None:
        nonlocal current
        if text:
            if current is None:
                current = Block(tuple(name for _, names in stack for name in names))
                out.append(current)
            current.parts.append(html.unescape(text))
            current.linked += links and len(text)

    for token in _TOKEN.finditer(page):
        say(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            current = None
        if token["end"]:
            links = max(0, links - (tag == "a"))
            if tag not in _INLINE and any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag == "a":
            links = 1
        elif tag not in _INLINE and tag not in _VOID:
            if tag in _CLOSES_ITSELF and stack and stack[-1][0] == tag:
                stack.pop()
            names = [tag]
            if "=" in token["attributes"]:
                for name in _NAMES.finditer(token["attributes"]):
                    names += (name[2] or name[3] or name[4] or "").lower().split()
            stack.append((tag, tuple(names)))
    say(page[at:])
    return [(b.path, text, min(1.0, b.linked / max(len(text), 1))) for b in out if (text := b.text())]


def _hints(path: tuple[str, ...]) -> set[str]:
    return {part for name in path for part in (name, *re.split(r"[-_]+", name))}


_slots: dict[str, int] = {}


def _slot(name: str, n: int) -> int:
    if len(_slots) > 200_000:
        _slots.clear()
    got = _slots.get(name)
    if got is None:
        got = _slots[name] = zlib.crc32(name.encode())
    return got % n


def features(blocks: list[tuple[tuple[str, ...], str, float]], hidden: np.ndarray | None = None) -> np.ndarray:
    """One vector for each block; ``hidden`` blocks show no names of their path."""
    out = np.zeros((len(blocks), N_FEATURES), np.float32)
    for i, (path, text, linked) in enumerate(blocks):
        own = out[i]
        if hidden is None or not hidden[i]:
            for name in _hints(path):
                own[_slot("<" + name, _PATH)] = 1
        words = text.lower().split()
        own[_PATH:_PATH + _WORDS] = np.bincount([_slot(word, _WORDS) for word in words], minlength=_WORDS) / len(words)
        own[-5:] = (np.log1p(len(words)) / 4, linked, text[-1] in ".!?…\"”", i == 0, i == len(blocks) - 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Bidirectional LSTM with one score for each block."""

    def __init__(self, width: int = 16, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.width = width
        self.w = {k: rng.normal(0, 0.1, (N_FEATURES + width + 1, 4 * width)).astype(np.float32) for k in ("on", "back")}
        for w in self.w.values():
            w[-1, width:2 * width] = 1  # remember at first
        self.w["score"] = rng.normal(0, 0.1, 2 * width + 1).astype(np.float32)

    def run(self, w: np.ndarray, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """States after every step; x: steps, pages, features."""
        n, k = x.shape[1], self.width
        h, c = np.zeros((n, k), np.float32), np.zeros((n, k), np.float32)
        states, kept = np.zeros((len(x), n, k), np.float32), []
        fed = x @ w[:N_FEATURES] + w[-1]
        for t in range(len(x)):
            gates = fed[t] + h @ w[N_FEATURES:-1]
            ifo, g = _sigmoid(gates[:, :3 * k]), np.tanh(gates[:, 3 * k:])
            i, f, o = ifo[:, :k], ifo[:, k:2 * k], ifo[:, 2 * k:]
            new = f * c + i * g
            kept.append((h, c, i, f, o, g, new))
            on = real[t][:, None]
            c = np.where(on, new, c)
            h = np.where(on, o * np.tanh(new), h)
            states[t] = h
        return states, kept

    def forward(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
        on, kept = self.run(self.w["on"], x, real)
        back, kept_back = self.run(self.w["back"], x[::-1], real[::-1])
        both = np.concatenate([on, back[::-1]], 2)
        return _sigmoid(both @ self.w["score"][:-1] + self.w["score"][-1]), (both, kept, kept_back)

    def backward(self, w: np.ndarray, x: np.ndarray, real: np.ndarray, kept: list, d: np.ndarray) -> np.ndarray:
        k, out = self.width, np.zeros_like(w)
        dh, dc = np.zeros_like(kept[0][0]), np.zeros_like(kept[0][0])
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, new = kept[t]
            on = real[t][:, None]
            dh = dh + d[t]
            squashed = np.tanh(new)
            dn = np.where(on, dh * o * (1 - squashed ** 2) + dc, 0)
            gates = np.concatenate([dn * g * i * (1 - i), dn * c * f * (1 - f),
                                    np.where(on, dh * squashed * o * (1 - o), 0), dn * i * (1 - g ** 2)], 1)
            out[:N_FEATURES] += x[t].T @ gates
            out[N_FEATURES:-1] += h.T @ gates
            out[-1] += gates.sum(0)
            dh = np.where(on, gates @ w[N_FEATURES:-1].T, dh)
            dc = np.where(on, dn * f, dc)
        return out

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], steps: int = 260, seed: int = 13) -> None:
        rng, m, v = np.random.default_rng(seed), {}, {}
        for step in range(1, steps + 1):
            own = [pages[i] for i in rng.integers(len(pages), size=24)]
            x, real = padded([f for f, _ in own])
            labels, _ = padded([y[:, None] for _, y in own])
            y, (both, kept, kept_back) = self.forward(x, real)
            d = np.where(real, y - labels[:, :, 0], 0) / real.sum()
            ds = d[:, :, None] * self.w["score"][:-1]
            grads = {"on": self.backward(self.w["on"], x, real, kept, ds[:, :, :self.width]),
                     "back": self.backward(self.w["back"], x[::-1], real[::-1], kept_back, ds[::-1, :, self.width:]),
                     "score": np.concatenate([np.einsum("tn,tnk->k", d, both), [d.sum()]])}
            for k, g in grads.items():
                m[k] = 0.9 * m.get(k, 0) + 0.1 * g
                v[k] = 0.99 * v.get(k, 0) + 0.01 * g * g
                rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
                self.w[k] -= (rate * m[k] / (1 - 0.9 ** step) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = [i for i in np.argsort([len(p) for p in pages], kind="stable") if len(pages[i])]
        at = 0
        while at < len(order):
            size = max(1, min(128, 40_000 // max(1, len(pages[order[min(at + 127, len(order) - 1)]]))))
            own = order[at:at + size]
            y, _ = self.forward(*padded([pages[i] for i in own]))
            for j, i in enumerate(own):
                out[i] = y[:len(pages[i]), j] >= 0.5
            at += size
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Steps, pages, features; and which steps are real."""
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    real = np.zeros(x.shape[:2], bool)
    for i, page in enumerate(pages):
        x[:len(page), i], real[:len(page), i] = page, True
    return x, real


def training_page(page: str, texts: list[str], rng: np.random.Generator
                  ) -> tuple[np.ndarray, np.ndarray] | None:
    """A page with made-up sections and another article container, as block
    vectors and labels."""
    def element(kind: str, inside: str) -> str:
        tag, sign, name = re.match(r"(\w+)([.#]?)(.*)", kind).groups()
        return f"<{tag}{f' {dict(zip(".#", ("class", "id")))[sign]}={name}' if sign else ''}>{inside}</{tag}>"

    pieces = re.split(r"(<article\b[^>]*>.*?</article>|<body[^>]*>)", page, flags=re.S | re.I)
    for i, piece in enumerate(pieces):
        if piece[:8].lower() == "<article":
            pieces[i] = element(_ARTICLES[rng.integers(len(_ARTICLES))], re.sub(r"^<[^>]*>|</article>$", "", piece, flags=re.I))
        if i and rng.random() < 0.8:
            for kind in rng.choice(_SECTIONS, rng.integers(1, 4)):
                body = "".join(f"<p>{html.escape(texts[rng.integers(len(texts))][:rng.integers(10, 600)])}</p>"
                               for _ in range(rng.integers(1, 4)))
                pieces[i] += element(str(kind), body)
    blocks = blocks_of("".join(pieces))
    if not blocks:
        return None
    labels = []
    for path, _, _ in blocks:
        hints = _hints(path)
        labels.append(not hints & _OUTSIDE and bool(hints & _INSIDE))
    return features(blocks, rng.random(len(blocks)) < 0.05), np.array(labels, np.float32)


def train_labeller(pages: DataFrame, rows: int = 400, longest: int = 50_000, key: str = "page_id",
                   column: str = "html") -> BlockLabeller | None:
    """Fit on at most ``rows`` pages of up to ``longest`` characters, picked by
    a hash of their id; None if there are none."""
    usable = pages.where(F.length(column).between(1, longest))
    found = usable.orderBy(F.xxhash64(key), column).limit(rows).select(column).collect()
    texts = [text for page, in found for _, text, linked in blocks_of(page) if not linked]
    if not texts:
        return None
    rng = np.random.default_rng(17)
    made = [training_page(page, texts, rng) for page, in found for _ in range(2)]
    model = BlockLabeller()
    model.fit([page for page in made if page])
    return model


def extract_main_text(pages: DataFrame, model: BlockLabeller | None, column: str = "html") -> DataFrame:
    """Each page as ``row`` with its main ``text``: blocks labelled as article,
    character references decoded, joined by one space in page order.

    Null and empty pages, and pages without such blocks, give an empty text.
    Without a model all blocks are kept.
    """
    ship_library(pages.sparkSession)
    rows = packed(pages)
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                row = batch.column("row").slice(at, 512)
                found = [blocks_of(page.as_py()) for page in row.field(column)]
                if shared.value is None:
                    kept = [np.ones(len(blocks), bool) for blocks in found]
                else:
                    kept = shared.value.label([features(blocks) for blocks in found])
                texts = [" ".join(b[1] for b, keep in zip(blocks, own) if keep) for blocks, own in zip(found, kept)]
                yield pa.record_batch([row, pa.array(texts, pa.string())], ["row", "text"])

    return rows.mapInArrow(extract, f"row {rows.schema['row'].dataType.simpleString()}, text string")
