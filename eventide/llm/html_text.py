"""Main text of web pages by a recurrent block labeller.

A page becomes a sequence of blocks: the text between block-level tags, with
the path of tags, classes and ids above it. A bidirectional LSTM reads the
whole sequence, each block as hashed path tokens, hashed words and the look of
its text, and labels every block as main text or not, so what precedes and
follows a block counts.

The network is small and learns in the driver from page outlines drawn by
``outline``: layouts of articles among menus, notices, adverts, forms and
comments. Most name their containers in the usual way; in the others only
links, words and order tell the parts of a page apart. Tasks label their own pages.

Reading a page takes time in proportion to its length, whatever its tags.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.tables import table

ATTRIBUTES = r"""(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)?+)*+"""
TAG, PLAIN_TAG = (
    re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({attributes})(>?)", re.DOTALL) for attributes in (ATTRIBUTES, "[^>]*+")
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = set("script style template noscript svg iframe object textarea select button".split())
#: of these, the ones whose content is markup: without an end tag they don't take in the rest of the page
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|textarea|iframe)\b.*?(?:</\1\b[^>]*+(?:>|\Z)|\Z)|<(/?)(noscript|svg|object|select|button)(?=[\s/>])({ATTRIBUTES})(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
MARKUP_NAMES = set("noscript svg object select button".split())
UNQUOTED_END = re.compile(r"""=\s*[^\s"']+\Z""")
#: an opening tag ends an open element of these kinds
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

PATH_SIZE, WORD_SIZE, LOOKS, HIDDEN = 256, 64, 7, 12
BLOCKS_AT_ONCE = 20_000
BLOCK_SIZE = PATH_SIZE + WORD_SIZE + LOOKS


class Block(NamedTuple):
    """Text between block-level tags; bit ``path_bit(t)`` of ``path`` is set for
    each tag, class and id above it, and ``linked`` is the share of the text in links."""

    path: int
    linked: float
    text: str


@lru_cache(1 << 14)
def path_bit(token: str) -> int:
    return crc32(token.encode()) % PATH_SIZE


class OpenElements:
    """The elements around the reader's place. Each step takes time that doesn't depend on the depth."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, list[int]]] = []
        self.levels: dict[str, list[int]] = {}
        self.counts = [0] * PATH_SIZE
        self.path = 0

    def open(self, name: str, tokens: Iterable[str]) -> None:
        bits = [path_bit(t) for t in tokens]
        self.levels.setdefault(name, []).append(len(self.stack))
        self.stack.append((name, bits))
        for bit in bits:
            self.counts[bit] += 1
            self.path |= 1 << bit

    def close_last(self) -> None:
        name, bits = self.stack.pop()
        self.levels[name].pop()
        for bit in bits:
            self.counts[bit] -= 1
            if not self.counts[bit]:
                self.path &= ~(1 << bit)

    def close(self, name: str) -> None:
        """Ends the innermost element of this name and all inside it; an end tag without one does nothing."""
        if self.levels.get(name):
            level = self.levels[name][-1]
            while len(self.stack) > level:
                self.close_last()

    def last(self) -> str | None:
        return self.stack[-1][0] if self.stack else None


def closed_elements(html: str) -> dict[int, int]:
    """Where each element of MARKUP_NAMES ends, by the end of its opening tag.
    Elements without an end tag are missing; a self-closing svg ends with its tag."""
    ends, opened = {}, {name: [] for name in MARKUP_NAMES}
    for tag in MARKUP.finditer(html):
        if not tag[3]:
            continue
        name = tag[3].lower()
        if not tag[2]:
            if name == "svg" and tag[4].endswith("/") and not UNQUOTED_END.search(tag[4][-200:]):  # in <svg class=a/> the slash belongs to the value
                ends[tag.end()] = tag.end()
            else:
                opened[name].append(tag.end())
        elif opened[name]:
            ends[opened[name].pop()] = tag.end()
    return ends


def blocks(html: str) -> list[Block]:
    """Each block with text, in page order; character references decoded, white
    space inside a block made one space. A tag that the page's end cuts off is left out."""
    found: list[Block] = []
    parts: list[str] = []
    around = OpenElements()
    at = linked = 0
    pattern = TAG
    ends: dict[int, int] | None = None

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            found.append(Block(around.path, min(linked / len(text), 1.0), text))
        linked = 0

    while at < len(html):
        tag = pattern.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            parts.append(unescape(text) if "&" in text else text)
            if around.levels.get("a"):
                linked += len(parts[-1])
        if not tag:
            break
        if tag[2] and not tag[4]:  # no end: a quote may have hidden it, so from here on quotes don't count
            if pattern is PLAIN_TAG:
                break
            at, pattern = tag.start(), PLAIN_TAG
            continue
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br":
            parts.append(" ")
        elif tag[1]:
            if name not in INLINE:
                close()
            around.close(name)
        elif name in NO_TEXT:
            if name not in INLINE:
                close()
            if name in MARKUP_NAMES:
                ends = closed_elements(html) if ends is None else ends
                at = ends.get(at, at)
            else:
                end = re.compile(rf"</{name}\b[^>]*+(?:>|\Z)", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif name not in VOID:
            if name not in INLINE:
                close()
                while around.last() in INLINE or around.last() == "p" or around.last() in ENDS.get(name, ()):
                    around.close_last()
            words = {w for m in NAMES.finditer(tag[3]) for w in re.findall(r"[a-z]+", "".join(filter(None, m.groups())).lower())} if tag[3] else ()
            around.open(name, (name, *("." + w for w in words)))
        elif name not in INLINE:
            close()
    close()
    return found


@lru_cache(1 << 14)
def _path_row(path: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(path.to_bytes(PATH_SIZE // 8, "little"), np.uint8), bitorder="little").astype(np.float32)


def _word_row(block: Block) -> np.ndarray:
    """Shares of hashed words, whatever their case and marks, then how the text looks."""
    text, row = block.text, np.zeros(WORD_SIZE + LOOKS, np.float32)
    data = text.lower().encode()
    words = data.translate(None, b".,;:!?\"'()").split()
    n = max(len(words), 1)
    row[:WORD_SIZE] = np.bincount([crc32(w) % WORD_SIZE for w in words], minlength=WORD_SIZE)
    row[:WORD_SIZE] /= np.sqrt((row * row).sum() + 1e-9)
    commas, stops = text.count(","), text.count(". ")
    row[WORD_SIZE:] = min(np.log1p(n) / 4, 2), block.linked, text[-1] in ".!?:;…\"”»", min(8 * (commas + stops) / n, 2), n < 4, "©" in text, 1 - len(data.translate(None, b"0123456789")) / len(data)
    return row


class Labeller:
    """Weights of the network: for each direction input, recurrent and bias weights of the four gates; then the output's."""

    def __init__(self, seed: int = 1):
        r = np.random.default_rng(seed)
        self.w = {}
        for d in "fb":
            self.w |= {f"x{d}": r.normal(0, 0.1, (BLOCK_SIZE, 4 * HIDDEN)), f"h{d}": r.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)), f"g{d}": np.zeros(4 * HIDDEN)}
        self.w |= {"o": r.normal(0, 0.2, 2 * HIDDEN), "p": np.zeros(1)}
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    @staticmethod
    def _reversed(lengths: np.ndarray, steps: int) -> np.ndarray:
        """Index that turns every sequence round and leaves the padding."""
        t = np.arange(steps)[None]
        return np.where(t < lengths[:, None], lengths[:, None] - 1 - t, t)

    def gates(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the blocks put into the gates of both directions."""
        return x @ self.w["xf"] + self.w["gf"], x @ self.w["xb"] + self.w["gb"]

    def _run(self, x: np.ndarray, d: str, learning: bool) -> tuple[np.ndarray, list]:
        """Hidden states over (page, block, gate input), and what learning needs from each step."""
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        states, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(x.shape[1]):
            z = x[:, t] + h @ self.w["h" + d]
            gates = 1 / (1 + np.exp(-np.clip(z[:, : 3 * HIDDEN], -30, 30)))
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            g = np.tanh(z[:, 3 * HIDDEN :])
            before, c = c, f * c + i * g
            out = np.tanh(c)
            if learning:
                kept.append((h, before, i, f, o, g, out))
            states[:, t] = h = o * out
        return states, kept

    def forward(self, gates: tuple[np.ndarray, np.ndarray], lengths: np.ndarray, learning: bool = False) -> tuple[np.ndarray, tuple]:
        """Probability that each block is main text."""
        back = self._reversed(lengths, gates[0].shape[1])
        rows = np.arange(len(lengths))[:, None]
        forward, a = self._run(gates[0], "f", learning)
        backward, b = self._run(gates[1][rows, back], "b", learning)
        states = np.concatenate([forward, backward[rows, back]], axis=2)
        return 1 / (1 + np.exp(-np.clip(states @ self.w["o"] + self.w["p"], -30, 30))), (states, a, b, back, rows)

    def gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over all blocks."""
        p, (states, a, b, back, rows) = self.forward(self.gates(x), lengths, learning=True)
        inside = np.arange(x.shape[1])[None] < lengths[:, None]
        error = np.where(inside, p - labels, 0).astype(np.float32) / inside.sum()
        out = {"o": np.einsum("btk,bt->k", states, error), "p": error.sum(keepdims=True)[0]}
        down = error[..., None] * self.w["o"]
        for d, kept, towards, inputs in (("f", a, down[..., :HIDDEN], x), ("b", b, down[..., HIDDEN:][rows, back], x[rows, back])):
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            dz, dw = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(self.w["h" + d])
            for t in range(x.shape[1] - 1, -1, -1):
                h, before, i, f, o, g, c = kept[t]
                dh = dh + towards[:, t]
                dc = dc + dh * o * (1 - c * c)
                dz[:, t] = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * c * o * (1 - o), dc * i * (1 - g * g)])
                dw += h.T @ dz[:, t]
                dh, dc = dz[:, t] @ self.w["h" + d].T, dc * f
            out |= {"h" + d: dw, "g" + d: dz.sum(axis=(0, 1)), "x" + d: np.tensordot(inputs, dz, ([0, 1], [0, 1]))}
        return out

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, whether each of its blocks is main text. Pages of like
        length run together; a long page's blocks are encoded a part at a time."""
        result: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        while order:
            steps = len(pages[order[-1]])
            group = order[-max(1, BLOCKS_AT_ONCE // steps) :]
            del order[-len(group) :]
            parts = [self.gates(encoded([pages[i][at : at + BLOCKS_AT_ONCE] for i in group])) for at in range(0, steps, BLOCKS_AT_ONCE)]
            gates = tuple(np.concatenate(direction, axis=1) for direction in zip(*parts))
            for i, row in zip(group, self.forward(gates, np.array([len(pages[i]) for i in group]))[0]):
                result[i] = row[: len(pages[i])] >= 0.5
        return result


def encoded(pages: list[list[Block]]) -> np.ndarray:
    """The network's input, shorter pages padded with zeros."""
    x = np.zeros((len(pages), max(map(len, pages)), BLOCK_SIZE), np.float32)
    for row, page in zip(x, pages):
        for t, block in enumerate(page):
            row[t, :PATH_SIZE], row[t, PATH_SIZE:] = _path_row(block.path), _word_row(block)
    return x


#: Containers by the common names of their tags, classes and ids.
ARTICLES = ["article", "main", "main article", "div .content", "div .post", "div .article", "div .entry .content", "section .article .body", "div .main .content", "div .story", "div .text"]
WRAPPERS = ["", "", "div", "div .page", "div .wrapper", "div .container", "section"]
OTHERS = ["nav ul li a", "nav", "nav div a", "header", "header div", "footer", "footer p", "footer div", "aside", "aside p", "form", "form p", "form label", "div .ad", "div .ads", "div .advert", "div .banner", "div .promo", "div .sponsored", "div .sidebar p", "div .sidebar ul li", "div .menu ul li a", "ul .menu li a", "div .navigation", "div .breadcrumb", "div .cookie .notice", "div .cookie p", "div .notice", "div .popup", "div .newsletter", "div .subscribe", "div .comments p", "div .comment", "section .comments div .comment p", "ul .comments li", "ol .comment .list li p", "div .related ul li a", "div .share", "div .social", "div .footer", "div .header", "div .login", "div .copyright"]
TEXTS = ["h1", "h2", "h3", "p", "p", "p", "p", "p", "p b", "p b", "ul li", "ol li", "blockquote", "blockquote p", "pre", "table tr td", "div p", "figure figcaption", "", "b p"]


#: Words of menus, footers and notices, and common words of running text, in some languages.
SIGNS = "home about contact us privacy policy terms login sign in up register search menu next previous more read share tweet print rss help faq jobs careers imprint sitemap subscribe newsletter cookies accept all rights reserved copyright advertisement sponsored related popular latest news archive categories tags back top follow startseite kontakt impressum datenschutz anmelden suche accueil mentions légales connexion recherche inicio contacto aviso legal buscar".split()
COMMON = "the of and to in a is that for it was on with as be at by this had not are but from or have an they which one were der die und das ist nicht von mit ein eine zu den auf le la les des et est une dans que pour qui el los las en un por con del se no es".split()


def outline(r: np.random.Generator) -> tuple[list[Block], list[int]]:
    """One made-up page for training: its blocks and their labels."""
    pick = lambda names: names[r.integers(len(names))]
    named = r.random() < 0.65
    own_names: dict[str, str] = {}  # of a page whose containers have no telling names
    page, labels = [], []

    def prose(most: int) -> str:
        n = int(r.integers(1, most))
        words = [pick(COMMON) if common else f"{n:x}" for common, n in zip(r.random(n) < 0.4, r.integers(0, 1 << 24, n).tolist())]
        text = " ".join(w + ("," if c < 0.07 else ". " + pick(COMMON).capitalize() if c > 0.93 else "") for w, c in zip(words, r.random(n)))
        return text[0].upper() + text[1:] + ("." if r.random() < 0.9 else "")

    def sign() -> str:
        words = [pick(SIGNS) if known else f"{n:x}" for known, n in zip(r.random(4) < 0.6, r.integers(0, 1 << 24, r.integers(1, 5)).tolist())]
        return " ".join(words).capitalize() if r.random() < 0.5 else " ".join(words).title()

    def footer() -> str:
        return f"{pick(['©', '© 2020', 'Copyright ©', 'Copyright 2019'])} {sign()} {pick(['', 'All rights reserved.', 'Privacy policy Terms'])}".strip()

    def junk() -> str:
        """Lists, one word over and over, or text among marks."""
        words = [f"{n:x}" for n in r.integers(0, 1 << 24, r.integers(2, 60)).tolist()]
        return pick([" | ".join(words), " ".join(words[:1] * len(words)), " ".join([pick(COMMON)] * len(words)), " ".join(w + pick(["", " #", " $$", " 12", ","]) for w in words), sign()])

    def unnamed(container: str) -> str:
        if container not in own_names:
            own_names[container] = pick(["div", "div", "section", "table tr td", f"div .{''.join(map(chr, r.integers(97, 123, 4)))}"])
        return own_names[container]

    def add(path: str, text: str, linked: float, label: int) -> None:
        bits = {path_bit(t) for t in path.split()}
        page.append(Block(sum(1 << b for b in bits), linked, text))
        labels.append(label)

    def others(above: str, most: int) -> None:
        for _ in range(r.integers(0, most)):
            container = pick(OTHERS)
            look = r.random()
            path = f"{above} {container if named else unnamed(container) + pick(['', ' ul li', ' p', ' div'])}"
            for _ in range(r.integers(1, 9)):
                if look < 0.5:
                    add(path.removesuffix(" a"), sign(), float(r.random() < 0.95), 0)
                elif look < 0.65 or not named:  # without a name, other running text can't be told from the article's
                    add(path, footer() if r.random() < 0.6 else f"{sign()} | {sign()} | {sign()}", r.random(), 0)
                else:
                    add(path, prose(pick([6, 30])), float(r.random() < 0.1), 0)

    top = f"html body {pick(WRAPPERS)}"
    add("html head title", prose(12), 0, 0)
    others(top, 5)
    article = f"{top} {pick(ARTICLES) if named else unnamed('article')}"
    for _ in range(r.integers(1, 4)):
        if r.random() < 0.5:
            add(article + " h1", prose(12).rstrip("."), 0, 1)
        for _ in range(r.integers(1, 8)):
            path = f"{article} {pick(TEXTS)}"
            for _ in range(r.integers(1, 4)):
                odd = named and r.random() < 0.35  # a telling name outweighs how the text looks
                add(path, junk() if odd else prose(pick([4, 40, 120] if named else [12, 40, 120])), r.random() ** 6, 1)
        if r.random() < 0.4:
            others(article, 3)
    others(top, 5)
    return page, labels


@lru_cache(1)
def trained_labeller(steps: int = 500, pages: int = 900, batch: int = 24, seed: int = 3) -> Labeller:
    """A labeller trained on ``pages`` outlines; the same for the same arguments."""
    r, net = np.random.default_rng(seed), Labeller(seed)
    drawn = sorted((outline(r) for _ in range(pages)), key=lambda page: len(page[0]))
    batches = []
    for at in range(0, pages, batch):  # pages of like length go together
        x = encoded([page for page, _ in drawn[at : at + batch]])
        known = [labels for _, labels in drawn[at : at + batch]]
        batches.append((x, np.array([len(labels) for labels in known]), np.array([labels + [0] * (x.shape[1] - len(labels)) for labels in known], np.float32)))
    m, v = ({k: np.zeros_like(w) for k, w in net.w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        x, lengths, labels = batches[r.integers(len(batches))]
        for k, g in net.gradients(x, lengths, labels).items():
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
            net.w[k] -= np.float32(0.02 * (1 - 0.9 * step / steps)) * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-7)
    return net


def extract_text(pages: DataFrame, labeller: Labeller, id_col: str = "page_id") -> DataFrame:
    """One row per page: id, url, text, n_chars. The text joins the main blocks
    by one space; it is empty for a null or empty page and where no block is main text."""
    sent = pages.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                found = [blocks(h.as_py() or "") for h in batch.column("html")]
                texts = [" ".join(block.text for block, main in zip(page, kept) if main) for page, kept in zip(found, sent.value.label(found))]
                yield pa.RecordBatch.from_arrays([batch.column("id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [id_col, "url", "text", "n_chars"])

    return pages.select(F.col(id_col).alias("id"), "url", "html").mapInArrow(run, f"{id_col} long, url string, text string, n_chars long")


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(table(spark, data_dir, "pages"), trained_labeller())
