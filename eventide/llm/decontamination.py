"""Benchmark decontamination by q-gram counting and banded alignment.

A benchmark item of m characters leaks into a document if some region of it
turns into the item with at most k = rate * m edits. Every edit destroys at
most q of the m - q + 1 q-grams, so such a region shares at least
m - q + 1 - k * q of them, on diagonals (position in the text minus position
in the item) at most k apart from each other's middle. Shared q-grams are
counted in overlapping bands of diagonals; bands that reach the bound are
aligned within the band.

Texts are compared as UTF-8 bytes with A-Z lower-cased and each run of white
space turned into one space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.row_ids import with_own_ids
from eventide.llm.text_arrays import BYTE_VALUES, PIECE_BYTES, powers
from eventide.plans.tables import table

GRAM = 12
MAX_EDIT_RATE = 0.05
#: Shorter items must occur exactly.
MIN_CHARS = 30
BLOCK_BYTES = 8 << 20


def normalised(text: str | None) -> bytes:
    return b" ".join((text or "").encode().lower().split())


def gram_hashes(data: np.ndarray, q: int) -> np.ndarray:
    if len(data) < q:
        return np.zeros(0, np.uint64)
    up, down = powers(len(data) + 1, 3)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return (sums[q:] - sums[:-q]) * down[: len(data) - q + 1]


def aligned_edits(item: bytes, text: bytes, first_diagonal: int, last_diagonal: int, max_edits: int) -> tuple[int, int] | None:
    """(edits, end in text) of the best alignment of the whole item with some
    part of the text, on the given diagonals only; None above ``max_edits``."""
    width = last_diagonal - first_diagonal + 1
    target = np.frombuffer(text, np.uint8)
    steps = np.arange(width)
    far = max_edits + 1
    row = np.where((first_diagonal + steps >= 0) & (first_diagonal + steps <= len(target)), 0, far)  # a start anywhere is free
    for i, c in enumerate(item):
        at = i + first_diagonal + steps  # text position that is matched on each diagonal
        inside = (at >= 0) & (at < len(target))
        same = np.zeros(width, bool)
        same[inside] = target[at[inside]] == c
        new = np.minimum(np.where(inside, row + ~same, far), np.append(row[1:], far) + 1)
        new = np.where((at >= -1) & (at < len(target)), new, far)
        row = np.minimum(np.minimum.accumulate(new - steps) + steps, far)  # text characters that the item lacks
        if row.min() > max_edits:
            return None
    best = int(row.argmin())
    return int(row[best]), len(item) + first_diagonal + best


class Items:
    """A block of benchmark items with an index of their q-grams."""

    def __init__(self, rows: list[tuple[int, bytes]], q: int, max_edit_rate: float, min_chars: int):
        self.q, self.rows = q, [r for r in rows if len(r[1]) >= q]
        #: items without a q-gram, by their text
        self.whole: dict[bytes, list[int]] = {}
        for i, text in rows:
            if 0 < len(text) < q:
                self.whole.setdefault(text, []).append(i)
        rows = self.rows
        self.length = np.array([len(t) for _, t in rows], np.int64)
        self.edits = np.where(self.length < min_chars, 0, np.floor(self.length * max_edit_rate)).astype(np.int64)
        self.bound = np.maximum(self.length - q + 1 - self.edits * q, 1)
        grams = [gram_hashes(np.frombuffer(t, np.uint8), q) for _, t in rows]
        keys = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(rows)), [len(g) for g in grams])[order]
        self.at = np.concatenate([*[np.arange(len(g)) for g in grams], np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.present = np.zeros(1 << 22, bool)
        self.present[(self.keys >> np.uint64(42)).astype(np.int64)] = True

    def shared_grams(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of the q-grams that items have too, with the range of their entries in the index."""
        grams = gram_hashes(data, self.q)
        where = np.flatnonzero(self.present[(grams >> np.uint64(42)).astype(np.int32)])
        low, high = np.searchsorted(self.keys, grams[where], "left"), np.searchsorted(self.keys, grams[where], "right")
        real = high > low
        return where[real], low[real], high[real]

    def leaks(self, text: bytes, where: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item id, start, end, edits) of the best region of each item that
        leaks into a normalised text, given the text's shared q-grams."""
        n = high - low
        pair = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        item, diagonal = self.item[pair], np.repeat(where, n) - self.at[pair]
        best: dict[int, tuple[int, int, int]] = {}
        # bands of 4k + 2 diagonals that start every 2k + 1: any 2k + 1 neighbours lie in one of them
        half = 2 * self.edits[item] + 1
        cell = diagonal // half
        keys, counts = np.unique(np.stack([np.tile(item, 2), np.concatenate([cell, cell - 1])]), axis=1, return_counts=True)
        for i, first in (keys[:, counts >= self.bound[keys[0]]]).T.tolist():
            edits = int(self.edits[i])
            most = best[i][0] - 1 if i in best else edits
            found = aligned_edits(self.rows[i][1], text, first * (2 * edits + 1), (first + 2) * (2 * edits + 1) - 1, most) if most >= 0 else None
            if found:
                best[i] = found[0], max(found[1] - len(self.rows[i][1]), 0), found[1]
        return [(self.rows[i][0], start, end, edits) for i, (edits, start, end) in sorted(best.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, q: int = GRAM, max_edit_rate: float = MAX_EDIT_RATE, min_chars: int = MIN_CHARS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document and benchmark item that leaks into it:
    doc_id, item_id, start, end, edits (positions in the normalised text).

    docs: doc_id, text; benchmark: item_id, text. Items shorter than
    ``min_chars`` normalised bytes must occur without an edit, and those shorter
    than ``q``, single words mostly, must be the whole text of a document. Empty
    items match nothing; repeated items give one row each. The items go to the tasks in blocks of about
    ``block_bytes``, with one pass over the documents for each block, so a
    large benchmark costs passes, not memory.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL")
    blocks = int((items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]) // block_bytes) + 1
    schema = "doc_id long, item_id long, start long, end long, edits int"

    def searched(block: int) -> DataFrame:
        rows = [(r.item_id, normalised(r.text)) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        sent = docs.sparkSession.sparkContext.broadcast(Items(rows, q, max_edit_rate, min_chars))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = sent.value
            for batch in batches:
                ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
                found = [(ids[i], *leak) for i, leak in _search(known, (normalised(t.as_py()) for t in texts))]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], ["doc_id", "item_id", "start", "end", "edits"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, map(searched, range(blocks)))


def _search(items: Items, texts: Iterable[bytes]) -> Iterator[tuple[int, tuple[int, int, int, int]]]:
    """(number of the text, leak) over normalised texts, about a megabyte at a time."""
    if not items.rows and not items.whole:
        return
    waiting: list[tuple[int, bytes]] = []
    for text in enumerate(texts):
        waiting.append(text)
        if len(text[1]) > PIECE_BYTES or len(waiting) == 256:
            yield from _search_joined(items, waiting)
            waiting = []
    yield from _search_joined(items, waiting)


def _search_joined(items: Items, texts: list[tuple[int, bytes]]) -> Iterator[tuple[int, tuple[int, int, int, int]]]:
    for k, text in texts:
        for item in items.whole.get(text, ()):
            yield k, (item, 0, len(text), 0)
    if not items.rows:
        return
    where, low, high = items.shared_grams(np.frombuffer(b"\0".join(t for _, t in texts), np.uint8))
    starts = np.cumsum([0, *(len(t) + 1 for _, t in texts)])
    first = np.searchsorted(where, starts)
    for k in np.flatnonzero(np.diff(first) >= items.bound.min()):
        part = slice(first[k], first[k + 1])
        for leak in items.leaks(texts[k][1], where[part] - starts[k], low[part], high[part]):
            yield texts[k][0], leak


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **parameters) -> DataFrame:
    """The rows of ``docs`` into which no benchmark item leaks, all columns kept."""
    return with_own_ids(docs, lambda rows: rows.join(find_leaks(rows, benchmark, **parameters).select("doc_id").distinct(), "doc_id", "left_anti"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
