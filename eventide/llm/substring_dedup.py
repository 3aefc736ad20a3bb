"""Removal of repeated passages by recompression of word sequences.

Recompression shortens a sequence in rounds. Each round replaces every run of
equal symbols by one symbol, then every pair of neighbours whose names say
"opens" and "closes". A name is a hash of what it stands for, so all tasks
give equal runs and pairs the same name without a shared dictionary. Whether
a symbol forms depends only on its surroundings; each carries the range of
words that decide it. Equal passages therefore hold equal symbols inside,
except near their ends.

Every window of ``window`` words is filed under its highest symbol that
depends on nothing outside of it, named together with the CONTEXT words round its start. Equal windows are filed under equal names,
so only windows under names that several places share need comparing:

1. neighbouring windows under one symbol form a block; blocks of equal words
   are resolved whole by the smallest document that holds them;
2. under a name with differing blocks, single windows are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.row_ids import with_own_ids
from eventide.llm.text_arrays import Rolling, mix, pieces, word_hashes, words
from eventide.plans.tables import table

WINDOW = 50
ROUNDS = 3
CONTEXT = 4, 8
#: Documents with neighbouring ids whose equal passages share a row.
SPAN = 1024
_FAR = 1 << 40
_PAIR, _RUN = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


class Symbols:
    """Symbols of one round: name, first word, and the range [low, high) of
    words that decide them. ``opens_text`` and ``closes_text`` mark the outermost of each text."""

    def __init__(self, name, start, low, high, opens_text, closes_text):
        self.name, self.start, self.low, self.high, self.opens_text, self.closes_text = name, start, low, high, opens_text, closes_text

    @classmethod
    def words(cls, hashes: np.ndarray, first: np.ndarray) -> Symbols:
        at = np.arange(len(hashes))
        opens, closes = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
        full = first[1:] > first[:-1]
        opens[first[:-1][full]], closes[first[1:][full] - 1] = True, True
        return cls(hashes, at, at, at + 1, opens, closes)

    def _with_neighbours(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deciding ranges once the left or right neighbour matters; beyond a text's end nothing decides."""
        before, after = np.r_[-_FAR, self.low[:-1]], np.r_[self.high[1:], _FAR]
        return np.where(left, np.where(self.opens_text, -_FAR, before), self.low), np.where(right, np.where(self.closes_text, _FAR, after), self.high)

    def _joined(self, heads: np.ndarray, name: np.ndarray, low: np.ndarray, high: np.ndarray) -> Symbols:
        """Each symbol from one head to the next becomes one."""
        tails = np.r_[heads[1:], len(self.name)] - 1
        return Symbols(name, self.start[heads], low[heads], high[tails], self.opens_text[heads], self.closes_text[tails])

    def join_runs(self) -> Symbols:
        same = np.r_[False, self.name[1:] == self.name[:-1]] & ~self.opens_text
        heads = np.flatnonzero(~same)
        length = np.diff(np.r_[heads, len(same)])
        name = np.where(length > 1, mix(self.name[heads] * _RUN + length.astype(np.uint64)), self.name[heads])
        every = np.ones(len(same), bool)  # also a lone symbol is one only beside others
        return self._joined(heads, name, *self._with_neighbours(every, every))

    def join_pairs(self, round_: int) -> Symbols:
        opens = (self.name >> np.uint64(7 + round_)) & np.uint64(1) == 1
        second = np.r_[False, opens[:-1] & ~opens[1:]] & ~self.opens_text
        low, high = self._with_neighbours(~opens, opens)
        heads = np.flatnonzero(~second)
        pair = np.r_[second[1:], False][heads]
        name = self.name[heads]
        name[pair] = mix(name[pair] * _PAIR + self.name[heads[pair] + 1])
        return self._joined(heads, name, low, high)


def filed_windows(hashes: np.ndarray, first: np.ndarray, window: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of the texts whose words have these hashes: its first
    word, the name it is filed under, and where that symbol starts."""
    count = np.maximum(np.diff(first) - window + 1, 0)
    at = np.repeat(first[:-1] - np.cumsum(count) + count, count) + np.arange(count.sum())
    if not len(at):
        return at, np.zeros(0, np.uint64), at
    before, after = CONTEXT if window >= 2 * sum(CONTEXT) else (0, 1)
    levels = [Symbols.words(hashes, first)]
    for k in range(rounds):
        levels.append(levels[-1].join_runs().join_pairs(k))
    name, place, open_ = np.zeros(len(at), np.uint64), np.zeros(len(at), np.int64), np.arange(len(at))
    for level in reversed(levels):
        # deciding ranges are in order, so the symbols inside a window are neighbours
        low = np.maximum.accumulate(np.minimum(level.low, level.start - before))
        high = np.minimum.accumulate(np.maximum(level.high, level.start + after)[::-1])[::-1]
        a, b = np.searchsorted(low, at[open_], "left"), np.searchsorted(high, at[open_] + window, "right")
        held = b > a
        if held.any():
            chosen = _least_in_ranges(level.name, a[held], b[held])
            name[open_[held]], place[open_[held]] = level.name[chosen], level.start[chosen]
            open_ = open_[~held]
        if not len(open_):
            break
    return at, mix(name + Rolling(hashes, 3).ranges(place - before, place + after)), place


def _least_in_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Index of the smallest value in each range, the first of equals."""
    length = ends - starts
    best, result = np.arange(len(values)), np.zeros(len(starts), np.int64)
    span = 1
    while True:
        fits = (length >= span) & (length < 2 * span)
        a, b = best[starts[fits]], best[ends[fits] - span]
        result[fits] = np.where(values[b] < values[a], b, a)
        if 2 * span > length.max():
            return result
        ahead = np.r_[best[span:], np.full(span, best[-1])][: len(best)]
        best = np.where(values[ahead] < values[best], ahead, best)
        span *= 2


def _blocks(window: int):
    """Arrow rows (doc_id, name, c1, c2, start, n): n windows from word
    ``start`` on under one symbol; c1 and c2 are independent hashes of all their words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for low, high, data, offsets in pieces(batch, "text"):
                starts, ends, first = words(data, offsets)
                hashes = word_hashes(data, starts, ends)
                at, name, place = filed_windows(hashes, first, window)
                if not len(at):
                    continue
                heads = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (name[1:] != name[:-1]) | (at[1:] != at[:-1] + 1)])
                n = np.diff(np.r_[heads, len(at)])
                begin = at[heads]
                text = np.searchsorted(first, begin, "right") - 1
                content = [Rolling(hashes, seed).ranges(begin, begin + n + window - 1).view(np.int64) for seed in (1, 2)]
                # in a long run of one word every window is the same: neighbours of equal content become one row
                alike = np.flatnonzero(np.r_[True, (content[0][1:] != content[0][:-1]) | (content[1][1:] != content[1][:-1]) | (n[1:] != 1) | (n[:-1] != 1) | (begin[1:] != begin[:-1] + 1)])
                n = np.add.reduceat(n, alike)
                columns = [ids[low:high][text], name[heads].view(np.int64), *content, (begin - first[text]).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*(pa.array(c[alike]) for c in columns), pa.array(n.astype(np.int32))], ["doc_id", "name", "c1", "c2", "start", "n"])

    return run


def _single_windows(window: int):
    """Arrow rows (doc_id, h1, h2, start) of the windows listed with each text in ``blocks``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, listed = batch.column("doc_id").to_numpy(), batch.column("blocks")
            for low, high, data, offsets in pieces(batch, "text"):
                starts, ends, first = words(data, offsets)
                hashes = word_hashes(data, starts, ends)
                mine = listed[low:high]
                if mine.null_count == len(mine):
                    continue
                spans = mine.flatten()
                text = np.repeat(np.arange(high - low), pc.fill_null(mine.value_lengths(), 0).to_numpy())
                begin, n = spans.field("start").to_numpy().astype(np.int64), spans.field("n").to_numpy().astype(np.int64)
                at = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
                text = np.repeat(text, n)
                whole = at + first[text]
                h = [Rolling(hashes, seed).ranges(whole, whole + window).view(np.int64) for seed in (1, 2)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[low:high][text], *h, at.astype(np.int32))], ["doc_id", "h1", "h2", "start"])

    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, n): runs of n windows from word ``start`` on that also
    occur in a document with a smaller id. docs: doc_id, text, and any other columns."""
    blocks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_blocks(window), "doc_id long, name long, c1 long, c2 long, start int, n int")
    # names that more than one place has; a group of copies is one row a task before the shuffle
    shared = blocks.groupBy("name").agg(F.count("*").alias("places"), (F.min("c1") != F.max("c1")).alias("differ")).where("places > 1").select("name", "differ").checkpoint()
    known = blocks.join(shared, "name")  # between two plain shuffles, so Spark can split a very common name
    # a passage that very many documents hold is one row for each span of ids
    packed = known.groupBy("c1", "c2", F.floor(F.col("doc_id") / SPAN).alias("span")).agg(F.min("doc_id").alias("least"), F.collect_list(F.struct("doc_id", "start", "n", "differ")).alias("places")).checkpoint()
    owners = packed.groupBy("c1", "c2").agg(F.min("least").alias("owner"))
    owned = packed.join(owners, ["c1", "c2"]).select("owner", F.inline("places")).where("doc_id > owner or differ").select("doc_id", "start", "n", (F.col("doc_id") > F.col("owner")).alias("repeats"))
    open_blocks = owned.where("not repeats").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("blocks"))
    # a left join, as the texts meet their spans later: Spark then shuffles the texts once for both
    single = docs.join(open_blocks, "doc_id", "left").select("doc_id", "text", "blocks").mapInArrow(_single_windows(window), "doc_id long, h1 long, h2 long, start int")
    first = single.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last").drop("last")
    more = single.join(first, ["h1", "h2"]).where("doc_id > owner").select("doc_id", "start", F.lit(1).alias("n"))
    return owned.where("repeats").select("doc_id", "start", "n").unionAll(more)


def _kept_text(window: int, output):
    """Removes the words under the windows listed in ``repeated_spans``. ``output``
    makes the result from the input batch and (words, removed words, kept words joined by a space) of each row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                rows = []
                for text, spans in zip(batch.column("text"), batch.column("repeated_spans")):
                    found = (text.as_py() or "").encode().split()
                    kept = found
                    if spans.is_valid:
                        change = np.zeros(len(found) + 1, np.int64)
                        begin, n = spans.values.field("start").to_numpy(), spans.values.field("n").to_numpy()
                        np.add.at(change, begin, 1), np.add.at(change, begin + n + window - 1, -1)
                        kept = [found[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                    rows.append((len(found), len(found) - len(kept), b" ".join(kept)))
                yield output(batch, rows)

    return run


def _with_spans(docs: DataFrame, window: int) -> DataFrame:
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("repeated_spans"))
    return docs.join(spans, "doc_id", "left")


def removal_digests(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256.

    A word goes if a window over it also starts in a document with a smaller
    id. Documents without an id count as the last ones, and rows with the same id as one after the other. Texts shorter than a window lose nothing; null counts as empty.
    """

    def output(batch: pa.RecordBatch, rows: list) -> pa.RecordBatch:
        digests = [hashlib.sha256(kept).hexdigest() for _, _, kept in rows]
        counts = [pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *counts, pa.array(digests, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    return with_own_ids(docs.select("doc_id", "text"), lambda rows: _with_spans(rows.select("doc_id", "text"), window).mapInArrow(_kept_text(window, output), schema))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, all columns kept.
    Only texts that lose words change, then to the kept words joined by a space; texts that lose all their words go."""
    return with_own_ids(docs, lambda rows: _without_repeats(rows, window))


def _without_repeats(docs: DataFrame, window: int) -> DataFrame:
    names = docs.columns

    def output(batch: pa.RecordBatch, rows: list) -> pa.RecordBatch:
        texts = [kept.decode() if removed else text.as_py() for text, (_, removed, kept) in zip(batch.column("text"), rows)]
        columns = {name: batch.column(name) for name in names} | {"text": pa.array(texts, batch.column("text").type)}
        return pa.RecordBatch.from_arrays(list(columns.values()), names).filter(pa.array([n == 0 or removed < n for n, removed, _ in rows], pa.bool_()))

    return _with_spans(docs, window).select(*names, "repeated_spans").mapInArrow(_kept_text(window, output), docs.schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return removal_digests(table(spark, data_dir, "documents"))
