"""Removal of repeated byte strings by blockwise suffix sorting.

A string of ``length`` bytes repeats if two suffixes share that many bytes,
and such suffixes are neighbours in suffix order. The order is built one
bucket at a time, so a task holds one bucket's text:

1. The suffixes that start a full string are dealt into buckets by the
   smallest hashed GRAM-byte piece in their first ``length`` bytes. Equal
   strings share it. Neighbours in one bucket form a block; buckets with one
   block hold no repeat, and blocks of equal bytes repeat whole.
2. Of each different block in the remaining buckets one copy is sorted. The
   suffixes at a difference cover (residues whose differences give every
   number modulo PERIOD) are ranked first. Two suffixes that agree for PERIOD
   bytes reach cover positions after the same few steps, and their ranks there
   settle the tie, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.row_ids import with_own_ids
from eventide.llm.text_arrays import BYTE_VALUES, Rolling, pieces
from eventide.plans.tables import table

LENGTH = 400
GRAM = 48
PERIOD, COVER = 7, (0, 1, 3)
SORTED_BYTES = 2 << 20


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, in two passes over rows of that width."""
    n = len(values) - width + 1
    rows = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    rows[: len(values)] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _blocks(length: int):
    """Arrow rows (doc_id, name, c1, c2, start, n): n neighbouring suffixes of one bucket, from byte ``start`` on; c1 and c2 are independent hashes of all their strings' bytes."""
    low_bits = np.uint64((1 << 28) - 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for low, high, data, offsets in pieces(batch, "text"):
                count = np.maximum(np.diff(offsets) - length + 1, 0)
                if not count.any():
                    continue
                rolling = Rolling(BYTE_VALUES[data], 1)
                grams = (rolling.sums[GRAM:] - rolling.sums[:-GRAM]) * rolling.down[: len(data) - GRAM + 1]
                grams ^= grams >> np.uint64(31)
                grams *= np.uint64(0xD6E8FEB86659FD93)
                place = (sliding_least((grams & ~low_bits) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1) & low_bits).astype(np.int64)
                at = np.repeat(offsets[:-1] - np.cumsum(count) + count, count) + np.arange(count.sum())
                place = place[at]
                heads = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)])
                n, begin = np.diff(np.r_[heads, len(at)]), at[heads]
                text = np.searchsorted(offsets, begin, "right") - 1
                second = Rolling(BYTE_VALUES[data], 2)
                content = [r.ranges(begin, begin + n + length - 1).view(np.int64) for r in (rolling, second)]
                columns = [ids[low:high][text], grams[place[heads]].view(np.int64), *content, (begin - offsets[text]).astype(np.int64), n.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "name", "c1", "c2", "start", "n"])

    return run


def cover_ranks(data: np.ndarray, longest: int) -> np.ndarray:
    """Rank, by their first ``longest`` bytes at least, of the suffixes at cover positions; 0 beyond the end. Other positions hold nothing of use."""
    padded = np.concatenate([data.astype(np.int64) + 1, np.zeros(2 * PERIOD, np.int64)])
    at = np.flatnonzero(np.isin(np.arange(len(data)) % PERIOD, COVER))
    key = np.zeros(len(at), np.int64)
    for i in range(PERIOD):
        key = key * 257 + padded[at + i]
    ranks = np.zeros(len(data) + longest * 2 + PERIOD, np.int64)
    span = PERIOD
    while True:
        different, order = np.unique(key, return_inverse=True)
        ranks[at] = order + 1
        if span >= longest or len(different) == len(at):
            return ranks
        key = ranks[at] * (len(at) + 2) + ranks[at + span]
        span *= 2


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes at ``starts`` share ``length`` bytes with another one of them."""
    repeated = np.zeros(len(starts), bool)
    ranks, hashes = cover_ranks(data, length), [Rolling(BYTE_VALUES[data], seed).ranges(starts, starts + length) for seed in (1, 2)]
    head = np.zeros(len(starts), np.int64)
    for i in range(PERIOD):
        head = head * 256 + data[starts + i]
    residue = starts % PERIOD
    members = [np.flatnonzero(residue == r) for r in range(PERIOD)]
    for a in range(PERIOD):
        for b in range(a, PERIOD):
            steps = next(s for s in range(PERIOD) if (a + s) % PERIOD in COVER and (b + s) % PERIOD in COVER)
            both = members[a] if a == b else np.concatenate([members[a], members[b]])
            order = both[np.lexsort((ranks[starts[both] + steps], head[both]))]
            same = (hashes[0][order[1:]] == hashes[0][order[:-1]]) & (hashes[1][order[1:]] == hashes[1][order[:-1]])
            repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return repeated


def _sorted_buckets(length: int):
    """For rows (name, doc_id, start, n, bytes) sorted by name: (doc_id, start)
    of the repeated strings. Whole buckets are sorted together up to
    SORTED_BYTES; a larger bucket is sorted alone."""

    def found(rows: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
        n = np.array([r[3] for r in rows], np.int64)
        begin = np.cumsum([0, *(len(r[4]) for r in rows[:-1])])
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        repeated = repeated_starts(data, np.repeat(begin, n) + within, length)
        ids, starts = (np.repeat(np.array([r[k] for r in rows], np.int64), n) for k in (1, 2))
        return pa.RecordBatch.from_arrays([pa.array(ids[repeated]), pa.array((starts + within)[repeated])], ["doc_id", "start"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("name", "doc_id", "start", "n", "bytes"))):
                if size > SORTED_BYTES and row[0] != rows[-1][0]:
                    yield found(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield found(rows)

    return run


def _block_bytes(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("blocks").is_valid())
            for doc_id, text, listed in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("blocks").to_pylist()):
                data = text.as_py().encode()
                rows = [(b["name"], doc_id, b["start"], b["n"], data[b["start"] : b["start"] + b["n"] + length - 1]) for b in listed]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["name", "doc_id", "start", "n", "bytes"])

    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, n): runs of n strings of ``length`` bytes from byte ``start`` on that also start elsewhere."""
    blocks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_blocks(length), "doc_id long, name long, c1 long, c2 long, start long, n int")
    shared = blocks.groupBy("name").agg(F.count("*").alias("places"), (F.min("c1") != F.max("c1")).alias("differ")).where("places > 1").select("name", "differ")
    known = blocks.join(shared, "name").checkpoint()
    owners = known.groupBy("c1", "c2").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first"))
    first = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.start") == F.col("start"))
    found = known.join(owners, ["c1", "c2"]).select("doc_id", "start", "n", "name", (F.col("copies") > 1).alias("repeats"), (F.col("differ") & first).alias("open")).where("repeats or open")
    open_blocks = found.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("name", "start", "n")).alias("blocks"))
    # a left join, as the texts meet their spans later: Spark then shuffles the texts once for both
    buckets = docs.join(open_blocks, "doc_id", "left").select("doc_id", "text", "blocks").mapInArrow(_block_bytes(length), "name long, doc_id long, start long, n int, bytes binary")
    more = buckets.repartition("name").sortWithinPartitions("name").mapInArrow(_sorted_buckets(length), "doc_id long, start long")
    # a string that repeats one of a block of which only the first copy was sorted lies in that block's other copies too
    return found.where("repeats").select("doc_id", "start", "n").unionAll(more.select("doc_id", "start", F.lit(1).alias("n")))


def removal_digests(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    A byte goes if a string of ``length`` bytes over it also starts anywhere
    else, in the same text too; all copies go. Null counts as empty, and
    texts shorter than ``length`` lose nothing.
    """
    return with_own_ids(docs.select("doc_id", "text"), lambda rows: _digests(rows.select("doc_id", "text"), length))


def _digests(docs: DataFrame, length: int) -> DataFrame:

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("repeated_spans")):
                data = (text.as_py() or "").encode()
                if not spans.is_valid:
                    rows.append((len(data), 0, 0, hashlib.sha256(data).hexdigest()))
                    continue
                begin, n = spans.values.field("start").to_numpy(), spans.values.field("n").to_numpy()
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, begin, 1), np.add.at(change, begin + n + length - 1, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] > gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("repeated_spans"))
    return docs.join(spans, "doc_id", "left").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    return removal_digests(table(spark, data_dir, "documents"))
