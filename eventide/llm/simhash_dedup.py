"""Near-duplicate documents by SimHash fingerprints and covering hashing.

A fingerprint sums up a text's word shingles in 64 bits; similar texts differ
in few of them. Fingerprints are grouped by masked copies. The masks come
from a random linear map of the 64 bit positions to the non-zero vectors of
``max_bits + 1`` bits: for any ``max_bits`` differing positions some vector is
orthogonal to all of their images, and the mask of that vector hides them
all. So every pair within the radius meets in at least one group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventide.llm.components import connected_components
from eventide.llm.row_ids import with_own_ids
from eventide.plans.tables import table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the hash bits over all shingles, repeats included; zero if
    the text is null or has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    hashes = [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp) of each row, fp as a signed 64-bit number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, fp long")


def covering_masks(max_bits: int, seed: int = 7) -> list[int]:
    """2**(max_bits + 1) - 1 masks of 64 bits; for any max_bits positions at
    least one mask is zero at all of them."""
    images = np.random.default_rng(seed).permutation(np.resize(np.arange(1, 2 ** (max_bits + 1)), 64))
    kept = [[int(image & vector).bit_count() % 2 for image in images] for vector in range(1, 2 ** (max_bits + 1))]
    return [sum(bit << i for i, bit in enumerate(row)) for row in kept]


def _spanning_links(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within max_bits that connect whatever the group's links connect,
    fewer than there are fingerprints."""
    a, b, rest = [], [], fps
    while len(rest):
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            near = np.bitwise_count(rest ^ reached[0]) <= max_bits
            a.append(np.full(int(near.sum()), reached[0])), b.append(rest[near])
            reached, rest = np.concatenate([reached[1:], rest[near]]), rest[~near]
    return np.concatenate(a) if a else fps[:0], np.concatenate(b) if b else fps[:0]


def _links_in_groups(max_bits: int):
    """For batches sorted by group: links between fingerprints of one group.
    A group is compared once all of it has arrived; it takes 8 bytes a fingerprint."""

    def linked(group: np.ndarray, fp: np.ndarray) -> pd.DataFrame:
        found = []
        edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
        sizes = np.diff(edges)
        for step in (1, 2, 3):  # small groups, all at once
            i = np.flatnonzero(np.repeat(sizes <= 4, sizes)[:-step] & (group[step:] == group[:-step])) if len(fp) > step else edges[:0]
            i = i[np.bitwise_count(fp[i] ^ fp[i + step]) <= max_bits]
            found.append((fp[i], fp[i + step]))
        found += [_spanning_links(fp[edges[k] : edges[k + 1]], max_bits) for k in np.flatnonzero(sizes > 4)]
        return pd.DataFrame({"fp_a": np.concatenate([x for x, _ in found]).view(np.int64), "fp_b": np.concatenate([x for _, x in found]).view(np.int64)})

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for frame in frames:
            if not len(frame):
                continue
            last = int(np.searchsorted(frame["part"].to_numpy(), frame["part"].iloc[-1]))
            if last == 0 and waiting and waiting[-1]["part"].iloc[-1] == frame["part"].iloc[0]:
                waiting.append(frame)
                continue
            done = pd.concat([*waiting, frame.iloc[:last]])
            waiting = [frame.iloc[last:]]
            if len(done):
                yield linked(done["part"].to_numpy(), done["fp"].to_numpy().view(np.uint64))
        if waiting:
            done = pd.concat(waiting)
            yield linked(done["part"].to_numpy(), done["fp"].to_numpy().view(np.uint64))

    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint, component_id.

    Fingerprints that differ in at most ``max_bits`` bits are linked; the
    component is the smallest id reachable over links. Documents with equal
    fingerprints (exact copies, texts without words) count as one from the
    first grouping on, so a group of copies costs one row a table.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return with_own_ids(named, lambda rows: _groups(rows, shingle_words, max_bits), ("doc_id", "component_id"))


def _groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    prints = fingerprints(docs, shingle_words=shingle_words).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m - (m >> 63 << 64)).alias("mask")) for i, m in enumerate(covering_masks(max_bits))])
    # a group's number is a hash of table and masked bits; two groups under one number only cost comparisons
    grouped = distinct.select("fp", F.explode(masks).alias("m")).select(F.xxhash64("m.i", F.col("fp").bitwiseAND(F.col("m.mask"))).alias("part"), "fp")
    links = grouped.repartition("part").sortWithinPartitions("part").mapInPandas(_links_in_groups(max_bits), "fp_a long, fp_b long").distinct()
    a, b = distinct.toDF("fp_a", "a"), distinct.toDF("fp_b", "b")
    found = connected_components(links.join(a, "fp_a").join(b, "fp_b").select("a", "b"))
    classes = distinct.join(found, distinct.first_id == found.node, "left").select("fp", F.coalesce("component", "first_id").alias("component_id"))
    text = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return prints.join(classes, "fp").select("doc_id", text.alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, **parameters) -> DataFrame:
    """One row of ``docs`` for each group, all columns kept: the one with the
    smallest doc_id, and of rows that repeat it only one. Rows without an id stay if nothing else is in their group."""
    return with_own_ids(docs, lambda rows: rows.join(_groups(rows, **parameters).where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_groups(table(spark, data_dir, "documents"))
