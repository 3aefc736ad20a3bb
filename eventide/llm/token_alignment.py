"""Alignment of the tokens that two tokenizers make of the same texts.

Both token sequences tile a text's bytes. All tokens of a block of texts are
sorted by start; a group ends where a token starts at or after everything
before it has ended, which is where tokens of both sides end together. Within
a group every stretch between two neighbouring token borders belongs to one
token of each side: these are the links.

How often each linked pair of ids occurs is counted over the whole corpus. A
block's texts share one list of pairs, so what is shuffled is a row per pair
and block, not one per link.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.bpe import byte_characters
from eventide.llm.byte_bpe import PATTERN, runs
from eventide.llm.text_arrays import PIECE_BYTES
from eventide.plans.tables import table
from eventide.session import scratch_path

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


class ByteLevel:
    """Ids and byte lengths under a byte-level ``tokenizers`` file whose ids follow the order of its merges."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        special, vocabulary = {t["content"] for t in spec["added_tokens"]}, spec["model"]["vocab"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        byte = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self.model = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(t) for t in ranks]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text after a space. Their bytes are always the text's."""
        return [self.model.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]


class Pieces:
    """Ids and bytes under a ``sentencepiece`` model."""

    def __init__(self, definition: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        written = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(written)]
        self.lengths = np.array([len(t) for t in self.tokens])

    def encode(self, texts: list[str]) -> list[np.ndarray | None]:
        """Ids of each text, None if their bytes are not a space and the text."""
        found = self.model.encode(texts, num_threads=1)
        same = [b"".join(map(self.tokens.__getitem__, ids)) == b" " + t.encode() for ids, t in zip(found, texts)]
        return [np.array(ids, np.int64) if fits else None for ids, fits in zip(found, same)]


@lru_cache(2)
def tokenizers(a: bytes, b: bytes) -> tuple[ByteLevel, Pieces, np.ndarray]:
    """Both tokenizers and every id in decimal, once for each Python process."""
    first, second = ByteLevel(a), Pieces(b)
    return first, second, np.array([str(i) for i in range(max(len(first.lengths), len(second.lengths)))], object)


def coalesce(a: np.ndarray, b: np.ndarray, a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups and links of two token sequences over the same bytes.

    Returns the tokens' order by start (places in ``a``, then ``b``), the group
    of each in that order, and for every link the places of its tokens in ``a`` and in ``b``.
    """
    ends = np.concatenate([np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b])])
    starts = ends - np.concatenate([a_lengths[a], b_lengths[b]])
    second = np.arange(len(ends)) >= len(a)
    order = np.lexsort((second, starts))
    starts, ends, second = starts[order], np.maximum.accumulate(ends[order]), second[order]
    opens = np.ones(len(order), bool)
    opens[1:] = starts[1:] >= ends[:-1]
    # one link for every stretch between borders: the tokens that started last on either side
    last = np.ones(len(order), bool)
    last[:-1] = starts[1:] > starts[:-1]
    reached = np.cumsum(second)
    return order, np.cumsum(opens) - 1, (np.arange(len(order)) - reached)[last], (reached - 1)[last]


def written_groups(order: np.ndarray, group: np.ndarray, n_first: int, names: np.ndarray, bounds: np.ndarray) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``bounds`` are the texts' ends in ``order``."""
    second = order >= n_first
    sides = np.argsort(group * 2 + second, kind="stable")
    group, second = group[sides], second[sides]
    sign = np.full(len(order), ",", object)
    sign[1:][second[1:] > second[:-1]] = "|"
    sign[1:][group[1:] > group[:-1]] = ";"
    parts = np.empty(2 * len(order), object)
    parts[0::2], parts[1::2] = sign, names[sides]
    return ["".join(parts[2 * lo + 1 : 2 * hi].tolist()) for lo, hi in zip([0, *bounds[:-1]], bounds)]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values, pa.int32()))


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, pairs array<int>, times array<int>, pair_a array<int>, pair_b array<int>, pair_docs array<int>"


def align(docs: DataFrame, a_path: str, b_path: str, block_bytes: int = PIECE_BYTES) -> DataFrame:
    """One row per document with its tokens' groups and links.

    doc_id; n_a, n_b, n_groups, n_links; groups, as ``written_groups`` has
    them. Linked pairs of ids are places (``pairs``) in a list that the
    documents of one ``block`` share, each with how many ``times`` the document
    has it. The block's first document carries that list: ``pair_a``,
    ``pair_b`` and ``pair_docs``, the block's documents with the pair.

    a_path: a byte-level ``tokenizers`` file, applied to a space and the text.
    b_path: a ``sentencepiece`` model that adds this space itself. Texts that
    are null or empty, or that a model changes, have no tokens. A block holds
    about ``block_bytes`` of text.
    """
    models = []
    for path in (a_path, b_path):
        with open(path, "rb") as f:  # vocabulary files are small; tasks get their content
            models.append(f.read())
    models = docs.sparkSession.sparkContext.broadcast(tuple(models))
    names = [c.split()[0] for c in ALIGNED.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, decimal = tokenizers(*models.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, texts in runs(batch, "text", block_bytes):
                block += 1
                yield pa.RecordBatch.from_arrays(columns(part, [t or "" for t in texts], first, second, decimal, block), names)

    def columns(part: pa.RecordBatch, texts: list[str], first: ByteLevel, second: Pieces, decimal: np.ndarray, block: int) -> list[pa.Array]:
        none, rows = np.zeros(0, np.int64), len(texts)
        b = [none if ids is None or not t else ids for ids, t in zip(second.encode(texts), texts)]
        a = [ids.astype(np.int64) if len(other) else none for ids, other in zip(first.encode(texts), b)]
        n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a, b))
        a, b = np.concatenate(a), np.concatenate(b)
        order, group, link_a, link_b = coalesce(a, b, first.lengths, second.lengths)
        bounds = np.cumsum(n_a + n_b)
        doc = np.repeat(np.arange(rows), n_a)[link_a]
        last = np.concatenate([[-1], group])[bounds]  # the last group up to each text's end
        pairs, at = np.unique(a[link_a] * len(second.lengths) + b[link_b], return_inverse=True)
        held, times = np.unique(doc * max(len(pairs), 1) + at, return_counts=True)
        held_doc, held_pair = np.divmod(held, max(len(pairs), 1))
        lead = np.full(rows, len(pairs))
        pair_a, pair_b = np.divmod(pairs, len(second.lengths))
        found = written_groups(order, group, len(a), decimal[np.concatenate([a, b])[order]], bounds)
        ends = np.searchsorted(held_doc, np.arange(rows), "right")
        numbers = [n_a, n_b, np.diff(last, prepend=-1), np.bincount(doc, minlength=rows)]
        return [
            part.column("doc_id"), *[pa.array(n, pa.int64()) for n in numbers], pa.array(found, pa.string()), pa.array(np.full(rows, block), pa.int64()),
            _lists(held_pair, ends), _lists(times, ends), _lists(pair_a, lead), _lists(pair_b, lead), _lists(np.bincount(held_pair, minlength=len(pairs)), lead),
        ]

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, ALIGNED)


def _weighed(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """One block's documents with n_best and count_sum from its pairs' counts."""
    count, best = np.zeros((2, pairs.num_rows), np.int64)
    at = pairs["at"].to_numpy()
    count[at], best[at] = pairs["n"].to_numpy(), pairs["best"].to_numpy()
    held, times = (documents[c].combine_chunks() for c in ("pairs", "times"))
    doc, held, times = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy()), held.flatten().to_numpy(), times.flatten().to_numpy()
    sums = np.zeros((2, documents.num_rows), np.int64)
    for total, value in zip(sums, (best, count)):
        np.add.at(total, doc, value[held] * times)
    done = documents.drop_columns(["block", "pairs", "times"])
    return done.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with what the corpus says about each document's links.

    A pair of ids counts the documents that hold it linked. n_best: links whose
    count is the highest of their first id, ties included; count_sum: the counts
    of all links together. ``aligned`` needs the columns doc_id, block, and those
    of the pairs; others stay, and a document keeps its row whatever its doc_id.
    """
    path = scratch_path(aligned.sparkSession, "aligned")
    aligned.write.parquet(path)
    rows = aligned.sparkSession.read.schema(aligned.schema).parquet(path)
    listed = rows.select("block", F.posexplode(F.arrays_zip("pair_a", "pair_b", "pair_docs")).alias("at", "p")).select("block", "at", F.col("p.pair_a").alias("a"), F.col("p.pair_b").alias("b"), F.col("p.pair_docs").alias("docs"))
    counts = listed.groupBy("a", "b").agg(F.sum("docs").alias("n"))
    # an id has at most as many partners as the other vocabulary has ids
    counts = counts.withColumn("best", (F.col("n") == F.max("n").over(Window.partitionBy("a"))).cast("int"))
    pairs = listed.join(counts, ["a", "b"]).select(F.col("block").alias("of_block"), "at", "n", "best")
    documents = rows.drop("pair_a", "pair_b", "pair_docs")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name not in ("block", "pairs", "times"))
    return documents.groupBy("block").cogroup(pairs.groupBy("of_block")).applyInArrow(_weighed, f"{schema}, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's alignment between the byte-level vocabulary and the
    piece model in TOKENIZER_DIR: sizes, links and a digest of its groups
    (empty for a document without tokens)."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align(table(spark, data_dir, "documents"), os.path.join(folder, VOCABULARY), os.path.join(folder, PIECES))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    weighed = weigh_links(aligned.select("*", digest).drop("groups"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
