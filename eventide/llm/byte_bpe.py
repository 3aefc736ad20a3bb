"""Byte-level byte-pair encoding by reduction up a tree.

The encodings of two neighbouring strings determine that of the two together.
Strings are halved down to a few bytes; on the way up, two
encodings are joined by encoding a window around their border anew. The window
grows until the tokens at both of its edges stay whole beside their neighbours
outside. Merges depend on neighbours only, so then nothing outside can change.
Long runs without a split cost little more than their length, where repeating
the merges over the whole run would cost its square.

Decoding concatenates the tokens' bytes, so it needs no window.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text_arrays import PIECE_BYTES
from eventide.plans.tables import table

RANKS = "byte_bpe_50k.tiktoken"
#: How texts split into pieces that are encoded on their own, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a process keeps; an entry takes about 200 bytes.
KEPT = 300_000
#: Bytes of a string that is encoded by the definition, without halving it.
LEAF = 12
NEVER = 1 << 60


class Encoder:
    """Token ids of texts under ``ranks``, the id of every token's bytes; tokens of lower id merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        # the pattern's white space is Unicode's, without the separators U+001C to U+001F
        self.split = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.pieces: dict[str, bytes] = {}
        self.borders: tuple[dict, dict] = {}, {}

    def merge(self, data: bytes, below: int = NEVER) -> list[int]:
        """Ids by the definition: join the neighbours of least rank, the first
        of equals, until no two make a token of rank less than ``below``."""
        ranks, n = self.ranks, len(data)
        if n < 24:  # few enough to look through all pairs each time
            cuts = list(range(n + 1))
            pairs = [ranks.get(data[i : i + 2], NEVER) for i in range(n - 1)]
            while pairs and (least := min(pairs)) < below:
                i = pairs.index(least)
                del cuts[i + 1], pairs[i]
                if i < len(pairs):
                    pairs[i] = ranks.get(data[cuts[i] : cuts[i + 2]], NEVER)
                if i:
                    pairs[i - 1] = ranks.get(data[cuts[i - 1] : cuts[i + 1]], NEVER)
            return [ranks[data[i:j]] for i, j in zip(cuts, cuts[1:])]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(data[i : i + 2])) is not None]
        heapify(queue)

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (rank := ranks.get(data[i : after[after[i]]])) is not None:
                heappush(queue, (rank, i, after[after[i]]))

        while queue:
            rank, i, end = heappop(queue)
            if rank >= below:
                break
            j = after[i]
            if j < 0 or j >= n or after[j] != end:  # one of the two has merged since
                continue
            after[i], after[j] = end, -1
            if end < n:
                before[end] = i
            offer(i)
            offer(before[i])
        ids, i = [], 0
        while i < n:
            ids.append(ranks[data[i : after[i]]])
            i = after[i]
        return ids

    def border(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The symbols that follow each other at the token's left (0) or right
        (1) end while it is merged, each with the rank of the merge that ends it."""
        known = self.borders[side].get(token)
        if known is None:
            known = [(self.tokens[token], NEVER)]
            if len(self.tokens[token]) > 1:
                half = self.merge(self.tokens[token], token)[-side]  # all but the last merge leave two halves
                known = [*self.border(half, side)[:-1], (self.tokens[half], token), *known]
            self.borders[side][token] = known
        return known

    def stays(self, left: int, right: int) -> bool:
        """Whether the two tokens stay whole side by side: no merge across
        their border comes before those that change the symbols next to it."""
        a, b = self.borders[1].get(left) or self.border(left, 1), self.borders[0].get(right) or self.border(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.ranks.get(x + y, NEVER)
            if across < x_ends and across <= y_ends:
                return False
            if x_ends > y_ends:
                j += 1
            elif x_ends == NEVER:
                return True
            else:
                i += 1

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two strings together, given the encoding of each."""
        if not left or not right or self.stays(left[-1], right[0]):
            return left + right
        i = j = 1  # tokens of each side in the window
        while True:
            window = self.merge(b"".join(map(self.tokens.__getitem__, left[-i:] + right[:j])))
            left_holds = i >= len(left) or self.stays(left[-i - 1], window[0])
            right_holds = j >= len(right) or self.stays(window[-1], right[j])
            if left_holds and right_holds:
                return left[:-i] + window + right[j:]
            i, j = i if left_holds else min(2 * i, len(left)), j if right_holds else min(2 * j, len(right))

    def tree(self, data: bytes) -> list[int]:
        """The encoding of any bytes, from those of their halves."""
        if len(data) <= LEAF:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.tree(data[:half]), self.tree(data[half:]))

    def encode(self, text: str | None) -> bytes:
        """The whole text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        pieces = self.split.findall(text or "")
        try:
            return b"".join(map(self.pieces.__getitem__, pieces))
        except KeyError:
            pass
        if len(self.pieces) > KEPT:
            self.pieces.clear()
        out = []
        for piece in pieces:
            ids = self.pieces.get(piece)
            if ids is None:
                data = piece.encode()
                token = self.ranks.get(data)  # a piece that is a token is taken whole, even if merging never makes it
                ids = self.tree(data) if token is None else [token]
                ids = pack(f"<{len(ids)}I", *ids)
                if len(data) < 100:
                    self.pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(definition: bytes) -> dict[bytes, int]:
    """Ranks from the text of a file with a base64 token and its id in each line."""
    return {base64.b64decode(token): int(i) for token, i in map(bytes.split, definition.splitlines()) if token}


@lru_cache(2)
def encoder(definition: bytes, read: Callable[[bytes], dict[bytes, int]] = read_ranks) -> Encoder:
    """One encoder for each vocabulary and Python process."""
    return Encoder(read(definition))


def runs(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Parts of a batch with about ``most`` characters of text each, and their texts."""
    at, texts, size = 0, [], 0
    for i, value in enumerate(batch.column(column)):
        texts.append(value.as_py())
        size += len(texts[-1] or "")
        if size >= most or i + 1 == batch.num_rows:
            yield batch.slice(at, i + 1 - at), texts
            at, texts, size = i + 1, [], 0


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded): token ids of every whole text, and the bytes they stand for.

    A null or empty text has no ids. Rows are encoded one by one, so missing
    and repeated ids do no harm, and an empty table gives none.
    """
    with open(ranks_path, "rb") as f:  # a vocabulary file is small; tasks get its text
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(definition.value)
        for batch in batches:
            for part, texts in runs(batch, "text"):
                ids = [known.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(map(known.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document under the byte-level vocabulary in
    TOKENIZER_DIR, with digests of its ids in decimal and of the bytes they decode to."""
    encoded = encode_documents(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
