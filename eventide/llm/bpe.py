"""Exact byte-pair encoding by dynamic programming over prefixes.

Byte-pair encoding splits every prefix of a word in exactly one way, so one
last token for each prefix describes the encodings of all of them. An
automaton over the vocabulary reports which tokens end at each position. Such
a token is the last one of its prefix if it stays whole beside the last token
of what precedes it, which only the merges along their common border decide.
Following the last tokens back from the end gives the ids, without replaying
the merges.

The vocabulary is a ``tokenizers`` file with merges, a word-end suffix,
byte-level characters and lower-casing normaliser, given by its path.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.tables import table

VOCABULARY = "word_bpe_49k.json"
#: Words, pieces and pairs of tokens that a task keeps of each; an entry takes about 200 bytes.
CACHED_WORDS = 200_000
SPACES = regex.compile(r"\s+")
_NEVER = 1 << 60


def byte_characters() -> list[str]:
    """The character by which byte-level vocabularies write each byte: itself
    if it prints, else the next free one from U+0100 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in prints else next(free)) for b in range(256)]


class Encoder:
    """Ids of texts under one vocabulary. Words are encoded once and kept, up
    to CACHED_WORDS at a time."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.tokens = [""] * (1 + max([*model["vocab"].values(), *(t["id"] for t in spec["added_tokens"])]))
        for text, i in model["vocab"].items():
            self.tokens[i] = text
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text, i in self.added.items():
            self.tokens[i] = text
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        self.characters = dict(enumerate(byte_characters()))
        vocabulary = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        #: (left id, right id) -> rank of their merge
        self.ranks = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a.removesuffix(self.end) + b if self.end and a.endswith(self.end) else a + b]) for rank, (a, b) in enumerate(pairs)}
        self.automaton = ahocorasick.Automaton()
        self.halves: dict[int, tuple[int, int]] = {}
        self.borders: tuple[dict, dict] = {}, {}
        for text, i in sorted(vocabulary.items(), key=lambda x: x[1]):
            units = self._units(text)
            merged, halves = self._merge([vocabulary[u] for u in self._unit_texts(units)])
            if merged == [i]:  # others never come out of the merges
                if halves:
                    self.halves[i] = halves
                self.automaton.add_word(units, (i, len(units)))
        self.automaton.make_automaton()
        #: whether two tokens stay whole side by side
        self.stays: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _units(self, text: str) -> str:
        """One character a symbol; the last symbol of a word is moved up by 0x1000."""
        if self.end and text.endswith(self.end):
            text = text.removesuffix(self.end)
            return text[:-1] + chr(ord(text[-1]) + 0x1000)
        return text

    def _unit_texts(self, units: str) -> list[str]:
        return [u if ord(u) < 0x1000 else chr(ord(u) - 0x1000) + self.end for u in units]

    def _merge(self, ids: list[int]) -> tuple[list[int], tuple[int, int] | None]:
        """What the merges make of symbols, and the last pair they joined. Used for vocabulary entries only."""
        last = None
        while len(ids) > 1:
            rank, k = min((self.ranks.get(pair, (_NEVER,))[0], k) for k, pair in enumerate(zip(ids, ids[1:])))
            if rank == _NEVER:
                break
            last = ids[k], ids[k + 1]
            ids = [*ids[:k], self.ranks[last][1], *ids[k + 2 :]]
        return ids, last

    def _border(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols that successively stand at the token's left (0) or right
        (1) end while it is merged, smallest first, each with the rank of the merge that ends it."""
        known = self.borders[side].get(token)
        if known is None:
            if token in self.halves:
                *inner, (half, _) = self._border(self.halves[token][side], side)
                known = [*inner, (half, self.ranks[self.halves[token]][0]), (token, _NEVER)]
            else:
                known = [(token, _NEVER)]
            self.borders[side][token] = known
        return known

    def _fits(self, left: int, right: int) -> bool:
        """Whether both tokens stay whole side by side: no merge across the
        border comes before the merges that change the symbols next to it."""
        a, b, ranks = iter(self._border(left, 1)), iter(self._border(right, 0)), self.ranks
        (x, x_ends), (y, y_ends) = next(a), next(b)
        while True:
            across = ranks.get((x, y))
            if across is not None and across[0] < x_ends and across[0] <= y_ends:
                return False
            if x_ends <= y_ends:
                if x_ends == _NEVER:
                    return True
                x, x_ends = next(a)
            else:
                y, y_ends = next(b)

    def word_ids(self, units: str) -> bytes:
        """Little-endian ids of one word, given as one character a symbol."""
        last: list[int | None] = [None] * (len(units) + 1)
        starts = last.copy()
        stays = self.stays
        for end, (token, length) in self.automaton.iter(units):
            end += 1
            if last[end] is None:
                start = end - length
                if start:
                    before = last[start]
                    if before is None:
                        continue
                    fits = stays.get((before, token))
                    if fits is None:
                        fits = stays[before, token] = self._fits(before, token)
                    if not fits:
                        continue
                last[end], starts[end] = token, start
        ids, at = [], len(units)
        while at:
            ids.append(last[at])
            at = starts[at]
        return pack(f"<{len(ids)}I", *reversed(ids))

    def _encode_word(self, word: str) -> bytes:
        """Ids of text without ASCII white space, piece by piece."""
        if word.isascii():
            word = word.lower()
            pieces = [word] if word.isalpha() else self.split.findall(word)
        else:
            word = SPACES.sub(" ", unicodedata.normalize("NFC", word)).replace("Σ", "σ").lower()
            pieces = self.split.findall(word)
        out = []
        for piece in pieces:
            ids = self.pieces.get(piece)
            if ids is None:
                text = piece if piece.isascii() and piece.isprintable() else "".join(map(self.characters.__getitem__, piece.encode()))
                ids = self.pieces[piece] = self.word_ids(self._units(text + self.end))
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str | None) -> bytes:
        """The whole text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        parts = self.added_pattern.split(text or "") if self.added and "<" in (text or "") else [text or ""]
        out = []
        for part in parts:
            if part in self.added:
                out.append(np.array([self.added[part]], "<u4").tobytes())
                continue
            words = part.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
            try:
                out.append(b"".join(map(self.words.__getitem__, words)))
                continue
            except KeyError:
                pass
            for cache in (self.words, self.pieces, self.stays):
                if len(cache) > CACHED_WORDS:
                    cache.clear()
            for w in words:
                known = self.words.get(w)
                if known is None:
                    known = self.words[w] = self._encode_word(w)
                out.append(known)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Tokens joined by spaces, as for a vocabulary file that names no decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(2)
def encoder(definition: str) -> Encoder:
    """One encoder for each vocabulary and Python process."""
    return Encoder(definition)


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, decoded): token ids of every whole text as little-endian
    unsigned 32-bit integers, and the text they decode to."""
    return _encoded(docs, vocabulary_path, id_col, text_col, "doc_id long, ids binary, decoded string", lambda ids, decoded: [pa.array(ids, pa.binary()), pa.array(decoded, pa.string())])


def encoding_digests(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every whole text."""

    def columns(ids: Iterable[bytes], decoded: Iterable[str]) -> list[pa.Array]:
        rows = [(len(i) // 4, hashlib.sha256(i).hexdigest(), hashlib.sha256(d.encode()).hexdigest()) for i, d in zip(ids, decoded)]
        return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))]

    return _encoded(docs, vocabulary_path, id_col, text_col, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", columns)


def _encoded(docs: DataFrame, vocabulary_path: str, id_col: str, text_col: str, schema: str, columns) -> DataFrame:
    with open(vocabulary_path, encoding="utf-8") as f:  # a vocabulary file is small; tasks get its text
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(definition.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 64):  # few texts at a time: decoded texts are longer than their input
                batch = whole.slice(at, 64)
                ids = [known.encode(t.as_py()) for t in batch.column("text")]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns(ids, map(known.decode, ids))], names)
        known.pieces.clear()  # the process lives on and may serve other work next; words are worth keeping
        known.stays.clear()

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document under the word-level vocabulary in TOKENIZER_DIR."""
    return encoding_digests(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
