"""Byte-level encoding and token alignment against the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from eventide.llm import byte_bpe, token_alignment

# made-up texts: odd characters, long runs, strings that look like special tokens
ODD = [None, "", " ", "\n\n", "a" * 5000, "=" * 3001 + " ", " " * 700 + "x", "<|endoftext|></s><s><unk><0x41>", "don't  STOP'll 1234 ½\x1c\x85", "한국어 \U0001f600‍ é", "▁low_line ▁", "﻿\x00x"]
SCHEMA = "doc_id long, text string, ids string, block int, pairs string"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    texts = ODD + ["".join(r.choice("aeinrst ho'.,=é1\n") for _ in range(r.randint(1, 90))) for _ in range(300)]
    texts += texts[:20]
    return [(None if i == 5 else i // 2, t, "clash", 1, "clash") for i, t in enumerate(texts)]


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_ids_equal_those_of_the_library(spark, tmp_path, rows):
    with open(folder(byte_bpe.RANKS), "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    known = tiktoken.Encoding("known", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = known.encode_ordinary(text or "")
        expected[doc_id, len(ids), sha(" ".join(map(str, ids)).encode()), sha((text or "").encode())] += 1
    assert Counter(map(tuple, byte_bpe.encoded_documents(spark, write(spark, tmp_path, rows)).collect())) == expected


def test_tokens_stay_whole_where_merging_leaves_them():
    with open(folder(byte_bpe.RANKS), "rb") as f:
        encoder = byte_bpe.Encoder(byte_bpe.read_ranks(f.read()))
    r = random.Random(1)
    for _ in range(20000):
        left, right = r.choices(range(len(encoder.tokens)), k=2)
        assert encoder.stays(left, right) == (encoder.merge(encoder.tokens[left] + encoder.tokens[right]) == [left, right])


def token_bytes(model, i):
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


def brute_alignment(rows):
    first = Tokenizer.from_file(folder(token_alignment.VOCABULARY))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=folder(token_alignment.PIECES))
    byte = {c: b for b, c in enumerate(token_alignment.byte_characters())}
    docs, held = [], Counter()
    for doc_id, text, *_ in rows:
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, token_bytes(second, i)) for i in second.encode(text or "")]
        if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode():
            docs.append((doc_id, 0, 0, [], []))
            continue
        spans = []
        for side in (a, b):
            at = 0
            spans.append([(i, at, at := at + len(t)) for i, t in side])
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [[[i for i, s, e in side if lo <= s < hi] for side in spans] for lo, hi in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in spans[0] for j, s2, e2 in spans[1] if s < e2 and s2 < e]
        held.update(set(links))
        docs.append((doc_id, len(a), len(b), groups, links))
    top = defaultdict(int)
    for (i, _), n in held.items():
        top[i] = max(top[i], n)
    for doc_id, n_a, n_b, groups, links in docs:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield doc_id, n_a, n_b, len(groups), len(links), sum(held[l] == top[l[0]] for l in links), sum(held[l] for l in links), sha(text.encode()) if n_a else ""


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_alignment_equals_all_pairs_of_overlapping_tokens(spark, rows, block_bytes):
    rows = [r for r in rows if len(r[1] or "") < 1000]
    aligned = token_alignment.align(spark.createDataFrame(rows, SCHEMA), folder(token_alignment.VOCABULARY), folder(token_alignment.PIECES), block_bytes)
    found = token_alignment.weigh_links(aligned).collect()
    got = Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, sha(r.groups.encode()) if r.n_a else "") for r in found)
    assert got == Counter(brute_alignment(rows))


def test_alignment_of_a_folder(spark, tmp_path, rows):
    rows = rows[-60:]
    assert Counter(map(tuple, token_alignment.aligned_documents(spark, write(spark, tmp_path, rows)).collect())) == Counter(brute_alignment(rows))


def test_no_documents(spark, tmp_path):
    path = write(spark, tmp_path, [])
    assert byte_bpe.encoded_documents(spark, path).count() == 0
    assert token_alignment.aligned_documents(spark, path).count() == 0
