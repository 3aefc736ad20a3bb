"""Passage and byte-string removal against direct versions over made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from eventide.llm import substring_dedup, suffix_dedup

SCHEMA = "doc_id long, text string, name string, n int"


def made_up_texts(seed):
    """Documents that share passages, with runs, periodic text, copies, nulls and odd white space."""
    r = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]
    text = lambda n: [r.choice(words) for _ in range(n)]
    passages = [text(n) for n in (49, 50, 51, 120, 300)] + [["la"] * 200, ["tick", "tock"] * 90, ["a", "b", "c"] * 60]
    rows = [None, "", " \t\n", "one", " ".join(["la"] * 130), "la la " * 80]
    for _ in range(60):
        parts = [w for _ in range(r.randint(1, 4)) for w in text(r.randint(0, 60)) + r.choice(passages)[r.randint(0, 3) :]]
        rows.append(r.choice([" ", "  ", "\n"]).join(parts))
    rows += rows[8:14] * 3
    r.shuffle(rows)
    return [(i * 3, t, "x", 1) for i, t in enumerate(rows)]


def words_kept(rows, window):
    owner, found = {}, {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        found[doc_id] = words, windows
        for w in windows:
            owner.setdefault(w, doc_id)
    for doc_id, (words, windows) in found.items():
        gone = {i + k for i, w in enumerate(windows) if owner[w] < doc_id for k in range(window)}
        kept = [w for i, w in enumerate(words) if i not in gone]
        yield doc_id, len(words), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest()


def bytes_kept(rows, length):
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    times = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for doc_id, t in texts.items():
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - length + 1):
            if times[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        yield doc_id, len(t), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()


@pytest.mark.parametrize("seed", [1, 2])
def test_removes_exactly_the_repeated_passages(spark, seed):
    rows = made_up_texts(seed)
    got = substring_dedup.removal_digests(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got)) == sorted(words_kept(rows, 50))


@pytest.mark.parametrize("seed", [3, 4])
def test_removes_exactly_the_repeated_byte_strings(spark, seed):
    rows = made_up_texts(seed)
    got = suffix_dedup.removal_digests(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got)) == sorted(bytes_kept(rows, 400))


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    """The made-up texts as if their ids were known, then with some ids missing and one id on two texts."""
    rows = made_up_texts(5)
    last = [i for i, *_ in rows[-12:]]
    given = {i: None for i in last} | {rows[9][0]: rows[8][0]}
    hidden = spark.createDataFrame([(given.get(i, i), *rest) for i, *rest in rows], SCHEMA).repartition(1)
    named = lambda found: sorted(((given.get(i, i), *rest) for i, *rest in found), key=str)
    copies = sorted(map(tuple, suffix_dedup.removal_digests(hidden).collect()), key=str)
    assert copies == named(bytes_kept(rows, 400))
    got = sorted(map(tuple, substring_dedup.removal_digests(hidden).collect()), key=str)
    assert len(got) == len(rows) and [g for g in got if g[0] is not None] == [e for e in named(words_kept(rows, 50)) if e[0] is not None]
    kept = substring_dedup.remove_repeats(hidden)
    assert kept.schema == hidden.schema and kept.where("doc_id is null").count() == sum(g[0] is None and (g[1] == 0 or g[2] < g[1]) for g in got)


def test_texts_keep_their_other_columns(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, "a  b " + passage, "first", 5), (2, f"c {passage} d", "second", 6), (3, passage, "gone", 7), (4, None, None, None)]
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [rows[0], (2, "c d", "second", 6), rows[3]]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert substring_dedup.removal_digests(empty).collect() == [] == suffix_dedup.removal_digests(empty).collect()
    assert substring_dedup.remove_repeats(empty).schema == empty.schema
