"""Fingerprint groups against all pairs, on made-up texts."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from eventide.llm.components import connected_components
from eventide.llm.simhash_dedup import covering_masks, keep_one_of_each_group, near_duplicate_groups


def direct_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(links, nodes):
    of = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


def test_groups_equal_those_of_all_pairs(spark):
    r = random.Random(5)
    texts = [None, "", "\t\n", "One", "one ", "A b c"]
    for _ in range(25):
        words = [f"w{r.randint(0, 500)}" for _ in range(r.randint(5, 400))]
        for _ in range(r.randint(1, 6)):
            texts.append(" ".join(words).upper() if r.random() < 0.2 else " ".join(words))
            words[r.randrange(len(words))] = "changed"
    rows = list(enumerate(texts))
    prints = {i: direct_fingerprint(t) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = smallest_reachable(links, prints)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, fp int, component string")
    got = {g.doc_id: (g.fingerprint, g.component_id) for g in near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", expected[i]) for i, _ in rows}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {k.doc_id for k in kept.collect()} == set(expected.values())
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_one_row_stays_of_rows_that_repeat_or_have_no_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in "abcd"]
    rows = [(5, texts[0]), (5, texts[0]), (7, texts[0]), (5, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (9, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    kept = keep_one_of_each_group(docs)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(5, texts[0]), (5, texts[1]), (None, texts[2]), (9, texts[3])], key=str)
    groups = sorted(((g.doc_id, g.component_id) for g in near_duplicate_groups(docs).collect()), key=str)
    assert groups == sorted([(5, 5), (5, 5), (7, 5), (5, 5), (None, 5), (None, None), (None, None), (9, 9)], key=str)


def test_some_mask_hides_any_four_bits():
    masks, r = covering_masks(4), np.random.default_rng(1)
    for _ in range(3000):
        differing = sum(1 << int(b) for b in r.choice(64, 4, replace=False))
        assert any(m & differing == 0 for m in masks)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)] + [(7, 7), (200, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}
