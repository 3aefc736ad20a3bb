"""The tree of shared beginnings against one built in plain Python, on made-up chat turns."""

import hashlib
import random
from collections import defaultdict
from zlib import crc32

import pytest

from eventide.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, place string, x string, depth int"


def tree(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    rebuilt = {}
    for c, ts in own.items():
        h = crc32(str(c).encode()) % 6
        rebuilt[c] = tuple(own.get(c - c % 100, [])[:h] + ts[h:])
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(rebuilt):
        for d in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:d]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        below = [found[k] for k in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(b[6] for b in below)
        ends = ",".join(str(c) for c in members[node] if len(rebuilt[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found[node] = (members[node][0], len(node), parent, len(members[node]), len(below), sum(b[5] for b in below) or 1, saved, hashlib.sha256(ends.encode()).hexdigest())
    return sorted(found.values(), key=repr)


def made_up(r, convs):
    rows = []
    for c in convs:
        for t in range(r.choice([1, 2, 3, 5, 8, 12])):
            rows.append((c, t, r.choice(["user", "assistant", None]), r.choice(["", None, "Hi", "é\U0001f600", "x" * 5000, "Hi"]), "clash", None, 7))
    return rows


@pytest.mark.parametrize("span", [4096, 4])
def test_nodes_equal_a_tree_built_in_python(spark, tmp_path, monkeypatch, span):
    monkeypatch.setattr(conversation_trie, "SPAN", span)
    r = random.Random(span)
    rows = made_up(r, [*range(0, 60), *range(100, 130), *range(205, 230), 10**12])  # conversation 200 is missing
    rows += [(3, None, "user", "no number"), (None, 1, "user", "no conversation")]
    rows += [(7, 99, "user", "sent twice")] * 2 + [(400, t, "user", "long") for t in range(300)]
    rows = [(*row, "", "", 0)[:7] for row in rows]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/conversations.parquet")
    got = conversation_trie.shared_prefixes(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=repr) == tree(rows)


def test_no_conversations(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/conversations.parquet")
    assert conversation_trie.shared_prefixes(spark, str(tmp_path)).count() == 0
