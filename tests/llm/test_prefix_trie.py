"""Prefix tries of built conversations against plain Python."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from lakeward.llm import prefix_trie


def plain(talks):
    members, below = defaultdict(list), defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[talks[conv][:depth]].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[n] for n in below[node])
        if node:
            below[node[:-1]].append(node)
    ends = lambda node: ",".join(str(c) for c in members[node] if len(talks[c]) == len(node))
    return {
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(below[n]), leaves[n], saved[n], hashlib.sha256(ends(n).encode()).hexdigest())
        for n, m in members.items()
    }


@pytest.mark.parametrize("block", [1, 3, 4])
def test_equals_plain_python(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "IDS_APART", 7)  # lists of ids are hashed in several pieces
    rng = random.Random(9)
    texts = ["yes", "no", "go on", "", "é  b\tc", "\n"]
    talks = {}
    for conv in range(150):  # made-up chats that branch off earlier ones at any turn
        start = talks[rng.randrange(conv)] if conv and rng.random() < 0.8 else ()
        talks[conv] = start[: rng.randint(0, len(start))] + tuple((rng.choice("ua"), rng.choice(texts)) for _ in range(rng.choice([0, 0, 1, 2, 9])))
    talks |= {conv: talks[5] + (("u", "again"),) * 30 for conv in range(150, 190)} | {-3: (), 200: (("u", "a"),), 201: (("ua", ""),)}
    rows = [(c, i, role or None, text or None, "x") for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "a", "x")], "conv_id long, turn int, role string, text string, node string")
    trie = prefix_trie.build(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"), block)
    assert sorted(map(tuple, trie.collect()), key=str) == sorted(plain(talks), key=str)


def test_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.build(none).count() == 0
    root = prefix_trie.build(none, spark.createDataFrame([(4,), (2,)], "conv_id long")).collect()
    assert [tuple(r) for r in root] == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]
