"""Phrase counts and collocations against plain Python, and the promise of the summaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from lakeward.llm import collocations as col

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_counts(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts["und" if lang is None else lang][" ".join(words[i : i + size])] += 1
    return counts


def plain_collocations(counts, least, top):
    out = set()
    for lang, n in counts.items():
        several = {p: a for p, a in n.items() if a >= least and " " in p}
        held = lambda p, a: any(f" {p} " in f" {q} " and 100 * b >= 80 * a for q, b in several.items() if q.count(" ") > p.count(" "))
        ranked = []
        for phrase, a in several.items():
            words = phrase.split(" ")
            parts = [(n[" ".join(words[:k])], n[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (left, right) = min((2_000_000 * a // (x + y), k, (x, y)) for k, (x, y) in enumerate(parts))
            if not held(phrase, a):
                ranked.append((-score, -a, phrase.encode(), left, right))
        total = sum(c for p, c in n.items() if " " not in p)
        out |= {(lang, i, p.decode(), -a, x, y, total, -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:top], 1)}
    return out


def test_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(col, "CHUNK", 300)  # many texts are longer than a piece
    rng = random.Random(7)
    words = ["a", "B", "b", "é", "New", "york", "😀", "\x1c", "x\xa0y", "c", "d", "e"]
    text = lambda k: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", "\n", "  "]) for _ in range(k))
    rows = [(rng.choice(["en", "de", None]), text(rng.randint(0, 60))) for _ in range(300)]
    rows += [("en", None), ("", "a b " * 50), ("und", "a b c d " * 40), ("en", text(3_000)), ("en", "New York City. " * 40), *([rows[3]] * 30)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "lang string, text string, phrase string")
    phrases = col.frequent_phrases(docs, least=10)
    counts = plain_counts(rows)
    assert {(r.lang, r.phrase): r.n for r in phrases.filter("size > 0").collect()} == {(g, p): n for g, c in counts.items() for p, n in c.items() if n >= 10}
    assert {tuple(r) for r in col.collocations(phrases, top=40).collect()} == plain_collocations(counts, 10, 40)
    assert col.collocations(col.frequent_phrases(docs.limit(0))).count() == 0


def test_full_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(8)
    stream = np.concatenate([rng.integers(100, 1 << 32, 20_000), np.repeat(np.arange(100), 30), np.repeat(7, 5_000)]).astype(np.uint32)
    rng.shuffle(stream)
    summary = col.Summary(len(stream) // 30 + 1)
    for part in np.array_split(stream, 40):
        summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.capacity
    assert 0 < summary.error < 30
    assert set(range(100)) <= set(summary.frequent(30).tolist())
