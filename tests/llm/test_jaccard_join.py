"""The Jaccard join against a comparison of all pairs, on built texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from lakeward.llm import jaccard_join as jj


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    group = {i: i for i, _ in sets}
    changed = True
    linked = [(i, j) for i, a in sets for j, b in sets if i < j and a and 100 * len(a & b) >= 80 * len(a | b)]
    while changed:
        changed = False
        for i, j in linked:
            if group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    return group


def made_rows(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    rows = []
    for _ in range(45):
        base = rng.choices(vocabulary, k=rng.choice([1, 3, 5, 8, 12, 30, 90, 250])) + (passage if rng.random() < 0.3 else [])
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(int(len(base) * rng.choice([0, 0.01, 0.02, 0.03, 0.05]))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((rng.randrange(10**9), " ".join(copy[: len(copy) - rng.randint(0, len(copy) // 6)])))
    return [*rows, (-5, None), (-4, " \n"), (-3, None), rows[5], rows[5], (-2, rows[7][1].upper()), (None, rows[7][1])]


def test_equals_all_pairs(spark):
    for seed in range(3):
        rows = made_rows(seed)
        df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit("x")).repartition(4)
        expected = brute(rows)
        found = {r.doc: r.component for r in jj.similar_groups(df).collect()}
        assert {i: found.get(i, i) for i in expected} == expected


def test_sets_that_link_share_the_needed_keys():
    rng = np.random.default_rng(1)
    for size in [*range(1, 80), 150, 400, 1_000, 3_000]:
        for _ in range(6):
            one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            gone = int(rng.integers(0, size // 5 + 1))
            added = rng.integers(0, 2**63, int(rng.integers(0, size // 4 + 1))).astype(np.uint64)
            other = np.unique(np.r_[one[rng.permutation(len(one))[gone:]], added])
            frequent = np.unique(rng.choice(one, size // 2 + 1))
            rank = rng.permutation(len(frequent))
            if len(other) and jj.links(len(np.intersect1d(one, other)), len(one), len(other)):
                shared = np.intersect1d(jj.prefix_keys(one, frequent, rank), jj.prefix_keys(other, frequent, rank))
                assert len(shared) >= jj.needed_keys(min(len(one), len(other)))


def test_a_common_passage_makes_no_candidates_of_long_texts(spark):
    rng = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(3_000)) + " " + passage for _ in range(12)]
    rows = [*enumerate(texts), (20, texts[3] + " end")]
    found = jj.similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {(r.doc, r.component) for r in found} == {(3, 3), (20, 3)}


def test_an_empty_table(spark):
    assert jj.similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_many_copies_of_a_text_are_one_set_and_tie_nothing_else(spark):
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(12))
    texts = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(20)) + " " + passage for _ in range(3)]
    rows = [(3 * copy + k, text) for copy in range(40) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    keys = docs.selectExpr("doc_id", "CAST(text AS binary)").mapInArrow(
        jj._find_keys(1, spark.sparkContext.broadcast(np.zeros(0, np.uint64))), "part long, keys binary, sets binary"
    )
    assert all(p["needed"] <= 2 and p["needed"] > 0 for p in jj._shared_keys(keys.toArrow()).to_pylist())
    assert {(r.doc, r.component) for r in jj.similar_groups(docs).collect()} == {(i, i % 3) for i in range(120)}


def test_an_id_with_several_texts_ties_their_groups(spark):
    words = [[f"{name}{i}" for i in range(30)] for name in "abc"]
    rows = [(9, words[0]), (7, words[0] + ["end"]), (9, words[1]), (4, words[1]), (9, None), (5, words[2]), (6, words[2])]
    docs = spark.createDataFrame([(i, " ".join(w) if w else None) for i, w in rows], "doc_id long, text string").repartition(3)
    assert {(r.doc, r.component) for r in jj.similar_groups(docs).collect()} == {(9, 4), (7, 4), (4, 4), (5, 5), (6, 5)}
