"""Passage deduplication against a table of all long strings, on built texts."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeward.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, removed int"


def brute(rows):
    """Kept bytes of each row by looking every long string up in one table."""
    first = {}
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    for i, t in texts:
        if i is not None:
            for a in range(len(t) - rp.LENGTH + 1):
                s = t[a : a + rp.LENGTH]
                first[s] = min(first.get(s, i), i)
    out = []
    for i, t in texts:
        gone = set()
        for a in range(len(t) - rp.LENGTH + 1):
            if i is not None and first[t[a : a + rp.LENGTH]] < i:
                gone.update(range(a, a + rp.LENGTH))
        out.append((i, bytes(c for a, c in enumerate(t) if a not in gone)))
    return out


def made_rows(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abé ") for _ in range(rng.randint(20, 90)))
    passages = [word() for _ in range(6)] + ["a" * 130, "x" * 50, "y" * 49]
    rows = [(i, "".join(rng.choice(passages) + word()[: rng.randint(0, 12)] for _ in range(rng.randint(0, 6))), 0) for i in range(-3, 40)]
    return [*rows, (None, passages[0], 1), (7, None, 1), (41, "", 1), rows[12], rows[12], (3, passages[1] * 2, 5)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = made_rows(seed)
    out = rp.remove_repeats(spark.createDataFrame(rows, SCHEMA).withColumnRenamed("removed", "extra"))
    got = [(r.doc_id, bytes(r.kept)) for r in out.collect()]
    order = lambda pair: (pair[0] is None, pair[0] or 0, pair[1])
    assert sorted(got, key=order) == sorted(brute(rows), key=order)


def test_columns_that_clash_or_are_never_null(spark):
    text = "shared text of more than fifty bytes, ending in the middle of an é"
    df = spark.createDataFrame([(1, text, 1), (2, text[:-1] + "è", 2)], SCHEMA).withColumns({"fixed": F.lit("x"), "kept": F.lit(1)})
    out = rp.remove_repeats(df, whole_characters=True)
    assert out.columns == ["doc_id", "fixed", "kept", "removed"]
    assert {(r.doc_id, r.fixed, bytes(r.kept)) for r in out.collect()} == {(1, "x", text.encode()), (2, "x", b"")}


def test_an_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert rp.remove_repeats(df).collect() == []


def test_blind_trie_orders_and_groups_keys():
    rng = random.Random(5)
    keys = [rng.getrandbits(rng.choice([3, 40, 144])) for _ in range(500)]
    trie = rp.BlindTrie()
    for at, key in enumerate(keys):
        trie.add(key, at)
    groups = [[keys[m] for m in members] for members in trie.ordered()]
    assert [g[0] for g in groups] == sorted(set(keys))
    assert all(len(set(g)) == 1 for g in groups)


def test_surroundings_sorted_in_slices_give_the_same_spans():
    rng = np.random.default_rng(5)
    shared, rows = rng.integers(97, 123, 90).astype(np.uint8).tobytes(), []
    for doc in range(40):
        text = rng.integers(97, 123, 30).astype(np.uint8).tobytes() + shared[doc % 7 :] + rng.integers(97, 123, 30).astype(np.uint8).tobytes()
        at, anchor, around = rp.anchors(text)
        own = np.zeros(len(at), rp.CONTEXT_ROW)
        own["anchor"], own["around"], own["doc"], own["at"], own["size"] = anchor & np.uint64(0xFFFFFFFF), around, doc, at, len(text)
        padded = np.frombuffer(bytes(rp.REACH) + text + bytes(rp.LENGTH), np.uint8)
        own["bytes"] = padded[at[:, None] + np.arange(rp.CONTEXT)]
        rows.append(own)
    rows = np.concatenate(rows)
    whole = rp.merge_spans(rp.context_spans(rows))
    assert len(whole) == 39
    assert (rp.merge_spans(rp.context_spans(rows, 5)) == whole).all()


def test_anchors_are_compared_a_few_at_a_time():
    rng = np.random.default_rng(7)
    texts = [rng.integers(97, 123, 100_000).astype(np.uint8).tobytes() for _ in range(160)]  # random letters
    batches = [pa.record_batch([pa.array([i]), pa.array([i]), pa.array([t])], names=["doc", "key", "text"]) for i, t in enumerate(texts)]
    rows = sum(len(rp.anchors(t)[0]) for t in texts) * rp.FIELDS.itemsize
    tracemalloc.start()
    try:
        for _ in rp._find_anchors(5)(iter(batches)):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 3.5 * rows
