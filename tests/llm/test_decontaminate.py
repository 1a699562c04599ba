"""Benchmark matching against a plain edit-distance table."""

import random

from pyspark.sql import functions as F

from lakeward.llm import decontaminate as dc


def least_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, x in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != x)))
        row = new
    return min(row)


def test_finds_exactly_the_items_within_the_budget():
    rng = random.Random(3)
    draw = lambda n: "".join(rng.choice("abcd ") for _ in range(n))
    items = [(i, dc.normalise(draw(rng.randint(20, 70)))) for i in range(8)]
    matcher = dc.Matcher(items, 0.1)
    for _ in range(150):
        _, item = rng.choice(items)
        noisy = list(item)
        for _ in range(rng.randint(0, 9)):
            noisy[rng.randrange(len(noisy))] = rng.choice(["", "a", "zz", "b"])
        text = dc.normalise(draw(30) + "".join(noisy) + draw(30) + item[: rng.randint(0, len(item))])
        expected = {i: e for i, t in items if (e := least_edits(t, text)) <= int(len(t) * 0.1)}
        assert {i: e for i, e, _ in matcher.hits(text)} == expected


def test_odd_rows_and_blocks(spark):
    passage = "A question, long enough to be told apart from the prose around it; who asked it?"
    items = spark.createDataFrame([(1, passage), (2, None), (3, " "), (4, passage), (None, "another one of these test questions")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "intro " + passage.upper() + " outro"), (2, None), (3, ""), (4, "clean text " * 5_000), (None, "x " + passage.replace("long", "lung"))],
        "doc_id long, text string",
    )
    for block_bytes in (10, 1_000_000):
        found = docs.withColumn("hits", dc.benchmark_hits(spark, F.col("text"), items, block_bytes=block_bytes)).collect()
        assert {r.doc_id: sorted((h.item_id, h.edits) for h in r.hits) for r in found} == {
            1: [(1, 0), (4, 0)], 2: [], 3: [], 4: [], None: [(1, 1), (4, 1)],
        }
    assert docs.select(F.size(dc.benchmark_hits(spark, F.col("text"), items.limit(0)))).distinct().collect()[0][0] == 0
