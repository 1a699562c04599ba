"""Text counts against plain Python, and rules learned from built rows."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lakeward.llm import quality_rules as qr


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "b", " ", "\n", "#", "é ", "\x1c", "\x0b", "a b a b a b ", "|"], k=rng.randint(0, 120))) for _ in range(300)]
    texts += [None, "", " \n ", "x " * 20_000, "one two three four five", "😀 " * 7]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    for r in qr.with_counts(df).collect():
        assert tuple(r.counts)[:5] == plain(texts[r.doc_id]), texts[r.doc_id]


def test_learns_the_rules_behind_the_labels(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        kind = i % 9
        words = [rng.choice("abcdefgh") * rng.randint(2, 9) for _ in range(40)]
        if kind == 0:
            words = [w + "%%" for w in words]
        elif kind == 1:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(kind > 1)))
    rows += [(900, None, None), (901, "", 1), (None, "a", 0), (5, rows[5][1], rows[5][2])]
    df = qr.with_counts(spark.createDataFrame(rows, "doc_id long, text string, good int"))
    rules = qr.learn(df, "counts", "good", "doc_id")
    out = df.withColumn("kept", rules.accepts(F.col("counts"))).filter("doc_id < 900").collect()
    assert 1 <= len(rules.rules) <= 8
    assert sum(r.kept == bool(r.good) for r in out) >= 0.98 * len(out)


def test_a_weak_broad_rule_does_not_hide_a_narrow_one(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3_000):  # short texts are bad a little more often; those full of symbols always are
        symbols, short = i % 50 == 0, rng.random() < 0.5
        words = ["word" + "%%%" * symbols for _ in range(rng.randint(20, 40) if short else rng.randint(60, 90))]
        rows.append((i, " ".join(words), int(not (symbols or rng.random() < (0.3 if short else 0.02)))))
    df = qr.with_counts(spark.createDataFrame(rows, "doc_id long, text string, good int"))
    rules = qr.learn(df, "counts", "good", "doc_id")
    out = df.withColumn("kept", rules.accepts(F.col("counts"))).collect()
    assert not any(r.kept for r in out if r.counts.n_symbols)
    assert sum(r.kept for r in out if not r.counts.n_symbols) > 0.95 * 2_940


def test_without_labels_everything_is_accepted(spark):
    df = qr.with_counts(spark.createDataFrame([(1, "a", None), (2, "b", 1)], "doc_id long, text string, good int"))
    for rows in (df, df.limit(0)):
        assert qr.learn(rows, "counts", "good", "doc_id").rules == ()
