"""Class n-grams: exact word scores, probabilities that add up, and held-out gain."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from lakeward.llm import class_ngrams as cn

SMALL = cn.Settings(common=20, first=12, classes=4)


def made_docs():
    rng = random.Random(6)
    tongues = [[f"{a}{b}{end}" for a in "bcdf" for b in "aeio"] for end in ("um", "ix")]
    rows = [(i, " ".join(rng.choices(tongues[i % 2], [1 / k for k in range(1, 17)], k=30)), i) for i in range(200)]
    return [*rows, (200, None, 0), (201, "", 0), (202, "Unseen WORDS only", 0), (None, "BAUM", 0), (3, rows[3][1], 3)]


def test_word_scores_and_held_out_gain(spark):
    docs = spark.createDataFrame(made_docs(), "doc_id long, text string, lm long").drop("lm")
    train = docs.filter("doc_id % 5 > 0 AND doc_id < 200")
    model = cn.fit(train, settings=SMALL)
    counts = Counter(w for r in train.collect() for w in [*r.text.lower().split(), ""])
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    out = cn.score(docs, model).collect()
    assert len(out) == 205
    for r in out:
        words = [*texts[r.doc_id].lower().split(), ""]
        plain = sum(math.log10((counts[w] + 1) / (model.tokens + model.distinct + 1)) for w in words)
        assert (r.lm.n_tokens, r.lm.n_known) == (len(words), sum(w in counts for w in words))
        assert abs(r.lm.word_score - plain) < 1e-6 and r.lm.class_score < 0
    held = [r.lm for r in out if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 200]
    assert sum(x.class_score for x in held) > sum(x.word_score for x in held)


def test_next_word_probabilities_add_up_to_one(spark):
    docs = spark.createDataFrame(made_docs(), "doc_id long, text string, n long")
    model = cn.fit(docs, settings=SMALL)
    assert np.allclose((10**model.transition).sum(axis=1), 1)
    words = [*model.common.values(), *((r.n, r["class"]) for r in model.rare.collect())]
    assert len(words) == model.distinct and sum(n for n, _ in words) == model.tokens
    shares = np.ones(SMALL.classes)  # unseen words
    for n, kind in words:
        shares[kind] += n + 1
    assert np.allclose(shares / 10**model.class_log, 1)


def test_rare_words_take_the_class_of_their_neighbours_not_of_their_ending(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):  # every rare word ends alike and stands where either a colour or a deed stands
        colour, deed = rng.choice(["red", "blue", "green"]), rng.choice(["runs", "sings", "waits"])
        rows.append((i, f"the {f'c{i}xyz' if i % 8 == 0 else colour} fox {f'd{i}xyz' if i % 8 == 4 else deed} now"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = cn.fit(docs, settings=cn.Settings(common=10, first=10, classes=6))
    kinds = {side: {r["class"] for r in model.rare.collect() if bytes(r.word).startswith(side)} for side in (b"c", b"d")}
    assert len(kinds[b"c"]) == len(kinds[b"d"]) == 1 and kinds[b"c"] != kinds[b"d"]


def test_class_scores_follow_the_classes_of_every_word(spark):
    docs = spark.createDataFrame(made_docs(), "doc_id long, text string, n long")
    model = cn.fit(docs.filter("doc_id < 100"), settings=SMALL)
    known = model.common | {bytes(r.word): (r.n, r["class"]) for r in model.rare.collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in cn.score(docs, model).collect():
        total, last = 0.0, known[cn.END][1]
        for word in [*texts[r.doc_id].lower().encode().split(), cn.END]:
            n, kind = known.get(word, (0, model.unseen))
            total += model.transition[last, kind] + math.log10(n + 1) - model.class_log[kind]
            last = kind
        assert abs(r.lm.class_score - total) < 1e-6


def test_an_empty_corpus(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    out = cn.score(docs, cn.fit(docs.limit(0), settings=SMALL)).first()
    assert out.lm.n_known == 0 and math.isfinite(out.lm.class_score)


def test_packed_links_come_back():
    links, n = np.array([0, 3, 70_000, 2**40, 2**47]), np.array([1, 254, 255, 256, 2**40])
    for some in (slice(0, 0), slice(0, 2), slice(0, 5), slice(2, 5)):
        back = cn.unpack_links(pa.scalar(cn.pack_links(links[some], n[some]), pa.binary()))
        assert back[0].tolist() == links[some].tolist() and back[1].tolist() == n[some].tolist()


def test_counting_only_moved_words_gives_the_same_table_as_a_full_recount(spark):
    docs = spark.createDataFrame(made_docs(), "doc_id long, text string, n long")
    texts = [[cn.END, *(r.text or "").lower().encode().split(), cn.END] for r in docs.collect()]
    common = [w for w, _ in Counter(w for words in texts for w in words).most_common(20)]
    code = {w: i for i, w in enumerate(common)}
    links = cn.summed_links(cn.contexts(docs.repartition(5), "text", code)).persist()
    rng = np.random.default_rng(1)
    start = rng.integers(-1, 4, 20)  # some classes are still unknown
    moved = np.where(rng.random(20) < 0.3, 3, start)
    plain = np.zeros((20, 8))
    for words in texts:
        for a, b in zip(words, words[1:]):
            if a in code and b in code:
                if moved[code[b]] >= 0:
                    plain[code[a], moved[code[b]]] += 1
                if moved[code[a]] >= 0:
                    plain[code[b], 4 + moved[code[a]]] += 1
    unknown = np.full(20, -1)
    stepwise = cn.beside_common(links, unknown, start, 4) + cn.beside_common(links, start, moved, 4)
    assert (stepwise == plain).all() and (cn.beside_common(links, unknown, moved, 4) == plain).all()


def test_neighbours_of_a_rare_word_are_gathered_across_batches(spark):
    rows = [(f"w{i % 7}", i % 5 - 1, i % 3 - 1) for i in range(200)]
    found = spark.createDataFrame(rows, "word string, before int, after int").selectExpr("CAST(word AS binary) word", "before", "after")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    try:
        out = cn.rare_neighbours(found).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(out) == 7
    for r in out:
        mine = [x for x in rows if x[0] == bytes(r.word).decode()]
        assert r.n == len(mine)
        assert sorted(r.befores) == sorted(b for _, b, _ in mine if b >= 0) and sorted(r.afters) == sorted(a for _, _, a in mine if a >= 0)


def test_words_are_coded_alike_however_many_texts_are_looked_up_together(monkeypatch):
    texts = pa.array([b"A b", None, b"", b"c a a"], pa.binary())
    for at_once in (1, 4, 100):
        monkeypatch.setattr(cn, "AT_ONCE", at_once)
        coded = [(words, codes.tolist()) for words, codes in cn.coded_texts(texts, pa.array([cn.END, b"a"], pa.binary()))]
        assert coded == [([b"a", b"b", cn.END], [1, -1, 0]), ([cn.END], [0]), ([cn.END], [0]), ([b"c", b"a", b"a", cn.END], [-1, 1, 1, 0])]
