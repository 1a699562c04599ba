"""The classifier's accuracy on labels that it has not seen, and odd rows."""

import pickle
import random

from pyspark.sql import functions as F

from lakeward.llm import quality_classifier as qc

SMALL = qc.Settings(buckets=1 << 10, dims=12, hidden=8, epochs=12)


def made_docs():
    rng = random.Random(4)
    prose, junk = [f"w{i}" for i in range(60)], [f"!{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(junk if i % 4 == 0 else prose, k=40)), int(i % 4 != 0)) for i in range(400)]
    return [*rows, (400, None, 1), (401, "", 0), (401, "", 0), (None, "w1 w2", None)]


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame(made_docs(), "doc_id long, text string, good int")
    model = qc.fit(docs, docs.filter("doc_id % 5 > 0"), "doc_id", "good", settings=SMALL)
    out = docs.withColumn("score", qc.score(spark, F.col("text"), model)).collect()
    assert len(out) == 404 and all(0 <= r.score <= 1 for r in out)
    held = [r for r in out if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 5 == 0]
    assert sum((r.score >= 0.5) == r.good for r in held) >= 0.95 * len(held)


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame(made_docs(), "doc_id long, text string, good int")
    model = qc.fit(docs, docs.limit(0), "doc_id", "good", settings=SMALL)
    assert {r[0] for r in docs.select(qc.score(spark, F.col("text"), model)).collect()} == {0.5}
    assert not qc.fit(docs.limit(0), docs.limit(0), "doc_id", "good", settings=SMALL).vectors.any()


def test_a_model_travels_without_classes_of_the_package(spark):
    docs = spark.createDataFrame([(i, "good words" if i % 2 else "bad %% words", i % 2) for i in range(40)], "doc_id long, text string, quality int")
    model = qc.fit(docs, docs, "doc_id", "quality")
    assert b"lakeward" not in pickle.dumps(vars(model))
