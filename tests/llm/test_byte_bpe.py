"""Byte-level BPE against the library's own result on whole texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeward.llm import byte_bpe


@pytest.fixture(scope="module")
def enc():
    with open(byte_bpe.default_rank_file(), "rb") as f:
        return byte_bpe.encoding(f.read())


@pytest.mark.parametrize(
    "text",
    [
        "it's  fine \n\n ok" * 9_000,
        "x" * 120_000,
        "a" + " " * 60_000 + "b" + "\n" * 30_000 + "c",
        "tail" + " " * 70_000,
        ("naïve Ünïcode 漢字 " * 20 + "\t\n") * 400,
    ],
)
def test_long_texts_encode_like_one_call(enc, text):
    assert byte_bpe.encode_text(enc, text) == enc.encode_ordinary(text)


def test_a_run_of_spaces_beyond_the_matcher_round_trips(enc):
    text = "a" + " " * 12_000_000 + "b"
    assert enc.decode_bytes(byte_bpe.encode_text(enc, text)) == text.encode()


def test_columns_round_trip_with_odd_rows(spark, enc):
    rows = [(1, "hello <|endoftext|>", 7), (2, None, 8), (3, "", 9), (1, "hello <|endoftext|>", 7), (None, "é", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    out = df.withColumn("packed", byte_bpe.encode(spark, F.col("text")))
    out = out.withColumn("decoded", byte_bpe.decode(spark, F.col("packed"))).collect()
    assert len(out) == 5
    for r in out:
        text = r.text or ""
        assert bytes(r.decoded) == text.encode()
        assert np.frombuffer(r.packed, "<u4").tolist() == enc.encode_ordinary(text)


def test_checked_ids_equal_plain_ones(spark):
    df = spark.createDataFrame([("a é 😀",), ("",), (None,)], "text string")
    both = df.select(byte_bpe.encode(spark, F.col("text")).alias("ids"), byte_bpe.encode_checked(spark, F.col("text")).alias("checked"))
    assert all(r.checked.exact and r.checked.ids == r.ids for r in both.collect())


def test_an_empty_table(spark):
    df = spark.createDataFrame([], "text string")
    assert df.select(byte_bpe.encode(spark, F.col("text")).alias("ids")).collect() == []
