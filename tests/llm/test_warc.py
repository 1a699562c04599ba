"""WARC archives: what is written reads back, whatever the split size."""

import hashlib
import random

from pyspark.sql import functions as F

from lakeward.llm import warc


def test_round_trip_with_odd_rows(spark, scratch):
    long = "é" * 700
    rows = [
        (1, "http://a/ b", long, "x"), (5, None, long, "x"), (3, "http://c", long, None), (5, None, long, "x"),
        (7, "u", "short", None), (8, "u", "short", None), (9, "u", None, None), (None, "u", "", None),
        (10, "u", "\x1f\x8b\x08WARC/1.1\r\n\r\n" * 3_000, None), (11, "u", "z" * 3_000_000, None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, length string").repartition(3)
    files = warc.write_archives(warc.plan_revisits(pages, "page_id", "html"), f"file://{scratch}/w", "page_id", "url", "html")
    expected = sorted(
        (str(i), (t or "").encode().__len__(), hashlib.sha1((t or "").encode()).hexdigest(), "revisit" if i in (1, 3) else "response", "5" if i in (1, 3) else None)
        for i, _, t, _ in rows
    )
    for split in (97, 4_000, 32_000_000):
        out = warc.read_archives(files, split).collect()
        key = lambda r: (str(r.record_id and int(r.record_id)), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        assert sorted(map(key, out), key=str) == sorted(expected, key=str)
        assert all(r.payload is None if r.record_type == "revisit" else len(r.payload) == r.payload_bytes for r in out)
    assert warc.archive_files(spark, f"file://{scratch}/w").count() == files.count()
    assert warc.read_archives(warc.archive_files(spark, f"{scratch}/w")).count() == len(rows)


def test_many_ranges_are_read_by_several_tasks(spark, scratch):
    rng = random.Random(6)
    pages = spark.createDataFrame([(i, "u", "".join(rng.choices("abcdefgh", k=3_000)), "x") for i in range(60)], "page_id long, url string, html string, _first string")
    files = warc.write_archives(warc.plan_revisits(pages, "page_id", "html"), f"{scratch}/w", "page_id", "url", "html")
    records = warc.read_archives(files, 2_000)
    assert records.count() == 60
    assert records.select(F.spark_partition_id()).distinct().count() > 8


def test_an_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    files = warc.write_archives(warc.plan_revisits(pages, "page_id", "html"), f"{scratch}/w", "page_id", "url", "html")
    assert warc.read_archives(files).collect() == []
