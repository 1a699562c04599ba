import csv
import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from lakeward.operators import exports, load, reception
from lakeward.plans import extracts
from lakeward.plans import reception as reception_jobs
from lakeward.sources import exchange
from lakeward.sources.tables import RECEPTION_EVENTS

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 9, 1, tzinfo=UTC)


def rec(eid, feed, dev, minute, recv_delay_s=5, dispatch=None):
    t = T0 + dt.timedelta(minutes=minute)
    return (eid, feed, dev, 7, None, t, dispatch, t + dt.timedelta(seconds=recv_delay_s), "{}", "r-1")


def test_first_delivery_is_the_earliest(spark):
    rows = [rec(1, "RECEPTION", 1, 0, 30), rec(1, "RECEPTION", 1, 0, 5), rec(1, "RECEPTION", 1, 0, 90)]
    out = reception.first_deliveries(spark.createDataFrame(rows, RECEPTION_EVENTS)).collect()
    assert len(out) == 1 and out[0].received_at == (T0 + dt.timedelta(seconds=5)).replace(tzinfo=None)


def brute_intervals(beats, gap_s):
    out = {}
    for dev in sorted({d for d, _ in beats}):
        times = sorted(t for d, t in beats if d == dev)
        runs, cur = [], [times[0]]
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() > gap_s:
                runs.append(cur)
                cur = []
            cur.append(b)
        runs.append(cur)
        for i, r in enumerate(runs, 1):
            out[(dev, i)] = (r[0], r[-1], len(r))
    return out


def test_online_intervals_match_brute_force(spark):
    minutes = [0, 10, 25, 40, 41, 100, 100, 115, 180, 59 * 60, 60 * 60 + 1, 60 * 60 + 16]
    rows = [rec(i + 1, "HEART_BEAT", 1, m) for i, m in enumerate(minutes)]
    rows += [rec(100, "HEART_BEAT", 2, 5), rec(100, "HEART_BEAT", 2, 5, 40)]  # a redelivered beat counts once
    rows += [rec(101, "RECEPTION", 2, 6), (102, "HEART_BEAT", 2, 7, None, None, None, T0, "{}", "r")]  # no time: ignored
    df = spark.createDataFrame(rows, RECEPTION_EVENTS)
    got = {(r.device_id, r.interval_no): (r.interval_start, r.interval_end, r.beats) for r in
           reception.online_intervals(df, 15 * 60).collect()}
    beats = [(1, (T0 + dt.timedelta(minutes=m)).replace(tzinfo=None)) for m in minutes]
    beats += [(2, (T0 + dt.timedelta(minutes=5)).replace(tzinfo=None))]
    assert got == brute_intervals(beats, 15 * 60)


def test_retention_purge_keeps_boundary_null_and_unknown(spark, scratch):
    as_of = T0 + dt.timedelta(days=40)
    cutoff = as_of - dt.timedelta(days=30)
    rows = [
        (1, "RECEPTION", 1, 7, None, cutoff, None, cutoff, "{}", "r"),  # exactly at the cutoff: kept
        (2, "RECEPTION", 1, 7, None, cutoff - dt.timedelta(microseconds=1), None, cutoff, "{}", "r"),  # purged
        (3, "RECEPTION", 1, 7, None, None, None, cutoff, "{}", "r"),  # NULL time: kept
        (4, "DISPATCH", 1, 7, None, T0, as_of, as_of, "{}", "r"),  # expires by dispatch date: kept
        (5, "HEART_BEAT", 1, 7, None, as_of - dt.timedelta(days=8), None, as_of, "{}", "r"),  # 7-day policy
        (6, "NEW_FEED", 1, 7, None, T0, None, T0, "{}", "r"),  # no policy: kept
        (7, "ACKNOWLEDGEMENT", 1, 7, None, T0, None, T0, "{}", "r"),  # renamed collection
    ]
    idx = reception.routed(spark.createDataFrame(rows, RECEPTION_EVENTS)).withColumn(
        "dt", F.date_format(F.coalesce(reception.retention_field(), F.col("event_time")), "yyyyMMdd")
    )
    dest = f"{scratch}/index"
    reception_jobs.write_index(idx, dest)
    stored = reception_jobs.read_partitioned(spark, dest, reception_jobs.RETENTION_STORE_SCHEMA)
    report = {r.collection: (r.kept_rows, r.purged_rows) for r in reception.purge_report(stored, as_of).collect()}
    assert report == {"RECEPTION": (2, 1), "DISPATCH": (1, 0), "HEART_BEAT": (0, 1), "NEW_FEED": (1, 0), "ACKNOWLEDGEMENTS": (0, 1)}
    reception.purge_partitions(stored, dest, as_of)
    after = reception_jobs.read_partitioned(spark, dest, reception_jobs.RETENTION_STORE_SCHEMA)
    assert sorted(r.event_id for r in after.collect()) == [1, 3, 4, 6]
    again = {r.collection: r.purged_rows for r in reception.purge_report(after, as_of).collect()}
    assert set(again.values()) == {0}


def test_lag_quantiles_within_rank_tolerance(spark, sf001):
    out = reception_jobs.index_lag_quantiles(spark, sf001).collect()
    ev = reception.routed(spark.read.parquet(f"{sf001}/reception_events.parquet")).where("event_time is not null")
    delays = {}
    for r in ev.select("collection", F.to_date("event_time").alias("d"), reception.delay_seconds().alias("x")).collect():
        delays.setdefault((r.collection, r.d), []).append(r.x)
    for r in out:
        xs = sorted(delays[(r.collection, r.day)])
        assert r.events == len(xs)
        tol = max(1, math.floor(0.01 * len(xs)))
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact = math.ceil(q * len(xs))
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= tol


# Lines made up for the test: the dirty CSV of a bulk load, line by line with the expected fate.
DIRTY = [
    (b"id,name,d,amt", None),
    (b"1,ok,01/31/2019,1.5", ("loaded", 1, "ok", dt.date(2019, 1, 31), 1.5)),
    (b"2,short", ("loaded", 2, "short", None, None)),
    (b"3,   ,02/01/2019,", ("loaded", 3, None, dt.date(2019, 2, 1), None)),
    (b"4,b\xffd,02/02/2019,2", ("loaded", 4, "b?d", dt.date(2019, 2, 2), 2.0)),
    (b"5,bad,2019-02-03,3", ("rejected", None, None, None, None)),
    (b"6,long,02/04/2019,4,x", ("rejected", None, None, None, None)),
    (b'7,"a, ""b""",02/05/2019,5', ("loaded", 7, 'a, "b"', dt.date(2019, 2, 5), 5.0)),
    (b"x8,id,02/06/2019,6", ("rejected", None, None, None, None)),
    (b"9, padded ,02/07/2019,n/a", ("rejected", None, None, None, None)),
]


def test_tolerant_load_fixture_lines(spark):
    lines = spark.createDataFrame([("f.csv", i + 1, l) for i, (l, _) in enumerate(DIRTY)], "file_name string, line_no bigint, line binary")
    got = {r.line_no: (r.status, r.id, r.name, r.d, r.amt) for r in load.tolerant_load(lines).collect()}
    want = {i + 1: e for i, (_, e) in enumerate(DIRTY) if e is not None}
    assert got == want


@pytest.mark.parametrize("rejects,failed", [(99, False), (100, True)])
def test_error_limit(spark, rejects, failed):
    body = [b"x,bad,01/01/2019,1"] * rejects + [b"1,good,01/01/2019,1"]
    lines = spark.createDataFrame(
        [("f.csv", 1, b"id,name,d,amt")] + [("f.csv", i + 2, l) for i, l in enumerate(body)],
        "file_name string, line_no bigint, line binary",
    )
    good_line = rejects + 2
    status = {r.status for r in load.tolerant_load(lines).where(F.col("line_no") == good_line).collect()}
    assert status == {"file_failed" if failed else "loaded"}


def test_csv_round_trip_is_exact(spark, scratch):
    # values made up for the test: every kind of text a CSV writer tends to damage
    rows = [
        (1, None, "", "  padded  ", 'quote " and, comma', "two\nlines", "ñandú 東京", dt.datetime(2025, 1, 1, 1, 2, 3, 456789, tzinfo=UTC), dt.date(2025, 1, 2), 0.1),
        (2, "x", None, "\\", '""', ",", "", None, None, None),
        (3, "\\N", "\\\\N", "\\\\\\N", "\\n", "N", "\\N\n", None, None, None),
    ]
    schema = "id bigint, a string, b string, c string, d string, e string, f string, t timestamp, dd date, v double"
    df = spark.createDataFrame(rows, schema)
    exchange.write_csv(df, f"{scratch}/csv", header=False, gzip=True)
    back = exchange.read_csv(spark, f"{scratch}/csv", schema)
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_export_days_leaves_other_days(spark, scratch):
    schema = "id bigint, s string, dt string"
    dest = f"{scratch}/exp"
    exports.export_days(spark.createDataFrame([(1, "a", "20250901"), (2, "b", "20250902")], schema), dest, ["20250901", "20250902"])
    rows, ids = exports.export_days(spark.createDataFrame([(3, "\\N", "20250901")], schema), dest, ["20250901"], id_col="id")
    assert (rows, int(ids)) == (1, 3)
    back = exports.read_exports(spark, dest, "id bigint, s string", ["20250901", "20250902", "20250903"])
    assert sorted(tuple(r) for r in back.collect()) == [(2, "b", "20250902"), (3, "\\N", "20250901")]


def test_dataset_copy_modes(spark, scratch):
    src = f"{scratch}/src"
    spark.createDataFrame([(1, "a")], "id bigint, s string").write.parquet(src)
    with pytest.raises(FileNotFoundError):
        exports.dataset_copy(spark, f"{scratch}/absent", f"{scratch}/never", fmt="csv")
    exports.dataset_copy(spark, src, f"{scratch}/dst", fmt="csv")
    with pytest.raises(Exception):
        exports.dataset_copy(spark, src, f"{scratch}/dst", fmt="csv", replace=False)
    exports.dataset_copy(spark, src, f"{scratch}/dst", fmt="csv", replace=True)
    assert [tuple(r) for r in exports.read_copy(spark, f"{scratch}/dst", "csv", "id bigint, s string").collect()] == [(1, "a")]


def test_load_takes_long_fields_carriage_returns_and_plain_numbers_only(spark):
    # made-up lines with deliberately odd content
    body = [b"1," + b"n" * 200_000 + b",01/02/2025,1.5", b"2,a\rb,,2", b"3,x,,1.5d", b"4,x,,NaN", b"5,x,,-1e3"]
    rows = [("f", 1, b"id,name,d,amt"), *(("f", i, line) for i, line in enumerate(body, 2))]
    report = load.tolerant_load(spark.createDataFrame(rows, "file_name string, line_no bigint, line binary"))
    got = {r.line_no: r for r in report.collect()}
    assert [got[i].status for i in range(2, 7)] == ["loaded", "loaded", "rejected", "rejected", "loaded"]
    assert len(got[2].name) == 200_000 and got[3].name == "a\rb" and got[6].amt == -1000.0



def test_fields_are_split_as_a_csv_reader_does(spark):
    # made-up lines of deliberately odd quoting
    pick = random.Random(5)
    lines = ["".join(pick.choices('",ab é\t', k=pick.randrange(1, 14))) for _ in range(3000)] + ['"' + '""' * 50_000 + '",x']
    rows = spark.createDataFrame([(line,) for line in lines], "line string").select("line", load.fields(F.col("line")).alias("f")).collect()
    csv.field_size_limit(200_000)
    assert [r.f for r in rows] == [next(csv.reader([line])) for line in lines]


def test_load_of_text_files_by_a_layout_of_the_caller(spark, scratch, tmp_path):
    # made-up files, one with deliberately corrupted text; small blocks make several tasks read one file
    good = [f"{i};x,{i}.25,2025-03-{i % 28 + 1:02d} 10:00".replace(";", ",") for i in range(400)]
    (tmp_path / "a.csv").write_bytes("\r\n".join(good).encode() + b"\r\n400,\xff\xfe,1.00,2025-03-01 10:00\r\nlast,x,1,\r\n")
    (tmp_path / "b.csv").write_bytes(b"1,x,1,\nno,x,1,\n2,x,one,\n")
    layout = load.Layout("n bigint, status_text string, price decimal(9,2), at timestamp", timestamp_format="yyyy-MM-dd HH:mm", header_lines=0, max_errors=2)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        numbered = load.read_lines(spark, str(tmp_path / "a.csv")).where("line_no <= 400").orderBy("line_no").collect()
        assert [(r.line_no, bytes(r.line).decode()) for r in numbered] == list(enumerate(good, 1))
        report = extracts.tolerant_csv_load(spark, "", f"{scratch}/prices", str(tmp_path), layout)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    fate = {(r.file_name[-5:], r.status): r["count"] for r in report.groupBy("file_name", "status").count().collect()}
    assert fate == {("a.csv", "loaded"): 401, ("a.csv", "rejected"): 1, ("b.csv", "file_failed"): 1, ("b.csv", "rejected"): 2}
    stored = spark.read.parquet(f"{scratch}/prices")
    assert stored.columns == ["n", "status_text", "price", "at"]
    assert {r.n: r.status_text for r in stored.collect()} == {**dict.fromkeys(range(400), "x"), 400: "??"}
    rejected = {(r.file_name[-5:], r.line_no, bytes(r.line)) for r in spark.read.parquet(f"{scratch}/prices_rejected").collect()}
    assert rejected == {("a.csv", 402, b"last,x,1,"), ("b.csv", 2, b"no,x,1,"), ("b.csv", 3, b"2,x,one,")}
