"""Jobs that write tables: what they leave behind, also when they fail or run again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeward.functions.keys import as_timestamp
from lakeward.operators import entity
from lakeward.operators.partitions import read_partitioned, replace_partitions, scan_day_folders
from lakeward.plans import audits, extracts, reception
from lakeward.sources import exchange
from lakeward.sources.tables import COUPON_PULLS, ENTITY_REPLICA, read_table

UTC = dt.timezone.utc


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_exported_coupon_batch_reads_back_unchanged(spark, sf001, scratch):
    pulls = read_table(spark, sf001, "coupon_pulls")
    for _ in range(2):  # the second export replaces the first
        report = extracts.coupon_batch_export(spark, sf001, f"{scratch}/export").first()
    assert report.rows == pulls.count() and report.schema == pulls.schema.toDDL()
    assert same(exchange.read_csv(spark, f"{scratch}/export", COUPON_PULLS), pulls)


def test_a_write_that_fails_midway_leaves_the_old_table(spark, scratch):
    schema = "id bigint, dt string"
    replace_partitions(spark.range(100).selectExpr("id", "concat('d', id % 3) dt"), scratch, ["dt"])
    broken = spark.range(100, 200).selectExpr("if(id = 199, raise_error('stop'), id) id", "concat('d', id % 3) dt")
    with pytest.raises(Exception, match="stop"):
        replace_partitions(broken, scratch, ["dt"])
    assert sorted(r.id for r in read_partitioned(spark, scratch, schema).collect()) == list(range(100))


def test_merged_replica_is_stored_and_merged_again(spark, sf001, scratch):
    source, replica = read_table(spark, sf001, "entity_source"), read_table(spark, sf001, "entity_replica")
    time = dt.datetime(2030, 1, 1, tzinfo=UTC)
    want = entity.merge_replica(source, replica, as_timestamp(time))
    assert same(audits.replica_merge(spark, sf001, time), want)
    replica.write.parquet(f"{scratch}/flat")
    with pytest.raises(ValueError, match="outside the parts"):
        audits.replica_merge(spark, sf001, time, f"{scratch}/flat")
    first = audits.replica_merge(spark, sf001, time, f"{scratch}/new")  # an empty replica takes every source row
    assert same(first.select("entity_id"), source.select("entity_id").distinct())
    assert same(read_partitioned(spark, f"{scratch}/new", ENTITY_REPLICA), first)


def test_archived_hours_hold_each_event_once(spark, sf001):
    events = read_table(spark, sf001, "reception_events").where("feed = 'RECEPTION' AND event_time IS NOT NULL")
    hour = F.date_trunc("hour", "event_time")
    counts = {r[0]: r[1] for r in events.groupBy(hour).agg(F.countDistinct("event_id")).collect()}
    newest = max(counts)
    start = newest - dt.timedelta(hours=30)
    report = reception.reception_archive_backfill(spark, sf001, start.replace(tzinfo=UTC), newest.replace(tzinfo=UTC)).collect()
    want = {start + dt.timedelta(hours=i): counts.get(start + dt.timedelta(hours=i), 0) for i in range(30)}
    assert {r.hour_start: (r.source_rows, r.extracted_rows, r.loaded_rows, r.ok) for r in report} == {h: (n, n, n, True) for h, n in want.items()}
    last = reception.reception_hourly_archive(spark, sf001).collect()
    assert [(r.hour_start, r.dt, r.hr, r.loaded_rows, r.ok) for r in last] == [(newest, f"{newest:%Y%m%d}", f"{newest:%H}", counts[newest], True)]


def test_bare_day_folders_are_read_by_day_or_pattern(spark, scratch):
    for i, day in enumerate(("20250831", "20250901", "20250902")):
        spark.range(i, i + 1).write.parquet(f"{scratch}/{day}")
    scan = lambda days: sorted(tuple(r) for r in scan_day_folders(spark, scratch, "id bigint", days).collect())
    assert scan("20250901") == [(1, "20250901")]
    assert scan("202509*") == [(1, "20250901"), (2, "20250902")]
    assert scan("20251001") == scan("202510*") == []
