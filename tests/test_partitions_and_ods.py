import datetime as dt
import os

from pyspark.sql import functions as F

from lakeward.operators import ods, partitions
from lakeward.operators.multiset import diff_counts
from lakeward.plans import ods_flow
from lakeward.sources.tables import FLOW_SESSION_EVENTS, FLOW_SESSIONS, LAKE_SESSION_EVENTS

UTC = dt.timezone.utc
SCHEMA = "id bigint, v string, dt string"


def t(d, h=1):
    return dt.datetime(2025, 9, d, h, tzinfo=UTC)


def test_replace_partitions_touches_only_its_days_and_clears_empty(spark, scratch):
    dest = f"{scratch}/t"
    first = spark.createDataFrame([(1, "a", "20250901"), (2, "b", "20250902"), (3, "c", "20250903")], SCHEMA)
    partitions.replace_partitions(first, dest, ["dt"])
    before = sorted(os.listdir(f"{dest}/dt=20250903"))
    # day 1 gets new rows, day 2 is requested but empty, day 3 is not part of the run
    again = spark.createDataFrame([(10, "x", "20250901")], SCHEMA)
    written = partitions.replace_partitions(again, dest, ["dt"], clear=[{"dt": "20250901"}, {"dt": "20250902"}])
    assert written == [{"dt": "20250901"}]
    got = sorted(tuple(r) for r in partitions.read_partitioned(spark, dest, SCHEMA).collect())
    assert got == [(3, "c", "20250903"), (10, "x", "20250901")]
    assert sorted(os.listdir(f"{dest}/dt=20250903")) == before


def test_a_large_partition_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(0, 200_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("v"), F.lit("20250901").alias("dt"))
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "1m")
    try:
        partitions.replace_partitions(rows, f"{scratch}/t", ["dt"])
    finally:
        spark.conf.unset(key)
    assert len([f for f in os.listdir(f"{scratch}/t/dt=20250901") if f.endswith(".parquet")]) > 3


def test_rows_written_once_are_shuffled_once(spark):
    rows = spark.range(100).select("id", F.lit("a").alias("v"), F.concat(F.lit("2025090"), F.col("id") % 3).alias("dt"))
    plan = partitions.clustered_distinct(rows, ["dt"])._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "REBALANCE" in line]
    # the other one moves a row count per partition
    assert len(shuffles) == 2 and sum("_writer" in line for line in shuffles) == 1


def test_repeats_in_a_large_partition_are_written_once_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_WRITER", 10_000)
    day = F.when(F.col("id") >= 0, "20250901").alias("dt")
    rows = spark.range(0, 200_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 256).alias("v"), day)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "1m")
    try:
        partitions.replace_partitions(rows.union(rows), f"{scratch}/t", ["dt"], once=True)
    finally:
        spark.conf.unset(key)
    assert len([f for f in os.listdir(f"{scratch}/t/dt=20250901") if f.endswith(".parquet")]) > 3
    stored = partitions.read_partitioned(spark, f"{scratch}/t", SCHEMA)
    assert stored.count() == 200_000 and diff_counts(rows, stored, ["dt"]).first().missing_rows == 0


def test_equal_rows_are_written_once_with_nulls_and_zeros(spark, scratch):
    schema = "id bigint, x double, dt string"
    rows = [(None, 0.0, "20250901"), (None, -0.0, "20250901"), (1, None, "20250901"), (1, None, "20250901"), (1, None, "20250902")]
    partitions.replace_partitions(spark.createDataFrame(rows, schema), f"{scratch}/t", ["dt"], once=True)
    got = [tuple(r) for r in partitions.read_partitioned(spark, f"{scratch}/t", schema).orderBy("dt", "id").collect()]
    assert got == [(None, 0.0, "20250901"), (1, None, "20250901"), (1, None, "20250902")]


def test_rerun_is_idempotent(spark, scratch):
    dest = f"{scratch}/t"
    df = spark.createDataFrame([(1, "a", "20250901"), (1, "a", "20250901")], SCHEMA)
    partitions.replace_partitions(df, dest, ["dt"])
    partitions.replace_partitions(df, dest, ["dt"])
    assert partitions.read_partitioned(spark, dest, SCHEMA).count() == 2


def test_scan_day_prunes_partitions(spark, scratch):
    dest = f"{scratch}/t"
    partitions.replace_partitions(
        spark.createDataFrame([(1, "a", "20250901"), (2, "b", "20250902")], SCHEMA), dest, ["dt"]
    )
    day = partitions.scan_day(spark, dest, SCHEMA, "20250902")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "20250902" in plan
    assert [tuple(r) for r in day.collect()] == [(2, "b", "20250902")]
    assert partitions.scan_day(spark, dest, SCHEMA, "20250909").count() == 0


def test_missing_table_reads_empty(spark, scratch):
    assert partitions.read_partitioned(spark, f"{scratch}/never", SCHEMA).count() == 0


def _sessions(spark):
    rows = [
        (1, "prod_core", None, "v1", t(1, 23), t(2, 1), "ios", 1, " Añil ", "home", None, t(1, 23)),
        (1, "prod_core", None, "v1", t(1, 23), t(2, 1), "ios", 1, " Añil ", "home", None, t(1, 23)),
        (2, "prod_core", 7, "v2", t(2, 5), None, "Android", 2, None, "search", "7.1", t(2, 6)),
    ]
    return spark.createDataFrame(rows, FLOW_SESSIONS)


def _events(spark):
    rows = [
        (10, "prod_core", 1, None, t(1, 23), "chat_opened", "home", None, "{}", t(2, 2)),
        (10, "prod_core", 1, None, t(1, 23), "chat_opened", "home", None, "{}", t(2, 2)),
        (11, "prod_core", 2, 7, t(2, 5), "Chat_message", "home", 1.5, None, t(2, 6)),
        (12, "prod_core", 2, 7, t(2, 6), "chat_message", "home", None, None, t(2, 6)),
    ]
    return spark.createDataFrame(rows, FLOW_SESSION_EVENTS)


def test_transforms_collapse_repeats_and_keep_start_day(spark):
    s = ods.sessions_transform(_sessions(spark), "20250901").collect()
    assert [(r.session_id, r.dt, r.city) for r in s] == [(1, "20250901", " Añil ")]
    e = ods.events_transform(_events(spark), "20250901", raw="warehouse")
    assert e.count() == 1
    chats = ods.chats_transform(ods.events_transform(_events(spark), "20250902", raw="warehouse")).collect()
    # event types match exactly: a capitalised kind is not a chat
    assert [(r.chat_id, r.chat_kind) for r in chats] == [(12, "chat_message")]


def test_validate_reports_missing_and_extra(spark):
    wh = ods.ods_tables(_sessions(spark), _events(spark), "20250901", "20250903", raw="warehouse")
    # the lake copy loses event 12 and files the rest under the other dataset
    lake = (
        _events(spark)
        .where("event_id <> 12")
        .withColumn("dataset", F.lit("prod_express"))
        .withColumn("dt", F.date_format("event_start", "yyyyMMdd"))
    )
    actual = ods.ods_tables(_sessions(spark), lake, "20250901", "20250903", raw="lake")
    rep = {(r.table_name, r.dt): r for r in ods.validate(spark, wh, actual, "20250901", "20250903").collect()}
    assert len(rep) == 9
    ev2 = rep[("ods_events", "20250902")]
    assert (ev2.expected_rows, ev2.actual_rows, ev2.missing_rows, ev2.extra_rows) == (2, 1, 2, 1)
    assert not ev2.day_ok and rep[("ods_sessions", "20250902")].ok
    empty = rep[("ods_events", "20250903")]
    assert empty.ok and empty.day_ok and empty.expected_rows == 0


def _snapshot(spark, root, repeat_to_hide_loss=True):
    """A three-day lake snapshot made up for the test: day 2 of the lake copy lost a row (and,
    by default, repeats another so that its count still matches); day 1 is faithful; day 3
    has no events at all."""
    sessions = _sessions(spark)
    events = _events(spark)
    sessions.write.parquet(f"{root}/flow_sessions.parquet")
    events.write.parquet(f"{root}/flow_session_events.parquet")
    lake = events.where("event_id <> 11")
    if repeat_to_hide_loss:
        lake = lake.unionByName(events.where("event_id = 12"))
    lake = lake.withColumn("dt", F.date_format("event_start", "yyyyMMdd")).withColumn("ingested_at", F.col("loaded_at"))
    lake.write.parquet(f"{root}/lake_session_events.parquet")
    return root


def test_repair_makes_every_day_pass(spark, scratch):
    root = _snapshot(spark, scratch)
    report = {r.dt: r for r in ods_flow.ods_daily_repair(spark, root, "20250901", "20250903").collect()}
    assert sorted(report) == ["20250901", "20250902", "20250903"]
    assert [report[d].failed_before for d in sorted(report)] == [False, True, False]
    assert all(r.ok_after and r.rebuilt == r.failed_before for r in report.values())
    assert report["20250902"].ods_events_rows == 2


def test_repair_until_valid_rounds(spark, scratch):
    root = _snapshot(spark, scratch)
    out = {r.dt: r for r in ods_flow.repair_until_valid(spark, root, "20250901", "20250903").collect()}
    assert {d: (r.rounds_failed, r.ok_final) for d, r in out.items()} == {
        "20250901": (0, True), "20250902": (1, True), "20250903": (0, True)
    }


def test_hourly_flow_is_ok_and_rerunnable(spark, scratch):
    root = _snapshot(spark, scratch)
    a = sorted(tuple(r) for r in ods_flow.hourly_session_flow(spark, root, "20250902").collect())
    b = sorted(tuple(r) for r in ods_flow.hourly_session_flow(spark, root, "20250902").collect())
    assert a == b and all(r[-1] for r in a)
    assert {(r[0], r[1]): r[3] for r in a}[("ingest", "flow_session_events")] == 2


def test_backfill_validates_every_day(spark, scratch):
    root = _snapshot(spark, scratch)
    out = ods_flow.ods_backfill_range(spark, root, "20250901", "20250903").collect()
    assert len(out) == 9 and all(r.ok for r in out)
    assert {(r.table_name, r.dt): r.rows for r in out}[("ods_events", "20250903")] == 0


def test_reconcile_then_reingest_fixes_failing_days(spark, scratch):
    root = _snapshot(spark, scratch, repeat_to_hide_loss=False)
    out = {r.event_date.day: r for r in ods_flow.reconcile_then_reingest(spark, root).collect()}
    assert {d: r.reingested for d, r in out.items()} == {1: False, 2: True}
    assert all(r.ok_after for r in out.values())


def test_count_check_cannot_see_offsetting_faults(spark, scratch):
    root = _snapshot(spark, scratch)
    out = ods_flow.reconcile_then_reingest(spark, root).collect()
    assert not any(r.reingested for r in out)


def test_export_roundtrip_is_exact(spark, scratch):
    root = _snapshot(spark, scratch)
    out = ods_flow.export_roundtrip_check(spark, root, "20250901", "20250903").collect()
    assert len(out) == 9 and all(r.ok for r in out)


def test_raw_lake_dedup_keeps_first_ingested_copy(spark, scratch):
    def lake_row(eid, ds, value, ingested_h, loaded_h, day=1):
        return (eid, ds, 1, None, t(day, 1), "click", "home", value, None, t(day, loaded_h), f"2025090{day}", t(day, ingested_h))

    # made-up lake rows: a day written twice, a copy under the other dataset, NULL and non-NULL values
    rows = [
        lake_row(1, "prod_core", 1.0, 5, 2), lake_row(1, "prod_core", 1.0, 9, 2),
        lake_row(2, "prod_express", 2.0, 5, 3), lake_row(2, "prod_core", 2.0, 5, 3),
        lake_row(3, "prod_core", None, 5, 3), lake_row(3, "prod_core", 3.0, 5, 3),
        lake_row(4, "prod_core", 4.0, 6, 4, day=2),
    ]
    spark.createDataFrame(rows, LAKE_SESSION_EVENTS).write.parquet(f"{scratch}/lake_session_events.parquet")
    out = {r.event_id: (r.dataset, r.value, r.ingested_at.hour, r.dt) for r in ods_flow.raw_lake_dedup(spark, scratch).collect()}
    assert out == {
        1: ("prod_core", 1.0, 5, "20250901"),
        2: ("prod_core", 2.0, 5, "20250901"),
        3: ("prod_core", 3.0, 5, "20250901"),
        4: ("prod_core", 4.0, 6, "20250902"),
    }


def test_late_partition_refresh_rebuilds_only_late_days(spark, scratch):
    root = _snapshot(spark, scratch, repeat_to_hide_loss=False)
    # window covering the loads of 2025-09-02: event 10 (day 1) landed then, so day 1 of prod_core is refreshed
    out = ods_flow.late_partition_refresh(spark, root, since="2025-09-02T00:00:00Z", until="2025-09-03T00:00:00Z").collect()
    assert [(r.event_date.day, r.dataset, r.late_rows, r.rows_after) for r in out] == [(1, "prod_core", 2, 2)]


def test_validation_shuffles_digests_instead_of_rows(spark, capsys):
    sessions, events = spark.createDataFrame([], FLOW_SESSIONS), spark.createDataFrame([], FLOW_SESSION_EVENTS)
    stored = ods.ods_tables(sessions, events, "20250901", "20250902", raw="warehouse")
    stored = {name: spark.createDataFrame([], df.schema) for name, df in stored.items()}
    ods.validate_against(spark, sessions, events, stored, "20250901", "20250902", raw="warehouse").explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert moved
    assert not [line for line in moved if "visitor_id" in line]


def test_rows_are_equal_only_in_all_values(spark):
    schema = "dt string, a string, b string, n double, at timestamp, tags array<string>"
    near = [("ab", "c", 0.0, None, []), ("a", "bc", 0.0, None, []), (None, "", 0.0, None, []), ("", None, 0.0, None, []), ("-", "1:", None, None, [])]
    near += [("x", "x", float("nan"), t(1), ["p"]), ("x", "x", float("nan"), t(1), ["q"]), ("x", "x", 1.5, t(2), ["p"])]
    side = lambda rows: spark.createDataFrame([("d", *row) for row in rows], schema)
    assert [tuple(r) for r in diff_counts(side(near[::2] * 2), side(near[1::2]), ["dt"]).collect()] == [("d", 8, 4, 8, 4)]
    assert [tuple(r) for r in diff_counts(side(near * 2), side(near), ["dt"], once=True).collect()] == [("d", 8, 8, 0, 0)]
    assert [tuple(r) for r in diff_counts(side(near[:1]), side([("ab", "c", -0.0, None, [])]), ["dt"]).collect()] == [("d", 1, 1, 0, 0)]
