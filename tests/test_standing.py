"""Standing lakes: catch-up, caller-defined builds, erasure, and the repetition of stopped runs."""

import datetime as dt
from pathlib import Path

import pytest
from oracle_helpers import assert_same, duck
from pyspark.sql import functions as F

from lakeward.functions.keys import day_key
from lakeward.operators import catchup, erasure, ods, statements
from lakeward.operators.partitions import read_partitioned
from lakeward.plans import ods_flow, standing
from lakeward.sources.tables import FLOW_SESSION_EVENTS, FLOW_SESSIONS


def test_catchup_matches_sql(spark, sf001, scratch):
    report = standing.standing_lake_catchup(spark, sf001, f"{scratch}/lake", f"{scratch}/ods")
    assert_same(report, duck(sf001, standing.STANDING_LAKE_CATCHUP_SQL))
    again = standing.standing_lake_catchup(spark, sf001, f"{scratch}/lake", f"{scratch}/ods")
    assert_same(again, duck(sf001, standing.STANDING_LAKE_CATCHUP_SQL))


def at(day, hour=0):
    return dt.datetime(2025, 9, day, hour, tzinfo=dt.timezone.utc)


def warehouse(spark):
    session = lambda i, started, loaded: (i, "a", None, "v", started, None, "ios", 1, None, "home", None, loaded)
    event = lambda i, started, loaded, kind="click": (i, "a", 1, None, started, kind, None, None, None, loaded)
    sessions = [session(1, at(1), at(1, 5)), session(2, at(2), at(2, 5)), session(2, at(2), at(2, 5)), session(3, at(1), at(3))]
    events = [event(1, at(1), at(1, 5)), event(2, at(1), at(3), "chat_opened"), event(3, None, at(1, 5)), event(4, at(2), at(2))]
    return spark.createDataFrame(sessions, FLOW_SESSIONS), spark.createDataFrame(events, FLOW_SESSION_EVENTS)


def contents(spark, base):
    tables = {name: catchup.read_raw(spark, f"{base}/lake", name) for name in catchup.TABLES} | ods.read_ods(spark, f"{base}/ods")
    return {name: sorted(map(str, df.select(sorted(df.columns)).collect())) for name, df in tables.items()}


@pytest.mark.parametrize("restart", [[at(3), at(4)], [at(4)]], ids=["same run", "later run"])
def test_stopped_run_is_repeated_on_the_same_folders(spark, scratch, monkeypatch, restart):
    sessions, events = warehouse(spark)
    run = lambda base, time: catchup.catch_up(sessions, events, f"{base}/lake", f"{base}/ods", time)
    for time in (at(2), *restart):
        run(f"{scratch}/whole", time)

    run(f"{scratch}/stopped", at(2))
    with monkeypatch.context() as m:
        m.setattr(ods, "chats_transform", lambda events: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(f"{scratch}/stopped", at(3))
    assert catchup.read_raw(spark, f"{scratch}/stopped/lake", "flow_sessions").count() == 1
    for time in (*restart, *restart, at(2)):
        run(f"{scratch}/stopped", time)
    assert contents(spark, f"{scratch}/stopped") == contents(spark, f"{scratch}/whole")
    assert len(contents(spark, f"{scratch}/stopped")["flow_sessions"]) == 4
    assert sorted(catchup.read_runs(spark, f"{scratch}/stopped/lake").collect()) == sorted(catchup.read_runs(spark, f"{scratch}/whole/lake").collect())


def test_statement_build_matches_sql(spark, sf001):
    assert_same(standing.ods_statement_build(spark, sf001), duck(sf001, standing.ODS_STATEMENT_BUILD_SQL))


def test_statements_replace_one_day_and_stop_at_a_failure(spark, scratch):
    spark.createDataFrame([(1, "20250901"), (2, "20250902"), (3, "20250902")], "id int, day string").write.parquet(f"{scratch}/raw")
    selects = [("a", "SELECT id FROM raw WHERE day = particion"), ("b", "SELECT count(*) AS days, max(dt) AS newest FROM a"), ("c", "SELECT id * 2 AS twice FROM a")]
    build = lambda selects, day: statements.build_day(spark, {"raw": f"{scratch}/raw"}, selects, f"{scratch}/ods", day)
    build(selects, "20250901")
    tables = build(selects, "2025-09-02")
    rows = lambda: {name: sorted(map(tuple, df.collect())) for name, df in tables.items()}
    held = {"a": [(1, "20250901"), (2, "20250902"), (3, "20250902")], "b": [(1, "20250901", "20250901"), (3, "20250902", "20250902")]}
    held["c"] = sorted([(2, "20250901"), (2, "20250902"), (4, "20250902"), (6, "20250902")])
    assert rows() == held

    broken = [("a", "SELECT 9 AS id"), ("b", "SELECT id AS days, raise_error('stop') AS newest FROM a"), selects[2]]
    with pytest.raises(Exception, match="stop"):
        build(broken, "20250902")
    tables = {name: spark.read.schema(df.schema).parquet(f"{scratch}/ods/{name}") for name, df in tables.items()}
    assert rows() == held | {"a": [(1, "20250901"), (9, "20250902")]}
    build([("a", "SELECT id FROM raw WHERE id > 5")], "20250902")
    assert spark.read.parquet(f"{scratch}/ods/a").count() == 1


@pytest.fixture
def stored(spark, scratch):
    """Three small tables: user 7 signs in during session 1, and only one table knows that session 2 is theirs."""
    session = lambda i, user, started: (i, "a", user, "v", started, None, "ios", 1, None, "home", None, at(5))
    event = lambda i, session, user, started: (i, "a", session, user, started, "click", None, None, None, at(5))
    sessions = [session(1, None, at(1)), session(2, 7, at(2)), session(3, 8, at(2)), session(3, 8, at(2)), session(4, 8, at(3))]
    events = [event(1, 1, None, at(1)), event(2, 1, 7, at(1)), event(3, 2, None, at(3)), event(4, 3, 8, at(3)), event(5, 1, 7, None), event(6, 9, None, at(4))]
    frames = {
        "flow_sessions": spark.createDataFrame(sessions, FLOW_SESSIONS).withColumn("dt", day_key("flow_session_start")),
        "flow_session_events": spark.createDataFrame(events, FLOW_SESSION_EVENTS).withColumn("dt", day_key("event_start")),
    }
    frames["lake_session_events"] = frames["flow_session_events"].where("dt IS NOT NULL").withColumn("ingested_at", F.lit(at(6)))
    for name, df in frames.items():
        df.write.partitionBy("dt").parquet(f"{scratch}/{name}")
    return scratch


def left(spark, lake):
    ids = {"flow_sessions": "session_id", "flow_session_events": "event_id", "lake_session_events": "event_id"}
    return {name: sorted(r[0] for r in read_partitioned(spark, f"{lake}/{name}", erasure.TABLES[name]).select(key).collect()) for name, key in ids.items()}


KEPT = {"flow_sessions": [3, 3, 4], "flow_session_events": [4, 6], "lake_session_events": [4, 6]}


def test_erasure_follows_sessions_and_leaves_other_days(spark, stored):
    untouched = sorted(Path(stored, "flow_sessions", "dt=20250903").iterdir())
    report = erasure.erase_users(spark, stored, [7])
    assert left(spark, stored) == KEPT
    assert sorted(map(tuple, report.where("table_name = 'flow_session_events'").collect()), key=str) == [
        ("flow_session_events", "20250901", 2, 0), ("flow_session_events", "20250903", 1, 1), ("flow_session_events", None, 1, 0)
    ]
    assert sorted(Path(stored, "flow_sessions", "dt=20250903").iterdir()) == untouched
    assert erasure.erase_users(spark, stored, [7]).count() == 0
    assert left(spark, stored) == KEPT


def test_stopped_erasure_is_repeated(spark, stored, monkeypatch):
    before = left(spark, stored)
    replace, done = erasure.replace_partitions, []

    def stop_after_first(*args):
        if done:
            raise OSError("stopped")
        done.append(replace(*args))

    with monkeypatch.context() as m:
        m.setattr(erasure, "replace_partitions", stop_after_first)
        with pytest.raises(OSError):
            erasure.erase_users(spark, stored, [7])
    assert left(spark, stored) == before | {"flow_sessions": KEPT["flow_sessions"]}
    erasure.erase_users(spark, stored, [7])
    assert left(spark, stored) == KEPT


@pytest.fixture
def snapshot(spark, scratch):
    """A warehouse with a third dataset whose lake copy is missing."""
    sessions, events = warehouse(spark)
    sessions.write.parquet(f"{scratch}/flow_sessions.parquet")
    events = events.union(events.where("event_id = 1").withColumn("dataset", F.lit("third")).withColumn("event_id", F.lit(9)))
    events.write.parquet(f"{scratch}/flow_session_events.parquet")
    lake = events.where("dataset <> 'third' AND event_start IS NOT NULL").withColumn("dt", day_key("event_start")).withColumn("ingested_at", F.lit(at(6)))
    lake.write.parquet(f"{scratch}/lake_session_events.parquet")
    return scratch


def test_repair_brings_back_a_missing_dataset(spark, snapshot):
    report = {r.dt: (r.rounds_failed, r.ok_final) for r in ods_flow.repair_until_valid(spark, snapshot).collect()}
    assert report == {"20250901": (1, True), "20250902": (0, True)}


def test_day_scan_reads_both_layouts_and_no_other_day(spark, snapshot):
    lake = spark.read.parquet(f"{snapshot}/lake_session_events.parquet")
    lake.write.partitionBy("dt").parquet(f"{snapshot}/keyed")
    for day in ("20250901", "20250902"):
        lake.where(F.col("dt") == day).drop("dt").write.parquet(f"{snapshot}/bare/{day}")
    for folder, bare in (("keyed", False), ("bare", True)):
        scan = lambda day: ods_flow.day_partition_scan(spark, f"{snapshot}/{folder}", day, bare)
        assert sorted(map(tuple, scan("2025-09-01").collect())) == sorted(map(tuple, lake.where("dt = '20250901'").select(*scan("20250901").columns).collect()))
        assert scan("20250905").count() == 0
