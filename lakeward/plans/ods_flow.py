"""Runnable jobs of the session flow: warehouse to raw lake to ODS, its validation, repair and export.

Writing jobs put their tables under a fresh run folder in the shared root
(``spark.checkpoint.dir``) and return what they read back. Jobs that change
an existing lake first copy the given lake snapshot into their run folder,
laid out by ``(dataset, dt)``, and work on that copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.keys import as_timestamp, day_key, day_of, days_between, fmt_day, in_days, parse_day
from lakeward.operators import exports, ingest, ods
from lakeward.operators import sessions as sessions_ops
from lakeward.operators.partitions import read_partitioned, replace_partitions, scan_day
from lakeward.operators.reconcile import count_reconcile, multi_source_reconcile
from lakeward.plans.common import day_or_latest, newest, range_or_all, start
from lakeward.session import ensure_checkpoint_dir, read_or_empty, run_dir
from lakeward.sources.tables import FLOW_SESSION_EVENTS, FLOW_SESSIONS, LAKE_SESSION_EVENTS, read_table, table_path

LAKE_EVENTS_SCHEMA = LAKE_SESSION_EVENTS
LAKE_SESSIONS_SCHEMA = FLOW_SESSIONS + ", dt string"


def _warehouse(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Both warehouse tables, read with their explicit schemas."""
    sessions = spark.read.schema(FLOW_SESSIONS).parquet(table_path(root, "flow_sessions"))
    events = spark.read.schema(FLOW_SESSION_EVENTS).parquet(table_path(root, "flow_session_events"))
    return sessions, events


def _lake(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LAKE_SESSION_EVENTS).parquet(table_path(root, "lake_session_events"))


def stage_lake(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Copy the lake snapshot, unchanged, to ``dest`` laid out by ``(dataset, dt)``; return the copy."""
    replace_partitions(_lake(spark, root), dest, ["dataset", "dt"])
    return read_partitioned(spark, dest, LAKE_EVENTS_SCHEMA)


def _all_days(spark: SparkSession, root: str, first, last) -> tuple[str, str]:
    sessions, events = _warehouse(spark, root)
    return range_or_all(first, last, [(events, "event_start", False), (_lake(spark, root), "dt", True), (sessions, "flow_session_start", False)])


# --- transforms -------------------------------------------------------------


def ods_sessions_transform(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """ODS sessions of one day (default: the newest session day)."""
    start(spark)
    sessions, _ = _warehouse(spark, root)
    d = day_or_latest(day, sessions, "flow_session_start")
    return ods.sessions_transform(sessions, d)


def ods_events_transform(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """ODS events of one day from the raw lake (default: the newest lake day)."""
    start(spark)
    lake = _lake(spark, root)
    d = day_or_latest(day, lake, "dt", is_key=True)
    return ods.events_transform(lake, d)


def ods_chats_transform(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """ODS chats of one day, taken from that day's ODS events."""
    return ods.chats_transform(ods_events_transform(spark, root, day))


# --- build, validate, repair -------------------------------------------------


def ods_hourly_build(spark: SparkSession, root: str, day: str | None = None, ods_root: str | None = None) -> DataFrame:
    """Build one day of the three ODS tables from the raw lake, replacing only that day.

    The stored day is compared with what the lake gives; a difference fails the job.
    """
    start(spark)
    sessions, _ = _warehouse(spark, root)
    lake = _lake(spark, root)
    d = day_or_latest(day, lake, "dt", is_key=True)
    ods_root = ods_root or run_dir(spark, "ods") + "/ods"
    ods.build(sessions, lake, ods_root, d)
    stored = ods.read_ods(spark, ods_root)
    _require(ods.validate(spark, ods.ods_tables(sessions, lake, d, d), stored, d), f"the stored ODS of {d} differs from the lake")
    return ods.row_counts(spark, stored, d)


def layer_validate(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Per ODS table and day: build from the lake copy against build from the warehouse."""
    start(spark)
    first, last = _all_days(spark, root, first, last)
    sessions, events = _warehouse(spark, root)
    expected = ods.ods_tables(sessions, events, first, last, raw="warehouse")
    actual = ods.ods_tables(sessions, _lake(spark, root), first, last, raw="lake")
    return ods.validate(spark, expected, actual, first, last)


def _require(report: DataFrame, fault: str) -> None:
    """Fail the job if any row of a report isn't ``ok``."""
    if not report.where(~F.col("ok")).isEmpty():
        raise RuntimeError(fault)


def _failing_days(report: DataFrame) -> list[str]:
    return sorted(r[0] for r in report.where(~F.col("day_ok")).select("dt").distinct().collect())


def _recopy_days(spark: SparkSession, root: str, lake_dest: str, lake: DataFrame, first: str, last: str, days: list[str]) -> None:
    """Replace every lake partition of the days with the warehouse rows of those days."""
    if not days:
        return
    _, events = _warehouse(spark, root)
    arrived = events.where(in_days("event_start", first, last)).where(day_key("event_start").isin(*days))
    held = lake.where(F.col("dt").isin(*days))
    datasets = sorted(r[0] for r in arrived.select("dataset").union(held.select("dataset")).distinct().collect())
    ingest.warehouse_copy(events.withColumn("ingested_at", F.current_timestamp()), "event_start", lake_dest, first, last, datasets, days)


def _validate_stored(spark: SparkSession, root: str, ods_root: str, first: str, last: str) -> DataFrame:
    sessions, events = _warehouse(spark, root)
    return ods.validate_against(spark, sessions, events, ods.read_ods(spark, ods_root), first, last, raw="warehouse")


def _repair_setup(spark: SparkSession, root: str, job: str, first, last):
    start(spark)
    ensure_checkpoint_dir(spark)
    first, last = _all_days(spark, root, first, last)
    base = run_dir(spark, job)
    lake = stage_lake(spark, root, f"{base}/lake")
    sessions, _ = _warehouse(spark, root)
    ods.build(sessions, lake, f"{base}/ods", first, last)
    return first, last, base, lake, sessions


def _repair_round(spark, root, base, lake, sessions, first, last) -> list[str]:
    """Validate the stored ODS; re-copy and rebuild the failing days. Returns them."""
    report = _validate_stored(spark, root, f"{base}/ods", first, last).checkpoint()
    failing = _failing_days(report)
    if failing:
        _recopy_days(spark, root, f"{base}/lake", lake, first, last, failing)
        lake = read_partitioned(spark, f"{base}/lake", LAKE_EVENTS_SCHEMA)
        ods.build(sessions, lake, f"{base}/ods", first, last, days=failing)
    return failing


def ods_daily_repair(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Validate the ODS days, rebuild failing days from the warehouse, validate again, export.

    Without a range every day of the sources is handled.
    """
    first, last, base, lake, sessions = _repair_setup(spark, root, "ods_daily_repair", first, last)
    failing = set(_repair_round(spark, root, base, lake, sessions, first, last))
    after = _validate_stored(spark, root, f"{base}/ods", first, last)
    tables = ods.read_ods(spark, f"{base}/ods")
    days = days_between(first, last)
    for name, df in tables.items():
        exports.export_days(df.where(F.col("dt").between(first, last)), f"{base}/export/{name}", days)
    spine = ods.day_spine(spark, first, last)
    failed = spark.createDataFrame([(d,) for d in sorted(failing)], "dt string").withColumn("failed_before", F.lit(True))
    day_ok = after.groupBy("dt").agg(F.bool_and("ok").alias("ok_after"))
    ev = tables["ods_events"].where(F.col("dt").between(first, last)).groupBy("dt").agg(F.count(F.lit(1)).alias("n"))
    out = spine.join(F.broadcast(failed), "dt", "left").join(day_ok, "dt", "left").join(ev, "dt", "left")
    return out.select(
        "dt",
        F.coalesce("failed_before", F.lit(False)).alias("failed_before"),
        F.coalesce("failed_before", F.lit(False)).alias("rebuilt"),
        F.coalesce("ok_after", F.lit(False)).alias("ok_after"),
        F.coalesce("n", F.lit(0)).cast("long").alias("ods_events_rows"),
    )


def repair_until_valid(
    spark: SparkSession, root: str, first: str | None = None, last: str | None = None, max_rounds: int = 3
) -> DataFrame:
    """Repeat validate-and-rebuild until every day passes or ``max_rounds`` rounds ran."""
    first, last, base, lake, sessions = _repair_setup(spark, root, "repair_until_valid", first, last)
    rounds: dict[str, int] = {}
    final_failing: list[str] = []
    for i in range(max_rounds):
        lake = read_partitioned(spark, f"{base}/lake", LAKE_EVENTS_SCHEMA)
        failing = _repair_round(spark, root, base, lake, sessions, first, last)
        for d in failing:
            rounds[d] = rounds.get(d, 0) + 1
        if not failing:
            break
        if i == max_rounds - 1:
            final_failing = _failing_days(_validate_stored(spark, root, f"{base}/ods", first, last))
    counts = spark.createDataFrame(sorted(rounds.items()), "dt string, rounds_failed int")
    still = spark.createDataFrame([(d,) for d in final_failing], "dt string").withColumn("_bad", F.lit(True))
    out = ods.day_spine(spark, first, last).join(F.broadcast(counts), "dt", "left").join(F.broadcast(still), "dt", "left")
    return out.select(
        "dt",
        F.coalesce("rounds_failed", F.lit(0)).cast("int").alias("rounds_failed"),
        F.col("_bad").isNull().alias("ok_final"),
    )


# --- export ------------------------------------------------------------------


def ods_daily_export(spark: SparkSession, root: str, day: str | None = None, dest: str | None = None) -> DataFrame:
    """Export one day of the three ODS tables as headerless gzip CSV under ``dest/<table>/<day>``."""
    start(spark)
    sessions, _ = _warehouse(spark, root)
    lake = _lake(spark, root)
    d = day_or_latest(day, lake, "dt", is_key=True)
    dest = dest or run_dir(spark, "ods_daily_export") + "/export"
    tables = ods.ods_tables(sessions, lake, d, d)
    stats = []
    for name, df in tables.items():
        stats.append(exports.export_days(df, f"{dest}/{name}", [d], id_col=ods.ODS_ID_COLUMNS[name]))
    return spark.createDataFrame(
        [(name, d, rows, ids) for name, (rows, ids) in zip(tables, stats)],
        "table_name string, dt string, rows bigint, id_sum decimal(38,0)",
    )


def export_roundtrip_check(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Export the days of the three ODS tables, read the folders back and compare them with the ODS."""
    start(spark)
    first, last = _all_days(spark, root, first, last)
    sessions, _ = _warehouse(spark, root)
    lake = _lake(spark, root)
    days = days_between(first, last)
    dest = run_dir(spark, "export_roundtrip_check") + "/export"
    expected = ods.ods_tables(sessions, lake, first, last)
    for name, df in expected.items():
        exports.export_days(df, f"{dest}/{name}", days)
    actual = {
        name: exports.read_exports(spark, f"{dest}/{name}", ods.ODS_SCHEMAS[name].rsplit(", dt string", 1)[0], days)
        for name in expected
    }
    report = ods.validate(spark, expected, actual, first, last)
    return report.select(
        "table_name",
        "dt",
        F.col("expected_rows").alias("ods_rows"),
        F.col("actual_rows").alias("exported_rows"),
        "missing_rows",
        "extra_rows",
        "ok",
    )


# --- ingest and backfill -----------------------------------------------------


def _ingest(spark: SparkSession, root: str, lake_root: str, first: str, last: str) -> DataFrame:
    sessions, events = _warehouse(spark, root)
    ingest.warehouse_copy(sessions, "flow_session_start", f"{lake_root}/flow_sessions", first, last)
    ingest.warehouse_copy(events, "event_start", f"{lake_root}/flow_session_events", first, last)
    ws = read_partitioned(spark, f"{lake_root}/flow_sessions", LAKE_SESSIONS_SCHEMA)
    we = read_partitioned(spark, f"{lake_root}/flow_session_events", FLOW_SESSION_EVENTS + ", dt string")
    return ingest.copy_audit(spark, sessions, "flow_session_start", ws, "flow_sessions", first, last).unionByName(
        ingest.copy_audit(spark, events, "event_start", we, "flow_session_events", first, last)
    )


def warehouse_session_ingest(spark: SparkSession, root: str, day: str | None = None, lake_root: str | None = None) -> DataFrame:
    """Copy one day of warehouse sessions and events of both datasets to the raw lake and audit counts."""
    start(spark)
    _, events = _warehouse(spark, root)
    d = day_or_latest(day, events, "event_start")
    lake_root = lake_root or run_dir(spark, "warehouse_session_ingest") + "/lake"
    return _ingest(spark, root, lake_root, d, d)


def _ingested(spark: SparkSession, lake_root: str) -> tuple[DataFrame, DataFrame]:
    """Sessions and events of a lake that ``_ingest`` wrote."""
    sessions = read_partitioned(spark, f"{lake_root}/flow_sessions", LAKE_SESSIONS_SCHEMA)
    return sessions, read_partitioned(spark, f"{lake_root}/flow_session_events", FLOW_SESSION_EVENTS + ", dt string")


def hourly_session_flow(spark: SparkSession, root: str, day: str | None = None, base: str | None = None) -> DataFrame:
    """Ingest the day, audit counts, build the three ODS tables on the fresh lake and validate them.

    Lake and ODS lie in ``base`` and stay there between runs. A failed count audit
    stops the flow before the build. Every stage replaces only the day's partitions,
    so a flow that was stopped is run again on the same folder.
    """
    start(spark)
    _, events = _warehouse(spark, root)
    d = day_or_latest(day, events, "event_start")
    base = base or run_dir(spark, "hourly_session_flow")
    audit = _ingest(spark, root, f"{base}/lake", d, d).cache()
    _require(audit, f"count audit failed for {d}; the ODS was not built")
    ods.build(*_ingested(spark, f"{base}/lake"), f"{base}/ods", d)
    report = _validate_stored(spark, root, f"{base}/ods", d, d)
    counts = ods.row_counts(spark, ods.read_ods(spark, f"{base}/ods"), d)
    ods_rows = counts.join(report.select("table_name", "dt", "ok"), ["table_name", "dt"]).select(
        F.lit("ods").alias("stage"), "table_name", "dt", "rows", "ok"
    )
    ingest_rows = audit.groupBy("table_name", "dt").agg(
        F.sum("written_rows").cast("long").alias("rows"), F.bool_and("ok").alias("ok")
    ).select(F.lit("ingest").alias("stage"), "table_name", "dt", "rows", "ok")
    return ingest_rows.unionByName(ods_rows)


def ods_backfill_range(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Rebuild the raw lake and the ODS for a whole range of days in one run, then validate every day."""
    start(spark)
    sessions, events = _warehouse(spark, root)
    first, last = range_or_all(first, last, [(events, "event_start", False), (sessions, "flow_session_start", False)])
    base = run_dir(spark, "ods_backfill_range")
    _require(_ingest(spark, root, f"{base}/lake", first, last), f"count audit failed between {first} and {last}; the ODS was not built")
    ods.build(*_ingested(spark, f"{base}/lake"), f"{base}/ods", first, last)
    report = _validate_stored(spark, root, f"{base}/ods", first, last)
    counts = ods.row_counts(spark, ods.read_ods(spark, f"{base}/ods"), first, last)
    return counts.join(report.select("table_name", "dt", "ok"), ["table_name", "dt"])


def reconcile_then_reingest(spark: SparkSession, root: str) -> DataFrame:
    """Re-copy from the warehouse only the days whose lake copy fails the per-dataset count check."""
    start(spark)
    _, events = _warehouse(spark, root)
    base = run_dir(spark, "reconcile_then_reingest")
    lake = stage_lake(spark, root, f"{base}/lake")
    ensure_checkpoint_dir(spark)
    before = multi_source_reconcile(count_reconcile(events, lake, "event_start")).checkpoint()
    failing = sorted(fmt_day(r[0]) for r in before.where(~F.col("all_datasets_ok")).select("event_date").collect())
    if failing:
        first, last = failing[0], failing[-1]
        _recopy_days(spark, root, f"{base}/lake", lake, first, last, failing)
    lake_after = read_partitioned(spark, f"{base}/lake", LAKE_EVENTS_SCHEMA)
    after = multi_source_reconcile(count_reconcile(events, lake_after, "event_start"))
    return before.select("event_date", F.col("all_datasets_ok").alias("was_ok")).join(
        after.select("event_date", "source_rows", F.col("target_rows").alias("target_rows_after")), "event_date", "full_outer"
    ).select(
        "event_date",
        F.coalesce("was_ok", F.lit(True)).alias("was_ok"),
        (~F.coalesce("was_ok", F.lit(True))).alias("reingested"),
        F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"),
        F.coalesce("target_rows_after", F.lit(0)).cast("long").alias("target_rows_after"),
    ).withColumn("ok_after", F.col("source_rows") == F.col("target_rows_after"))


def late_partition_refresh(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    """Rebuild only the lake dataset-days that received late warehouse rows in the load window.

    Default window: the last seven load days, ending with the newest load.
    """
    start(spark)
    _, events = _warehouse(spark, root)
    if until is None or since is None:
        last_load = newest(events, "loaded_at")
        end = dt.datetime.combine(last_load.date(), dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
        until = until or end
        since = since or end - dt.timedelta(days=7)
    since, until = as_timestamp(since), as_timestamp(until)
    base = run_dir(spark, "late_partition_refresh")
    ensure_checkpoint_dir(spark)
    stage_lake(spark, root, f"{base}/lake")
    late = (
        events.where((F.col("loaded_at") >= F.lit(since)) & (F.col("loaded_at") < F.lit(until)))
        .where(F.col("event_start") < F.lit(dt.datetime.combine(since.date(), dt.time(), dt.timezone.utc)))
        .groupBy(day_key("event_start").alias("dt"), "dataset")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    ).checkpoint()
    targets = [(r[0], r[1]) for r in late.select("dt", "dataset").collect()]
    if targets:
        days = sorted({d for d, _ in targets})
        pick = F.lit(False)
        for d, ds in targets:
            pick = pick | ((F.col("dt") == d) & (F.col("dataset") == ds))
        rows = events.where(in_days("event_start", days[0], days[-1])).withColumn("dt", day_key("event_start"))
        rows = rows.withColumn("ingested_at", F.current_timestamp()).where(pick)
        replace_partitions(rows, f"{base}/lake", ["dataset", "dt"], [{"dataset": ds, "dt": d} for d, ds in targets])
    after = (
        read_partitioned(spark, f"{base}/lake", LAKE_EVENTS_SCHEMA)
        .groupBy("dt", "dataset")
        .agg(F.count(F.lit(1)).alias("rows_after"))
    )
    return late.join(after, ["dt", "dataset"], "left").select(
        F.to_date("dt", "yyyyMMdd").alias("event_date"),
        "dataset",
        F.col("late_rows").cast("long").alias("late_rows"),
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
    )


# --- raw lake maintenance ----------------------------------------------------


def day_partition_scan(spark: SparkSession, lake: str, day: str, bare_folders: bool = False) -> DataFrame:
    """All columns of one day of a stored lake of session events; no other day is read.

    The lake is laid out in folders ``dt=<yyyyMMdd>`` or, with ``bare_folders``,
    ``<yyyyMMdd>``. A missing day has no rows.
    """
    start(spark)
    d = fmt_day(parse_day(day))
    if bare_folders:
        return read_or_empty(spark, f"{lake}/{d}", LAKE_SESSION_EVENTS).withColumn("dt", F.lit(d))
    return scan_day(spark, lake, LAKE_SESSION_EVENTS, d)


def raw_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per lake day and dataset: repeated event ids and rows repeated by double loads."""
    start(spark)
    lake = _lake(spark, root)
    cols = [c for c in lake.columns if c != "ingested_at"]
    per_row = lake.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("dt", "dataset", "event_id").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    return (
        per_id.groupBy("dt", "dataset")
        .agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_event_ids"),
            F.sum("_distinct").cast("long").alias("_d"),
        )
        .select(
            "dt",
            "dataset",
            "rows",
            "distinct_event_ids",
            (F.col("rows") - F.col("distinct_event_ids")).alias("surplus_rows"),
            (F.col("rows") - F.col("_d")).alias("reloaded_rows"),
        )
    )


def raw_lake_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the lake copy with one row per event id: the first ingested, first loaded copy."""
    start(spark)
    ensure_checkpoint_dir(spark)
    base = run_dir(spark, "raw_lake_dedup")
    lake = _lake(spark, root)
    replace_partitions(lake, f"{base}/lake", ["dt"])
    stored = read_partitioned(spark, f"{base}/lake", LAKE_SESSION_EVENTS)
    order = F.struct("ingested_at", "loaded_at", "dataset", F.col("value").isNull(), "value")
    kept = stored.groupBy("event_id").agg(F.min_by(F.struct(*stored.columns), order).alias("r")).select("r.*")
    kept = kept.checkpoint()
    days = [{"dt": r[0]} for r in stored.select("dt").distinct().collect()]
    replace_partitions(kept, f"{base}/lake", ["dt"], days)
    return read_partitioned(spark, f"{base}/lake", LAKE_SESSION_EVENTS)


def lookback_slice(
    spark: SparkSession, root: str, as_of=None, days: int = 7, utc_offset_hours: int = 0
) -> DataFrame:
    """Events of the ``days`` whole local days before ``as_of``, with day, hour, month and age keys.

    Local time is UTC plus ``utc_offset_hours``. The default reference time
    is the newest event.
    """
    start(spark)
    _, events = _warehouse(spark, root)
    as_of = as_timestamp(as_of) if as_of is not None else newest(events, "event_start")
    shift = dt.timedelta(hours=utc_offset_hours)
    a = (as_of + shift).date()
    lo = dt.datetime.combine(a - dt.timedelta(days=days), dt.time(), dt.timezone.utc) - shift
    hi = dt.datetime.combine(a, dt.time(), dt.timezone.utc) - shift
    local = F.col("event_start") + F.expr(f"INTERVAL {int(utc_offset_hours)} HOURS")
    return (
        events.where((F.col("event_start") >= F.lit(lo)) & (F.col("event_start") < F.lit(hi)))
        .withColumn("_local", local)
        .select(
            *FLOW_EVENT_COLUMNS,
            F.date_format("_local", "yyyyMMdd").alias("dt"),
            F.date_format("_local", "HH").alias("hr"),
            F.date_format("_local", "yyyyMM").alias("ym"),
            F.datediff(F.lit(a), F.to_date("_local")).cast("int").alias("days_ago"),
        )
    )


FLOW_EVENT_COLUMNS = ods.EVENT_COLUMNS


def session_event_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Per day and dataset: warehouse events whose session is missing from the session table."""
    start(spark)
    sessions, events = _warehouse(spark, root)
    known = sessions.select("session_id").distinct()
    orphans = events.join(known, "session_id", "left_anti")
    return orphans.groupBy(day_of("event_start").alias("event_date"), "dataset").agg(
        F.count(F.lit(1)).alias("orphan_events"), F.count_distinct("session_id").alias("orphan_sessions")
    )


def session_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day, country and platform: sessions that searched, filled a cart, checked out and ordered."""
    start(spark)
    return sessions_ops.conversion_funnel(*_warehouse(spark, root), read_table(spark, root, "country"))


def ods_session_event_consistency(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Per ODS day: events whose session is filed under another day, or found nowhere."""
    start(spark)
    lake = _lake(spark, root)
    first, last = range_or_all(first, last, [(lake, "dt", True)])
    return sessions_ops.same_day_consistency(ods.events_transform(lake, first, last), _warehouse(spark, root)[0])


def day_gap_report(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Days of the range on which a table holds no rows for a dataset or platform it normally carries."""
    start(spark)
    _, events = _warehouse(spark, root)
    lake = _lake(spark, root)
    ga = spark.read.parquet(table_path(root, "ga_sessions"))
    first, last = range_or_all(
        first, last, [(events, "event_start", False), (lake, "dt", True), (ga, "shard_date", True)]
    )
    groups = (
        events.where(in_days("event_start", first, last))
        .select(F.lit("flow_session_events").alias("table_name"), "dataset", day_key("event_start").alias("day"))
        .unionByName(
            lake.where(F.col("dt").between(first, last)).select(
                F.lit("lake_session_events").alias("table_name"), "dataset", F.col("dt").alias("day")
            )
        )
        .unionByName(
            ga.where(F.col("shard_date").between(first, last)).select(
                F.lit("ga_sessions").alias("table_name"),
                F.col("shard_platform").alias("dataset"),
                F.col("shard_date").alias("day"),
            )
        )
        .distinct()
    )
    carried = groups.select("table_name", "dataset").distinct()
    expected = carried.select(
        "table_name",
        "dataset",
        F.explode(F.sequence(F.to_date(F.lit(first), "yyyyMMdd"), F.to_date(F.lit(last), "yyyyMMdd"))).alias("_d"),
    ).select("table_name", "dataset", F.date_format("_d", "yyyyMMdd").alias("day"))
    return expected.join(groups, ["table_name", "dataset", "day"], "left_anti")


ODS_SESSIONS_TRANSFORM_SQL = """
SELECT DISTINCT *, strftime(flow_session_start, '%Y%m%d') AS dt FROM flow_sessions
WHERE CAST(flow_session_start AS DATE) = (SELECT max(CAST(flow_session_start AS DATE)) FROM flow_sessions)
"""

ODS_EVENTS_TRANSFORM_SQL = """
SELECT DISTINCT event_id, dataset, session_id, user_id, event_start, event_type, screen, value, props, loaded_at, dt
FROM lake_session_events WHERE dt = (SELECT max(dt) FROM lake_session_events)
"""

ODS_CHATS_TRANSFORM_SQL = f"""
SELECT dataset, session_id, event_id AS chat_id, event_start AS chat_start, event_type AS chat_kind, dt
FROM ({ODS_EVENTS_TRANSFORM_SQL}) WHERE event_type IN ('chat_opened', 'chat_message')
"""

DAY_PARTITION_SCAN_SQL = """
SELECT * FROM lake_session_events WHERE dt = (SELECT max(dt) FROM lake_session_events)
"""

SESSION_EVENT_ORPHANS_SQL = """
SELECT CAST(e.event_start AS DATE) AS event_date, e.dataset, count(*) AS orphan_events,
       count(DISTINCT e.session_id) AS orphan_sessions
FROM flow_session_events e ANTI JOIN flow_sessions s ON e.session_id = s.session_id
GROUP BY 1, 2
"""

RAW_DUPLICATE_REPORT_SQL = """
WITH d AS (
  SELECT dt, dataset, count(*) AS rows, count(DISTINCT event_id) AS distinct_event_ids FROM lake_session_events GROUP BY 1, 2),
r AS (
  SELECT dt, dataset, count(*) AS distinct_rows FROM (
    SELECT DISTINCT event_id, dataset, session_id, user_id, event_start, event_type, screen, value, props, loaded_at, dt
    FROM lake_session_events) GROUP BY 1, 2)
SELECT dt, dataset, rows, distinct_event_ids, rows - distinct_event_ids AS surplus_rows, rows - distinct_rows AS reloaded_rows
FROM d JOIN r USING (dt, dataset)
"""

LOOKBACK_SLICE_SQL = """
WITH p AS (
  SELECT CAST(max(event_start) AS DATE) AS a FROM flow_session_events),
l AS (
  SELECT e.*, timezone('UTC', e.event_start) AS lt, p.a FROM flow_session_events e, p)
SELECT event_id, dataset, session_id, user_id, event_start, event_type, screen, value, props, loaded_at,
       strftime(lt, '%Y%m%d') AS dt, strftime(lt, '%H') AS hr, strftime(lt, '%Y%m') AS ym,
       CAST(a - CAST(lt AS DATE) AS INTEGER) AS days_ago
FROM l WHERE CAST(lt AS DATE) BETWEEN a - 7 AND a - 1
"""

DAY_GAP_REPORT_SQL = """
WITH g AS (
  SELECT DISTINCT 'flow_session_events' AS table_name, dataset, strftime(event_start, '%Y%m%d') AS day
  FROM flow_session_events WHERE event_start IS NOT NULL
  UNION SELECT DISTINCT 'lake_session_events', dataset, dt FROM lake_session_events
  UNION SELECT DISTINCT 'ga_sessions', shard_platform, shard_date FROM ga_sessions),
r AS (SELECT min(day) AS lo, max(day) AS hi FROM g),
days AS (
  SELECT strftime(d, '%Y%m%d') AS day
  FROM r, generate_series(strptime(r.lo, '%Y%m%d'), strptime(r.hi, '%Y%m%d'), INTERVAL 1 DAY) t(d)),
carried AS (SELECT DISTINCT table_name, dataset FROM g)
SELECT c.table_name, c.dataset, d.day FROM carried c CROSS JOIN days d
EXCEPT SELECT table_name, dataset, day FROM g
"""


WAREHOUSE_SESSION_INGEST_SQL = """
WITH d AS (SELECT max(CAST(event_start AS DATE)) AS day FROM flow_session_events),
ds AS (SELECT * FROM (VALUES ('prod_core'), ('prod_express')) x(dataset)),
tn AS (SELECT * FROM (VALUES ('flow_sessions'), ('flow_session_events')) x(table_name)),
s AS (
  SELECT 'flow_sessions' AS table_name, dataset, count(*) AS n
  FROM flow_sessions, d WHERE CAST(flow_session_start AS DATE) = d.day GROUP BY dataset
  UNION ALL
  SELECT 'flow_session_events', dataset, count(*) FROM flow_session_events, d
  WHERE CAST(event_start AS DATE) = d.day GROUP BY dataset)
SELECT tn.table_name, ds.dataset, strftime(d.day, '%Y%m%d') AS dt, coalesce(s.n, 0) AS source_rows,
       coalesce(s.n, 0) AS written_rows, true AS ok
FROM tn CROSS JOIN ds CROSS JOIN d LEFT JOIN s ON s.table_name = tn.table_name AND s.dataset = ds.dataset
"""

_LAKE_DAY_SQL = """
  d AS (SELECT max(dt) AS day FROM lake_session_events),
  e AS (
    SELECT DISTINCT event_id, dataset, session_id, user_id, event_start, event_type, screen, value, props, loaded_at
    FROM lake_session_events, d WHERE lake_session_events.dt = d.day),
  s AS (SELECT DISTINCT flow_sessions.* FROM flow_sessions, d WHERE strftime(flow_session_start, '%Y%m%d') = d.day),
  c AS (SELECT * FROM e WHERE event_type IN ('chat_opened', 'chat_message'))"""

ODS_HOURLY_BUILD_SQL = f"""
WITH {_LAKE_DAY_SQL}
SELECT 'ods_sessions' AS table_name, d.day AS dt, (SELECT count(*) FROM s) AS rows FROM d
UNION ALL SELECT 'ods_events', d.day, (SELECT count(*) FROM e) FROM d
UNION ALL SELECT 'ods_chats', d.day, (SELECT count(*) FROM c) FROM d
"""

ODS_DAILY_EXPORT_SQL = f"""
WITH {_LAKE_DAY_SQL}
SELECT 'ods_sessions' AS table_name, d.day AS dt, (SELECT count(*) FROM s) AS rows, (SELECT sum(session_id) FROM s) AS id_sum FROM d
UNION ALL SELECT 'ods_events', d.day, (SELECT count(*) FROM e), (SELECT sum(event_id) FROM e) FROM d
UNION ALL SELECT 'ods_chats', d.day, (SELECT count(*) FROM c), (SELECT sum(event_id) FROM c) FROM d
"""

LAYER_VALIDATE_SQL = """
WITH exp_s AS (SELECT DISTINCT *, strftime(flow_session_start, '%Y%m%d') AS dt FROM flow_sessions),
exp_e AS (
  SELECT DISTINCT event_id, dataset, session_id, user_id, event_start, event_type, screen, value, props, loaded_at,
         strftime(event_start, '%Y%m%d') AS dt
  FROM flow_session_events WHERE event_start IS NOT NULL),
act_e AS (
  SELECT DISTINCT event_id, dataset, session_id, user_id, event_start, event_type, screen, value, props, loaded_at, dt
  FROM lake_session_events),
exp_c AS (SELECT dataset, session_id, event_id, event_start, event_type, dt FROM exp_e WHERE event_type IN ('chat_opened', 'chat_message')),
act_c AS (SELECT dataset, session_id, event_id, event_start, event_type, dt FROM act_e WHERE event_type IN ('chat_opened', 'chat_message')),
stats AS (
  SELECT 'ods_sessions' AS table_name, dt, count(*) AS e, count(*) AS a, 0 AS m, 0 AS x FROM exp_s GROUP BY dt
  UNION ALL SELECT 'ods_events', dt, count(*), 0, 0, 0 FROM exp_e GROUP BY dt
  UNION ALL SELECT 'ods_events', dt, 0, count(*), 0, 0 FROM act_e GROUP BY dt
  UNION ALL SELECT 'ods_events', dt, 0, 0, count(*), 0 FROM (SELECT * FROM exp_e EXCEPT ALL SELECT * FROM act_e) GROUP BY dt
  UNION ALL SELECT 'ods_events', dt, 0, 0, 0, count(*) FROM (SELECT * FROM act_e EXCEPT ALL SELECT * FROM exp_e) GROUP BY dt
  UNION ALL SELECT 'ods_chats', dt, count(*), 0, 0, 0 FROM exp_c GROUP BY dt
  UNION ALL SELECT 'ods_chats', dt, 0, count(*), 0, 0 FROM act_c GROUP BY dt
  UNION ALL SELECT 'ods_chats', dt, 0, 0, count(*), 0 FROM (SELECT * FROM exp_c EXCEPT ALL SELECT * FROM act_c) GROUP BY dt
  UNION ALL SELECT 'ods_chats', dt, 0, 0, 0, count(*) FROM (SELECT * FROM act_c EXCEPT ALL SELECT * FROM exp_c) GROUP BY dt),
days AS (SELECT dt FROM exp_s UNION SELECT dt FROM exp_e UNION SELECT dt FROM act_e),
span AS (
  SELECT strftime(x, '%Y%m%d') AS dt
  FROM (SELECT min(dt) AS lo, max(dt) AS hi FROM days) r,
       generate_series(strptime(r.lo, '%Y%m%d'), strptime(r.hi, '%Y%m%d'), INTERVAL 1 DAY) g(x)),
spine AS (SELECT t.table_name, span.dt FROM span, (VALUES ('ods_sessions'), ('ods_events'), ('ods_chats')) t(table_name)),
per AS (
  SELECT spine.table_name, spine.dt, coalesce(sum(e), 0) AS expected_rows, coalesce(sum(a), 0) AS actual_rows,
         coalesce(sum(m), 0) AS missing_rows, coalesce(sum(x), 0) AS extra_rows
  FROM spine LEFT JOIN stats USING (table_name, dt) GROUP BY spine.table_name, spine.dt)
SELECT *, missing_rows = 0 AND extra_rows = 0 AS ok,
       bool_and(missing_rows = 0 AND extra_rows = 0) OVER (PARTITION BY dt) AS day_ok
FROM per
"""
