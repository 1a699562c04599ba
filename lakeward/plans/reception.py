"""Runnable jobs over the reception-device event feed: archive, index, retention and device health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.keys import as_timestamp, day_key
from lakeward.functions.routing import index_dt_source
from lakeward.operators import orders, reception
from lakeward.operators.partitions import clustered, read_partitioned
from lakeward.plans.common import newest, start
from lakeward.session import ensure_checkpoint_dir, run_dir
from lakeward.sources.tables import RECEPTION_EVENTS, read_table, table_path

ARCHIVE_FEED = "RECEPTION"


def events(spark: SparkSession, root: str) -> DataFrame:
    """The reception feed, read with its explicit schema."""
    return spark.read.schema(RECEPTION_EVENTS).parquet(table_path(root, "reception_events"))


def _hour_floor(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=0, second=0, microsecond=0)


def _feed_hours(df: DataFrame, feed: str) -> tuple[dt.datetime, dt.datetime]:
    """``[first hour, last hour + 1)`` of a feed's event times."""
    f = df.where(F.col("feed") == feed)
    r = f.agg(F.unix_micros(F.min("event_time")), F.unix_micros(F.max("event_time"))).first()
    if r[0] is None:
        raise ValueError(f"no {feed} events to take a default window from")
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    lo = _hour_floor(epoch + dt.timedelta(microseconds=r[0]))
    hi = _hour_floor(epoch + dt.timedelta(microseconds=r[1])) + dt.timedelta(hours=1)
    return lo, hi


def reception_redelivery_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day: events delivered more than once and the surplus copies."""
    start(spark)
    return reception.redelivery_stats(events(spark, root))


def device_liveness(spark: SparkSession, root: str, as_of=None, threshold_minutes: int = 15) -> DataFrame:
    """Every device's last heartbeat at ``as_of`` (default: the newest heartbeat) and whether it went silent."""
    start(spark)
    ev = events(spark, root)
    as_of = as_timestamp(as_of) if as_of is not None else newest(reception.heartbeats(ev), "event_time")
    return reception.device_liveness(ev, as_of, threshold_minutes * 60)


def reception_device_feed_gaps(spark: SparkSession, root: str, gap_minutes: int = 15) -> DataFrame:
    """Periods in which a device sent heartbeats but received and acknowledged no order."""
    start(spark)
    return reception.feed_gaps(events(spark, root), gap_minutes * 60)


def order_reception_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every order's way through the restaurant's device, and the first step that is missing."""
    start(spark)
    deliveries = reception.first_deliveries(events(spark, root).select("event_id", "feed", "order_id", "event_time", "received_at"))
    return orders.reception_trace(read_table(spark, root, "order_events"), deliveries)


def device_online_intervals(spark: SparkSession, root: str, gap_minutes: int = 15) -> DataFrame:
    """Each device's online intervals, split where consecutive heartbeats are more than ``gap_minutes`` apart."""
    start(spark)
    return reception.online_intervals(events(spark, root), gap_minutes * 60)


def index_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per collection and day: approximate median, p95 and p99 of delivery delay."""
    start(spark)
    return reception.lag_quantiles(events(spark, root))


def event_window_extract(spark: SparkSession, root: str, feed: str = ARCHIVE_FEED, start_at=None, end_at=None) -> DataFrame:
    """Extract one feed's events of ``[start_at, end_at)`` to CSV and read the CSV back.

    The default window covers every hour the feed has events in.
    """
    start(spark)
    ev = events(spark, root)
    if start_at is None or end_at is None:
        lo, hi = _feed_hours(ev, feed)
        start_at, end_at = start_at or lo, end_at or hi
    dest = run_dir(spark, "event_window_extract") + "/extract"
    reception.write_extract(reception.extract(ev, feed, as_timestamp(start_at), as_timestamp(end_at)), dest)
    return reception.read_extract(spark, dest)


def archive_hours(spark: SparkSession, ev: DataFrame, base: str, first_hour: dt.datetime, end: dt.datetime) -> DataFrame:
    """Archive every hour of ``[first_hour, end)`` of RECEPTION events in one pass and audit each hop.

    Extract: one CSV write for the whole range, laid out by day (``dt``).
    Load: one Parquet write into the lake by ``(dt, hr)``; each hour of the
    range is replaced, empty hours cleared. The audit counts every hour at
    the source, in the CSV read back and in the lake read back.
    """
    source = reception.extract(ev, ARCHIVE_FEED, first_hour, end)
    extracted = source.withColumn("dt", day_key("event_time"))
    reception.write_extract(extracted, f"{base}/extract", ["dt"])
    staged = reception.read_extract(spark, f"{base}/extract", ["dt"])
    hours = []
    h = first_hour
    while h < end:
        hours.append(h)
        h += dt.timedelta(hours=1)
    reception.load_hours(staged.drop("dt"), f"{base}/lake", hours)
    lake = reception.read_hour_lake(spark, f"{base}/lake").where(
        (F.col("event_time") >= F.lit(first_hour)) & (F.col("event_time") < F.lit(end))
    )
    counts = reception.hop_counts({"source_rows": source, "extracted_rows": staged, "loaded_rows": lake})
    spine = reception.hour_spine(spark, first_hour, end)
    return spine.join(counts, "hour_start", "left").select(
        "hour_start",
        day_key("hour_start").alias("dt"),
        F.date_format("hour_start", "HH").alias("hr"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["source_rows", "extracted_rows", "loaded_rows"]],
    ).withColumn("ok", (F.col("source_rows") == F.col("extracted_rows")) & (F.col("extracted_rows") == F.col("loaded_rows")))


def reception_hourly_archive(spark: SparkSession, root: str, hour=None) -> DataFrame:
    """Archive one hour of RECEPTION events (default: the newest hour with events) and audit each hop."""
    start(spark)
    ev = events(spark, root)
    h = _hour_floor(as_timestamp(hour)) if hour is not None else _feed_hours(ev, ARCHIVE_FEED)[1] - dt.timedelta(hours=1)
    return archive_hours(spark, ev, run_dir(spark, "reception_hourly_archive"), h, h + dt.timedelta(hours=1))


def reception_archive_backfill(spark: SparkSession, root: str, start_at=None, end_at=None) -> DataFrame:
    """Archive every hour of ``[start_at, end_at)`` in one run (default: every hour with RECEPTION events)."""
    start(spark)
    ev = events(spark, root)
    if start_at is None or end_at is None:
        lo, hi = _feed_hours(ev, ARCHIVE_FEED)
        start_at, end_at = start_at or lo, end_at or hi
    return archive_hours(spark, ev, run_dir(spark, "reception_archive_backfill"), _hour_floor(as_timestamp(start_at)), as_timestamp(end_at))


def write_index(rows: DataFrame, dest: str) -> None:
    """Replace a whole index table, laid out by ``(collection, dt)``."""
    writer = clustered(rows, ["collection", "dt"]).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("collection", "dt").parquet(dest)


def reception_index_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the whole reception index from the archived events in one batch."""
    start(spark)
    dest = run_dir(spark, "reception_index_backfill") + "/index"
    write_index(reception.index_rows(events(spark, root)), dest)
    return read_partitioned(spark, dest, reception.INDEX_SCHEMA)


RETENTION_STORE_SCHEMA = RECEPTION_EVENTS + ", collection string, dt string"


def reception_retention_purge(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Expire indexed reception events older than their collection's retention period.

    The indexed events (one per event id, all feeds) are stored by
    ``(collection, dt)`` with ``dt`` taken from each collection's retention
    field, so an expired day is a whole partition and only the boundary day
    is rewritten. Returns kept and purged rows per collection.
    """
    start(spark)
    ensure_checkpoint_dir(spark)
    ev = events(spark, root)
    as_of = as_timestamp(as_of) if as_of is not None else newest(ev, "event_time")
    dest = run_dir(spark, "reception_retention_purge") + "/index"
    rows = reception.routed(ev).withColumn("dt", day_key(reception.retention_field()))
    rows = rows.withColumn(
        "dt", F.coalesce(F.col("dt"), day_key(index_dt_source(F.col("feed"), F.col("event_time"), F.col("dispatch_date"))))
    )
    write_index(rows, dest)
    stored = read_partitioned(spark, dest, RETENTION_STORE_SCHEMA)
    report = reception.purge_report(stored, as_of).checkpoint()
    reception.purge_partitions(stored, dest, as_of)
    return report
