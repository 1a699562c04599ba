"""Reception events from restaurant devices: dedup, extract, archive, retention and audits.

A redelivered event repeats its ``event_id`` with a later or equal
``received_at``. Every operator first reduces the feed to one row per event
id, its earliest delivery, with a ``min_by`` aggregate: it combines on the
map side and needs no sort, so a hot device costs nothing extra.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.functions.keys import day_key, day_of, floor_div, hour_key, micros_between, whole_seconds
from lakeward.functions.routing import (
    HEARTBEAT_FEED,
    INDEXED_FEEDS,
    RETENTION_POLICIES,
    collection_of,
    index_dt_source,
    policy_time,
)
from lakeward.operators.partitions import clustered, read_partitioned, replace_partitions
from lakeward.sources import exchange
from lakeward.sources.tables import RECEPTION_EVENTS, columns

EXTRACT_COLUMNS = [
    "event_id", "device_id", "restaurant_id", "order_id", "event_time",
    "dispatch_date", "received_at", "payload", "app_version",
]
EXTRACT_SCHEMA = (
    "event_id bigint, device_id bigint, restaurant_id bigint, order_id bigint, event_time timestamp, "
    "dispatch_date timestamp, received_at timestamp, payload string, app_version string"
)
HOUR_LAKE_SCHEMA = EXTRACT_SCHEMA + ", dt string, hr string"
INDEX_COLUMNS = [
    "event_id", "collection", "device_id", "restaurant_id", "order_id",
    "event_time", "dispatch_date", "received_at", "payload", "dt",
]
INDEX_SCHEMA = (
    "event_id bigint, collection string, device_id bigint, restaurant_id bigint, order_id bigint, "
    "event_time timestamp, dispatch_date timestamp, received_at timestamp, payload string, dt string"
)
HOUR_MICROS = 3_600_000_000
ORDER_FEEDS = ["RECEPTION", "ACKNOWLEDGEMENT"]  # a device that takes orders sends these


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event id: its earliest delivery (copies with equal arrival are identical)."""
    cols = events.columns
    return (
        events.groupBy("event_id")
        .agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("_r"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def routed(events: DataFrame) -> DataFrame:
    """First deliveries with their index collection."""
    return first_deliveries(events).withColumn("collection", collection_of("feed"))


def extract(events: DataFrame, feed: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One feed's events with ``start <= event_time < end``, each event once (earliest delivery)."""
    window = (F.col("feed") == feed) & (F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end))
    return first_deliveries(events.where(window)).select(*EXTRACT_COLUMNS)


def write_extract(df: DataFrame, dest: str, partition_cols: Sequence[str] = ()) -> None:
    """CSV with a header that reads back exactly with :data:`EXTRACT_SCHEMA`."""
    if partition_cols:
        df = clustered(df, partition_cols)
    writer = exchange.escape_markers(df).write.mode("overwrite").options(**exchange.CSV_OPTIONS, emptyValue='""', header="true")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.csv(dest)


def read_extract(spark: SparkSession, path: str, partition_cols: Sequence[str] = ()) -> DataFrame:
    schema = EXTRACT_SCHEMA + "".join(f", {c} string" for c in partition_cols)
    return exchange.read_csv(spark, path, schema, header=True, partition_cols=partition_cols)


def with_hour_keys(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    return df.withColumn("dt", day_key(time_col)).withColumn("hr", hour_key(time_col))


def load_hours(extracted: DataFrame, lake: str, hours: Sequence[dt.datetime] = ()) -> list[dict]:
    """Write extracted rows into the lake by ``(dt, hr)``, replacing the hours they hold.

    ``hours`` lists further hours to replace, which are cleared when they
    have no rows.
    """
    clear = [{"dt": h.strftime("%Y%m%d"), "hr": h.strftime("%H")} for h in hours]
    return replace_partitions(with_hour_keys(extracted), lake, ["dt", "hr"], clear)


def read_hour_lake(spark: SparkSession, lake: str) -> DataFrame:
    return read_partitioned(spark, lake, HOUR_LAKE_SCHEMA)


def hour_start(ts: str = "event_time"):
    """Start of the UTC hour of a timestamp."""
    return F.date_trunc("hour", F.col(ts))


def hour_spine(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row per whole hour of ``[start, end)``."""
    last = end - dt.timedelta(hours=1)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(last), F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )


def hop_counts(sides: dict[str, DataFrame], time_col: str = "event_time") -> DataFrame:
    """Rows per hour of ``time_col`` of each named side, in one aggregation (0 where absent)."""
    names = list(sides)
    parts = None
    for i, name in enumerate(names):
        p = sides[name].where(F.col(time_col).isNotNull()).select(
            hour_start(time_col).alias("hour_start"), F.lit(i).alias("_side")
        )
        parts = p if parts is None else parts.unionByName(p)
    return parts.groupBy("hour_start").agg(
        *[F.count_if(F.col("_side") == i).alias(n) for i, n in enumerate(names)]
    )


def transfer_audit(source: DataFrame, staged: DataFrame, loaded: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Per hour: rows at the source, after extract and after load, and the first hop that differs."""
    c = hop_counts({"source_rows": source, "staged_rows": staged, "loaded_rows": loaded}, time_col)
    return c.withColumn(
        "failed_hop",
        F.when(F.col("staged_rows") != F.col("source_rows"), "extract")
        .when(F.col("loaded_rows") != F.col("staged_rows"), "load"),
    )


def index_rows(events: DataFrame) -> DataFrame:
    """The serving-index rows of the seven indexed feeds: routed, one per event, filed by day."""
    first = routed(events.where(F.col("feed").isin(*INDEXED_FEEDS)))
    return first.withColumn(
        "dt", day_key(index_dt_source(F.col("feed"), F.col("event_time"), F.col("dispatch_date")))
    ).select(*INDEX_COLUMNS)


def retention_cutoffs(spark: SparkSession, as_of: dt.datetime) -> DataFrame:
    """``(collection, field, days, cutoff)`` of the eight policies at ``as_of``."""
    return spark.createDataFrame(
        [(c, f, d, as_of - dt.timedelta(days=d)) for c, f, d in RETENTION_POLICIES],
        "collection string, field string, days int, cutoff timestamp",
    )


def retention_field(collection_col: str = "collection") -> "F.Column":
    return policy_time(
        F.col(collection_col), {"event_time": F.col("event_time"), "dispatch_date": F.col("dispatch_date")}
    )


def with_expiry(rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Adds ``cutoff`` (NULL without a policy) and ``expired``.

    The cutoff comes from a broadcast join with the eight-row policy table;
    NULL fields and collections without a policy are never expired.
    """
    spark = rows.sparkSession
    cut = F.broadcast(retention_cutoffs(spark, as_of).select("collection", "cutoff"))
    out = rows.join(cut, "collection", "left")
    field = retention_field()
    return out.withColumn("expired", F.coalesce(field < F.col("cutoff"), F.lit(False)))


def purge_report(rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per collection: cutoff, kept and purged rows."""
    return with_expiry(rows, as_of).groupBy("collection").agg(
        F.max("cutoff").alias("cutoff"),
        F.count_if(~F.col("expired")).alias("kept_rows"),
        F.count_if(F.col("expired")).alias("purged_rows"),
    )


def purge_partitions(index: DataFrame, dest: str, as_of: dt.datetime) -> None:
    """Remove expired rows from a table stored by ``(collection, dt)``.

    Only the partitions that hold an expired row are rewritten with their kept
    rows, and partitions left without rows are cleared. The rows to write are
    checkpointed first, since the table is read and overwritten by the same job.
    """
    flagged = with_expiry(index, as_of)
    parts = flagged.groupBy("collection", "dt").agg(F.max(F.col("expired").cast("int")).alias("_touched")).collect()
    touched_rows = [(r[0], r[1]) for r in parts if r[2] == 1]
    if not touched_rows:
        return
    spark = index.sparkSession
    kept = flagged.where(~F.col("expired")).select(*index.columns)
    touched = F.broadcast(spark.createDataFrame(touched_rows, "collection string, dt string"))
    keep = kept.join(
        touched, (kept["collection"] == touched["collection"]) & kept["dt"].eqNullSafe(touched["dt"]), "left_semi"
    ).checkpoint()
    replace_partitions(keep, dest, ["collection", "dt"], [{"collection": c, "dt": d} for c, d in touched_rows])


def index_audit(source: DataFrame, index: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per collection, inside the retention period: missing ids, orphan ids and lag.

    Both sides are tagged and grouped by ``(collection, event_id)``: one
    shuffle, no join, and a side that lacks a collection counts 0.
    """
    def side(df: DataFrame, s: int) -> DataFrame:
        kept = with_expiry(df, as_of).where(~F.col("expired"))
        return kept.select("collection", "event_id", "received_at", F.lit(s).alias("_src"))

    both = side(source, 1).unionByName(side(index, 0))
    per_id = both.groupBy("collection", "event_id").agg(
        F.max("_src").alias("in_src"),
        F.max(1 - F.col("_src")).alias("in_idx"),
        F.max(F.when(F.col("_src") == 1, F.col("received_at"))).alias("src_newest"),
        F.max(F.when(F.col("_src") == 0, F.col("received_at"))).alias("idx_newest"),
    )
    out = per_id.groupBy("collection").agg(
        F.count_if(F.col("in_src") == 1).alias("source_ids"),
        F.count_if(F.col("in_idx") == 1).alias("index_ids"),
        F.count_if((F.col("in_src") == 1) & (F.col("in_idx") == 0)).alias("missing_ids"),
        F.count_if((F.col("in_src") == 0) & (F.col("in_idx") == 1)).alias("orphan_ids"),
        F.max("src_newest").alias("_s"),
        F.max("idx_newest").alias("_i"),
    )
    lag = F.when(
        F.col("_i").isNotNull(), F.greatest(F.coalesce(whole_seconds("_i", "_s"), F.lit(0)), F.lit(0))
    )
    return out.select("collection", "source_ids", "index_ids", "missing_ids", "orphan_ids", lag.cast("long").alias("lag_seconds"))


def redelivery_stats(events: DataFrame) -> DataFrame:
    """Per feed and day of first delivery: events, redelivered events and surplus copies."""
    per_id = events.groupBy("event_id").agg(
        F.min_by(F.struct("feed", "received_at"), F.col("received_at")).alias("first"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_id.groupBy(F.col("first.feed").alias("feed"), day_of(F.col("first.received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("n") >= 2).alias("redelivered"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("surplus_rows"),
    )


def heartbeats(events: DataFrame) -> DataFrame:
    """Heartbeat rows (exact feed match) with an event time."""
    return events.where((F.col("feed") == HEARTBEAT_FEED) & F.col("event_time").isNotNull())


def device_liveness(events: DataFrame, as_of: dt.datetime, threshold_seconds: int = 900) -> DataFrame:
    """Every device's last beat at or before ``as_of`` and whether it has been silent too long."""
    beats = heartbeats(events).where(F.col("event_time") <= F.lit(as_of))
    last = beats.groupBy("device_id").agg(
        F.max_by(F.struct("event_time", "restaurant_id"), F.struct("event_time", "event_id")).alias("_b")
    )
    silent = whole_seconds(F.col("_b.event_time"), F.lit(as_of))
    return last.select(
        "device_id",
        F.col("_b.event_time").alias("last_beat"),
        F.col("_b.restaurant_id").alias("restaurant_id"),
        silent.alias("silent_seconds"),
    ).withColumn("silent", F.col("silent_seconds") > F.lit(threshold_seconds))


def online_intervals(events: DataFrame, gap_seconds: int = 900, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Per device, maximal runs of beats at most ``gap_seconds`` apart.

    Beats are ordered only inside ``(device, hour bucket)`` windows, so a hot
    device is spread over as many tasks as it has busy hours. The links
    across bucket borders and the interval numbering come from small
    per-bucket summaries (one row per device and hour) combined per device.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    beats = first_deliveries(heartbeats(events)).select("device_id", "event_time", "event_id")
    beats = beats.withColumn("_b", floor_div(F.unix_micros("event_time"), bucket_micros))
    in_bucket = Window.partitionBy("device_id", "_b").orderBy("event_time", "event_id")
    by_bucket = Window.partitionBy("device_id").orderBy("_b")

    edges = beats.groupBy("device_id", "_b").agg(F.max("event_time").alias("_last"))
    edges = edges.select("device_id", "_b", F.lag("_last").over(by_bucket).alias("_prev_bucket_last"))

    linked = beats.join(edges, ["device_id", "_b"]).withColumn(
        "_prev", F.coalesce(F.lag("event_time").over(in_bucket), F.col("_prev_bucket_last"))
    )
    linked = linked.withColumn(
        "_start", (F.col("_prev").isNull() | (micros_between("_prev", "event_time") > gap)).cast("long")
    ).withColumn("_run", F.sum("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    starts = linked.groupBy("device_id", "_b").agg(F.sum("_start").alias("_n"))
    starts = starts.select(
        "device_id",
        "_b",
        F.coalesce(
            F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = linked.join(starts, ["device_id", "_b"]).withColumn("interval_no", F.col("_offset") + F.col("_run"))
    return numbered.groupBy("device_id", "interval_no").agg(
        F.min("event_time").alias("interval_start"),
        F.max("event_time").alias("interval_end"),
        F.count(F.lit(1)).alias("beats"),
    ).select("device_id", F.col("interval_no").cast("long"), "interval_start", "interval_end", "beats")


def feed_gaps(events: DataFrame, gap_seconds: int = 900, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Per device, the periods with heartbeats but no order event: online, yet not taking orders.

    A period is a maximal run of beats at most ``gap_seconds`` apart without an order
    received or acknowledged in between; an order event at a beat's own instant comes
    before it. As in :func:`online_intervals`, rows are ordered only inside
    ``(device, hour)`` windows and one summary row an hour carries the rest over.
    """
    slim = first_deliveries(events.select("event_id", "received_at", "feed", "device_id", "event_time"))
    slim = slim.where(F.col("feed").isin("HEART_BEAT", *ORDER_FEEDS)).where("event_time IS NOT NULL")
    rows = slim.select("device_id", "event_id", F.struct(F.col("event_time").alias("at"), (F.col("feed") == "HEART_BEAT").alias("beat")).alias("row"))
    rows = rows.withColumn("hour", floor_div(F.unix_micros("row.at"), bucket_micros))
    in_hour = Window.partitionBy("device_id", "hour").orderBy("row", "event_id")
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_hour = Window.partitionBy("device_id").orderBy("hour")
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    order_at = F.when(~F.col("row.beat"), F.col("row.at"))

    hours = rows.groupBy("device_id", "hour").agg(F.max("row").alias("last"), F.max(order_at).alias("last_order"))
    hours = hours.select("device_id", "hour", F.lag("last").over(by_hour).alias("before"), F.max("last_order").over(earlier).alias("order_before"))
    linked = rows.join(hours, ["device_id", "hour"]).withColumns(
        {"previous": F.coalesce(F.lag("row").over(in_hour), "before"), "last_order_event": F.coalesce(F.max(order_at).over(so_far), "order_before")}
    )
    goes_on = F.col("previous.beat") & (micros_between("previous.at", "row.at") <= gap_seconds * 1_000_000)
    beats = linked.where("row.beat").withColumn("start", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("row.at")))

    starts = rows.select("device_id", "hour").distinct().join(beats.groupBy("device_id", "hour").agg(F.max("start").alias("start")), ["device_id", "hour"], "left")
    starts = starts.select("device_id", "hour", F.max("start").over(earlier).alias("started"))
    periods = beats.join(starts, ["device_id", "hour"]).withColumn("period_start", F.coalesce(F.max("start").over(so_far), "started"))
    return periods.groupBy("device_id", "period_start").agg(
        F.max("row.at").alias("period_end"), F.count("*").alias("beats"), F.max("last_order_event").alias("last_order_event")
    )


FEED_GAPS_SQL = """
WITH e AS (SELECT event_id, arg_min(struct_pack(feed, device_id, event_time), received_at) AS r FROM reception_events GROUP BY event_id),
t AS (SELECT r.device_id AS device_id, r.event_time AS ts, r.feed = 'HEART_BEAT' AS beat, event_id
      FROM e WHERE r.feed IN ('HEART_BEAT', 'RECEPTION', 'ACKNOWLEDGEMENT') AND r.event_time IS NOT NULL),
l AS (SELECT *, lag(ts) OVER w AS prev_at, lag(beat) OVER w AS prev_beat, max(CASE WHEN NOT beat THEN ts END) OVER w AS last_order_event
      FROM t WINDOW w AS (PARTITION BY device_id ORDER BY ts, beat, event_id ROWS UNBOUNDED PRECEDING)),
p AS (SELECT *, sum(CASE WHEN prev_beat AND ts - prev_at <= INTERVAL 15 MINUTE THEN 0 ELSE 1 END)
        OVER (PARTITION BY device_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS no
      FROM l WHERE beat)
SELECT device_id, min(ts) AS period_start, max(ts) AS period_end, count(*) AS beats, max(last_order_event) AS last_order_event
FROM p GROUP BY device_id, no
"""


def delay_seconds() -> "F.Column":
    return micros_between("event_time", "received_at") / F.lit(1_000_000.0)


def lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per collection and event day: events and approximate p50, p95, p99 of delivery delay.

    The quantile sketch keeps a bounded buffer per group; its rank error is
    at most ``events / accuracy``.
    """
    first = routed(events).where(F.col("event_time").isNotNull())
    q = F.percentile_approx(delay_seconds(), F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    return (
        first.groupBy("collection", day_of("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
        .select("collection", "day", "events", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])
    )


def freshness(first: DataFrame, width: str = "5 minutes", late_seconds: int = 600) -> DataFrame:
    """Per collection and arrival window: events, late events and the largest delay in whole seconds."""
    delay = whole_seconds("event_time", "received_at")
    return first.groupBy("collection", F.window("received_at", width).alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(micros_between("event_time", "received_at") > F.lit(late_seconds * 1_000_000)).alias("late_events"),
        F.max(delay).alias("max_delay_seconds"),
    ).select("collection", F.col("w.start").alias("window_start"), "events", "late_events", "max_delay_seconds")


RECEPTION_COLUMNS = columns(RECEPTION_EVENTS)


_FIRST_DELIVERIES_SQL = """
  SELECT event_id, first(feed ORDER BY received_at) AS feed, first(device_id ORDER BY received_at) AS device_id,
         first(restaurant_id ORDER BY received_at) AS restaurant_id, first(order_id ORDER BY received_at) AS order_id,
         first(event_time ORDER BY received_at) AS event_time, first(dispatch_date ORDER BY received_at) AS dispatch_date,
         min(received_at) AS received_at, first(payload ORDER BY received_at) AS payload,
         first(app_version ORDER BY received_at) AS app_version
  FROM reception_events GROUP BY event_id"""

REDELIVERY_STATS_SQL = """
WITH per_id AS (
  SELECT event_id, first(feed ORDER BY received_at) AS feed, CAST(min(received_at) AS DATE) AS day, count(*) AS n
  FROM reception_events GROUP BY event_id)
SELECT feed, day, count(*) AS events, count(*) FILTER (WHERE n >= 2) AS redelivered, CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows
FROM per_id GROUP BY feed, day
"""

DEVICE_LIVENESS_SQL = """
WITH beats AS (SELECT * FROM reception_events WHERE feed = 'HEART_BEAT' AND event_time IS NOT NULL),
ref AS (SELECT max(event_time) AS t FROM beats),
last AS (
  SELECT device_id, max(event_time) AS last_beat, arg_max(restaurant_id, (event_time, event_id)) AS restaurant_id
  FROM beats, ref WHERE event_time <= ref.t GROUP BY device_id)
SELECT device_id, last_beat, restaurant_id,
       CAST(floor((epoch_us(ref.t) - epoch_us(last_beat)) / 1000000) AS BIGINT) AS silent_seconds,
       floor((epoch_us(ref.t) - epoch_us(last_beat)) / 1000000) > 900 AS silent
FROM last, ref
"""

RECEPTION_INDEX_SQL = f"""
WITH first AS ({_FIRST_DELIVERIES_SQL})
SELECT event_id, CASE WHEN feed = 'ACKNOWLEDGEMENT' THEN 'ACKNOWLEDGEMENTS' ELSE feed END AS collection,
       device_id, restaurant_id, order_id, event_time, dispatch_date, received_at, payload,
       strftime(CASE WHEN feed = 'DISPATCH' THEN dispatch_date ELSE event_time END, '%Y%m%d') AS dt
FROM first
WHERE feed IN ('ACKNOWLEDGEMENT', 'DISPATCH', 'ERROR', 'INITIALIZATION', 'RECEPTION', 'STATE_CHANGE', 'WARNING')
"""

HEARTBEAT_INDEX_SQL = """
WITH beats AS (
  SELECT DISTINCT ON (event_id) event_id, device_id, restaurant_id, event_time
  FROM reception_events WHERE feed = 'HEART_BEAT' AND event_time IS NOT NULL),
w AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start FROM beats)
SELECT device_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS beats,
       max(event_time) AS last_beat, arg_max(restaurant_id, (event_time, event_id)) AS restaurant_id
FROM w GROUP BY device_id, window_start
"""

ONLINE_INTERVALS_SQL = """
WITH beats AS (
  SELECT DISTINCT ON (event_id) event_id, device_id, event_time
  FROM reception_events WHERE feed = 'HEART_BEAT' AND event_time IS NOT NULL),
lagged AS (
  SELECT *, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time, event_id) AS prev FROM beats),
marked AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 900000000 THEN 1 ELSE 0 END AS s FROM lagged),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY device_id ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS interval_no
  FROM marked)
SELECT device_id, CAST(interval_no AS BIGINT) AS interval_no, min(event_time) AS interval_start,
       max(event_time) AS interval_end, count(*) AS beats
FROM numbered GROUP BY device_id, interval_no
"""

INDEX_FRESHNESS_SQL = f"""
WITH first AS ({_FIRST_DELIVERIES_SQL}),
w AS (
  SELECT CASE WHEN feed = 'ACKNOWLEDGEMENT' THEN 'ACKNOWLEDGEMENTS' ELSE feed END AS collection,
         time_bucket(INTERVAL 5 MINUTE, received_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         epoch_us(received_at) - epoch_us(event_time) AS d
  FROM first)
SELECT collection, window_start, count(*) AS events, count(*) FILTER (WHERE d > 600000000) AS late_events,
       CAST(max(floor(d / 1000000)) AS BIGINT) AS max_delay_seconds
FROM w GROUP BY collection, window_start
"""

RETENTION_PURGE_SQL = f"""
WITH first AS ({_FIRST_DELIVERIES_SQL}),
r AS (SELECT *, CASE WHEN feed = 'ACKNOWLEDGEMENT' THEN 'ACKNOWLEDGEMENTS' ELSE feed END AS collection FROM first),
pol AS (
  SELECT * FROM (VALUES ('ACKNOWLEDGEMENTS', 30), ('DISPATCH', 30), ('ERROR', 30), ('HEART_BEAT', 7),
                        ('INITIALIZATION', 30), ('RECEPTION', 30), ('STATE_CHANGE', 30), ('WARNING', 30)) p(collection, days)),
ref AS (SELECT max(event_time) AS t FROM reception_events),
f AS (
  SELECT r.collection, ref.t - pol.days * INTERVAL 1 DAY AS cutoff,
         CASE WHEN r.collection = 'DISPATCH' THEN dispatch_date ELSE event_time END AS v
  FROM r LEFT JOIN pol USING (collection), ref)
SELECT collection, max(cutoff) AS cutoff, count(*) FILTER (WHERE NOT coalesce(v < cutoff, false)) AS kept_rows,
       count(*) FILTER (WHERE coalesce(v < cutoff, false)) AS purged_rows
FROM f GROUP BY collection
"""

EVENT_WINDOW_EXTRACT_SQL = f"""
WITH first AS ({_FIRST_DELIVERIES_SQL})
SELECT event_id, device_id, restaurant_id, order_id, event_time, dispatch_date, received_at, payload, app_version
FROM first WHERE feed = 'RECEPTION' AND event_time IS NOT NULL
"""
