"""Table profiles: rows, keys, duplicates, skew and freshness of lake tables.

Each profile unions the audited tables, projected to a few columns, into one
plan, so all tables are profiled by one job instead of one job per table.
Keys are aggregated in two levels (first per key, then per table), so a hot
key is combined on the map side and never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.keys import whole_hours

TableSpec = tuple[DataFrame, str, str]  # (table, key column, time column)


def _key_time(tables: Mapping[str, TableSpec]) -> DataFrame:
    parts = [
        df.select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("long").alias("key"),
            F.col(time).cast("timestamp").alias("time"),
        )
        for name, (df, key, time) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_audit(tables: Mapping[str, TableSpec], as_of: dt.datetime | None = None) -> DataFrame:
    """One row per table: rows, distinct/NULL/repeated keys, newest time and hours of staleness.

    Without ``as_of`` the newest time over all tables is taken as the audit time.
    """
    per_key = _key_time(tables).groupBy("table_name", "key").agg(
        F.count(F.lit(1)).alias("n"), F.max("time").alias("newest")
    )
    out = per_key.groupBy("table_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("key").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(F.col("key").isNotNull() & (F.col("n") >= 2)).alias("repeated_keys"),
        F.max("newest").alias("newest"),
    )
    ref = F.lit(as_of) if as_of is not None else F.max("newest").over(Window.partitionBy())
    return out.withColumn("stale_hours", whole_hours(F.col("newest"), ref))


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Every non-NULL key on two or more rows: its rows, distinct full rows and whether the copies are identical."""
    parts = []
    for name, (df, key) in tables.items():
        distinct_rows = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            distinct_rows.groupBy(F.col(key).cast("long").alias("key_value"))
            .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2)
            .select(F.lit(name).alias("table_name"), "key_value", "rows", "distinct_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("identical", F.col("distinct_rows") == 1)


def hot_keys(tables: Mapping[str, tuple[DataFrame, str]], k: int = 10) -> DataFrame:
    """The ``k`` keys with most rows per table, with their share of all rows.

    Keys are compared as text. Each table's top ``k`` is a distributed
    top-k (``orderBy(...).limit(k)`` plans as a per-partition take-ordered
    and a final merge), never a window over all keys of a table.
    """
    parts = []
    for name, (df, key) in tables.items():
        counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        total = counts.agg(F.sum("rows").alias("total")).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("key_value"),
            F.lit(None).cast("long").alias("rows"), F.col("total").cast("long"),
        )
        top = (
            counts.where(F.col("key_value").isNotNull())
            .orderBy(F.desc("rows"), F.asc("key_value"))
            .limit(k)
            .select(F.lit(name).alias("table_name"), "key_value", "rows", F.lit(None).cast("long").alias("total"))
        )
        parts.append(top.unionByName(total))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # each table's frame holds at most k + 1 rows: its top keys and its total
    table = Window.partitionBy("table_name")
    out = out.withColumn("total", F.max("total").over(table)).where(F.col("key_value").isNotNull())
    rank = F.row_number().over(table.orderBy(F.desc("rows"), F.asc("key_value")))
    return out.select(
        "table_name",
        rank.cast("int").alias("rank"),
        "key_value",
        "rows",
        (F.col("rows") / F.col("total")).alias("share"),
    )


def approx_profile(tables: Mapping[str, TableSpec], rsd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Exact rows, approximate distinct keys and approximate median time per table, in one scan.

    HyperLogLog++ at ``rsd`` and a quantile sketch of ``accuracy`` keep
    fixed-size buffers per table, so no key is shuffled.
    """
    return (
        _key_time(tables)
        .groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("key", rsd).cast("double").alias("approx_distinct_keys"),
            F.percentile_approx("time", 0.5, accuracy).alias("median_time"),
        )
    )


_AUDITED_KEY_TIME_SQL = """
  SELECT 'flow_sessions' AS table_name, session_id AS k, flow_session_start AS t FROM flow_sessions
  UNION ALL SELECT 'flow_session_events', event_id, event_start FROM flow_session_events
  UNION ALL SELECT 'lake_session_events', event_id, event_start FROM lake_session_events
  UNION ALL SELECT 'reception_events', event_id, event_time FROM reception_events
  UNION ALL SELECT 'order_events', event_id, event_time FROM order_events
  UNION ALL SELECT 'coupon_pulls', coupon_id, pulled_at FROM coupon_pulls
  UNION ALL SELECT 'entity_replica', entity_id, updated_at FROM entity_replica"""

LAKE_TABLE_AUDIT_SQL = f"""
WITH kt AS ({_AUDITED_KEY_TIME_SQL}),
per_key AS (SELECT table_name, k, count(*) AS n, max(t) AS newest FROM kt GROUP BY table_name, k),
per_table AS (
  SELECT table_name, sum(n)::BIGINT AS rows, count(k) AS distinct_keys,
         coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys,
         count(*) FILTER (WHERE k IS NOT NULL AND n >= 2) AS repeated_keys, max(newest) AS newest
  FROM per_key GROUP BY table_name)
SELECT table_name, rows, distinct_keys, null_keys, repeated_keys, newest,
       CAST(floor((epoch_us((SELECT max(newest) FROM per_table)) - epoch_us(newest)) / 3600000000) AS BIGINT) AS stale_hours
FROM per_table
"""

HOT_KEY_REPORT_SQL = """
WITH keys AS (
  SELECT 'flow_session_events' AS table_name, CAST(user_id AS VARCHAR) AS key_value FROM flow_session_events
  UNION ALL SELECT 'lake_session_events', CAST(user_id AS VARCHAR) FROM lake_session_events
  UNION ALL SELECT 'reception_events', CAST(device_id AS VARCHAR) FROM reception_events
  UNION ALL SELECT 'order_events', CAST(restaurant_id AS VARCHAR) FROM order_events
  UNION ALL SELECT 'coupon_pulls', CAST(campaign_id AS VARCHAR) FROM coupon_pulls
  UNION ALL SELECT 'ga_sessions', full_visitor_id FROM ga_sessions),
totals AS (SELECT table_name, count(*) AS total FROM keys GROUP BY table_name),
counts AS (SELECT table_name, key_value, count(*) AS rows FROM keys WHERE key_value IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY table_name ORDER BY rows DESC, key_value COLLATE C) AS rank
  FROM counts c)
SELECT r.table_name, CAST(r.rank AS INTEGER) AS rank, r.key_value, r.rows, r.rows / t.total AS share
FROM ranked r JOIN totals t USING (table_name) WHERE r.rank <= 10
"""


def _duplicate_key_sql(table: str, key: str) -> str:
    return f"""
  SELECT '{table}' AS table_name, k.{key} AS key_value, k.rows, d.distinct_rows
  FROM (SELECT {key}, count(*) AS rows FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2) k
  JOIN (SELECT {key}, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key}) d USING ({key})"""


DUPLICATE_KEY_AUDIT_SQL = (
    "SELECT *, distinct_rows = 1 AS identical FROM ("
    + " UNION ALL ".join(
        _duplicate_key_sql(t, k)
        for t, k in [
            ("flow_sessions", "session_id"), ("flow_session_events", "event_id"), ("lake_session_events", "event_id"),
            ("reception_events", "event_id"), ("order_events", "event_id"), ("coupon_pulls", "coupon_id"),
            ("entity_replica", "entity_id"),
        ]
    )
    + ")"
)
