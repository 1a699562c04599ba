"""The lake's tables: explicit schemas, audit keys and readers.

Parquet keeps footer inference; CSV, JSON and streams always read with the
explicit schemas below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLOW_SESSIONS = (
    "session_id bigint, dataset string, user_id bigint, visitor_id string, "
    "flow_session_start timestamp, flow_session_end timestamp, platform string, country_id bigint, "
    "city string, entry_flow string, app_version string, loaded_at timestamp"
)
FLOW_SESSION_EVENTS = (
    "event_id bigint, dataset string, session_id bigint, user_id bigint, event_start timestamp, "
    "event_type string, screen string, value double, props string, loaded_at timestamp"
)
LAKE_SESSION_EVENTS = FLOW_SESSION_EVENTS + ", dt string, ingested_at timestamp"
RECEPTION_EVENTS = (
    "event_id bigint, feed string, device_id bigint, restaurant_id bigint, order_id bigint, "
    "event_time timestamp, dispatch_date timestamp, received_at timestamp, payload string, app_version string"
)
ORDER_EVENTS = (
    "event_id bigint, kind string, order_id bigint, state string, event_time timestamp, "
    "received_at timestamp, restaurant_id bigint, rider_id bigint, attributes string"
)
COUPON_PULLS = (
    "coupon_id bigint, campaign_id bigint, code string, status string, amount double, currency string, "
    "created_on date, valid_until date, redeemed bigint, snapshot_dt string, pulled_at timestamp, pull_file string"
)
ENTITY_SOURCE = (
    "entity_id bigint, entity string, parent_id bigint, name string, status string, attrs string, "
    "created_at timestamp, updated_at timestamp"
)
ENTITY_REPLICA = ENTITY_SOURCE + ", synced_at timestamp"
GA_SHARDS = "shard_name string, platform string, shard_date string, created_at timestamp"
GA_SESSIONS = (
    "full_visitor_id string, visit_id bigint, visit_number int, visit_start_time timestamp, "
    "shard_platform string, shard_date string, "
    "totals struct<hits:int,pageviews:int,transactions:int,revenue:double>, "
    "device struct<category:string,os:string,browser:string>, geo struct<country:string,city:string>, "
    "traffic struct<source:string,medium:string>, page_paths array<string>"
)
COUNTRY = "id bigint, name string, short_name string, culture string"
LOAD_LINES = "file_name string, line_no bigint, line binary"

SCHEMAS = {
    "flow_sessions": FLOW_SESSIONS,
    "flow_session_events": FLOW_SESSION_EVENTS,
    "lake_session_events": LAKE_SESSION_EVENTS,
    "reception_events": RECEPTION_EVENTS,
    "order_events": ORDER_EVENTS,
    "coupon_pulls": COUPON_PULLS,
    "entity_source": ENTITY_SOURCE,
    "entity_replica": ENTITY_REPLICA,
    "ga_shards": GA_SHARDS,
    "ga_sessions": GA_SESSIONS,
    "country": COUNTRY,
    "load_lines": LOAD_LINES,
}

# Lake tables profiled by the table audits: (key column, time column).
AUDITED_TABLES = {
    "flow_sessions": ("session_id", "flow_session_start"),
    "flow_session_events": ("event_id", "event_start"),
    "lake_session_events": ("event_id", "event_start"),
    "reception_events": ("event_id", "event_time"),
    "order_events": ("event_id", "event_time"),
    "coupon_pulls": ("coupon_id", "pulled_at"),
    "entity_replica": ("entity_id", "updated_at"),
}

# Tables and the key whose skew the hot-key report sizes.
SKEW_KEYS = {
    "flow_session_events": "user_id",
    "lake_session_events": "user_id",
    "reception_events": "device_id",
    "order_events": "restaurant_id",
    "coupon_pulls": "campaign_id",
    "ga_sessions": "full_visitor_id",
}


def columns(schema: str) -> list[str]:
    """Top-level column names of a DDL schema string."""
    names, depth, token = [], 0, ""
    for ch in schema + ",":
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(token.strip().split(" ")[0])
            token = ""
        else:
            token += ch
    return names


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a lake snapshot folder holding ``<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))
