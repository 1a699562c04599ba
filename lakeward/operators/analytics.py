"""Analytics visits exported as nested day shards: dedup across midnight and flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VISIT_KEY = ["full_visitor_id", "visit_id", "shard_platform"]

GA_HITS_EXPLODE_SQL = """
SELECT full_visitor_id, visit_id, shard_platform, shard_date, CAST(u.pos AS INTEGER) AS position, u.page_path,
       device.category AS device_category, device.os AS os, device.browser AS browser,
       geo.country AS country, geo.city AS city, traffic.source AS source, traffic.medium AS medium
FROM ga_sessions,
     (SELECT unnest(page_paths) AS page_path, unnest(generate_series(1, len(page_paths))) AS pos) u
"""


def visit_dedup(sessions: DataFrame) -> DataFrame:
    """One row per visit: the copy in the earliest shard (then earliest start), plus the number of copies.

    ``min_by`` keeps the chosen copy whole, nested columns included, and
    combines on the map side, so a hot visitor's many visits spread out.
    """
    cols = [c for c in sessions.columns if c not in VISIT_KEY]
    per_visit = sessions.groupBy(*VISIT_KEY).agg(
        F.min_by(F.struct(*cols), F.struct("shard_date", "visit_start_time")).alias("_r"),
        F.count(F.lit(1)).alias("shards"),
    )
    return per_visit.select(
        "full_visitor_id", "visit_id", "shard_platform",
        "_r.shard_date", "_r.visit_number", "_r.visit_start_time",
        "_r.totals", "_r.device", "_r.geo", "_r.traffic", "_r.page_paths",
        "shards",
    )


def hits_explode(sessions: DataFrame) -> DataFrame:
    """One row per page path of each visit row, with nested fields as plain columns."""
    return sessions.select(
        "full_visitor_id",
        "visit_id",
        "shard_platform",
        "shard_date",
        F.posexplode("page_paths").alias("_pos", "page_path"),
        F.col("device.category").alias("device_category"),
        F.col("device.os").alias("os"),
        F.col("device.browser").alias("browser"),
        F.col("geo.country").alias("country"),
        F.col("geo.city").alias("city"),
        F.col("traffic.source").alias("source"),
        F.col("traffic.medium").alias("medium"),
    ).select(
        "full_visitor_id", "visit_id", "shard_platform", "shard_date",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "page_path", "device_category", "os", "browser", "country", "city", "source", "medium",
    )


GA_VISIT_DEDUP_SQL = """
SELECT full_visitor_id, visit_id, shard_platform,
       arg_min(shard_date, (shard_date, visit_start_time)) AS shard_date,
       arg_min(visit_number, (shard_date, visit_start_time)) AS visit_number,
       arg_min(visit_start_time, (shard_date, visit_start_time)) AS visit_start_time,
       arg_min(totals, (shard_date, visit_start_time)) AS totals,
       arg_min(device, (shard_date, visit_start_time)) AS device,
       arg_min(geo, (shard_date, visit_start_time)) AS geo,
       arg_min_null(traffic, (shard_date, visit_start_time)) AS traffic,
       arg_min(page_paths, (shard_date, visit_start_time)) AS page_paths,
       count(*) AS shards
FROM ga_sessions GROUP BY full_visitor_id, visit_id, shard_platform
"""
