"""What app sessions led to, and whether their events lie on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.keys import day_key, day_of

# Columns of the funnel and the event type that each counts.
FUNNEL = {"searched": "search", "carted": "add_to_cart", "checked_out": "checkout", "ordered": "order_placed"}


def conversion_funnel(sessions: DataFrame, events: DataFrame, countries: DataFrame) -> DataFrame:
    """Per day, country and platform, the sessions that took each step of ``FUNNEL``, and the value ordered.

    Events shrink to one row a session before they meet the sessions, so a session
    with very many events costs the join nothing.
    """
    steps = events.where(F.col("event_type").isin(*FUNNEL.values())).select("event_id", "session_id", "event_type", "value").distinct()
    value = F.sum(F.when(F.col("event_type") == FUNNEL["ordered"], F.col("value"))).alias("order_value")
    reached = steps.groupBy("session_id").agg(*(F.bool_or(F.col("event_type") == kind).alias(name) for name, kind in FUNNEL.items()), value)
    started = sessions.select("session_id", day_of("flow_session_start").alias("day"), "country_id", F.lower("platform").alias("platform")).distinct()
    counted = started.join(reached, "session_id", "left").groupBy("day", "country_id", "platform").agg(
        F.count("*").alias("sessions"), *(F.count_if(name).alias(name) for name in FUNNEL), F.sum("order_value").alias("order_value")
    )
    named = counted.join(countries.select(F.col("id").alias("country_id"), F.col("name").alias("country")), "country_id", "left")
    return named.select("day", "country_id", "platform", "country", "sessions", *FUNNEL, "order_value")


CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT event_id, session_id, event_type, value FROM flow_session_events),
r AS (SELECT session_id, bool_or(event_type = 'search') AS a, bool_or(event_type = 'add_to_cart') AS b, bool_or(event_type = 'checkout') AS c,
             bool_or(event_type = 'order_placed') AS d, sum(value) FILTER (WHERE event_type = 'order_placed') AS v FROM e GROUP BY ALL),
s AS (SELECT DISTINCT session_id, flow_session_start::DATE AS day, country_id, lower(platform) AS platform FROM flow_sessions)
SELECT day, country_id, platform, any_value(country.name) AS country, count(*) AS sessions, count(*) FILTER (WHERE a) AS searched,
       count(*) FILTER (WHERE b) AS carted, count(*) FILTER (WHERE c) AS checked_out, count(*) FILTER (WHERE d) AS ordered, sum(v) AS order_value
FROM s LEFT JOIN r USING (session_id) LEFT JOIN country ON country.id = s.country_id GROUP BY day, country_id, platform
"""


def same_day_consistency(ods_events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per ODS day, events whose session lies on another day or nowhere.

    ``sessions`` are raw sessions of all days. Events are first counted by day and
    session; the days of a session id fit in one row.
    """
    per_session = ods_events.groupBy("dt", "session_id").agg(F.count("*").alias("n"))
    days = sessions.where("flow_session_start IS NOT NULL").groupBy("session_id").agg(F.collect_set(day_key("flow_session_start")).alias("days"))
    found = per_session.join(days, "session_id", "left")
    absent = ~F.coalesce(F.array_contains("days", F.col("dt")), F.lit(False))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return found.groupBy("dt").agg(
        F.sum("n").alias("events"),
        total(absent).alias("unmatched_events"),
        total(absent & F.col("days").isNotNull()).alias("other_day_events"),
        total(F.col("days").isNull()).alias("orphan_events"),
        F.count_if(absent).alias("unmatched_sessions"),
    )


SAME_DAY_CONSISTENCY_SQL = """
WITH e AS (SELECT DISTINCT event_id, dataset, session_id, user_id, event_start, event_type, screen, value, props, loaded_at, dt FROM lake_session_events),
s AS (SELECT DISTINCT session_id, strftime(flow_session_start, '%Y%m%d') AS dt FROM flow_sessions WHERE flow_session_start IS NOT NULL),
m AS (SELECT *, (session_id, dt) IN (SELECT (session_id, dt) FROM s) AS here, session_id IN (SELECT session_id FROM s) AS somewhere FROM e)
SELECT dt, count(*) AS events, count(*) FILTER (WHERE NOT here) AS unmatched_events, count(*) FILTER (WHERE NOT here AND somewhere) AS other_day_events,
       count(*) FILTER (WHERE NOT somewhere) AS orphan_events, count(DISTINCT session_id) FILTER (WHERE NOT here) AS unmatched_sessions
FROM m GROUP BY dt
"""
