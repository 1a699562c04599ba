"""The order index: the latest event per (kind, order_id), and its audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_INDEX_COLUMNS = [
    "kind", "order_id", "event_id", "state", "event_time", "restaurant_id", "rider_id", "attributes", "events",
]
ORDER_INDEX_SCHEMA = (
    "kind string, order_id bigint, event_id bigint, state string, event_time timestamp, "
    "restaurant_id bigint, rider_id bigint, attributes string, events bigint"
)
_EVENT_COLUMNS = ["event_id", "state", "event_time", "received_at", "restaurant_id", "rider_id", "attributes"]

# Steps of an order through the restaurant's device: feed, column of its time, outcome without it.
TRACE_STEPS = {
    "RECEPTION": ("reception_at", "not_received"),
    "ACKNOWLEDGEMENT": ("acknowledged_at", "not_acknowledged"),
    "DISPATCH": ("dispatched_at", "not_dispatched"),
}

ORDER_INDEX_SQL = """
WITH per_event AS (
  SELECT kind, order_id, event_id, arg_max(struct_pack(state, event_time, restaurant_id, rider_id, attributes), received_at) AS r
  FROM order_events GROUP BY kind, order_id, event_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind, order_id ORDER BY r.event_time DESC, event_id DESC) AS rn,
         count(*) OVER (PARTITION BY kind, order_id) AS events
  FROM per_event)
SELECT kind, order_id, event_id, r.state AS state, r.event_time AS event_time, r.restaurant_id AS restaurant_id,
       r.rider_id AS rider_id, r.attributes AS attributes, events
FROM ranked WHERE rn = 1
"""


def latest_per_key(events: DataFrame) -> DataFrame:
    """One row per (kind, order_id): the event with the greatest event_time, ties to the greater event id.

    Two partial aggregations, no window: copies of an event id first reduce
    to their latest delivery, then each key keeps its newest event and counts
    its distinct event ids. Both combine on the map side, so a hot restaurant
    or a busy order never sorts in one task.
    """
    per_event = events.groupBy("kind", "order_id", "event_id").agg(
        F.max_by(F.struct(*_EVENT_COLUMNS), F.col("received_at")).alias("_e")
    )
    per_key = per_event.groupBy("kind", "order_id").agg(
        F.max_by(F.col("_e"), F.struct(F.col("_e.event_time"), F.col("_e.event_id"))).alias("_e"),
        F.count(F.lit(1)).alias("events"),
    )
    return per_key.select(
        "kind",
        "order_id",
        *[F.col(f"_e.{c}").alias(c) for c in ["event_id", "state", "event_time", "restaurant_id", "rider_id", "attributes"]],
        "events",
    )


def reception_trace(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per order, when the restaurant's device received, acknowledged and dispatched it, and the first step that is missing.

    ``deliveries`` holds each reception event once. Both feeds go through one
    aggregation by order; an event without a time still proves its step.
    """
    seen = deliveries.where("order_id IS NOT NULL").where(F.col("feed").isin(*TRACE_STEPS)).select("order_id", "feed", "event_time")
    steps = orders.select("order_id", F.lit("ORDER").alias("feed"), "event_time").union(seen)
    first = lambda feed: F.min(F.when(F.col("feed") == feed, F.col("event_time")))
    has = lambda feed: F.bool_or(F.col("feed") == feed)
    outcome = F.when(~has("ORDER"), "unknown_order")
    for feed, (_, missing) in TRACE_STEPS.items():
        outcome = outcome.when(~has(feed), missing)
    times = [first(feed).alias(column) for feed, (column, _) in TRACE_STEPS.items()]
    return steps.groupBy("order_id").agg(first("ORDER").alias("ordered_at"), *times, outcome.otherwise("complete").alias("outcome"))


RECEPTION_TRACE_SQL = """
WITH e AS (SELECT event_id, arg_min(struct_pack(feed, order_id, event_time), received_at) AS r FROM reception_events GROUP BY event_id),
d AS (SELECT r.order_id AS order_id, min(r.event_time) FILTER (WHERE r.feed = 'RECEPTION') AS reception_at,
             min(r.event_time) FILTER (WHERE r.feed = 'ACKNOWLEDGEMENT') AS acknowledged_at, min(r.event_time) FILTER (WHERE r.feed = 'DISPATCH') AS dispatched_at,
             list(r.feed) AS feeds
      FROM e WHERE r.order_id IS NOT NULL AND r.feed IN ('RECEPTION', 'ACKNOWLEDGEMENT', 'DISPATCH') GROUP BY ALL),
o AS (SELECT order_id, min(event_time) AS ordered_at, true AS known FROM order_events GROUP BY ALL)
SELECT order_id, ordered_at, reception_at, acknowledged_at, dispatched_at,
       CASE WHEN known IS NULL THEN 'unknown_order' WHEN NOT coalesce(list_contains(feeds, 'RECEPTION'), false) THEN 'not_received'
            WHEN NOT list_contains(feeds, 'ACKNOWLEDGEMENT') THEN 'not_acknowledged' WHEN NOT list_contains(feeds, 'DISPATCH') THEN 'not_dispatched'
            ELSE 'complete' END AS outcome
FROM o FULL JOIN d USING (order_id)
"""


def index_audit(expected: DataFrame, index: DataFrame) -> DataFrame:
    """Per kind: expected and indexed keys, missing, orphan and stale keys (event id differs)."""
    both = expected.select("kind", "order_id", "event_id", F.lit(1).alias("_x")).unionByName(
        index.select("kind", "order_id", "event_id", F.lit(0).alias("_x"))
    )
    per_key = both.groupBy("kind", "order_id").agg(
        F.max(F.when(F.col("_x") == 1, F.col("event_id"))).alias("exp_id"),
        F.max(F.when(F.col("_x") == 0, F.col("event_id"))).alias("idx_id"),
        F.max("_x").alias("in_exp"),
        F.max(1 - F.col("_x")).alias("in_idx"),
    )
    return per_key.groupBy("kind").agg(
        F.count_if(F.col("in_exp") == 1).alias("expected_keys"),
        F.count_if(F.col("in_idx") == 1).alias("index_keys"),
        F.count_if((F.col("in_exp") == 1) & (F.col("in_idx") == 0)).alias("missing_keys"),
        F.count_if((F.col("in_exp") == 0) & (F.col("in_idx") == 1)).alias("orphan_keys"),
        F.count_if((F.col("in_exp") == 1) & (F.col("in_idx") == 1) & ~F.col("exp_id").eqNullSafe(F.col("idx_id"))).alias(
            "stale_keys"
        ),
    )


TERMINAL_STATES = ["DELIVERED", "CANCELLED"]


def state_latency(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per restaurant and day an order opened: how many orders reached a final state and how fast.

    Each order is first reduced to one row (a map-side-combining
    aggregation per order id): when it opened (its earliest event), its
    restaurant (of that event), and its first final event (DELIVERED or
    CANCELLED, the earliest). Orders are then grouped by restaurant and
    opening day, so a hot restaurant is combined on the map side as well.
    Minutes to close are approximated with a quantile sketch.
    """
    final = F.col("state").isin(*TERMINAL_STATES)
    per_order = events.groupBy("order_id").agg(
        F.min_by(F.struct("event_time", "restaurant_id"), F.struct("event_time", "event_id")).alias("_open"),
        F.min_by(F.struct("event_time", "state"), F.when(final, F.struct("event_time", "event_id"))).alias("_close"),
    )
    minutes = (F.unix_micros("_close.event_time") - F.unix_micros("_open.event_time")) / F.lit(60_000_000.0)
    rows = per_order.select(
        F.col("_open.restaurant_id").alias("restaurant_id"),
        F.to_date("_open.event_time").alias("day"),
        F.col("_close.state").alias("final_state"),
        F.when(F.col("_close.state").isNotNull(), minutes).alias("minutes"),
    )
    return rows.groupBy("restaurant_id", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("final_state") == "DELIVERED").alias("delivered"),
        F.count_if(F.col("final_state") == "CANCELLED").alias("cancelled"),
        F.count_if(F.col("final_state").isNull()).alias("open_orders"),
        F.percentile_approx("minutes", 0.5, accuracy).alias("median_minutes_to_close"),
        F.max("minutes").alias("max_minutes_to_close"),
    )
