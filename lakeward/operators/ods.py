"""The ODS layer: daily sessions, events and chats built from the raw lake.

Transforms take a day range, so one plan builds, validates or repairs any
number of days; a single day is the range ``(D, D)``. Day filters are
written on the bare time column or on the ``dt`` partition column so that
they reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.functions.keys import day_key, days_between, fmt_day, in_days, parse_day
from lakeward.operators.multiset import diff_counts
from lakeward.operators.partitions import read_partitioned, replace_partitions
from lakeward.sources.tables import FLOW_SESSION_EVENTS, FLOW_SESSIONS, columns

SESSION_COLUMNS = columns(FLOW_SESSIONS)
EVENT_COLUMNS = columns(FLOW_SESSION_EVENTS)
CHAT_KINDS = ["chat_opened", "chat_message"]
ODS_TABLES = ["ods_sessions", "ods_events", "ods_chats"]

ODS_SESSIONS_SCHEMA = FLOW_SESSIONS + ", dt string"
ODS_EVENTS_SCHEMA = FLOW_SESSION_EVENTS + ", dt string"
ODS_CHATS_SCHEMA = "dataset string, session_id bigint, chat_id bigint, chat_start timestamp, chat_kind string, dt string"
ODS_SCHEMAS = {"ods_sessions": ODS_SESSIONS_SCHEMA, "ods_events": ODS_EVENTS_SCHEMA, "ods_chats": ODS_CHATS_SCHEMA}
ODS_ID_COLUMNS = {"ods_sessions": "session_id", "ods_events": "event_id", "ods_chats": "chat_id"}


def _range(first: str, last: str | None) -> tuple[str, str]:
    return fmt_day(parse_day(first)), fmt_day(parse_day(last if last is not None else first))


def sessions_transform(raw_sessions: DataFrame, first: str, last: str | None = None, repeats: bool = False) -> DataFrame:
    """Sessions that started on the days, each distinct row once, with ``dt`` of the start day.

    With ``repeats`` rows come as often as the raw side holds them.
    """
    first, last = _range(first, last)
    rows = raw_sessions.where(in_days("flow_session_start", first, last)).select(*SESSION_COLUMNS)
    return (rows if repeats else rows.distinct()).withColumn("dt", day_key("flow_session_start"))


def events_transform(
    raw_events: DataFrame, first: str, last: str | None = None, raw: str = "lake", repeats: bool = False
) -> DataFrame:
    """The raw event rows of the days, each distinct row once, load bookkeeping dropped.

    On the lake side a row's day is its ``dt`` partition; on the warehouse
    side it is the day of ``event_start``. With ``repeats`` rows come as often
    as the raw side holds them.
    """
    first, last = _range(first, last)
    if raw == "lake":
        rows = raw_events.where(F.col("dt").between(first, last)).select(*EVENT_COLUMNS, "dt")
        return rows if repeats else rows.distinct()
    if raw == "warehouse":
        rows = raw_events.where(in_days("event_start", first, last)).select(*EVENT_COLUMNS)
        return (rows if repeats else rows.distinct()).withColumn("dt", day_key("event_start"))
    raise ValueError(f"raw must be 'lake' or 'warehouse', not {raw!r}")


def chats_transform(ods_events: DataFrame) -> DataFrame:
    """Chat events of the ODS events (event types matched exactly)."""
    return ods_events.where(F.col("event_type").isin(*CHAT_KINDS)).select(
        "dataset",
        "session_id",
        F.col("event_id").alias("chat_id"),
        F.col("event_start").alias("chat_start"),
        F.col("event_type").alias("chat_kind"),
        "dt",
    )


def ods_tables(
    raw_sessions: DataFrame, raw_events: DataFrame, first: str, last: str | None = None, raw: str = "lake"
) -> dict[str, DataFrame]:
    """The three ODS tables of the days, computed from the raw side (not written)."""
    events = events_transform(raw_events, first, last, raw)
    return {
        "ods_sessions": sessions_transform(raw_sessions, first, last),
        "ods_events": events,
        "ods_chats": chats_transform(events),
    }


def day_spine(spark: SparkSession, first: str, last: str, names: Sequence[str] = ()) -> DataFrame:
    """One row per day (``dt``) of the range, times each of ``names`` as ``table_name`` when given.

    Built from a one-row frame with ``sequence`` and ``explode``; its size is
    the length of the range, so it is broadcast wherever it is joined.
    """
    first, last = _range(first, last)
    df = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first), "yyyyMMdd"), F.to_date(F.lit(last), "yyyyMMdd"))).alias("_d")
    )
    df = df.select(F.date_format("_d", "yyyyMMdd").alias("dt"))
    if names:
        df = df.select(F.explode(F.array(*[F.lit(n) for n in names])).alias("table_name"), "dt")
    return df


def build(
    raw_sessions: DataFrame,
    raw_events: DataFrame,
    ods_root: str,
    first: str,
    last: str | None = None,
    raw: str = "lake",
    days: Sequence[str] | None = None,
) -> None:
    """Write the days of the ODS, in order sessions, events, chats.

    Each table replaces only the partitions of the days built; days without
    input are cleared. Chats are read from the events just written. ``days``
    restricts the build to some days of the range (the failing days of a
    repair).
    """
    first, last = _range(first, last)
    todo = list(days) if days is not None else days_between(first, last)
    pick = F.col("dt").isin(*todo) if days is not None else F.lit(True)
    clear = [{"dt": d} for d in todo]
    sessions = sessions_transform(raw_sessions, first, last, repeats=True).where(pick)
    events = events_transform(raw_events, first, last, raw, repeats=True).where(pick)
    replace_partitions(sessions, f"{ods_root}/ods_sessions", ["dt"], clear, once=True)
    replace_partitions(events, f"{ods_root}/ods_events", ["dt"], clear, once=True)
    spark = raw_sessions.sparkSession
    written = read_partitioned(spark, f"{ods_root}/ods_events", ODS_EVENTS_SCHEMA).where(F.col("dt").isin(*todo))
    replace_partitions(chats_transform(written), f"{ods_root}/ods_chats", ["dt"], clear)


def read_ods(spark: SparkSession, ods_root: str) -> dict[str, DataFrame]:
    return {t: read_partitioned(spark, f"{ods_root}/{t}", ODS_SCHEMAS[t]) for t in ODS_TABLES}


def row_counts(spark: SparkSession, tables: dict[str, DataFrame], first: str, last: str | None = None) -> DataFrame:
    """Rows per (table_name, dt) for every day of the range, 0 for empty days."""
    first, last = _range(first, last)
    parts = None
    for name, df in tables.items():
        c = df.where(F.col("dt").between(first, last)).groupBy("dt").count().select(
            F.lit(name).alias("table_name"), "dt", F.col("count").alias("rows")
        )
        parts = c if parts is None else parts.unionByName(c)
    spine = day_spine(spark, first, last, list(tables))
    return spine.join(parts, ["table_name", "dt"], "left").select(
        "table_name", "dt", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def validate(
    spark: SparkSession,
    expected: dict[str, DataFrame],
    actual: dict[str, DataFrame],
    first: str,
    last: str | None = None,
    once: Sequence[str] = (),
) -> DataFrame:
    """Per ODS table and day: multiset comparison of expected and actual rows.

    Repeated expected rows of the tables named in ``once`` count as one.

    ``ok`` when nothing is missing or extra; ``day_ok`` when all tables of
    the day pass. Every day of the range gets its rows, empty days included.
    """
    first, last = _range(first, last)
    parts = None
    for name in expected:
        e = expected[name].where(F.col("dt").between(first, last))
        a = actual[name].where(F.col("dt").between(first, last)).select(*e.columns)
        d = diff_counts(e, a, ["dt"], name in once).withColumn("table_name", F.lit(name))
        parts = d if parts is None else parts.unionByName(d)
    spine = day_spine(spark, first, last, list(expected))
    out = spine.join(parts, ["table_name", "dt"], "left").select(
        "table_name",
        "dt",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["expected_rows", "actual_rows", "missing_rows", "extra_rows"]],
    )
    out = out.withColumn("ok", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))
    return out.withColumn("day_ok", F.bool_and("ok").over(Window.partitionBy("dt")))


def validate_against(
    spark: SparkSession,
    raw_sessions: DataFrame,
    raw_events: DataFrame,
    actual: dict[str, DataFrame],
    first: str,
    last: str | None = None,
    raw: str = "lake",
) -> DataFrame:
    """:func:`validate` with the tables that the raw side gives as expected ones.

    Repeated raw rows are counted once in the comparison itself, which saves
    shuffling all of them for a ``distinct`` before it.
    """
    expected = {
        "ods_sessions": sessions_transform(raw_sessions, first, last, repeats=True),
        "ods_events": events_transform(raw_events, first, last, raw, repeats=True),
        "ods_chats": chats_transform(events_transform(raw_events, first, last, raw)),
    }
    return validate(spark, expected, actual, first, last, once=["ods_sessions", "ods_events"])
