"""Runnable jobs over lakes that stay in place between runs: catch-up, caller-defined builds and erasure.

Each takes the folders it works on. Without one it starts an empty lake in a
fresh run folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import catchup, statements
from lakeward.plans.common import day_or_latest, newest, start
from lakeward.session import run_dir
from lakeward.sources.tables import read_table, table_path

# Errors of one day, then their number per release of the app.
RELEASE_ERRORS = [
    (
        "ods_errors",
        """
        SELECT DISTINCT * FROM flow_session_events
        WHERE event_start >= to_timestamp(particion, 'yyyyMMdd') AND event_start < to_timestamp(particion, 'yyyyMMdd') + INTERVAL 1 DAY
          AND event_type IN ('payment_error', 'app_error')
        """,
    ),
    (
        "ods_release_errors",
        """
        SELECT e.dataset, s.app_version, e.event_type, count(*) AS errors, count(DISTINCT e.session_id) AS sessions
        FROM ods_errors e
        LEFT JOIN (SELECT session_id, max(app_version) AS app_version FROM flow_sessions GROUP BY session_id) s ON e.session_id = s.session_id
        WHERE e.dt = particion
        GROUP BY e.dataset, s.app_version, e.event_type
        """,
    ),
]


def _month_starts(oldest: dt.datetime, newest_load: dt.datetime) -> list[dt.datetime]:
    """00:00 UTC on the first of each month after ``oldest``, up to the first one after ``newest_load``."""
    found = [dt.datetime(oldest.year, oldest.month, 1, tzinfo=dt.timezone.utc)]
    while found[-1] <= newest_load:
        found.append((found[-1] + dt.timedelta(days=32)).replace(day=1))
    return found[1:]


def standing_lake_catchup(
    spark: SparkSession, root: str, lake: str | None = None, ods_root: str | None = None, run_times: Sequence[str | dt.datetime] | None = None
) -> DataFrame:
    """Bring a standing lake and its ODS up to date, one run after another; report all runs it ever had.

    The default is one run a month until every warehouse row has landed. Runs that
    the lake already records are skipped, so a stopped job is simply started again.
    """
    start(spark)
    sessions, events = read_table(spark, root, "flow_sessions"), read_table(spark, root, "flow_session_events")
    base = run_dir(spark, "standing_lake_catchup")
    lake, ods_root = lake or f"{base}/lake", ods_root or f"{base}/ods"
    if run_times is None:
        loads = sessions.select("loaded_at").union(events.select("loaded_at"))
        last = newest(loads, "loaded_at")
        first = loads.agg(F.min("loaded_at")).first()[0]
        run_times = _month_starts(first.astimezone(dt.timezone.utc), last) if last else []
    for run_time in run_times:
        catchup.catch_up(sessions, events, lake, ods_root, run_time)
    return catchup.read_runs(spark, lake)


def ods_statement_build(
    spark: SparkSession, root: str, day: str | None = None, selects: Sequence[tuple[str, str]] = RELEASE_ERRORS, ods_root: str | None = None
) -> DataFrame:
    """Build one day (default: the newest event day) of ODS tables from SELECT statements; return the last one's day."""
    start(spark)
    day = day_or_latest(day, read_table(spark, root, "flow_session_events"), "event_start")
    sources = {name: table_path(root, name) for name in ("flow_sessions", "flow_session_events")}
    built = statements.build_day(spark, sources, selects, ods_root or run_dir(spark, "ods_statement_build"), day)
    return built[selects[-1][0]].where(F.col("dt") == day)


ODS_STATEMENT_BUILD_SQL = """
WITH day AS (SELECT max(strftime(event_start, '%Y%m%d')) AS dt FROM flow_session_events),
errors AS (SELECT DISTINCT e.* FROM flow_session_events e, day
           WHERE strftime(event_start, '%Y%m%d') = day.dt AND event_type IN ('payment_error', 'app_error')),
sessions AS (SELECT DISTINCT session_id, app_version FROM flow_sessions)
SELECT e.dataset, s.app_version, e.event_type, count(*) AS errors, count(DISTINCT e.session_id) AS sessions, (SELECT dt FROM day) AS dt
FROM errors e LEFT JOIN sessions s USING (session_id) GROUP BY ALL
"""


STANDING_LAKE_CATCHUP_SQL = """
WITH sessions AS (
  SELECT strftime(flow_session_start, '%Y%m%d') AS dt, date_trunc('month', loaded_at) + INTERVAL 1 MONTH AS run_time, s AS r
  FROM flow_sessions s WHERE flow_session_start IS NOT NULL),
events AS (
  SELECT strftime(event_start, '%Y%m%d') AS dt, date_trunc('month', loaded_at) + INTERVAL 1 MONTH AS run_time, e AS r,
         event_type IN ('chat_opened', 'chat_message') AS chat
  FROM flow_session_events e WHERE event_start IS NOT NULL),
new AS (
  SELECT run_time, dt, sum(s)::BIGINT AS new_sessions, sum(e)::BIGINT AS new_events
  FROM (SELECT run_time, dt, 1 AS s, 0 AS e FROM sessions UNION ALL SELECT run_time, dt, 0, 1 FROM events) GROUP BY ALL)
SELECT run_time, dt, new_sessions, new_events,
  (SELECT count(DISTINCT r) FROM sessions x WHERE x.dt = n.dt AND x.run_time <= n.run_time) AS session_rows,
  (SELECT count(DISTINCT r) FROM events x WHERE x.dt = n.dt AND x.run_time <= n.run_time) AS event_rows,
  (SELECT count(DISTINCT r) FROM events x WHERE x.dt = n.dt AND x.run_time <= n.run_time AND chat) AS chat_rows
FROM new n
"""
