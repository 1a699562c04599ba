"""Upkeep of a standing raw lake and its ODS from what landed since the last run.

Each run puts its rows into a folder of its own, rebuilds the ODS days that they
touch and records itself last. Only rows of recorded runs count as lake rows. What
a stopped run left is therefore never read, and repeating the run replaces it, in
the same session or any later one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.keys import as_timestamp, day_key
from lakeward.operators import ods
from lakeward.operators.partitions import read_partitioned
from lakeward.session import read_or_empty
from lakeward.sources.tables import FLOW_SESSION_EVENTS, FLOW_SESSIONS

TABLES = {"flow_sessions": (FLOW_SESSIONS, "flow_session_start"), "flow_session_events": (FLOW_SESSION_EVENTS, "event_start")}
COUNTS = "new_sessions bigint, new_events bigint, session_rows bigint, event_rows bigint, chat_rows bigint"
RUNS = f"run_time timestamp, dt string, {COUNTS}, run string"


def read_runs(spark: SparkSession, lake: str) -> DataFrame:
    """What each recorded run added, and the size of the ODS days that it rebuilt."""
    return read_or_empty(spark, f"{lake}/runs", RUNS).select("run_time", "dt", *(c.split()[0] for c in COUNTS.split(", ")))


def read_raw(spark: SparkSession, lake: str, table: str, running: str | None = None) -> DataFrame:
    """Raw rows of all recorded runs, and of the one that is ``running``."""
    rows = read_partitioned(spark, f"{lake}/{table}", f"{TABLES[table][0]}, run string, dt string")
    runs = read_or_empty(spark, f"{lake}/runs", RUNS).select("run").distinct()
    if running:
        runs = runs.union(spark.createDataFrame([(running,)], "run string"))
    return rows.join(F.broadcast(runs), "run", "left_semi").drop("run")  # one short row a run


def catch_up(sessions: DataFrame, events: DataFrame, lake: str, ods_root: str, run_time: str | dt.datetime) -> None:
    """Take the warehouse rows with ``loaded_at`` before ``run_time`` that no earlier run took.

    They are added unchanged, repeats included, to the day of their start time;
    rows without one are skipped. A run no later than the newest recorded one has
    nothing left to take. Rows must be in the warehouse by their ``loaded_at``.
    """
    spark, run_time = sessions.sparkSession, as_timestamp(run_time)
    recorded = read_runs(spark, lake).agg(F.max("run_time"), F.max("run_time") >= F.lit(run_time)).first()
    if recorded[1]:
        return
    run = run_time.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    added = []
    for (table, (schema, time_col)), source, name in zip(TABLES.items(), (sessions, events), ("new_sessions", "new_events"), strict=True):
        new = source.where(F.col("loaded_at") < F.lit(run_time)).where(F.col(time_col).isNotNull())
        if recorded[0]:
            new = new.where(F.col("loaded_at") >= F.lit(recorded[0].astimezone(dt.timezone.utc)))
        path = f"{lake}/{table}/run={run}"
        new.withColumn("dt", day_key(time_col)).hint("rebalance", "dt").write.mode("overwrite").partitionBy("dt").parquet(path)
        added.append(read_partitioned(spark, path, f"{schema}, dt string").select("dt", F.lit(name).alias("part")))
    counts = added[0].union(added[1]).groupBy("dt").pivot("part", ["new_sessions", "new_events"]).count().na.fill(0)
    days = {r["dt"]: (r["new_sessions"], r["new_events"]) for r in counts.collect()}  # one row a day
    if not days:
        return
    first, last = min(days), max(days)
    raw = [read_raw(spark, lake, table, run).where(F.col("dt").isin(*days)) for table in TABLES]
    ods.build(*raw, ods_root, first, last, days=sorted(days))
    built = ods.row_counts(spark, {t: df.where(F.col("dt").isin(*days)) for t, df in ods.read_ods(spark, ods_root).items()}, first, last)
    sizes = {(r["table_name"], r["dt"]): r["rows"] for r in built.collect()}
    rows = [(run_time, day, *new, *(sizes[table, day] for table in ods.ODS_TABLES)) for day, new in sorted(days.items())]
    spark.createDataFrame(rows, f"run_time timestamp, dt string, {COUNTS}").coalesce(1).write.mode("overwrite").parquet(f"{lake}/runs/run={run}")
