"""Erasure of users from the stored session tables and the raw lake.

A user's rows are found through their sessions as well, since rows from before the
sign-in carry no user. Only days that hold such rows are rewritten. A rewritten day
replaces the old one when all of it is written, so a failure leaves it readable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.partitions import read_partitioned, replace_partitions
from lakeward.session import read_or_empty
from lakeward.sources.tables import FLOW_SESSION_EVENTS, FLOW_SESSIONS, LAKE_SESSION_EVENTS

# Stored tables that know users, each laid out by day.
TABLES = {
    "flow_sessions": f"{FLOW_SESSIONS}, dt string",
    "flow_session_events": f"{FLOW_SESSION_EVENTS}, dt string",
    "lake_session_events": LAKE_SESSION_EVENTS,
}
REPORT = "table_name string, dt string, erased_rows bigint, kept_rows bigint"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # folder of the rows without a day


def busiest_user(events: DataFrame) -> int | None:
    """The user with the most events; the lower id of equals."""
    top = events.where("user_id IS NOT NULL").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
    return top["user_id"] if top else None


def erase_users(spark: SparkSession, lake: str, user_ids: Sequence[int]) -> DataFrame:
    """Remove all rows of the users and of their sessions from ``lake/<table>``; report erased and kept rows per day.

    The sessions found are noted in the lake until all tables are done. An erasure
    that was stopped after the first table thus still knows them when it is repeated.
    """
    tables = {name: read_partitioned(spark, f"{lake}/{name}", schema) for name, schema in TABLES.items()}
    theirs = F.coalesce(F.col("user_id").isin(*user_ids), F.lit(False))
    request = hashlib.sha256(repr(sorted(set(user_ids))).encode()).hexdigest()[:16]
    noted = f"{lake}/erasing/{request}"
    reduce(DataFrame.union, (t.where(theirs).select("session_id") for t in tables.values())).distinct().write.mode("append").parquet(noted)
    sessions = read_or_empty(spark, noted, "session_id bigint").distinct().withColumn("gone", F.lit(True))

    report = []
    for name, table in tables.items():
        marked = table.join(sessions, "session_id", "left").withColumn("gone", F.coalesce("gone", theirs))
        days = marked.groupBy("dt").agg(F.count_if("gone").alias("erased"), F.count_if(~F.col("gone")).alias("kept")).where("erased > 0").collect()
        if days:
            touched = F.coalesce(F.col("dt").isin(*(d["dt"] for d in days if d["dt"])), F.lit(False))
            touched = touched | F.col("dt").isNull() if any(d["dt"] is None for d in days) else touched
            emptied = [{"dt": d["dt"] or NO_DAY} for d in days if not d["kept"]]
            replace_partitions(marked.where(touched & ~F.col("gone")).select(*table.columns), f"{lake}/{name}", ["dt"], emptied)
        report += [(name, d["dt"], d["erased"], d["kept"]) for d in days]
    spark.createDataFrame([], "session_id bigint").write.mode("overwrite").parquet(noted)
    return spark.createDataFrame(report, REPORT)
