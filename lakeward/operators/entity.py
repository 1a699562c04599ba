"""Back-office entities against their synced replica: audit, summary, merge and orphan chains."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.compare import any_differs, changed_columns
from lakeward.session import ensure_checkpoint_dir

ENTITY_COLUMNS = ["entity", "parent_id", "name", "status", "attrs", "created_at", "updated_at"]

ENTITY_SYNC_AUDIT_SQL = """
WITH rep AS (
  SELECT entity_id, count(*) AS n, min(entity) AS entity, any_value(parent_id) AS parent_id,
         any_value(name) AS name, any_value(status) AS status, any_value(attrs) AS attrs,
         any_value(created_at) AS created_at, any_value(updated_at) AS updated_at
  FROM entity_replica GROUP BY entity_id),
j AS (
  SELECT coalesce(s.entity_id, r.entity_id) AS entity_id, coalesce(s.entity, r.entity) AS entity,
         s.entity_id IS NOT NULL AS in_s, r.entity_id IS NOT NULL AS in_r, coalesce(r.n, 0) AS n,
         concat_ws(',',
           CASE WHEN s.entity IS DISTINCT FROM r.entity THEN 'entity' END,
           CASE WHEN s.parent_id IS DISTINCT FROM r.parent_id THEN 'parent_id' END,
           CASE WHEN s.name IS DISTINCT FROM r.name THEN 'name' END,
           CASE WHEN s.status IS DISTINCT FROM r.status THEN 'status' END,
           CASE WHEN s.attrs IS DISTINCT FROM r.attrs THEN 'attrs' END,
           CASE WHEN s.created_at IS DISTINCT FROM r.created_at THEN 'created_at' END,
           CASE WHEN s.updated_at IS DISTINCT FROM r.updated_at THEN 'updated_at' END) AS cols
  FROM entity_source s FULL OUTER JOIN rep r ON s.entity_id = r.entity_id)
SELECT entity_id, entity,
       CASE WHEN n >= 2 THEN 'duplicate' WHEN NOT in_r THEN 'missing' WHEN NOT in_s THEN 'extra'
            WHEN cols <> '' THEN 'changed' ELSE 'match' END AS status_class,
       CASE WHEN n < 2 AND in_r AND in_s AND cols <> '' THEN cols END AS changed_columns
FROM j
"""

ENTITY_SYNC_SUMMARY_SQL = f"""
WITH a AS ({ENTITY_SYNC_AUDIT_SQL})
SELECT entity, count(*) AS keys,
       count(*) FILTER (WHERE status_class = 'match') AS match,
       count(*) FILTER (WHERE status_class = 'missing') AS missing,
       count(*) FILTER (WHERE status_class = 'extra') AS extra,
       count(*) FILTER (WHERE status_class = 'changed') AS changed,
       count(*) FILTER (WHERE status_class = 'duplicate') AS duplicate,
       count(*) FILTER (WHERE status_class = 'match') = count(*) AS in_sync
FROM a GROUP BY entity
"""


def _classified(source: DataFrame, replica: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    cols = list(columns)
    src = source.select(key, F.struct(*cols).alias("s"))
    rep = replica.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*cols)).alias("r"))
    j = src.join(rep, key, "full_outer")
    status = (
        F.when(F.col("_n") >= 2, "duplicate")
        .when(F.col("r").isNull(), "missing")
        .when(F.col("s").isNull(), "extra")
        .when(any_differs(cols, "s", "r"), "changed")
        .otherwise("match")
    )
    return j.withColumn("status_class", status)


def sync_audit(
    source: DataFrame, replica: DataFrame, key: str = "entity_id", columns: Sequence[str] = ENTITY_COLUMNS
) -> DataFrame:
    """Class every key on either side as match, missing, extra, changed or duplicate.

    The replica is first reduced to one row per key (counting its copies), so
    the full outer join matches unique keys on both sides.
    """
    c = _classified(source, replica, key, columns)
    return c.select(
        key,
        F.coalesce(F.col("s.entity"), F.col("r.entity")).alias("entity"),
        "status_class",
        F.when(F.col("status_class") == "changed", changed_columns(columns, "s", "r")).alias("changed_columns"),
    )


def sync_summary(audit: DataFrame) -> DataFrame:
    """Per entity kind: keys, counts of each class and whether the kind is in sync."""
    classes = ["match", "missing", "extra", "changed", "duplicate"]
    return (
        audit.groupBy("entity")
        .agg(F.count(F.lit(1)).alias("keys"), *[F.count_if(F.col("status_class") == c).alias(c) for c in classes])
        .withColumn("in_sync", F.col("match") == F.col("keys"))
    )


def merge_replica(
    source: DataFrame,
    replica: DataFrame,
    run_time: dt.datetime,
    key: str = "entity_id",
    columns: Sequence[str] = ENTITY_COLUMNS,
    synced_col: str = "synced_at",
) -> DataFrame:
    """The replica after merging the source into it.

    Matching keys keep their replica row and ``synced_at``; missing, changed
    and duplicated keys take the source row stamped with ``run_time``; keys
    only in the replica are dropped. Merging again changes nothing.
    """
    cols = list(columns)
    src = source.select(key, *cols)
    rep = replica.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*cols, F.col(synced_col).alias("_synced"))).alias("r")
    )
    j = src.join(rep, key, "left")
    match = F.col("_n") == 1
    for c in cols:
        match = match & F.col(c).eqNullSafe(F.col(f"r.{c}"))
    return j.select(
        key,
        *cols,
        F.when(match, F.col("r._synced")).otherwise(F.lit(run_time)).cast("timestamp").alias(synced_col),
    )


def orphan_closure(entities: DataFrame, key: str = "entity_id", parent: str = "parent_id") -> DataFrame:
    """Entities whose chain of parents never reaches a root (NULL parent).

    Pointer jumping: every unresolved entity holds the ancestor it has
    reached and the links followed so far; each round it jumps to that
    ancestor's ancestor, doubling the distance, so a chain of length d
    resolves in about log2(d) rounds of one join each. A round that resolves
    nothing leaves only entities in or leading to a cycle. Each round's state
    is checkpointed to the shared folder, which keeps the plan short and
    lets a lost executor recompute from the last round only.
    """
    ensure_checkpoint_dir(entities.sparkSession)
    nodes = entities.select(F.col(key).alias("id"), "entity", F.col(parent).alias("p"))
    ids = entities.select(F.col(key).alias("_pid")).distinct()
    init = nodes.join(ids, nodes["p"] == ids["_pid"], "left").select(
        "id",
        "entity",
        F.when(F.col("p").isNull(), "root").when(F.col("_pid").isNull(), "broken").otherwise("open").alias("status"),
        F.when(F.col("_pid").isNotNull(), F.col("p")).alias("cur"),
        F.when(F.col("p").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("depth"),
        F.when(F.col("_pid").isNull(), F.col("p")).alias("broken"),
    )
    state = init.checkpoint()
    while True:
        look = state.select(
            F.col("id").alias("l_id"),
            F.col("status").alias("l_status"),
            F.col("cur").alias("l_cur"),
            F.col("depth").alias("l_depth"),
            F.col("broken").alias("l_broken"),
        )
        open_ = state.where(F.col("status") == "open")
        step = open_.join(look, open_["cur"] == look["l_id"], "inner").select(
            "id",
            "entity",
            F.col("l_status").alias("status"),
            F.when(F.col("l_status") == "open", F.col("l_cur")).alias("cur"),
            (F.col("depth") + F.col("l_depth")).alias("depth"),
            F.col("l_broken").alias("broken"),
        )
        nxt = state.where(F.col("status") != "open").unionByName(step).checkpoint()
        still_open_before = state.where(F.col("status") == "open").count()
        still_open_after = nxt.where(F.col("status") == "open").count()
        state = nxt
        if still_open_after == 0 or still_open_after == still_open_before:
            break
    orphans = state.where(F.col("status").isin("broken", "open"))
    return orphans.select(
        F.col("id").alias(key),
        "entity",
        F.when(F.col("status") == "broken", F.col("depth")).cast("int").alias("depth_to_break"),
        F.when(F.col("status") == "broken", F.col("broken")).alias("broken_parent_id"),
    )
