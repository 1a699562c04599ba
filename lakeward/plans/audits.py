"""Runnable audit jobs over a lake snapshot folder ``root`` holding ``<table>.parquet`` files.

Each job reads whole tables and returns a report DataFrame; only the
replica merge writes (the merged replica).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import entity, profile, reconcile, volume
from lakeward.operators.partitions import read_partitioned, replace_partitions
from lakeward.functions.keys import as_timestamp
from lakeward.plans.common import newest, start, table, timestamp_or
from lakeward.session import ensure_checkpoint_dir, list_files, run_dir
from lakeward.sources.tables import AUDITED_TABLES, ENTITY_REPLICA, SKEW_KEYS, table_path

REPLICA_PARTS = 16


def session_count_reconcile(spark: SparkSession, root: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Per day and dataset: warehouse event rows against their raw-lake copy."""
    start(spark)
    days = (first, last) if first and last else None
    return reconcile.count_reconcile(
        table(spark, root, "flow_session_events"), table(spark, root, "lake_session_events"), "event_start", ["dataset"], days
    )


def dataset_sum_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per day: the summed verdict over both datasets and the strict per-dataset verdict."""
    return reconcile.multi_source_reconcile(session_count_reconcile(spark, root))


def approx_distinct_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per day: exact rows and approximate distinct event ids on both sides."""
    start(spark)
    return reconcile.approx_distinct_reconcile(
        table(spark, root, "flow_session_events"), table(spark, root, "lake_session_events"), "event_start", "event_id"
    )


def sampled_row_diff(spark: SparkSession, root: str, modulus: int = 100) -> DataFrame:
    """Share of sampled event ids whose lake copy differs from the warehouse, per day."""
    start(spark)
    src = table(spark, root, "flow_session_events")
    lake = table(spark, root, "lake_session_events").select(*src.columns)
    return reconcile.sampled_row_diff(src, lake, "event_id", "event_start", modulus)


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event day and dataset: warehouse events that landed after their day closed."""
    start(spark)
    return reconcile.late_event_report(table(spark, root, "flow_session_events"))


def _audited(spark: SparkSession, root: str):
    return {name: (table(spark, root, name), key, time) for name, (key, time) in AUDITED_TABLES.items()}


def lake_table_audit(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One profile row per lake table; staleness is measured against ``as_of``
    (default: the newest time found in any of the tables)."""
    start(spark)
    return profile.table_audit(_audited(spark, root), timestamp_or(as_of, None))


def approx_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact rows, approximate distinct keys and approximate median time per lake table."""
    start(spark)
    return profile.approx_profile(_audited(spark, root))


def duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every key on more than one row of a lake table, and whether its copies are identical."""
    start(spark)
    return profile.duplicate_keys({name: (table(spark, root, name), key) for name, (key, _) in AUDITED_TABLES.items()})


def hot_key_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` keys by rows per table, to size skew before joins and partitioned writes."""
    start(spark)
    return profile.hot_keys({name: (table(spark, root, name), key) for name, key in SKEW_KEYS.items()}, k)


def entity_sync_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every back-office entity key classed against its replica."""
    start(spark)
    return entity.sync_audit(table(spark, root, "entity_source"), table(spark, root, "entity_replica"))


def entity_sync_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per entity kind: how many keys match, are missing, extra, changed or duplicated."""
    return entity.sync_summary(entity_sync_audit(spark, root))


def entity_orphan_closure(spark: SparkSession, root: str) -> DataFrame:
    """Entities whose parent chain never reaches a root."""
    start(spark)
    return entity.orphan_closure(table(spark, root, "entity_source"))


def volume_anomaly_flags(spark: SparkSession, root: str, k: float = 4.0) -> DataFrame:
    """Each dataset's hourly arrivals in the warehouse and the raw lake, flagged when far from usual."""
    start(spark)
    return volume.flag_hours(
        volume.hourly_arrivals(
            {
                "flow_session_events": (table(spark, root, "flow_session_events"), "loaded_at"),
                "lake_session_events": (table(spark, root, "lake_session_events"), "ingested_at"),
            }
        ),
        k,
    )


def replica_merge(spark: SparkSession, root: str, run_time=None, dest: str | None = None) -> DataFrame:
    """Merge the entity source into a copy of its replica and return the replica after the merge.

    The replica is stored as Parquet under ``dest`` (default: a fresh run
    folder seeded with the given replica), in parts by entity id. The merged rows
    are checkpointed, since they are computed from the stored ones, and replace them
    once all are written: a merge that fails leaves the old replica readable.
    ``run_time`` defaults to the newest sync or update time on either side.
    """
    start(spark)
    ensure_checkpoint_dir(spark)
    parts = [{"part": str(i)} for i in range(REPLICA_PARTS)]

    def store(rows: DataFrame) -> None:
        replace_partitions(rows.withColumn("part", F.pmod(F.xxhash64("entity_id"), F.lit(REPLICA_PARTS))), dest, ["part"], parts)

    source = table(spark, root, "entity_source")
    if dest is None:
        dest = run_dir(spark, "replica_merge") + "/replica"
        store(table(spark, root, "entity_replica"))
    elif any("/part=" not in file for file in list_files(spark, dest)):
        raise ValueError(f"{dest} holds files outside the parts of a replica")
    replica = read_partitioned(spark, dest, ENTITY_REPLICA)
    if run_time is None:
        run_time = max(t for t in (newest(replica, "synced_at"), newest(source, "updated_at")) if t is not None)
    store(entity.merge_replica(source, replica, as_timestamp(run_time)).checkpoint())
    return read_partitioned(spark, dest, ENTITY_REPLICA)
