"""Runnable jobs over the promotion coupon pulls: snapshot ingest and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators import promo
from lakeward.plans.common import start
from lakeward.session import run_dir
from lakeward.sources.tables import COUPON_PULLS, read_table, table_path


def pulls(spark: SparkSession, root: str) -> DataFrame:
    """The landed pulls, read with their explicit schema."""
    return spark.read.schema(COUPON_PULLS).parquet(table_path(root, "coupon_pulls"))


def promo_snapshot_ingest(spark: SparkSession, root: str, dest: str | None = None, landed: str | None = None) -> DataFrame:
    """Load every day's last pull as that day's snapshot, partitioned by day; read the table back.

    ``landed`` names a folder of JSON pulls to load instead of the table of pulls.
    """
    start(spark)
    dest = dest or run_dir(spark, "promo_snapshot_ingest") + "/snapshots"
    promo.ingest_snapshots(promo.landed_pulls(spark, landed) if landed else pulls(spark, root), dest)
    return promo.read_snapshots(spark, dest)


def promo_snapshot_delta(spark: SparkSession, root: str) -> DataFrame:
    """Coupons new, removed or changed since the previous snapshot day."""
    start(spark)
    return promo.deltas(promo.snapshots(pulls(spark, root)))


def snapshot_plausibility(spark: SparkSession, root: str, max_change: float = 0.2) -> DataFrame:
    """Snapshot days whose size moved by more than ``max_change`` from the previous day."""
    start(spark)
    return promo.plausibility(promo.snapshots(pulls(spark, root)), max_change)


def coupon_version_history(spark: SparkSession, root: str) -> DataFrame:
    """History of all coupons with validity periods, from which any past day's snapshot can be read."""
    start(spark)
    return promo.versions(promo.snapshots(pulls(spark, root)))


def coupon_redemption_drift(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns whose redemption count fell between snapshots."""
    start(spark)
    return promo.redemption_drift(read_table(spark, root, "campaign_pulls"))


def coupon_campaign_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot day, campaign and currency: coupons, active ones, amounts and redemptions."""
    start(spark)
    return promo.campaign_rollup(promo.snapshots(pulls(spark, root)))
