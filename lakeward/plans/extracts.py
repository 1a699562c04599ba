"""Runnable load and export jobs: coupon batches, the country table, dataset copies and dirty CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import exports, load
from lakeward.plans.common import start
from lakeward.session import run_dir
from lakeward.sources import exchange
from lakeward.sources.relational import read_query
from lakeward.sources.tables import COUNTRY, COUPON_PULLS, LOAD_LINES, table_path

COUNTRY_QUERY = "SELECT id, name, short_name, culture FROM country"


def coupon_batch_export(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Export the whole coupon batch table as headerless gzip CSV; return its row count and schema."""
    start(spark)
    df = spark.read.schema(COUPON_PULLS).parquet(table_path(root, "coupon_pulls"))
    return exports.snapshot_export(df, dest or run_dir(spark, "coupon_batch_export") + "/export")


def country_json_extract(spark: SparkSession, root: str, url: str | None = None, dest: str | None = None) -> DataFrame:
    """Extract the four country columns from the relational store and write JSON lines; read them back.

    With ``url`` the table is read over JDBC with :data:`COUNTRY_QUERY`;
    without it the table's Parquet copy under ``root`` stands in, read with
    the same four columns so that only they leave the source.
    """
    start(spark)
    if url:
        src = read_query(spark, url, COUNTRY_QUERY)
    else:
        src = spark.read.parquet(table_path(root, "country")).select("id", "name", "short_name", "culture")
    dest = dest or run_dir(spark, "country_json_extract") + "/json"
    exchange.write_json(src, dest)
    return exchange.read_json(spark, dest, COUNTRY)


def dataset_copy(spark: SparkSession, root: str, dest: str | None = None, fmt: str = "csv", replace: bool = True) -> DataFrame:
    """Copy the coupon batch dataset to ``dest`` in ``fmt`` and read the copy back."""
    start(spark)
    dest = dest or run_dir(spark, "dataset_copy") + "/copy"
    exports.dataset_copy(spark, table_path(root, "coupon_pulls"), dest, fmt=fmt, replace=replace)
    return exports.read_copy(spark, dest, fmt, COUPON_PULLS)


def tolerant_csv_load(
    spark: SparkSession, root: str, target: str | None = None, source: str | None = None, layout: load.Layout = load.Layout()
) -> DataFrame:
    """Bulk-load landed CSV lines under the eight load options; report every line's fate.

    Lines come from the text files at ``source`` or else from the table of landed
    lines. They are parsed once: the report is stored, then its loaded rows are
    appended to ``target`` and the rejected lines kept beside it with their raw bytes.
    """
    start(spark)
    lines = load.read_lines(spark, source) if source else spark.read.schema(LOAD_LINES).parquet(table_path(root, "load_lines"))
    run = run_dir(spark, "tolerant_csv_load")
    load.tolerant_load(lines, layout).write.parquet(f"{run}/report")
    report = spark.read.parquet(f"{run}/report")
    base = target or f"{run}/coupons"
    load.append_loaded(report, base)
    load.write_rejects(report, base + "_rejected")
    return report.drop("rejected_line")


COUNTRY_JSON_EXTRACT_SQL = "SELECT id, name, short_name, culture FROM country"

DATASET_COPY_SQL = "SELECT * FROM coupon_pulls"
