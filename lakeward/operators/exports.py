"""Exports: whole-table and per-day gzip CSV extracts, JSON lines and dataset copies.

Every export is a scan followed by a write; nothing is collected. Counts are
taken with ``observe`` during the write itself, so the data is read once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeward.session import list_files
from lakeward.sources import exchange

EXPORT_TABLE_PREFIX = "lakeward_export_"


def snapshot_export(df: DataFrame, dest: str) -> DataFrame:
    """Overwrite ``dest`` with all rows of ``df`` as headerless gzip CSV.

    Returns one row: the number of rows exported and the input schema as DDL.
    """
    obs = Observation()
    exchange.write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), dest, header=False, gzip=True)
    spark = df.sparkSession
    return spark.createDataFrame([(int(obs.get["rows"]), df.schema.toDDL())], "rows bigint, schema string")


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _export_table(spark: SparkSession, dest: str, df: DataFrame, part_col: str) -> str:
    """A catalog table over ``dest`` whose partitions live in bare ``<dest>/<value>`` folders."""
    name = EXPORT_TABLE_PREFIX + hashlib.sha1(dest.encode()).hexdigest()[:16]
    data_schema = df.drop(part_col).schema.toDDL()
    opts = {**exchange.CSV_OPTIONS, "emptyValue": '""', "compression": "gzip", "header": "false"}
    options = ", ".join(f"{k} {_sql_str(v)}" for k, v in opts.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({data_schema}, {part_col} string) USING csv "
        f"OPTIONS ({options}) PARTITIONED BY ({part_col}) LOCATION {_sql_str(dest)}"
    )
    return name


def export_days(
    df: DataFrame, dest: str, days: Sequence[str], part_col: str = "dt", id_col: str | None = None
) -> tuple[int, object]:
    """Overwrite ``<dest>/<day>`` for every day of ``days`` with that day's rows of ``df``.

    One job writes all days: a catalog table maps each day's partition to its
    bare folder and a dynamic ``INSERT OVERWRITE`` replaces exactly the days
    that have rows. Days without rows are overwritten empty; folders of other
    days stay as they are. Returns the rows written and the exact sum of
    ``id_col`` over them (NULL without rows), both observed during the write.
    """
    spark = df.sparkSession
    name = _export_table(spark, dest, df, part_col)
    if days:
        parts = " ".join(f"PARTITION ({part_col}='{d}') LOCATION {_sql_str(dest.rstrip('/') + '/' + d)}" for d in days)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {parts}")
    cols = [c for c in df.columns if c != part_col]
    obs = Observation()
    rows = exchange.escape_markers(df.where(F.col(part_col).isin(*days)).select(*cols, part_col))
    id_sum = F.sum(F.col(id_col).cast("decimal(38,0)")) if id_col else F.lit(None).cast("decimal(38,0)")
    rows = rows.observe(
        obs, F.collect_set(F.col(part_col)).alias("days"), F.count(F.lit(1)).alias("rows"), id_sum.alias("id_sum")
    )
    # insertInto takes the overwrite mode from the session, not from a writer option
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        rows.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, previous)
    stats = obs.get
    written = set(stats["days"])
    present = {f.rstrip("/").split("/")[-2] for f in list_files(spark, dest)}
    for d in days:
        if d not in written and d in present:
            empty = spark.createDataFrame([], df.select(*cols).schema)
            empty.write.mode("overwrite").options(**exchange.CSV_OPTIONS).option("compression", "gzip").csv(
                dest.rstrip("/") + "/" + d
            )
    return int(stats["rows"]), stats["id_sum"]


def read_exports(spark: SparkSession, dest: str, schema: str, days: Sequence[str]) -> DataFrame:
    """Exported day folders as one DataFrame with ``dt`` taken from the folder name."""
    found = {f.rstrip("/").split("/")[-2] for f in list_files(spark, dest)}
    present = [d for d in days if d in found]
    if not present:
        return spark.createDataFrame([], schema + ", dt string")
    paths = [dest.rstrip("/") + "/" + d for d in present]
    df = exchange.read_csv(spark, paths, schema)
    return df.withColumn("dt", F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{8})/[^/]*$", 1))


def dataset_copy(spark: SparkSession, src: str, dest: str, fmt: str = "parquet", src_fmt: str = "parquet",
                 replace: bool = False, options: Mapping[str, str] | None = None) -> None:
    """Copy a stored dataset to ``dest`` in format ``fmt``.

    A missing source fails before anything is written. Without ``replace``
    an existing destination fails the job and is left unchanged.
    """
    try:
        df = spark.read.format(src_fmt).load(src)
    except AnalysisException as err:
        raise FileNotFoundError(f"source dataset {src} is missing") from err
    if fmt == "csv":
        df = exchange.escape_markers(df)
    writer = df.write.format(fmt).mode("overwrite" if replace else "errorifexists")
    if fmt == "csv":
        writer = writer.options(**exchange.CSV_OPTIONS, emptyValue='""', header="true")
    elif fmt == "json":
        writer = writer.options(**exchange.JSON_OPTIONS)
    writer.options(**(options or {})).save(dest)


def read_copy(spark: SparkSession, dest: str, fmt: str, schema: str) -> DataFrame:
    if fmt == "csv":
        return exchange.read_csv(spark, dest, schema, header=True)
    if fmt == "json":
        return exchange.read_json(spark, dest, schema)
    return spark.read.format(fmt).schema(schema).load(dest)
