"""Day builds of ODS tables from the caller's own SELECT statements."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lakeward.functions.keys import fmt_day, parse_day
from lakeward.operators.partitions import replace_partitions
from lakeward.session import read_or_empty, use_utc


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_or_empty(spark, path, schema, basePath=path)


def build_day(spark: SparkSession, sources: Mapping[str, str], statements: Sequence[tuple[str, str]], ods_root: str, day: str) -> dict[str, DataFrame]:
    """Run ``(table, SELECT)`` statements in order; each replaces the partition ``dt`` = ``day`` of ``ods_root/<table>``.

    A statement may name the Parquet tables in ``sources``, the tables of earlier
    statements with all their days, and the variable ``particion`` (the day as
    ``yyyyMMdd``). The first failure ends the build: its table and all later ones keep
    what they held. Names live in a session of their own, so the caller's views stay.
    Returns the stored tables.
    """
    day = fmt_day(parse_day(day))
    own = spark.newSession()
    use_utc(own)
    own.sql(f"DECLARE OR REPLACE VARIABLE particion STRING DEFAULT '{day}'")
    for name, path in sources.items():
        own.read.parquet(path).createOrReplaceTempView(name)
    built = {}
    for table, select in statements:
        rows, path = own.sql(select).drop("dt"), f"{ods_root}/{table}"
        schema = StructType([*rows.schema.fields]).add("dt", StringType())
        replace_partitions(rows.withColumn("dt", F.lit(day)), path, ["dt"], [{"dt": day}])
        _stored(own, path, schema).createOrReplaceTempView(table)
        built[table] = _stored(spark, path, schema)
    return built
