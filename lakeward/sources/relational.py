"""Relational sources over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **properties: str,
) -> DataFrame:
    """Rows of a ``SELECT`` run by the database itself.

    The query is sent as a derived table, so projections and aggregates run
    in the database. With ``partition_column`` and its bounds the read is
    split into ``num_partitions`` range queries that run in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**properties)
    if partition_column:
        return (
            reader.option("dbtable", f"({query}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
            .load()
        )
    return reader.option("query", query).load()
