"""Partition-level reads and writes of the lake's Parquet tables.

Writes replace whole partitions and nothing else:

:func:`replace_partitions` uses dynamic partition overwrite, so only the
partitions that receive rows are replaced, in one job however many there are.
Rows are first clustered by partition (see :func:`clustered`). Requested
partitions that come out empty are then overwritten with an empty dataset, so a
rerun of an empty day clears what an earlier run left.

Partition values are strings (``dt=20250915``); tables are always read back
with an explicit schema so that ``dt`` stays a string with its leading zeros.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.session import list_files, read_or_empty
from lakeward.sources.tables import columns

ROWS_PER_WRITER = 1_000_000


def partition_path(dest: str, spec: Mapping[str, str]) -> str:
    return dest.rstrip("/") + "".join(f"/{k}={v}" for k, v in spec.items())


def replace_partitions(
    df: DataFrame,
    dest: str,
    partition_cols: Sequence[str],
    clear: Iterable[Mapping[str, str]] = (),
    fmt: str = "parquet",
    once: bool = False,
) -> list[dict[str, str]]:
    """Overwrite the partitions of ``dest`` that ``df`` has rows for.

    ``clear`` lists partitions the caller is responsible for: any of them
    that gets no rows is emptied. Returns the partitions that were written.
    The set of written partitions is gathered by an observation during the
    write itself, so ``df`` is computed once. With ``once`` each distinct row is
    written once; ``df`` is then read before as well, to count its rows.
    """
    cols = list(partition_cols)
    obs = Observation()
    observed = (clustered_distinct if once else clustered)(df, cols).observe(
        obs, F.collect_set(F.struct(*[F.col(c).cast("string") for c in cols])).alias("parts")
    )
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .format(fmt)
        .save(dest)
    )
    written = [dict(zip(cols, (r[i] for i in range(len(cols))))) for r in obs.get["parts"]]
    done = {tuple(w[c] for c in cols) for w in written}
    empties = [s for s in clear if tuple(str(s[c]) for c in cols) not in done]
    if empties:
        clear_partitions(df, dest, cols, empties, fmt)
    return written


def clustered(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by their output partition before a partitioned write.

    Each output partition gets few files instead of one per input task. Adaptive
    execution splits a partition that is larger than
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` over several tasks, so a
    day or month with most of the rows isn't written by one, and joins small ones.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_cols])


def clustered_distinct(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Each distinct row once, clustered by output partition, with one shuffle for both.

    Rows are counted first: an output partition of more than ``ROWS_PER_WRITER``
    rows is dealt over several tasks by a hash of the whole row, so that equal
    rows still meet. Repeats are found by sorting, in the order that a partitioned
    write needs anyway; a ``distinct`` would hold all rows in memory once more.
    """
    cols = list(partition_cols)
    sizes = df.groupBy(*cols).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_WRITER).alias("_writers"))
    writer = F.coalesce(F.pmod(F.xxhash64(*df.columns), F.col("_writers")), F.lit(0)).alias("_writer")
    dealt = df.join(F.broadcast(sizes), cols, "left").select(*df.columns, writer)
    alike = Window.partitionBy(*cols, "_writer", *[c for c in df.columns if c not in cols]).orderBy("_writer")
    copies = dealt.repartition(*cols, "_writer").withColumn("_copy", F.row_number().over(alike))
    return copies.where(F.col("_copy") == 1).select(*df.columns)


def clear_partitions(
    like: DataFrame, dest: str, partition_cols: Sequence[str], specs: Iterable[Mapping[str, str]], fmt: str = "parquet"
) -> None:
    """Empty existing partitions by overwriting each with no rows of the table's schema."""
    spark = like.sparkSession
    present = existing_partitions(spark, dest, partition_cols)
    empty = spark.createDataFrame([], like.drop(*partition_cols).schema)
    todo = [partition_path(dest, s) for s in specs if tuple(str(s[c]) for c in partition_cols) in present]

    def clear(path: str) -> None:
        empty.write.mode("overwrite").format(fmt).save(path)

    # Each overwrite is a small job of its own; they run side by side.
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(clear, todo))


def existing_partitions(spark: SparkSession, dest: str, partition_cols: Sequence[str]) -> set[tuple[str, ...]]:
    """Partition values that hold data files, from one listing of the table."""
    found = set()
    for f in list_files(spark, dest):
        segs = dict(s.split("=", 1) for s in f.split("/") if "=" in s)
        if all(c in segs for c in partition_cols):
            found.add(tuple(unquote(segs[c]) for c in partition_cols))
    return found


def read_partitioned(spark: SparkSession, dest: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """A partitioned table with an explicit schema (partition columns included, in schema order)."""
    df = read_or_empty(spark, dest, schema, fmt, basePath=dest)
    return df.select(*columns(schema))


def scan_day(spark: SparkSession, dest: str, schema: str, day: str, part_col: str = "dt") -> DataFrame:
    """All rows and columns of one day of a table laid out by ``part_col``.

    The equality on the partition column becomes a partition filter, so no
    other day's files are listed or read; a missing day gives no rows.
    """
    return read_partitioned(spark, dest, schema).where(F.col(part_col) == F.lit(day))


def scan_day_folders(spark: SparkSession, base: str, schema: str, days: str, fmt: str = "parquet") -> DataFrame:
    """Rows of the bare day folders ``<base>/<yyyyMMdd>`` that ``days`` names, with their day as ``dt``.

    ``days`` is a day or a pattern such as ``202509*``. Other folders aren't listed;
    a day without a folder gives no rows.
    """
    rows = read_or_empty(spark, f"{base}/{days}", schema, fmt)
    day = F.regexp_extract("_metadata.file_path", r".*/(\d{8})/", 1) if rows.inputFiles() else F.lit("")
    return rows.withColumn("dt", day)


def register_partitions(spark: SparkSession, table: str, dest: str, schema: str, partition_cols: Sequence[str]) -> None:
    """Declare ``dest`` as a partitioned catalog table and register the partitions found on disk.

    Partitions already registered stay; a rerun adds nothing.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{dest}'"
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
