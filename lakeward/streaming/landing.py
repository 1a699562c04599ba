"""Loads of a landing zone by the caller's catalogue.

A :class:`Feed` says where the files of one feed land, how they read and which
table takes them. Each feed is a file stream that takes what is there and stops.
Its checkpoint remembers the files of earlier loads, so every file is loaded once,
however often the job runs. A load that was stopped is written again in place.

Records that don't fit the schema go to the same table's rejects, with their text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.session import read_or_empty
from lakeward.sources import exchange
from lakeward.sources.tables import columns

BAD = "_corrupt_record"
FORMAT_OPTIONS = {
    "csv": {**exchange.CSV_OPTIONS, "emptyValue": "", "multiLine": "true"},
    "json": exchange.JSON_OPTIONS,
}


@dataclass(frozen=True)
class Feed:
    """One feed: files at any depth below ``path``, in bare or other folders, with the reader ``options`` they need.

    ``options`` holds what Spark's reader of the format takes, such as
    ``timestampFormat``, ``dateFormat``, ``header`` or ``maxFilesPerTrigger``.
    """

    target: str
    path: str
    format: str
    schema: str
    options: Mapping[str, str] = field(default_factory=dict)


def load_new(spark: SparkSession, feeds: Sequence[Feed], lake: str) -> None:
    """Load the files of every feed that no earlier load took into ``lake/<target>``, all feeds side by side."""
    running = [_start(spark, feed, lake) for feed in feeds]
    for query in running:
        query.awaitTermination()


def _start(spark: SparkSession, feed: Feed, lake: str):
    text = feed.format in FORMAT_OPTIONS
    options = {"recursiveFileLookup": "true", "columnNameOfCorruptRecord": BAD, **FORMAT_OPTIONS.get(feed.format, {}), **feed.options}
    reader = spark.readStream.format(feed.format).options(**options).schema(feed.schema + f", {BAD} string" * text)
    rows = reader.load(feed.path).select("*", F.col("_metadata.file_path").alias("_file"))
    if feed.format == "csv":
        rows = exchange.unescape_markers(rows, keep=[BAD, "_file"])
    rows = rows.withColumn("fits", F.col(BAD).isNull() if text else F.lit(True))

    def write(batch: DataFrame, load: int) -> None:
        batch.write.mode("overwrite").partitionBy("fits").parquet(f"{lake}/{feed.target}/load={load}")

    stream = rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{lake}/_loads/{feed.target}")
    return stream.trigger(availableNow=True).start()


def _stored(spark: SparkSession, feed: Feed, lake: str) -> DataFrame:
    return read_or_empty(spark, f"{lake}/{feed.target}", f"{feed.schema}, {BAD} string, _file string, load int, fits boolean")


def read_loaded(spark: SparkSession, feed: Feed, lake: str) -> DataFrame:
    """All rows loaded so far, with the columns of the feed's schema."""
    return _stored(spark, feed, lake).where("fits").select(*columns(feed.schema))


def read_rejected(spark: SparkSession, feed: Feed, lake: str) -> DataFrame:
    """Records that don't fit the schema: ``load, file, record``."""
    return _stored(spark, feed, lake).where("NOT fits").select("load", F.col("_file").alias("file"), F.col(BAD).alias("record"))


def batch_report(rows: DataFrame, target: str, batch, id_col: str, time_col: str) -> DataFrame:
    """Rows, exact sum of ids and newest time of every batch of a loaded table."""
    return rows.groupBy(batch.alias("batch")).agg(
        F.count("*").alias("rows"), F.sum(F.col(id_col).cast("decimal(38,0)")).alias("id_sum"), F.max(time_col).alias("newest")
    ).select(F.lit(target).alias("target"), "batch", "rows", "id_sum", "newest")
