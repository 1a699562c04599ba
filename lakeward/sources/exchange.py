"""Exchange formats that read back exactly: CSV (optionally gzip) and JSON lines.

Spark's CSV defaults trim spaces, cut timestamps to milliseconds, escape
quotes with a backslash and read a quoted empty field as NULL. The options
here keep text untrimmed, double quotes inside quoted fields, write
timestamps with microseconds and zone, and mark NULL with ``\\N`` so it stays
apart from empty text. Text that looks like the marker gets one more backslash
on writing and loses it on reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": NULL_MARKER,
    "encoding": "UTF-8",
    "lineSep": "\n",
}
_WRITE_ONLY = {"emptyValue": '""'}
_READ_ONLY = {"emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def escape_markers(df: DataFrame) -> DataFrame:
    """Put one more backslash before text made of backslashes and an N, which could be taken for the NULL marker."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(f"`{c}`").rlike(r"^\\+N\z"), F.concat(F.lit("\\"), f"`{c}`")).otherwise(F.col(f"`{c}`")) for c in texts})


def unescape_markers(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Undo :func:`escape_markers`; columns named in ``keep`` stay bare, so that filters on them still prune partitions."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, StringType) and f.name not in keep]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), r"^\\(\\+N)\z", "$1") for c in texts})


def write_csv(df: DataFrame, dest: str, header: bool = False, gzip: bool = True, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV that :func:`read_csv` reads back unchanged.

    Gzip files are not splittable, so the writer keeps one file per task
    rather than coalescing: readers still get one task per file.
    """
    (
        escape_markers(df).write.mode(mode)
        .options(**CSV_OPTIONS, **_WRITE_ONLY)
        .option("header", str(header).lower())
        .option("compression", "gzip" if gzip else "none")
        .csv(dest)
    )


def read_csv(spark: SparkSession, path: str | list[str], schema: str, header: bool = False, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema.

    ``partition_cols`` names the columns of ``schema`` that are folders below ``path``.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, **_READ_ONLY).option("header", str(header).lower())
    if partition_cols:
        reader = reader.option("basePath", path)
    return unescape_markers(reader.csv(path), partition_cols)


JSON_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8", "timestampFormat": TIMESTAMP_FORMAT}


def write_json(df: DataFrame, dest: str, mode: str = "overwrite") -> None:
    """JSON lines, one object per row, NULL fields written as ``null``."""
    df.write.mode(mode).options(**JSON_OPTIONS).json(dest)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).option("mode", "FAILFAST").json(path)
