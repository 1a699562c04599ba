"""Tolerant bulk load of landed CSV lines into a typed table.

Load options and their meaning:

* invalid UTF-8 is accepted, each invalid byte becoming ``?``;
* the first line of each file is a header and is skipped;
* missing trailing fields are NULL;
* fields are comma-separated, a double-quoted field may hold commas, and a
  doubled quote inside it means one quote;
* a field that is only white space is NULL (other text is not trimmed);
* an empty field is NULL;
* a file with ``max_errors`` (100) or more rejected lines loads nothing;
* dates are month/day/year (``MM/dd/yyyy``).

A :class:`Layout` changes the columns, the date patterns, the header and the error
limit. Everything is a Spark expression but for the repair of invalid UTF-8: only
the bytes of such lines go to Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"  # a cast alone would also take 1.5d and NaN
QUOTED = r'"[^"]*+(?:""[^"]*+)*+'  # up to the closing quote, or the end of the line without one
FIELD = rf',({QUOTED}(?:"[^,]*+|\z)|[^",][^,]*+|)'


@dataclass(frozen=True)
class Layout:
    """What lines hold. ``schema`` names the target's columns in the order of the fields.

    The columns ``file_name``, ``line_no``, ``status`` and ``rejected_line`` are the report's own.
    """

    schema: str = "id int, name string, d date, amt double"
    date_format: str = "MM/dd/yyyy"
    timestamp_format: str = "MM/dd/yyyy HH:mm:ss"
    header_lines: int = 1
    max_errors: int = 100


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` of the text files at ``path``; lines end with LF or CRLF.

    Large files are read in blocks by many tasks. Lines are numbered within their
    block, behind the lines that the file's earlier blocks hold.
    """
    text = F.col("value").cast("binary")
    rows = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.when(F.col("value").endswith("\r"), F.substring(text, F.lit(1), F.octet_length("value") - 1)).otherwise(text).alias("line"),
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("file_name", "block").count()
    blocks = blocks.select("file_name", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("place"))
    return rows.join(blocks, ["file_name", "block"]).select("file_name", (F.col("before") + number).alias("line_no"), "line")


def decoded(line: Column) -> Column:
    """The text of a line's bytes, each invalid UTF-8 byte becoming ``?``."""
    import re

    # surrogateescape decodes each undecodable byte to one code point in this range
    invalid_byte = re.compile("[\\udc80-\\udcff]")

    @pandas_udf("string")
    def repaired(lines: pd.Series) -> pd.Series:
        return lines.map(lambda raw: None if raw is None else invalid_byte.sub("?", bytes(raw).decode("utf-8", errors="surrogateescape")))

    text = line.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired(F.when(~F.is_valid_utf8(text), line)))


def fields(text: Column) -> Column:
    """The CSV fields of a line. Text behind a closing quote belongs to the field."""

    def unquoted(field: Column) -> Column:
        quoted = F.regexp_extract(field, f"^{QUOTED}", 0)
        inside = F.replace(F.substring(quoted, F.lit(2), F.length(quoted)), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inside, F.substring(field, F.length(quoted) + 2, F.length(field)))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1)), unquoted)


def typed(raw: Column, kind: T.DataType, layout: Layout) -> Column:
    """``raw`` as a value of the column's type; NULL where it isn't one."""
    if isinstance(kind, T.StringType):
        return raw
    if isinstance(kind, T.DateType):
        return F.try_to_date(raw, layout.date_format)
    if isinstance(kind, T.TimestampType):
        return F.try_to_timestamp(raw, F.lit(layout.timestamp_format))
    value = raw.try_cast(kind)
    return F.when(raw.rlike(NUMBER), value) if isinstance(kind, T.FractionalType) else value


def tolerant_load(lines: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """One report row per non-header line: ``loaded``, ``rejected`` or ``file_failed``.

    Loaded lines have their values, rejected ones their bytes in ``rejected_line``.
    Only the names of failed files are joined back, so a big file is never gathered
    into one task.
    """
    target = T.StructType.fromDDL(layout.schema)
    split = lines.where(F.col("line_no") > layout.header_lines).withColumn("text", decoded(F.col("line")))
    split = split.select("file_name", "line_no", "line", fields(F.col("text")).alias("fields"))
    raw = F.transform("fields", lambda f: F.when(~f.rlike(r"^\s*$"), f))
    split = split.select("file_name", "line_no", "line", raw.alias("raw"))
    values = F.struct(*(typed(F.get("raw", F.lit(i)), f.dataType, layout).alias(f.name) for i, f in enumerate(target)))
    parsed = split.withColumn("values", values)
    bad = F.coalesce(F.size("raw") > len(target), F.lit(False))
    for i, f in enumerate(target):
        bad = bad | (F.get("raw", F.lit(i)).isNotNull() & F.col("values")[f.name].isNull())
    parsed = parsed.select("file_name", "line_no", "line", "values", bad.alias("bad"))
    failed = parsed.where("bad").groupBy("file_name").count().where(F.col("count") >= layout.max_errors)
    joined = parsed.join(failed.select("file_name", F.lit(True).alias("failed")), "file_name", "left")
    status = F.when(F.col("bad"), "rejected").when(F.col("failed"), "file_failed").otherwise("loaded")
    return joined.select(
        "file_name",
        "line_no",
        status.alias("status"),
        *(F.when(status == "loaded", F.col("values")[f.name]).alias(f.name) for f in target),
        F.when(F.col("bad"), F.col("line")).alias("rejected_line"),
    )


def append_loaded(report: DataFrame, target: str) -> None:
    """Append the loaded rows to the target table (Parquet)."""
    report.where("status = 'loaded'").drop("file_name", "line_no", "status", "rejected_line").write.mode("append").parquet(target)


def write_rejects(report: DataFrame, dest: str) -> None:
    """Keep rejected lines apart, with their raw bytes, for inspection."""
    rejected = report.where("status = 'rejected'").select("file_name", "line_no", F.col("rejected_line").alias("line"))
    rejected.write.mode("append").parquet(dest)
