"""Shared parameter handling of the runnable jobs.

Jobs take every date explicitly. When a caller leaves one out, the default
is derived from the data, never from the wall clock, so a rerun of a job
always handles the same days: a single-day job takes the newest day present
in its source, a range job every day its sources hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.keys import as_timestamp, fmt_day, parse_day
from lakeward.session import use_utc
from lakeward.sources.tables import read_table


def start(spark: SparkSession) -> None:
    """Pin the session settings every job relies on."""
    use_utc(spark)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def newest(df: DataFrame, col: str) -> dt.datetime | None:
    """The greatest value of a time column (one scalar aggregate)."""
    v = df.agg(F.unix_micros(F.max(col))).first()[0]
    if v is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=v)


def day_or_latest(day: str | None, df: DataFrame, col: str, is_key: bool = False) -> str:
    """``day`` as ``yyyyMMdd``, or the newest day of ``col`` when not given."""
    if day is not None:
        return fmt_day(parse_day(day))
    expr = F.max(F.col(col)) if is_key else F.max(F.date_format(col, "yyyyMMdd"))
    v = df.agg(expr).first()[0]
    if v is None:
        raise ValueError(f"no rows to take a default day from ({col})")
    return v


def range_or_all(first: str | None, last: str | None, parts: list[tuple[DataFrame, str, bool]]) -> tuple[str, str]:
    """``(first, last)`` as ``yyyyMMdd``; missing ends span every day the given columns hold.

    ``parts`` lists (frame, column, column-is-already-a-day-key).
    """
    if first is not None and last is not None:
        return fmt_day(parse_day(first)), fmt_day(parse_day(last))
    lo, hi = [], []
    for df, col, is_key in parts:
        key = F.col(col) if is_key else F.date_format(col, "yyyyMMdd")
        r = df.agg(F.min(key), F.max(key)).first()
        if r[0] is not None:
            lo.append(r[0])
            hi.append(r[1])
    if not lo:
        raise ValueError("no rows to take a default day range from")
    return (fmt_day(parse_day(first)) if first else min(lo)), (fmt_day(parse_day(last)) if last else max(hi))


def timestamp_or(value: str | dt.datetime | None, default: dt.datetime | None) -> dt.datetime | None:
    return as_timestamp(value) if value is not None else default
