"""Day, hour and month keys and whole-unit time differences.

All keys are computed in the session time zone, which the jobs pin to UTC
(``lakeward.session.use_utc``). Range predicates are written on the bare
timestamp column so that Catalyst can push them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FMT = "yyyyMMdd"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_key(ts: str | Column) -> Column:
    """``yyyyMMdd`` of a timestamp or date; NULL stays NULL."""
    return F.date_format(col_(ts), DAY_FMT)


def hour_key(ts: str | Column) -> Column:
    """Two-digit hour of a timestamp."""
    return F.date_format(col_(ts), "HH")


def month_key(ts: str | Column) -> Column:
    """``yyyyMM`` of a timestamp."""
    return F.date_format(col_(ts), "yyyyMM")


def day_of(ts: str | Column) -> Column:
    """Calendar day (DateType) of a timestamp."""
    return F.to_date(col_(ts))


def floor_div(num: Column, den: int) -> Column:
    """Exact integer division rounded toward minus infinity."""
    return ((num - F.pmod(num, F.lit(den))) / F.lit(den)).cast("long")


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.unix_micros(col_(end)) - F.unix_micros(col_(start))


def whole_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), 1_000_000)


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down (negative when end is earlier)."""
    return floor_div(micros_between(start, end), 3_600_000_000)


def parse_day(day: str | dt.date) -> dt.date:
    """Accept ``yyyyMMdd``, ``yyyy-MM-dd`` or a date."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    s = day.replace("-", "")
    return dt.date(int(s[:4]), int(s[4:6]), int(s[6:8]))


def fmt_day(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


def day_bounds(day: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """``[start, end)`` of a UTC day as aware datetimes."""
    d = parse_day(day)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def in_days(ts: str | Column, first: str | dt.date, last: str | dt.date) -> Column:
    """``first <= day(ts) <= last`` written as a range on the bare column (pushable)."""
    lo, _ = day_bounds(first)
    _, hi = day_bounds(last)
    c = col_(ts)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def days_between(first: str | dt.date, last: str | dt.date) -> list[str]:
    """Every ``yyyyMMdd`` from ``first`` to ``last`` inclusive."""
    a, b = parse_day(first), parse_day(last)
    return [fmt_day(a + dt.timedelta(days=i)) for i in range((b - a).days + 1)]


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    """An aware UTC datetime from ISO text or a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value
