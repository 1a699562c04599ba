"""Null-safe comparisons and change descriptions between two versions of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(left: Column, right: Column) -> Column:
    """True when the two values differ, NULL being equal to NULL."""
    return ~left.eqNullSafe(right)


def changed_columns(columns: Sequence[str], left: str, right: str) -> Column:
    """Comma-separated names, in the given order, of the columns that differ
    between struct/alias ``left`` and ``right``; NULL when none differ."""
    parts = [F.when(differs(F.col(f"{left}.{c}"), F.col(f"{right}.{c}")), F.lit(c)) for c in columns]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def any_differs(columns: Sequence[str], left: str, right: str) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | differs(F.col(f"{left}.{c}"), F.col(f"{right}.{c}"))
    return out
