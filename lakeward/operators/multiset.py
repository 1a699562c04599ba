"""Multiset comparison of two DataFrames in one shuffle.

Both sides are tagged with a weight column and unioned; grouping equal rows
(NULL equal to NULL) and summing the weights gives, per distinct row, how many
copies each side holds. It is a two-way ``EXCEPT ALL`` with partial aggregation
on the map side, so repeated rows collapse before the shuffle. Rows are told
apart by 128 bits of SHA-256 over their values, so wide rows aren't shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, DoubleType, FloatType, IntegralType, StringType, TimestampType


def _text(name: str, kind: DataType) -> Column | None:
    """A value as text that only equal values share; None for types without one."""
    if isinstance(kind, TimestampType):
        return F.unix_micros(name).cast("string")
    if isinstance(kind, (DoubleType, FloatType)):
        return (F.col(name) + F.lit(0).cast(kind)).cast("string")  # -0.0 equals 0.0
    if isinstance(kind, (IntegralType, DateType, DecimalType)) or kind == StringType():
        return F.col(name).cast("string")
    return None


def row_counts(expected: DataFrame, actual: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per distinct row of either side: its values of ``by``, ``_exp`` and ``_act`` copy counts."""
    cols = expected.columns
    both = expected.select(*cols, F.lit(1).alias("_e"), F.lit(0).alias("_a")).unionByName(
        actual.select(*cols, F.lit(0).alias("_e"), F.lit(1).alias("_a"))
    )
    texts = {c: _text(c, both.schema[c].dataType) for c in cols if c not in by}
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts.values() if t is not None]
    digest = F.substring(F.unhex(F.sha2(F.concat(F.lit(""), *parts), 256)), 1, 16).alias("_row")
    keys = [*by, *(c for c, t in texts.items() if t is None)]
    return both.select(*keys, digest, "_e", "_a").groupBy(*keys, "_row").agg(F.sum("_e").alias("_exp"), F.sum("_a").alias("_act"))


def diff_counts(expected: DataFrame, actual: DataFrame, by: Sequence[str], once: bool = False) -> DataFrame:
    """Per group of ``by``: expected_rows, actual_rows, missing_rows, extra_rows.

    ``missing_rows`` counts rows expected but not present, with multiplicity;
    ``extra_rows`` the reverse. Groups present on neither side are absent.
    With ``once`` each distinct expected row is expected once.
    """
    counts = row_counts(expected, actual, by)
    if once:
        counts = counts.withColumn("_exp", F.least("_exp", F.lit(1)))
    return counts.groupBy(*by).agg(
        F.sum("_exp").cast("long").alias("expected_rows"),
        F.sum("_act").cast("long").alias("actual_rows"),
        F.sum(F.greatest(F.col("_exp") - F.col("_act"), F.lit(0))).cast("long").alias("missing_rows"),
        F.sum(F.greatest(F.col("_act") - F.col("_exp"), F.lit(0))).cast("long").alias("extra_rows"),
    )
