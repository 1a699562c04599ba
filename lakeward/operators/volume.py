"""Hourly arrival volumes and the hours that fall far outside a dataset's usual volume.

For each table, dataset and hour of arrival the rows are counted; hours
without arrivals count 0 (an hour spine per dataset is generated with
``sequence``, bounded by the dataset's time span). The usual volume of a
dataset at an hour of day is learnt robustly as the median of those hourly
counts, with the median absolute deviation as its spread, both from a
quantile sketch. An hour is flagged when its count lies more than ``k``
spreads from the median; the spread has a floor of ``sqrt(median)`` and 1,
so quiet hours are not flagged for a single event.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_arrivals(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """(table_name, dataset, hour_start, arrivals) for every hour of each dataset's span."""
    parts = None
    for name, (df, arrival_col) in tables.items():
        p = df.where(F.col(arrival_col).isNotNull()).select(
            F.lit(name).alias("table_name"), "dataset", F.date_trunc("hour", arrival_col).alias("hour_start")
        )
        parts = p if parts is None else parts.unionByName(p)
    counts = parts.groupBy("table_name", "dataset", "hour_start").agg(F.count(F.lit(1)).alias("arrivals"))
    spans = counts.groupBy("table_name", "dataset").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    spine = spans.select("table_name", "dataset", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return spine.join(counts, ["table_name", "dataset", "hour_start"], "left").select(
        "table_name", "dataset", "hour_start", F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals")
    )


def flag_hours(hourly: DataFrame, k: float = 4.0, accuracy: int = 10_000) -> DataFrame:
    """Each hour with its expected volume, the accepted band and whether it is flagged."""
    keyed = hourly.withColumn("hour_of_day", F.hour("hour_start"))
    keys = ["table_name", "dataset", "hour_of_day"]
    med = keyed.groupBy(*keys).agg(F.percentile_approx("arrivals", 0.5, accuracy).alias("expected"))
    dev = keyed.join(med, keys).withColumn("_dev", F.abs(F.col("arrivals") - F.col("expected")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_dev", 0.5, accuracy).alias("_mad"))
    out = keyed.join(med, keys).join(mad, keys)
    spread = F.greatest(F.col("_mad") * F.lit(1.4826), F.sqrt(F.col("expected")), F.lit(1.0))
    out = out.withColumn("lower", F.greatest(F.col("expected") - F.lit(k) * spread, F.lit(0.0)))
    out = out.withColumn("upper", F.col("expected") + F.lit(k) * spread)
    return out.select(
        "table_name",
        "dataset",
        "hour_start",
        "arrivals",
        F.col("expected").cast("double").alias("expected"),
        "lower",
        "upper",
        ((F.col("arrivals") < F.col("lower")) | (F.col("arrivals") > F.col("upper"))).alias("flagged"),
    )
