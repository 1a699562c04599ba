"""Count audits between a source table and its lake copy.

Every audit here tags the rows of both sides and aggregates them in a single
``groupBy``: no join, one shuffle, partial aggregation before it, and a
missing side simply counts 0. A hot key (one user holding a tenth of the
events) is folded on the map side like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.keys import day_of, in_days, whole_hours

SESSION_COUNT_RECONCILE_SQL = """
WITH sides AS (
  SELECT CAST(event_start AS DATE) AS event_date, dataset, 1 AS s, 0 AS t
  FROM flow_session_events WHERE event_start IS NOT NULL
  UNION ALL
  SELECT CAST(event_start AS DATE) AS event_date, dataset, 0 AS s, 1 AS t
  FROM lake_session_events WHERE event_start IS NOT NULL)
SELECT event_date, dataset, CAST(sum(s) AS BIGINT) AS source_rows, CAST(sum(t) AS BIGINT) AS target_rows,
       sum(s) = sum(t) AS ok
FROM sides GROUP BY event_date, dataset
"""

DATASET_SUM_RECONCILE_SQL = f"""
WITH per AS ({SESSION_COUNT_RECONCILE_SQL})
SELECT event_date, CAST(sum(source_rows) AS BIGINT) AS source_rows, CAST(sum(target_rows) AS BIGINT) AS target_rows,
       sum(source_rows) = sum(target_rows) AS ok, bool_and(ok) AS all_datasets_ok
FROM per GROUP BY event_date
"""

LATE_EVENT_REPORT_SQL = """
SELECT CAST(event_start AS DATE) AS event_date, dataset, count(*) AS rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) > CAST(event_start AS DATE)) AS late_rows,
       count(*) FILTER (WHERE loaded_at - event_start > INTERVAL 24 HOUR) AS late_over_1d,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(event_start))
                  FILTER (WHERE CAST(loaded_at AS DATE) > CAST(event_start AS DATE)) / 3600000000) AS BIGINT)
         AS max_delay_hours
FROM flow_session_events WHERE event_start IS NOT NULL
GROUP BY 1, 2
"""


def _sides(source: DataFrame, target: DataFrame, time_col: str, by: Sequence[str], days) -> DataFrame:
    def side(df: DataFrame, s: int) -> DataFrame:
        df = df.where(F.col(time_col).isNotNull())
        if days is not None:
            df = df.where(in_days(time_col, days[0], days[1]))
        return df.select(
            day_of(time_col).alias("event_date"), *by, F.lit(s).alias("_s"), F.lit(1 - s).alias("_t")
        )

    return side(source, 1).unionByName(side(target, 0))


def count_reconcile(
    source: DataFrame, target: DataFrame, time_col: str, by: Sequence[str] = ("dataset",), days=None
) -> DataFrame:
    """Row counts per (day of ``time_col``, ``by``) on both sides and whether they agree.

    ``days`` is an optional inclusive ``(first, last)`` range, applied alike
    to both sides as a pushable range predicate.
    """
    return (
        _sides(source, target, time_col, by, days)
        .groupBy("event_date", *by)
        .agg(F.sum("_s").cast("long").alias("source_rows"), F.sum("_t").cast("long").alias("target_rows"))
        .withColumn("ok", F.col("source_rows") == F.col("target_rows"))
    )


def multi_source_reconcile(per_dataset: DataFrame) -> DataFrame:
    """Per day: summed counts of all datasets, the summed verdict and the strict per-dataset one."""
    return (
        per_dataset.groupBy("event_date")
        .agg(
            F.sum("source_rows").cast("long").alias("source_rows"),
            F.sum("target_rows").cast("long").alias("target_rows"),
            F.bool_and("ok").alias("all_datasets_ok"),
        )
        .select(
            "event_date",
            "source_rows",
            "target_rows",
            (F.col("source_rows") == F.col("target_rows")).alias("ok"),
            "all_datasets_ok",
        )
    )


def approx_distinct_reconcile(
    source: DataFrame, target: DataFrame, time_col: str, id_col: str, rsd: float = 0.01
) -> DataFrame:
    """Per day: exact row counts and HyperLogLog++ distinct ids of both sides.

    With ``rsd`` 1% the estimates stay well within 5% of the exact counts;
    each side's sketch is a fixed-size buffer, so the cost does not grow with
    the number of distinct ids.
    """

    def side(df: DataFrame, s: int) -> DataFrame:
        return df.where(F.col(time_col).isNotNull()).select(
            day_of(time_col).alias("event_date"), F.col(id_col).alias("_id"), F.lit(s).alias("_s")
        )

    both = side(source, 1).unionByName(side(target, 0))
    return both.groupBy("event_date").agg(
        F.sum("_s").cast("long").alias("source_rows"),
        F.sum(1 - F.col("_s")).cast("long").alias("target_rows"),
        F.approx_count_distinct(F.when(F.col("_s") == 1, F.col("_id")), rsd).cast("double").alias("source_ids_approx"),
        F.approx_count_distinct(F.when(F.col("_s") == 0, F.col("_id")), rsd).cast("double").alias("target_ids_approx"),
    )


def sampled_row_diff(
    source: DataFrame, target: DataFrame, id_col: str, time_col: str, modulus: int = 100
) -> DataFrame:
    """Share of sampled ids whose copies differ, per day.

    The sample is every id divisible by ``modulus`` on both sides, so the
    same ids are drawn from each. Per id the two sides' rows are compared as
    multisets over the source columns.
    """
    cols = source.columns
    pick = F.pmod(F.col(id_col), F.lit(modulus)) == 0
    both = source.where(pick).select(*cols, F.lit(1).alias("_e"), F.lit(0).alias("_a")).unionByName(
        target.where(pick).select(*cols, F.lit(0).alias("_e"), F.lit(1).alias("_a"))
    )
    per_row = both.groupBy(*cols).agg(F.sum("_e").alias("_exp"), F.sum("_a").alias("_act"))
    per_id = per_row.groupBy(id_col).agg(
        F.max((F.col("_exp") != F.col("_act")).cast("int")).alias("_diff"),
        F.coalesce(
            F.max(F.when(F.col("_exp") > 0, day_of(time_col))), F.max(F.when(F.col("_act") > 0, day_of(time_col)))
        ).alias("event_date"),
    )
    return (
        per_id.groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("sampled_ids"), F.sum("_diff").cast("long").alias("differing_ids"))
        .withColumn("differing_share", F.col("differing_ids") / F.col("sampled_ids"))
    )


def late_event_report(events: DataFrame, time_col: str = "event_start", load_col: str = "loaded_at") -> DataFrame:
    """Per event day and dataset: rows, rows landed after their day closed, and how late."""
    late = day_of(load_col) > day_of(time_col)
    delay_hours = whole_hours(time_col, load_col)
    return (
        events.where(F.col(time_col).isNotNull())
        .groupBy(day_of(time_col).alias("event_date"), "dataset")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.count_if(F.unix_micros(load_col) - F.unix_micros(time_col) > F.lit(86_400_000_000)).alias(
                "late_over_1d"
            ),
            F.max(F.when(late, delay_hours)).alias("max_delay_hours"),
        )
    )
