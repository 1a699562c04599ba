"""Promotion coupon snapshots: daily snapshot ingest, day-over-day changes, plausibility, rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.functions.compare import any_differs, changed_columns
from lakeward.operators.partitions import read_partitioned, replace_partitions
from lakeward.sources import exchange
from lakeward.sources.tables import COUPON_PULLS, columns

SNAPSHOT_COLUMNS = [
    "snapshot_dt", "coupon_id", "campaign_id", "code", "status", "amount", "currency",
    "created_on", "valid_until", "redeemed", "pulled_at", "pull_file",
]
SNAPSHOT_SCHEMA = (
    "coupon_id bigint, campaign_id bigint, code string, status string, amount double, currency string, "
    "created_on date, valid_until date, redeemed bigint, pulled_at timestamp, pull_file string, snapshot_dt string"
)
VERSIONED = ["campaign_id", "code", "status", "amount", "currency", "created_on", "valid_until"]
COMPARED = ["campaign_id", "code", "status", "amount", "currency", "valid_until", "redeemed"]

SNAPSHOT_SQL = """
WITH last_pull AS (SELECT snapshot_dt, max(pull_file) AS pull_file FROM coupon_pulls GROUP BY snapshot_dt),
rows AS (SELECT DISTINCT p.* FROM coupon_pulls p JOIN last_pull l USING (snapshot_dt, pull_file)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY snapshot_dt, coupon_id ORDER BY pulled_at DESC) AS rn FROM rows)
SELECT snapshot_dt, coupon_id, campaign_id, code, status, amount, currency, created_on, valid_until, redeemed,
       pulled_at, pull_file
FROM ranked WHERE rn = 1
"""

SNAPSHOT_PLAUSIBILITY_SQL = f"""
WITH s AS ({SNAPSHOT_SQL}),
c AS (SELECT snapshot_dt, count(*) AS coupons FROM s GROUP BY snapshot_dt),
p AS (SELECT snapshot_dt, coupons, lag(coupons) OVER (ORDER BY snapshot_dt) AS prev_coupons FROM c)
SELECT snapshot_dt, coupons, prev_coupons,
       CASE WHEN prev_coupons IS NULL OR prev_coupons = 0 THEN NULL
            ELSE (coupons - prev_coupons)::DOUBLE / prev_coupons END AS delta,
       CASE WHEN prev_coupons IS NULL OR prev_coupons = 0 THEN TRUE
            ELSE abs((coupons - prev_coupons)::DOUBLE / prev_coupons) <= 0.2 END AS plausible
FROM p
"""

COUPON_CAMPAIGN_ROLLUP_SQL = f"""
WITH s AS ({SNAPSHOT_SQL})
SELECT snapshot_dt, campaign_id, currency, count(*) AS coupons,
       count(*) FILTER (WHERE status = 'active') AS active, sum(amount) AS total_amount,
       CAST(sum(redeemed) AS BIGINT) AS redeemed
FROM s GROUP BY snapshot_dt, campaign_id, currency
"""


def landed_pulls(spark: SparkSession, path: str) -> DataFrame:
    """Pulls that landed below ``path`` as JSON lines, with the columns of the table of pulls.

    A pull is a file, or a folder of files, named after its time in UTC, such as
    ``20250901T0200.json``. Its name gives the snapshot day, and the time of records
    that don't carry one. A record that doesn't fit the schema fails the load.
    """
    reader = spark.read.schema(COUPON_PULLS).options(**exchange.JSON_OPTIONS, mode="FAILFAST", recursiveFileLookup="true")
    name = F.regexp_extract("_metadata.file_path", r"/(\d{8}T\d{4}[^/]*)(?:/|$)", 1)
    rows = reader.json(path).withColumn("pull_file", name).where("pull_file <> ''")
    time = F.to_timestamp(F.substring("pull_file", 1, 13), "yyyyMMdd'T'HHmm")
    return rows.withColumns({"snapshot_dt": F.substring("pull_file", 1, 8), "pulled_at": F.coalesce("pulled_at", time)})


def snapshots(pulls: DataFrame, key: str = "coupon_id", columns: Sequence[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Each day's snapshot: its last pull, one row per ``key`` (the latest ``pulled_at`` wins).

    The last pull of every day comes from a per-day aggregate (one row per
    day) that is broadcast back; rows are then reduced per (day, key) with
    a map-side-combining ``max_by``, so a hot campaign or a big pull never
    lands in one task.
    """
    last = pulls.groupBy("snapshot_dt").agg(F.max("pull_file").alias("pull_file"))
    rows = pulls.join(F.broadcast(last), ["snapshot_dt", "pull_file"], "left_semi")
    cols = [c for c in columns if c not in ("snapshot_dt", key)]
    kept = rows.groupBy("snapshot_dt", key).agg(
        F.max_by(F.struct(*cols), F.col("pulled_at")).alias("_r")
    )
    return kept.select("snapshot_dt", key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def ingest_snapshots(pulls: DataFrame, dest: str) -> None:
    """Write the snapshots partitioned by ``snapshot_dt``; reloading a day replaces it."""
    replace_partitions(snapshots(pulls), dest, ["snapshot_dt"])


def read_snapshots(spark: SparkSession, dest: str) -> DataFrame:
    return read_partitioned(spark, dest, SNAPSHOT_SCHEMA).select(*SNAPSHOT_COLUMNS)


def _previous_days(snaps: DataFrame) -> DataFrame:
    """``(snapshot_dt, prev_snapshot_dt)`` for every snapshot day (one row per day)."""
    days = snaps.select("snapshot_dt").distinct()
    return days.withColumn("prev_snapshot_dt", F.lag("snapshot_dt").over(Window.orderBy("snapshot_dt")))


def deltas(snaps: DataFrame) -> DataFrame:
    """Coupons new, removed or changed in each snapshot day against the nearest earlier day.

    Each snapshot row is tagged once as "current" of its own day and once as
    "previous" of the next day; a single ``groupBy`` on (day, coupon) pairs
    them up, with no join of the two snapshots.
    """
    days = F.broadcast(_previous_days(snaps))
    nxt = days.where(F.col("prev_snapshot_dt").isNotNull()).select(
        F.col("prev_snapshot_dt").alias("_from"), F.col("snapshot_dt").alias("_to")
    )
    cur = snaps.join(days, "snapshot_dt").where(F.col("prev_snapshot_dt").isNotNull()).select(
        "snapshot_dt", "prev_snapshot_dt", "coupon_id", F.struct(*COMPARED).alias("_v"), F.lit(1).alias("_cur")
    )
    prev = snaps.join(nxt, snaps["snapshot_dt"] == nxt["_from"]).select(
        F.col("_to").alias("snapshot_dt"),
        F.col("_from").alias("prev_snapshot_dt"),
        "coupon_id",
        F.struct(*COMPARED).alias("_v"),
        F.lit(0).alias("_cur"),
    )
    paired = cur.unionByName(prev).groupBy("snapshot_dt", "prev_snapshot_dt", "coupon_id").agg(
        F.max(F.when(F.col("_cur") == 1, F.col("_v"))).alias("s"),
        F.max(F.when(F.col("_cur") == 0, F.col("_v"))).alias("p"),
        F.max("_cur").alias("in_s"),
        F.min("_cur").alias("_min_cur"),
    )
    in_p = F.col("_min_cur") == 0
    in_s = F.col("in_s") == 1
    change = (
        F.when(in_s & ~in_p, "new").when(~in_s & in_p, "removed").when(any_differs(COMPARED, "s", "p"), "changed")
    )
    out = paired.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select(
        "snapshot_dt",
        "prev_snapshot_dt",
        "coupon_id",
        "change",
        F.when(F.col("change") == "changed", changed_columns(COMPARED, "s", "p")).alias("changed_columns"),
    )


def plausibility(snaps: DataFrame, max_change: float = 0.2) -> DataFrame:
    """Per snapshot day: size, previous day's size, relative change and whether it is within ``max_change``."""
    counts = snaps.groupBy("snapshot_dt").agg(F.count(F.lit(1)).alias("coupons"))
    counts = counts.withColumn("prev_coupons", F.lag("coupons").over(Window.orderBy("snapshot_dt")))
    delta = F.when(F.col("prev_coupons") > 0, (F.col("coupons") - F.col("prev_coupons")) / F.col("prev_coupons"))
    return counts.withColumn("delta", delta.cast("double")).withColumn(
        "plausible", F.col("delta").isNull() | (F.abs(F.col("delta")) <= F.lit(max_change))
    )


def campaign_rollup(snaps: DataFrame) -> DataFrame:
    """Per snapshot day, campaign and currency: coupons, active coupons, amounts and redemptions."""
    return snaps.groupBy("snapshot_dt", "campaign_id", "currency").agg(
        F.count(F.lit(1)).alias("coupons"),
        F.count_if(F.col("status") == "active").alias("active"),
        F.sum("amount").alias("total_amount"),
        F.sum("redeemed").cast("long").alias("redeemed"),
    )


def versions(snaps: DataFrame) -> DataFrame:
    """History of the coupons: one row per run of neighbouring snapshot days on which nothing of a coupon changed.

    ``valid_to`` is the snapshot day after the last one of the run, NULL while the
    version still holds. A coupon has one row a day, so ordering its days is cheap.
    """
    all_days = Window.orderBy("snapshot_dt")
    days = snaps.select("snapshot_dt").distinct().withColumns(
        {"day_no": F.row_number().over(all_days), "next_dt": F.lead("snapshot_dt").over(all_days)}
    )
    placed = snaps.join(F.broadcast(days), "snapshot_dt").withColumn("version", F.struct(*VERSIONED))  # one row a day
    by_day = Window.partitionBy("coupon_id").orderBy("day_no")
    goes_on = (F.lag("day_no").over(by_day) == F.col("day_no") - 1) & F.lag("version").over(by_day).eqNullSafe(F.col("version"))
    numbered = placed.withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("no", F.sum("starts").over(by_day))
    runs = numbered.groupBy("coupon_id", "no", "version").agg(
        F.min("snapshot_dt").alias("valid_from"), F.max_by(F.struct("next_dt", "redeemed"), "day_no").alias("last")
    )
    return runs.select("coupon_id", "valid_from", F.col("last.next_dt").alias("valid_to"), "version.*", F.col("last.redeemed").alias("redeemed"))


def redemption_drift(pulls: DataFrame) -> DataFrame:
    """Snapshot days on which a campaign counts fewer redemptions than on its nearest earlier day with a count."""
    counted = snapshots(pulls, "campaign_id", ["redeemed"]).where("redeemed IS NOT NULL")
    by_day = Window.partitionBy("campaign_id").orderBy("snapshot_dt")
    before = counted.withColumns({"prev_snapshot_dt": F.lag("snapshot_dt").over(by_day), "prev_redeemed": F.lag("redeemed").over(by_day)})
    fallen = before.where("redeemed < prev_redeemed").withColumn("lost", F.col("prev_redeemed") - F.col("redeemed"))
    return fallen.select("campaign_id", "snapshot_dt", "prev_snapshot_dt", "prev_redeemed", "redeemed", "lost")


COUPON_VERSION_HISTORY_SQL = f"""
WITH s AS ({SNAPSHOT_SQL}),
days AS (SELECT snapshot_dt, row_number() OVER (ORDER BY snapshot_dt) AS day_no, lead(snapshot_dt) OVER (ORDER BY snapshot_dt) AS next_dt
         FROM (SELECT DISTINCT snapshot_dt FROM s)),
v AS (SELECT *, row(campaign_id, code, status, amount, currency, created_on, valid_until)::VARCHAR AS version FROM s JOIN days USING (snapshot_dt)),
g AS (SELECT *, day_no - row_number() OVER (PARTITION BY coupon_id, version ORDER BY day_no) AS island FROM v)
SELECT coupon_id, min(snapshot_dt) AS valid_from, nullif(arg_max(coalesce(next_dt, ''), day_no), '') AS valid_to, any_value(campaign_id) AS campaign_id,
       any_value(code) AS code, any_value(status) AS status, any_value(amount) AS amount, any_value(currency) AS currency,
       any_value(created_on) AS created_on, any_value(valid_until) AS valid_until, arg_max(redeemed, day_no) AS redeemed
FROM g GROUP BY coupon_id, version, island
"""

COUPON_REDEMPTION_DRIFT_SQL = """
WITH last_pull AS (SELECT snapshot_dt, max(pull_file) AS pull_file FROM campaign_pulls GROUP BY snapshot_dt),
s AS (SELECT campaign_id, snapshot_dt, arg_max(struct_pack(redeemed), pulled_at).redeemed AS redeemed
      FROM campaign_pulls JOIN last_pull USING (snapshot_dt, pull_file) GROUP BY ALL),
p AS (SELECT *, lag(snapshot_dt) OVER w AS prev_snapshot_dt, lag(redeemed) OVER w AS prev_redeemed
      FROM s WHERE redeemed IS NOT NULL WINDOW w AS (PARTITION BY campaign_id ORDER BY snapshot_dt))
SELECT campaign_id, snapshot_dt, prev_snapshot_dt, prev_redeemed, redeemed, prev_redeemed - redeemed AS lost FROM p WHERE redeemed < prev_redeemed
"""

PULL_COLUMNS = columns(COUPON_PULLS)


PROMO_SNAPSHOT_DELTA_SQL = f"""
WITH s AS ({SNAPSHOT_SQL}),
days AS (SELECT snapshot_dt, lag(snapshot_dt) OVER (ORDER BY snapshot_dt) AS prev FROM (SELECT DISTINCT snapshot_dt FROM s)),
cur AS (SELECT s.*, d.prev FROM s JOIN days d USING (snapshot_dt) WHERE d.prev IS NOT NULL),
prv AS (SELECT s.*, d.snapshot_dt AS nxt FROM s JOIN days d ON s.snapshot_dt = d.prev),
j AS (
  SELECT coalesce(c.snapshot_dt, p.nxt) AS snapshot_dt, coalesce(c.prev, p.snapshot_dt) AS prev_snapshot_dt,
         coalesce(c.coupon_id, p.coupon_id) AS coupon_id, c.coupon_id IS NOT NULL AS in_s, p.coupon_id IS NOT NULL AS in_p,
         concat_ws(',',
           CASE WHEN c.campaign_id IS DISTINCT FROM p.campaign_id THEN 'campaign_id' END,
           CASE WHEN c.code IS DISTINCT FROM p.code THEN 'code' END,
           CASE WHEN c.status IS DISTINCT FROM p.status THEN 'status' END,
           CASE WHEN c.amount IS DISTINCT FROM p.amount THEN 'amount' END,
           CASE WHEN c.currency IS DISTINCT FROM p.currency THEN 'currency' END,
           CASE WHEN c.valid_until IS DISTINCT FROM p.valid_until THEN 'valid_until' END,
           CASE WHEN c.redeemed IS DISTINCT FROM p.redeemed THEN 'redeemed' END) AS cols
  FROM cur c FULL OUTER JOIN prv p ON c.snapshot_dt = p.nxt AND c.coupon_id = p.coupon_id)
SELECT snapshot_dt, prev_snapshot_dt, coupon_id,
       CASE WHEN in_s AND NOT in_p THEN 'new' WHEN in_p AND NOT in_s THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_s AND in_p THEN cols END AS changed_columns
FROM j WHERE NOT (in_s AND in_p AND cols = '')
"""
