import datetime as dt
import math

from oracle_helpers import duck

from lakeward.operators import analytics
from lakeward.plans import audits
from lakeward.sources.tables import GA_SESSIONS

UTC = dt.timezone.utc


def test_approx_profile_within_stated_error(spark, sf001):
    got = {r.table_name: r for r in audits.approx_table_profile(spark, sf001).collect()}
    exact = duck(sf001, """
        WITH kt AS (
          SELECT 'flow_session_events' AS t, event_id AS k, event_start AS ts FROM flow_session_events
          UNION ALL SELECT 'reception_events', event_id, event_time FROM reception_events
          UNION ALL SELECT 'coupon_pulls', coupon_id, pulled_at FROM coupon_pulls)
        SELECT t, count(*) AS n, count(DISTINCT k) AS d FROM kt GROUP BY t""")
    for row in exact.itertuples():
        r = got[row.t]
        assert r.rows == row.n
        assert abs(r.approx_distinct_keys - row.d) <= 0.05 * row.d
    times = sorted(
        r[0] for r in spark.read.parquet(f"{sf001}/reception_events.parquet").where("event_time is not null").select("event_time").collect()
    )
    rank = [i + 1 for i, t in enumerate(times) if t == got["reception_events"].median_time]


    assert rank and min(abs(k - math.ceil(0.5 * len(times))) for k in rank) <= max(1, 0.01 * len(times))


def visit(vid, day, start_h, platform="ios", visitor="v1", paths=("/a",)):
    d = dt.datetime(2025, 9, day, start_h, tzinfo=UTC)
    return (visitor, vid, 1, d, platform, d.strftime("%Y%m%d"), (1, 1, 0, None), ("mobile", "iOS", None),
            ("(not set)", "X"), None, list(paths))


def test_visit_dedup_keeps_earliest_shard_copy(spark):
    rows = [
        visit(1, 1, 23, paths=("/first",)),
        visit(1, 2, 0, paths=("/second",)),  # the same visit across midnight, in the next day's shard
        visit(1, 2, 0, platform="webd"),  # same id on another platform: another visit
        visit(2, 3, 5),
    ]
    out = {(r.visit_id, r.shard_platform): (r.shard_date, r.page_paths, r.shards) for r in
           analytics.visit_dedup(spark.createDataFrame(rows, GA_SESSIONS)).collect()}
    assert out == {(1, "ios"): ("20250901", ["/first"], 2), (1, "webd"): ("20250902", ["/a"], 1), (2, "ios"): ("20250903", ["/a"], 1)}


def test_hits_explode_positions_and_empty_lists(spark):
    rows = [visit(1, 1, 1, paths=("/x", "/x", "/y")), visit(2, 1, 2, paths=())]
    out = [(r.visit_id, r.position, r.page_path, r.source) for r in analytics.hits_explode(spark.createDataFrame(rows, GA_SESSIONS)).collect()]
    assert sorted(out) == [(1, 1, "/x", None), (1, 2, "/x", None), (1, 3, "/y", None)]
