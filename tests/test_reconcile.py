import datetime as dt

from oracle_helpers import assert_same, duck

from lakeward.operators import reconcile
from lakeward.plans import audits

UTC = dt.timezone.utc
EVENTS = "event_id bigint, dataset string, event_start timestamp, loaded_at timestamp"


def ts(d, h=0, m=0):
    return dt.datetime(2025, 9, d, h, m, tzinfo=UTC)


def test_count_reconcile_finds_lost_and_double_days(spark):
    src = spark.createDataFrame(
        [(1, "a", ts(1, 1), ts(1, 2)), (2, "a", ts(1, 3), ts(1, 4)), (3, "b", ts(2, 1), ts(2, 2)),
         (4, "b", None, ts(2, 2)), (5, "a", ts(3, 5), ts(3, 6))],
        EVENTS,
    )
    # lake copy: day 1 loses a row, day 2 is written twice, day 3 is missing, a NULL time never counts
    dst = spark.createDataFrame(
        [(1, "a", ts(1, 1), ts(1, 2)), (3, "b", ts(2, 1), ts(2, 2)), (3, "b", ts(2, 1), ts(2, 2)), (9, "b", None, ts(2, 2))],
        EVENTS,
    )
    got = {(r.event_date.day, r.dataset): (r.source_rows, r.target_rows, r.ok)
           for r in reconcile.count_reconcile(src, dst, "event_start").collect()}
    assert got == {(1, "a"): (2, 1, False), (2, "b"): (1, 2, False), (3, "a"): (1, 0, False)}


def test_summed_verdict_hides_offsetting_errors(spark):
    src = spark.createDataFrame([(1, "a", ts(5, 1), ts(5, 1)), (2, "b", ts(5, 2), ts(5, 2))], EVENTS)
    # one row filed under the wrong dataset: the day's total is right, each dataset is wrong
    dst = spark.createDataFrame([(1, "a", ts(5, 1), ts(5, 1)), (2, "a", ts(5, 2), ts(5, 2))], EVENTS)
    r = reconcile.multi_source_reconcile(reconcile.count_reconcile(src, dst, "event_start")).collect()
    assert len(r) == 1 and r[0].ok and not r[0].all_datasets_ok


def test_day_range_applies_to_both_sides(spark):
    src = spark.createDataFrame([(1, "a", ts(1, 1), ts(1, 1)), (2, "a", ts(9, 1), ts(9, 1))], EVENTS)
    out = reconcile.count_reconcile(src, src, "event_start", days=("20250901", "20250902")).collect()
    assert [(r.event_date.day, r.source_rows, r.target_rows) for r in out] == [(1, 1, 1)]


def test_late_event_report_small(spark):
    rows = [(1, "a", ts(1, 23), ts(2, 1)), (2, "a", ts(1, 1), ts(3, 2)), (3, "a", ts(1, 2), ts(1, 3)), (4, "a", None, ts(1, 1))]
    r = reconcile.late_event_report(spark.createDataFrame(rows, EVENTS)).collect()
    assert len(r) == 1
    assert (r[0].rows, r[0].late_rows, r[0].late_over_1d, r[0].max_delay_hours) == (3, 2, 1, 49)


def test_sampled_row_diff_counts_changed_ids(spark):
    cols = "event_id bigint, dataset string, event_start timestamp, loaded_at timestamp"
    src = spark.createDataFrame([(100, "a", ts(1), ts(1)), (200, "a", ts(1), ts(1)), (201, "a", ts(1), ts(1))], cols)
    dst = spark.createDataFrame([(100, "a", ts(1), ts(1)), (200, "b", ts(1), ts(1)), (300, "a", ts(2), ts(2))], cols)
    out = {r.event_date.day: (r.sampled_ids, r.differing_ids) for r in
           reconcile.sampled_row_diff(src, dst, "event_id", "event_start").collect()}
    assert out == {1: (2, 1), 2: (1, 1)}


def test_approx_distinct_is_close(spark, sf001):
    out = audits.approx_distinct_reconcile(spark, sf001).toPandas()
    exact = duck(sf001, """
        SELECT CAST(event_start AS DATE) AS event_date, count(DISTINCT event_id) AS n
        FROM flow_session_events WHERE event_start IS NOT NULL GROUP BY 1""")
    out["event_date"] = out["event_date"].astype(str)
    exact["event_date"] = exact["event_date"].astype(str).str[:10]
    m = out.merge(exact, on="event_date")
    assert len(m) > 0
    assert ((m.source_ids_approx - m.n).abs() <= 0.05 * m.n).all()


def test_session_count_reconcile_matches_sql(spark, sf001):
    assert_same(audits.session_count_reconcile(spark, sf001), duck(sf001, reconcile.SESSION_COUNT_RECONCILE_SQL))


def test_dataset_sum_reconcile_matches_sql(spark, sf001):
    assert_same(audits.dataset_sum_reconcile(spark, sf001), duck(sf001, reconcile.DATASET_SUM_RECONCILE_SQL))


def test_late_event_report_matches_sql(spark, sf001):
    assert_same(audits.late_event_report(spark, sf001), duck(sf001, reconcile.LATE_EVENT_REPORT_SQL))


def test_reconcile_plan_has_no_join_and_prunes_columns(spark, sf001):
    plan = audits.session_count_reconcile(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert "ReadSchema: struct<dataset:string,event_start:timestamp>" in plan
