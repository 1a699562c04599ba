"""Coupon histories, campaign counters, device periods and order traces on built rows, against plain Python."""

import datetime as dt
import random

from lakeward.operators import orders, promo, reception
from lakeward.sources.tables import COUPON_PULLS, RECEPTION_EVENTS

NOON = dt.datetime(2025, 9, 1, 12)


def test_history_gives_back_every_snapshot(spark):
    rng = random.Random(1)
    days = ["20250901", "20250902", "20250904", "20250905", "20250909"]
    rows = [
        (c, 1, rng.choice(["A", "a", None]), "active", rng.choice([None, 1.0]), "EUR", dt.date(2025, 1, 1), None, i, day, NOON, f"{day}T0600.json")
        for i, day in enumerate(days) for c in range(60) if rng.random() < 0.8
    ]
    snaps = promo.snapshots(spark.createDataFrame([*rows, *rows[:20]], COUPON_PULLS))
    history = promo.versions(snaps).collect()
    assert len({(r.coupon_id, r.valid_from) for r in history}) == len(history) < len(rows)
    for i, day in enumerate(days):
        then = {(r.coupon_id, r.code, r.amount) for r in history if r.valid_from <= day and (r.valid_to is None or r.valid_to > day)}
        assert then == {(r[0], r[2], r[4]) for r in rows if r[9] == day}
    last = {(r[0], r[8]) for r in rows if r[9] == days[-1]}
    assert {(r.coupon_id, r.redeemed) for r in history if r.valid_to is None} == last


def test_counters_are_compared_across_gaps(spark):
    pull = lambda day, redeemed, campaign=1, hour=6: (campaign, redeemed, day, NOON, f"{day}T{hour:02}00.json")
    rows = [pull("01", 5), pull("02", None), pull("03", 4), pull("03", 9, hour=1), pull("04", 4), pull("05", 6), pull("06", 1, campaign=2), pull("07", 2), pull("07", 2)]
    df = spark.createDataFrame(rows, "campaign_id long, redeemed long, snapshot_dt string, pulled_at timestamp, pull_file string")
    assert sorted(map(tuple, promo.redemption_drift(df).collect())) == [(1, "03", "01", 5, 4, 1), (1, "07", "05", 6, 2, 4)]


def plain_periods(events, gap):
    periods = []
    for device in sorted({e[2] for e in events}):
        merged = sorted((e[5], e[1] == "HEART_BEAT", e[0]) for e in events if e[2] == device and e[5] is not None and e[1] != "DISPATCH")
        order, previous = None, None
        for at, beat, _ in merged:
            if not beat:
                order = at
            elif previous and previous[1] and (at - previous[0]).total_seconds() <= gap:
                periods[-1][2:4] = [at, periods[-1][3] + 1]
            else:
                periods.append([device, at, at, 1, order])
            previous = (at, beat)
    return sorted(map(tuple, periods), key=str)


def test_device_periods_equal_plain_python(spark):
    rng = random.Random(2)
    feeds = ["HEART_BEAT"] * 8 + ["RECEPTION", "ACKNOWLEDGEMENT", "DISPATCH"]
    time = lambda: None if rng.random() < 0.02 else NOON + dt.timedelta(minutes=rng.randint(0, 600))
    rows = [(i, rng.choice(feeds), rng.randint(1, 4), 1, None, time(), None, NOON, "{}", "1") for i in range(600)]
    again = [(*r[:5], r[5] and r[5] + dt.timedelta(hours=9), None, NOON + dt.timedelta(days=1), "{}", "1") for r in rows[:100]]
    df = spark.createDataFrame(rows + again, RECEPTION_EVENTS)
    for width in (3_600_000_000, 60_000_000):  # results don't depend on how the time line is cut
        assert sorted(map(tuple, reception.feed_gaps(df, 240, width).collect()), key=str) == plain_periods(rows, 240)


def test_trace_names_the_first_missing_step(spark):
    seen = [(1, "RECEPTION", None), (1, "DISPATCH", NOON), (2, "RECEPTION", NOON), (2, "ACKNOWLEDGEMENT", NOON), (2, "DISPATCH", NOON), (4, "RECEPTION", NOON), (None, "RECEPTION", NOON), (3, "ERROR", NOON), (5, "WARNING", NOON)]
    placed = spark.createDataFrame([(1, NOON), (2, None), (3, NOON), (3, NOON)], "order_id long, event_time timestamp")
    traced = orders.reception_trace(placed, spark.createDataFrame(seen, "order_id long, feed string, event_time timestamp")).collect()
    assert {r.order_id: r.outcome for r in traced} == {1: "not_acknowledged", 2: "complete", 3: "not_received", 4: "unknown_order"}
    assert {r.order_id: r.reception_at for r in traced}[1] is None
