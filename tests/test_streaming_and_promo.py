import datetime as dt
import json

from pyspark.sql import functions as F

from lakeward.operators import promo
from lakeward.sources.tables import COUPON_PULLS
from lakeward.plans import promo as promo_jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 9, 1, tzinfo=UTC)
NOW = {"availableNow": True}


def rec(eid, feed, dev, minute, recv_s):
    t = T0 + dt.timedelta(minutes=minute)
    return (eid, feed, dev, 7, 70, t, t + dt.timedelta(days=1) if feed == "DISPATCH" else None,
            T0 + dt.timedelta(seconds=recv_s), "{}", "r")


def feed_rows():
    # a made-up feed in arrival order; event 2 is redelivered in the next chunk, event 3 arrives a day late
    first = [rec(1, "RECEPTION", 1, 0, 10), rec(2, "ACKNOWLEDGEMENT", 1, 1, 70), rec(5, "HEART_BEAT", 1, 2, 130),
             rec(6, "HEART_BEAT", 1, 3, 190), rec(7, "DISPATCH", 2, 4, 250)]
    second = [rec(2, "ACKNOWLEDGEMENT", 1, 1, 400), rec(3, "ERROR", 2, -1440, 500), rec(8, "HEART_BEAT", 1, 2, 600),
              rec(5, "HEART_BEAT", 1, 2, 700)]
    return first, second


def run_chunks(spark, scratch, starter, chunks, schema, **kw):
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/landing/chunk-{i}")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/landing/*")
        starter(stream, f"{scratch}/table", f"{scratch}/checkpoint", trigger=NOW, **kw).awaitTermination()
    return f"{scratch}/table"


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def pull(cid, day, hhmm, code="AB", amount=1.0, status="active", redeemed=0):
    t = dt.datetime(2025, 9, int(day[-2:]), int(hhmm[:2]), int(hhmm[2:]), tzinfo=UTC)
    return (cid, 1, code, status, amount, "VAL", dt.date(2025, 8, 1), dt.date(2025, 12, 1), redeemed, day,
            t, f"promo/coupons/{day}T{hhmm}.json")


def test_snapshots_take_the_last_pull_and_report_changes(spark):
    rows = [
        pull(1, "20250901", "0200"), pull(2, "20250901", "0200"), pull(2, "20250901", "0200"),
        pull(1, "20250901", "1400", code="ab "), pull(2, "20250901", "1400"), pull(3, "20250901", "1400", amount=None),
        # day 2's last pull is partial: coupon 2 is absent although the earlier pull had it
        pull(1, "20250902", "0200"), pull(2, "20250902", "0200"),
        pull(1, "20250902", "1400", code="ab "), pull(3, "20250902", "1400", amount=None, redeemed=4),
    ]
    snaps = promo.snapshots(spark.createDataFrame(rows, COUPON_PULLS))
    got = {(r.snapshot_dt, r.coupon_id): (r.code, r.amount) for r in snaps.collect()}
    assert got == {
        ("20250901", 1): ("ab ", 1.0), ("20250901", 2): ("AB", 1.0), ("20250901", 3): ("AB", None),
        ("20250902", 1): ("ab ", 1.0), ("20250902", 3): ("AB", None),
    }
    delta = {(r.coupon_id): (r.change, r.changed_columns) for r in promo.deltas(snaps).collect()}
    assert delta == {2: ("removed", None), 3: ("changed", "redeemed")}
    plaus = {r.snapshot_dt: (r.coupons, r.prev_coupons, r.plausible) for r in promo.plausibility(snaps).collect()}
    assert plaus == {"20250901": (3, None, True), "20250902": (2, 3, False)}
    roll = promo.campaign_rollup(snaps).where(F.col("snapshot_dt") == "20250902").collect()
    assert [(r.coupons, r.active, r.total_amount, r.redeemed) for r in roll] == [(2, 2, 1.0, 4)]


def test_landed_json_pulls_become_snapshots(spark, scratch, tmp_path):
    # made-up coupons; the last pull of the first day lacks one, and a report lies among the pulls
    pulls = {"20250901T0200.json": [1, 2], "20250901T1400.json": [1], "late/20250902T0200.json": [1, 3]}
    for name, ids in pulls.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        lines = [json.dumps({"coupon_id": i, "code": f" c{i}", "amount": 1.5, "valid_until": "2025-12-01", "extra": {"a": 1}}) for i in ids]
        (tmp_path / name).write_text("\n".join(lines))
    (tmp_path / "report.json").write_text('{"coupon_id": 9}')
    table = f"{scratch}/snapshots"
    for _ in range(2):
        got = promo_jobs.promo_snapshot_ingest(spark, "", table, str(tmp_path)).collect()
        assert {(r.snapshot_dt, r.coupon_id, r.code) for r in got} == {("20250901", 1, " c1"), ("20250902", 1, " c1"), ("20250902", 3, " c3")}
        assert len(got) == 3 and {r.pulled_at for r in got} == {dt.datetime(2025, 9, 1, 14), dt.datetime(2025, 9, 2, 2)}
