import datetime as dt

from lakeward.operators import entity, orders
from lakeward.sources.tables import ENTITY_REPLICA, ENTITY_SOURCE, ORDER_EVENTS

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 9, 1, tzinfo=UTC)


def src_row(i, parent=None, name="n", status="active", kind="Area"):
    return (i, kind, parent, name, status, None, T0, T0)


def test_sync_audit_classes(spark):
    source = spark.createDataFrame(
        [src_row(1), src_row(2), src_row(3, name="Café"), src_row(4)], ENTITY_SOURCE
    )
    replica = spark.createDataFrame(
        [
            (*src_row(1), T0),
            (*src_row(3, name="café "), T0),  # case and a trailing space count as a change
            (*src_row(4), T0),
            (*src_row(4, status="stale"), T0),  # the key twice: a duplicate whatever the copies hold
            (*src_row(9, kind="Menu"), T0),
        ],
        ENTITY_REPLICA,
    )
    out = {r.entity_id: (r.entity, r.status_class, r.changed_columns) for r in entity.sync_audit(source, replica).collect()}
    assert out == {
        1: ("Area", "match", None),
        2: ("Area", "missing", None),
        3: ("Area", "changed", "name"),
        4: ("Area", "duplicate", None),
        9: ("Menu", "extra", None),
    }
    summary = {r.entity: tuple(r)[1:] for r in entity.sync_summary(entity.sync_audit(source, replica)).collect()}
    assert summary["Area"] == (4, 1, 1, 0, 1, 1, False)
    assert summary["Menu"] == (1, 0, 0, 1, 0, 0, False)


def test_merge_mirrors_source_and_is_idempotent(spark):
    source = spark.createDataFrame([src_row(1), src_row(2), src_row(3, name="new")], ENTITY_SOURCE)
    old = T0 - dt.timedelta(days=3)
    replica = spark.createDataFrame(
        [(*src_row(1), old), (*src_row(3, name="old"), old), (*src_row(3, name="old"), old), (*src_row(7), old)],
        ENTITY_REPLICA,
    )
    run1 = T0 + dt.timedelta(hours=1)
    merged = entity.merge_replica(source, replica, run1)
    rows = {r.entity_id: r for r in merged.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].synced_at == old.replace(tzinfo=None) and rows[3].name == "new"
    assert rows[2].synced_at == run1.replace(tzinfo=None) and rows[3].synced_at == run1.replace(tzinfo=None)
    again = entity.merge_replica(source, merged, run1 + dt.timedelta(days=1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def brute_orphans(rows):
    parent = {i: p for i, p in rows}
    out = {}
    for i in parent:
        seen, cur, depth = {i}, i, 0
        while True:
            p = parent[cur]
            if p is None:
                break
            depth += 1
            if p not in parent:
                out[i] = (depth, p)
                break
            if p in seen:
                out[i] = (None, None)
                break
            seen.add(p)
            cur = p
    return out


def test_orphan_closure_matches_brute_force(spark):
    # a root chain, a 40-link chain ending in a missing id, a cycle, a tail into the cycle, a self loop
    rows = [(1, None), (2, 1), (3, 2)]
    rows += [(100 + k, 100 + k + 1) for k in range(40)] + [(140, 999)]
    rows += [(200, 201), (201, 202), (202, 200), (203, 200), (300, 300)]
    df = spark.createDataFrame([src_row(i, parent=p) for i, p in rows], ENTITY_SOURCE)
    got = {r.entity_id: (r.depth_to_break, r.broken_parent_id) for r in entity.orphan_closure(df).collect()}
    assert got == brute_orphans(rows)
    assert got[100] == (41, 999)


def test_orphan_closure_on_entities(spark, sf001):
    rows = [(r.entity_id, r.parent_id) for r in spark.read.parquet(f"{sf001}/entity_source.parquet").collect()]
    got = {r.entity_id: (r.depth_to_break, r.broken_parent_id) for r in
           entity.orphan_closure(spark.read.parquet(f"{sf001}/entity_source.parquet")).collect()}
    assert got == brute_orphans(rows)


def ev(eid, kind, oid, t, recv, state="PENDING"):
    return (eid, kind, oid, state, T0 + dt.timedelta(minutes=t), T0 + dt.timedelta(minutes=recv), 5, None, "{}")


def test_latest_per_key_ties_and_redeliveries(spark):
    rows = [
        ev(1, "Update", 10, 5, 6),
        ev(2, "Update", 10, 5, 7),  # same time as event 1: the greater id wins
        ev(2, "Update", 10, 5, 9, state="DELIVERED"),  # a later copy of event 2 replaces the earlier copy
        ev(3, "Update", 10, 1, 20),  # arrives late with an older time: never wins
        ev(4, "update", 10, 50, 50),  # kind matches exactly: another key
    ]
    out = {(r.kind, r.order_id): (r.event_id, r.state, r.events) for r in
           orders.latest_per_key(spark.createDataFrame(rows, ORDER_EVENTS)).collect()}
    assert out == {("Update", 10): (2, "DELIVERED", 3), ("update", 10): (4, "PENDING", 1)}


def test_order_index_audit_counts(spark):
    exp = spark.createDataFrame([("A", 1, 10), ("A", 2, 20), ("B", 3, 30)], "kind string, order_id bigint, event_id bigint")
    idx = spark.createDataFrame([("A", 1, 10), ("A", 2, 19), ("B", 4, 40)], "kind string, order_id bigint, event_id bigint")
    out = {r.kind: tuple(r)[1:] for r in orders.index_audit(exp, idx).collect()}
    assert out == {"A": (2, 2, 0, 0, 1), "B": (1, 1, 1, 1, 0)}


def test_state_latency_per_restaurant_day(spark):
    def e(eid, oid, minute, state, rest=5):
        return (eid, "StateChange", oid, state, T0 + dt.timedelta(minutes=minute), T0 + dt.timedelta(minutes=minute), rest, None, "{}")

    rows = [
        e(1, 1, 0, "PENDING"), e(2, 1, 30, "DELIVERED"), e(3, 1, 40, "CANCELLED"),  # the first final state counts
        e(4, 2, 10, "PENDING"), e(5, 2, 70, "CANCELLED"),
        e(6, 3, 20, "PENDING"),  # still open
        e(7, 4, 0, "PENDING", rest=6), e(8, 4, 5, None, rest=6),
    ]
    out = {r.restaurant_id: tuple(r)[2:] for r in orders.state_latency(spark.createDataFrame(rows, ORDER_EVENTS)).collect()}
    assert out == {5: (3, 1, 1, 1, 30.0, 60.0), 6: (1, 0, 0, 1, None, None)}
