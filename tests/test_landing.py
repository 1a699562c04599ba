"""Catalogue-driven loads of built landing files."""

import datetime as dt
from pathlib import Path

from lakeward.streaming import landing

SCHEMA = "id int, at timestamp, name string"


def put(path: str, text: str) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(text)


def test_feeds_load_once_and_keep_misfits_apart(spark, scratch):
    zone, lake = f"{scratch}/zone", f"{scratch}/lake"
    csv = landing.Feed("people", f"{zone}/people", "csv", SCHEMA, {"header": "true", "timestampFormat": "dd/MM/yyyy HH:mm"})
    json = landing.Feed("visits", f"{zone}/visits", "json", SCHEMA)
    put(f"{zone}/people/20250901/a.csv", 'id,at,name\n1,02/09/2025 10:30,"x, ""y""\nz"\n1,02/09/2025 10:30,"x, ""y""\nz"\nfive,02/09/2025 10:30,a\n2,2025-09-02,b\n3,\\N,\\N\n4,\\N,""\n')
    put(f"{zone}/visits/one.json", '{"id": 1, "at": "2025-09-02T10:30:00.000001Z", "name": null}\n{"id": "many"}\nnot json\n')
    load = lambda: landing.load_new(spark, [csv, json], lake)
    people = lambda: sorted(map(tuple, landing.read_loaded(spark, csv, lake).collect()), key=str)
    noon = dt.datetime(2025, 9, 2, 10, 30)
    first = [(1, noon, 'x, "y"\nz')] * 2 + [(3, None, None), (4, None, "")]

    assert landing.read_loaded(spark, csv, lake).count() == 0
    load()
    assert people() == first
    assert landing.read_loaded(spark, json, lake).collect() == [(1, noon.replace(microsecond=1), None)]
    assert sorted(r.record for r in landing.read_rejected(spark, csv, lake).collect()) == ["2,2025-09-02,b", "five,02/09/2025 10:30,a"]
    assert sorted(r.record for r in landing.read_rejected(spark, json, lake).collect()) == ["not json", '{"id": "many"}']

    load()
    assert people() == first
    put(f"{zone}/people/20250902/a.csv", "id,at,name\n9,02/09/2025 10:30,new\n")
    load()
    assert people() == sorted([*first, (9, noon, "new")], key=str)
