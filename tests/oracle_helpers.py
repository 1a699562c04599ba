"""Oracle helpers: run DuckDB statements over the scale tables and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "flow_sessions", "flow_session_events", "lake_session_events", "ga_shards", "ga_sessions",
    "reception_events", "order_events", "entity_source", "entity_replica", "coupon_pulls", "campaign_pulls",
    "country", "load_lines",
]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    rel = con.sql(sql)
    return pd.DataFrame(rel.fetchall(), columns=rel.columns, dtype=object)


def _cell(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        # DuckDB returns structs as dicts in field order; Spark returns them as tuples
        return tuple(_cell(x) for x in v.values())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) if v != int(v) else int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def normalized(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df[columns].astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, oracle: pd.DataFrame) -> None:
    """The Spark result equals the oracle as a multiset of rows (column names matched)."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(oracle.columns), (cols, list(oracle.columns))
    a, b = normalized(got, cols), normalized(oracle, cols)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
