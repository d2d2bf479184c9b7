"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LAKE_TABLES = [
    "event_messages", "bronze_events", "silver_events", "purchase_feed",
    "table_snapshots", "snapshot_files", "file_listing",
]


def duck(lake_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LAKE_TABLES:
        path = os.path.join(lake_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bytes | bytearray):
        return value.hex()
    if hasattr(value, "is_integer") and not isinstance(value, bool | int):
        return _norm(float(value))
    return value


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def sql_rows(lake_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(lake_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, lake_dir: str, sql: str, skip: tuple[str, ...] = ()):
    cols, expected = sql_rows(lake_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in skip]
    got = normalise([tuple(r[i] for i in keep) for r in df.collect()])
    want = normalise([tuple(r[i] for i in keep) for r in expected])
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
