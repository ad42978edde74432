"""Helpers for tests: run reference SQL in DuckDB and compare with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables (TEST_DATA_DIR/sf...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


def duck(source_dir: str, tables: list[str] | None = None):
    con = duckdb.connect()
    for f in sorted(os.listdir(source_dir)):
        if f.endswith(".parquet"):
            name = f[:-len(".parquet")]
            if tables is None or name in tables:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(source_dir, f)}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} sql {len(want)}"
    for a, b in zip(got, want):
        assert _close(a, b), f"first difference:\n spark {a}\n sql   {b}"


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
