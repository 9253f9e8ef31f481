"""Multiset comparison of Spark results with DuckDB results or Python rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("txn_log", "category_log", "total_log", "legacy_txn")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not hasattr(v, "item")):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(values) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in values)


def spark_rows(df) -> Counter:
    return rows(tuple(r) for r in df.collect())


def duckdb_rows(sql: str, data_dir: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    got_cols = rel.columns
    assert got_cols == columns, f"columns differ: {got_cols} vs {columns}"
    return rows(rel.fetchall())


def assert_same(actual: Counter, expected: Counter, limit: int = 5) -> None:
    missing = expected - actual
    extra = actual - expected
    msg = (f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
           f"missing e.g. {list(missing)[:limit]}; unexpected e.g. {list(extra)[:limit]}")
    assert not missing and not extra, msg
