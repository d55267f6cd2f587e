"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import glob
import math
import os

import duckdb

def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, str) and v[:1] in "[{":
        import json

        try:
            return ("json", _norm(json.loads(v), digits))
        except ValueError:
            return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, digits=6):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, digits)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
        )
    return len(got)
