"""Comparing Spark results with DuckDB results row by row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from conftest import TABLES


def duck(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__ if x is not None else ""), str(x)) for x in row)


def same_rows(spark_rows, duck_rows, rel=1e-9):
    """Assert two row multisets are equal, doubles within a relative tolerance."""
    a = sorted([tuple(_norm(x) for x in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(x) for x in r) for r in duck_rows], key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)}, duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), f"column counts differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9), f"{ra} != {rb}"
            else:
                assert x == y, f"{ra} != {rb}"
