"""Helpers that compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from creatorscope.sources.tables import TABLE_NAMES, table_path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(v) for v in r) for r in rows]


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def same_value(a, b, tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff_rows(got, want, ordered: bool = False, tol: float = 1e-9) -> str | None:
    """None when the two row lists match, else a short description."""
    g, w = norm_rows(got), norm_rows(want)
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    if len(g) != len(w):
        return f"row count {len(g)} != {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        if len(a) != len(b) or not all(same_value(x, y, tol) for x, y in zip(a, b)):
            return f"row {i}: {a} != {b}"
    return None
