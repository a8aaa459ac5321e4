"""Helpers that compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from cartwheel import ENTITIES


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``source_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for e in (*ENTITIES, "visits"):
        path = os.path.join(source_dir, f"raw_{e}.parquet")
        if not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW raw_{e} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else v) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when both are the same multiset of rows (floats within tolerance), else a message."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(left, key=_sort_key)
    b = sorted(right, key=_sort_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) or isinstance(v, float) and isinstance(u, int):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return f"values differ: {x} vs {y}"
            elif u != v:
                return f"values differ: {x} vs {y}"
    return None


def assert_matches_sql(df, source_dir: str, sql: str) -> None:
    con = duck(source_dir)
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols, f"columns {df.columns} vs {cols}"
    problem = same_rows(rows_of_spark(df), expected)
    assert problem is None, problem
