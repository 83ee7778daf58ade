"""Comparing a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
import os

import duckdb

TABLES = [
    "carpark_raw", "feed_responses", "carpark_messages", "lake_lines", "processed_files",
    "snapshot_files", "lot_capacity", "forecast_requests", "lot_inventory",
]


class Result:
    """Rows and column names of a DuckDB statement."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def duckdb_result(tables_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int, Decimal)) and isinstance(b, (float, int, Decimal)) and (
        isinstance(a, float) or isinstance(b, float)
    ):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, expected: Result, ordered: bool = False) -> list[str]:
    """Differences between a Spark DataFrame and expected rows (empty when equal)."""
    got_cols = spark_df.columns
    problems = []
    if list(got_cols) != list(expected.columns):
        problems.append(f"columns differ: {got_cols} vs {list(expected.columns)}")
        return problems
    got = _rows(tuple(r) for r in spark_df.collect())
    exp = _rows(expected.rows)
    if len(got) != len(exp):
        problems.append(f"row counts differ: {len(got)} vs {len(exp)}")
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        if len(g) != len(e) or not all(_same(x, y) for x, y in zip(g, e)):
            problems.append(f"row {i}: {g} vs {e}")
            if len(problems) > 5:
                break
    return problems
