"""Comparing a Spark DataFrame with rows from DuckDB, value by value.

Values are normalised first: timestamps to epoch microseconds, dates to ISO
text, maps to sorted (key, value) tuples.  Rows are aligned by key columns
(or by all columns, with doubles rounded for the sort only) and doubles are
compared with a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - EPOCH
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)) and value and isinstance(value[0], tuple) and len(value[0]) == 2:
        return tuple(sorted((k, norm(v)) for k, v in value))
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _sort_key(row, key_idx):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        return (1, str(v))

    idx = key_idx if key_idx else range(len(row))
    return tuple(k(row[i]) for i in idx)


def close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: Sequence[str]) -> list[tuple]:
    cols = ", ".join(f'"{c}"' for c in columns)
    return [tuple(norm(v) for v in row) for row in con.execute(f"SELECT {cols} FROM ({sql})").fetchall()]


def assert_same(
    actual: list[tuple],
    expected: list[tuple],
    columns: Sequence[str],
    key: Sequence[str] = (),
    rel: float = 1e-6,
    abs_: float = 1e-9,
) -> None:
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    key_idx = [columns.index(k) for k in key]
    a = sorted(actual, key=lambda r: _sort_key(r, key_idx))
    e = sorted(expected, key=lambda r: _sort_key(r, key_idx))
    bad = []
    for ra, re in zip(a, e):
        if not all(close(x, y, rel, abs_) for x, y in zip(ra, re)):
            bad.append((ra, re))
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def duck_connection(base: str, tables: Sequence[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con
