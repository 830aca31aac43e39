"""Compare a Spark result with the same query's reference SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ratings", "movies", "rating_lines", "movie_lines", "rating_file_deliveries")


def run_sql(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if pd.isna(v):
        return None
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same columns in order and the same multiset of rows (floats within tol)."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    a = sorted(_rows(got), key=_key)
    b = sorted(_rows(expected), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(_close(p, q, tol) for p, q in zip(x, y)), f"row {i}: {x} != {y}"


def assert_matches_sql(df, source_dir: str, sql: str, tol: float = 1e-9) -> None:
    assert_same(df.toPandas(), run_sql(source_dir, sql), tol)
