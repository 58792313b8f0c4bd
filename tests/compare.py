"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("ratings", "movies", "rating_lines", "movie_lines")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def differences(spark_df, sql: str, con, limit: int = 5) -> list[str]:
    """Human-readable differences between the two results (empty when they agree)."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    g, w = _rows(got.astype(object).where(got.notna(), None)), _rows(
        want.astype(object).where(want.notna(), None)
    )
    if len(g) != len(w):
        problems.append(f"row counts differ: {len(g)} vs {len(w)}")
    for a, b in zip(g, w):
        if a != b and not _close(a, b):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-6):
                return False
        elif x != y:
            return False
    return True
