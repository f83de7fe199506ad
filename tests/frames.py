"""Helpers to compare a Spark result with rows from DuckDB or literal rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("model_catalog", "score_runs", "price_points", "suite_categories", "tier_bounds",
          "conversations")


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _plain(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, float, bool)):
        return float(v)
    return v


def _split(row):
    exact = tuple(v for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def assert_same_rows(got, want, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Equal as multisets; floats compare within a tolerance, nulls equal nulls."""
    got = [tuple(_plain(v) for v in r) for r in got]
    want = [tuple(_plain(v) for v in r) for r in want]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    key = lambda r: repr(_split(r)[0]) + "|" + repr([round(f, 3) for f in _split(r)[1]])
    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (g, w)
            elif isinstance(a, float) or isinstance(b, float):
                assert a == b or (a is not None and b is not None
                                  and math.isclose(float(a), float(b), rel_tol=rel)), (g, w)
            else:
                assert a == b, (g, w)
