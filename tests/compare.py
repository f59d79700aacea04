"""Comparison of a Spark result with its SQL specification run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["client_train", "client_test", "invoice_train", "invoice_test", "client_scores",
          "client_scores_previous"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A connection with a view of every input table that ``data_dir`` has."""
    con = duckdb.connect()
    for t in TABLES:
        if not os.path.exists(f"{data_dir}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer, int)) and not isinstance(v, bool):
        return int(v)
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, rtol=1e-9, atol=1e-9):
    """Same columns (by name) and the same multiset of rows, floats within tolerance."""
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    a = sorted(rows(got, cols), key=_key)
    b = sorted(rows(expected, cols), key=_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, rb)
                else:
                    assert abs(x - y) <= atol + rtol * abs(y), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
