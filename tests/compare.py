"""Compare a Spark result with a DuckDB result of the same query, row by row."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["movement", "upc_catalog", "store_traffic", "store_demo", "report_words", "week_dates"]


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    return v


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, keys=None, rel=1e-9, abs_=1e-9):
    """Same columns, same row multiset; doubles compared with a tolerance."""
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    cols = list(left.columns)
    sort_cols = list(keys) if keys else cols

    def sort_key(v):
        if v is None:
            return (2, "")
        if isinstance(v, (bool, int, float)):
            return (0, float(v))
        return (1, str(v))

    def rows(frame):
        recs = [tuple(_norm(v) for v in r) for r in frame.itertuples(index=False, name=None)]
        idx = [cols.index(c) for c in sort_cols]
        return sorted(recs, key=lambda r: tuple(sort_key(r[i]) for i in idx))

    for a, b in zip(rows(left), rows(right)):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (c, a, b)
            else:
                if isinstance(x, pd.Timestamp) or isinstance(y, pd.Timestamp):
                    assert pd.Timestamp(x) == pd.Timestamp(y), (c, a, b)
                else:
                    assert x == y, (c, a, b)
