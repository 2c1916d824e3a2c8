"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

from casaflow.sources.tables import TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        if abs(v) < 1e-9:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(float(v), digits - 1 - mag)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        t = pd.Timestamp(v)
        t = t.tz_localize(None) if t.tzinfo else t
        return t.date().isoformat() if t == t.normalize() else t.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(frame: pd.DataFrame, digits: int) -> Counter:
    out = Counter()
    for rec in frame.astype(object).itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def assert_matches(spark_df, con, sql: str, digits: int = 9) -> int:
    """Same column names and the same multiset of rows, doubles to ``digits`` figures."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got, digits), rows_of(want, digits)
    if g != w and _close(got, want):
        return len(got)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(
            f"{sum(g.values())} rows vs {sum(w.values())} expected; "
            f"missing {missing}; unexpected {extra}")
    return sum(g.values())


def _close_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close_value(x, y) for x, y in zip(a, b))
    return a == b


def _close(got: pd.DataFrame, want: pd.DataFrame) -> bool:
    """Rows equal up to a relative tolerance, after sorting on coarsely rounded values."""
    if len(got) != len(want):
        return False
    a = sorted(rows_of(got, 15).elements(), key=lambda r: repr(tuple(_norm(x, 4) if isinstance(x, float) else x for x in r)))
    b = sorted(rows_of(want, 15).elements(), key=lambda r: repr(tuple(_norm(x, 4) if isinstance(x, float) else x for x in r)))
    return all(_close_value(x, y) for x, y in zip(a, b))
