"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(float(v), digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        if len(v) and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return tuple(sorted((str(k), _norm(x, digits)) for k, x in v))
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df, digits: int = 6) -> list[tuple]:
    cols = df.columns
    out = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        out.append(tuple(_norm(d[c], digits) for c in cols))
    return out


def rows_of_duck(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    out = [tuple(_norm(x, digits) for x in row) for row in rel.fetchall()]
    return cols, out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, con, sql: str, digits: int = 6):
    cols, expected = rows_of_duck(con, sql, digits)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_of_spark(df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = sorted(got, key=_key), sorted(expected, key=_key)
    for a, b in zip(g, e):
        assert a == b, (a, b)
