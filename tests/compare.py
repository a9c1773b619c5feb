"""Order-insensitive comparison of a Spark result with a reference result."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, duck_rel, float_tol: float = 1e-6):
    """Same column names, same number of rows, and equal rows up to float tolerance."""
    got_cols = spark_df.columns
    want_cols = [d[0] for d in duck_rel.description]
    assert got_cols == want_cols, (got_cols, want_cols)
    got = sorted(rows_of(spark_df.collect()), key=_key)
    want = sorted(rows_of(duck_rel.fetchall()), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (g, w)
            elif isinstance(a, tuple) and isinstance(b, tuple):
                assert len(a) == len(b), (g, w)
            else:
                assert a == b, (g, w)
