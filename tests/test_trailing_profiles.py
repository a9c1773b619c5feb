"""Trailing-window profiles merged from per-period partials equal a direct computation."""

import math

import pandas as pd

from scoutkit.operators.aggregate import trailing_mean_std


def _brute(rows: pd.DataFrame, span: int) -> dict:
    out = {}
    for p in sorted(rows["period"].unique()):
        window = rows[(rows["period"] >= p - span) & (rows["period"] <= p)]
        for key, g in window.groupby("key"):
            vals = g["x"].dropna()
            std = float(vals.std(ddof=1)) if len(vals) > 1 else None
            out[(int(p), int(key))] = (len(g), float(vals.mean()) if len(vals) else None, std)
    return out


def test_trailing_mean_std_matches_brute_force(spark):
    # periods with a gap (4 is absent), a key seen once, NULL values, a large offset
    data = [(1, 1, 10.0), (1, 1, 12.0), (2, 1, None), (2, 1, 1e9 + 3.0), (3, 1, 1e9 + 5.0),
            (5, 1, 7.0), (5, 2, 4.0), (5, 2, 4.0), (6, 2, None), (6, 3, 2.5), (1, 2, None)]
    df = spark.createDataFrame(data, "period int, key int, x double")
    got = {(r["period"], r["key"]): (r["games"], r["x_mean"], r["x_std"])
           for r in trailing_mean_std(df, "key", "period", ["x"], span=2).collect()}
    want = _brute(pd.DataFrame(data, columns=["period", "key", "x"]), span=2)
    assert set(got) == set(want)
    for k, (n, mean, std) in want.items():
        g_n, g_mean, g_std = got[k]
        assert g_n == n, k
        for a, b in ((g_mean, mean), (g_std, std)):
            if b is None or (isinstance(b, float) and math.isnan(b)):
                assert a is None, k
            else:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, a, b)
