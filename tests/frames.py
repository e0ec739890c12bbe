"""Comparison of result tables regardless of row order, engine types and time-zone tags."""

from __future__ import annotations

import decimal

import numpy as np
import pandas as pd


def _plain(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: float(v) if isinstance(v, decimal.Decimal) else v)
    return out


def _sort_key(v):
    if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
        return (0, "")
    return (1, str(v))


def sorted_rows(df: pd.DataFrame) -> pd.DataFrame:
    df = _plain(df)
    keys = [df[c].map(_sort_key) for c in df.columns]
    order = sorted(range(len(df)), key=lambda i: tuple(k.iloc[i] for k in keys))
    return df.iloc[order].reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns in the same order and the same multiset of rows; numbers within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, b = sorted_rows(actual), sorted_rows(expected)
    for c in a.columns:
        x, y = a[c], b[c]
        both_null = x.isna().to_numpy() & y.isna().to_numpy()
        try:
            xf = pd.to_numeric(x).astype(float).to_numpy()
            yf = pd.to_numeric(y).astype(float).to_numpy()
            ok = np.isclose(xf, yf, rtol=rtol, atol=atol) | both_null
        except (TypeError, ValueError):
            ok = (x.astype(str).to_numpy() == y.astype(str).to_numpy()) | both_null
        bad = np.flatnonzero(~ok)
        assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first: {x.iloc[bad[0]]!r} vs {y.iloc[bad[0]]!r}"
