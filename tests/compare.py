"""Comparing a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _key(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return (0, "")
    if hasattr(value, "isoformat"):
        return (1, pd.Timestamp(value).value)
    if isinstance(value, (int, float)):
        return (1, float(value))
    return (1, str(value))


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is pd.NaT or v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
                row.append(None)
            elif hasattr(v, "item") and not isinstance(v, (str, bytes)):
                row.append(v.item())
            elif isinstance(v, pd.Timestamp):
                row.append(v.to_pydatetime())
            else:
                row.append(v)
        rows.append(tuple(row))
    return rows


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(
    actual: DataFrame, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9
) -> None:
    """Same column names and the same rows (as a multiset unless ``ordered``)."""
    got = _normalise(actual.toPandas())
    want = _normalise(expected)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    got_rows, want_rows = rows_of(got), rows_of(want)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    if not ordered:
        got_rows = sorted(got_rows, key=lambda r: tuple(_key(v) for v in r))
        want_rows = sorted(want_rows, key=lambda r: tuple(_key(v) for v in r))
    for i, (g, w) in enumerate(zip(got_rows, want_rows)):
        assert all(_same(a, b, rel) for a, b in zip(g, w)), f"row {i}: {g} != {w}"
