"""Comparing result frames regardless of row order."""

from __future__ import annotations

import math

import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "item") and not isinstance(v, (bytes, bytearray, str)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        out = []
        for v in rec:
            if isinstance(v, pd.Timestamp):
                out.append(_norm_value(v))
            else:
                out.append(_norm_value(v))
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, *, rel: float = 1e-9) -> None:
    columns = list(expected.columns)
    assert list(actual.columns) == columns, (list(actual.columns), columns)
    a, e = normalise(actual, columns), normalise(expected, columns)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (ra, re_)
            else:
                assert x == y, (ra, re_)


def spark_pandas(df) -> pd.DataFrame:
    """Collect a small Spark result with timestamps as naive UTC."""
    pdf = df.toPandas()
    for name, dtype in pdf.dtypes.items():
        if str(dtype).startswith("datetime64") and getattr(dtype, "tz", None) is not None:
            pdf[name] = pdf[name].dt.tz_convert("UTC").dt.tz_localize(None)
    return pdf
