"""Comparing Spark results with pandas or DuckDB results."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
        return tuple(v) if isinstance(v, list) else v
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _as_date(v):
    import datetime as dt
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def dates_like(rows: list[tuple], like: list[tuple]) -> list[tuple]:
    """Turn midnight datetimes into dates where the other side holds dates (pandas has no date dtype)."""
    import datetime as dt
    if not like:
        return rows
    date_cols = {i for i, v in enumerate(like[0]) if isinstance(v, dt.date) and not isinstance(v, dt.datetime)}
    for r in like:
        for i, v in enumerate(r):
            if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
                date_cols.add(i)
    return [tuple(_as_date(v) if i in date_cols else v for i, v in enumerate(r)) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    """Multiset equality with a relative tolerance on floats."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    expected = dates_like(expected, actual)
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, (ra, re_)
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return [tuple(_norm(v) for v in r) for r in df.select(*columns).collect()]
