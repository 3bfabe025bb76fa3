"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, datetime.date)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df[cols].itertuples(index=False, name=None)]

    def key(row):
        return tuple((v is None, round(v, 6) if isinstance(v, float) else v) if not isinstance(v, (dict, list))
                     else (False, str(v)) for v in row)

    return sorted(rows, key=lambda r: tuple(str(k) for k in key(r)))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9,
                     key: list[str] | None = None) -> None:
    """Same columns, same multiset of rows; floats compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    cols = list(actual.columns)
    if key:
        a = actual.sort_values(key, na_position="first").reset_index(drop=True)
        e = expected.sort_values(key, na_position="first").reset_index(drop=True)
        a_rows = [tuple(_norm(v) for v in r) for r in a[cols].itertuples(index=False, name=None)]
        e_rows = [tuple(_norm(v) for v in r) for r in e[cols].itertuples(index=False, name=None)]
    else:
        a_rows, e_rows = _rows(actual, cols), _rows(expected, cols)
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        for c, va, ve in zip(cols, ra, re_):
            assert _close(va, ve, rel, abs_), f"row {i} column {c}: {va!r} != {ve!r}\nactual {ra}\nexpected {re_}"
