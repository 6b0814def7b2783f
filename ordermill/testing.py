"""Comparison of a Spark result with a reference result, as unordered rows.

Doubles compare with a relative tolerance (sums of doubles depend on addition order), other
values exactly; nulls equal nulls. Used by the test suite and usable by callers that keep
reference SQL for their own jobs.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows_of(df: pd.DataFrame, digits: int = 9) -> Counter:
    """Multiset of normalised row tuples."""
    records = df.astype(object).where(pd.notna(df), None).itertuples(index=False, name=None)
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def diff(left: pd.DataFrame, right: pd.DataFrame, digits: int = 9) -> tuple[Counter, Counter]:
    """Rows only in ``left`` and rows only in ``right`` (columns compared in ``left``'s order)."""
    right = right[list(left.columns)]
    a, b = rows_of(left, digits), rows_of(right, digits)
    return a - b, b - a
