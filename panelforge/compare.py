"""Compare a Spark result with a reference result as multisets of rows.

Doubles compare with a relative tolerance; lists compare element-wise; a date
equals its midnight; row order never matters.
"""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item(), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is datetime.date:
        return datetime.datetime.combine(v, datetime.time())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int = 12) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)) else v, digits)
                         for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff_frames(got: pd.DataFrame, want: pd.DataFrame, digits: int = 12, show: int = 5) -> list[str]:
    """Differences between two results (empty when they hold the same rows)."""
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        return problems
    a, b = rows_of(got, list(got.columns), digits), rows_of(want, list(want.columns), digits)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    sa, sb = pd.Series(a).value_counts() if a else pd.Series(dtype=int), pd.Series(b).value_counts() if b else pd.Series(dtype=int)
    only_a = [r for r in sa.index if sa.get(r, 0) != sb.get(r, 0)]
    only_b = [r for r in sb.index if sb.get(r, 0) != sa.get(r, 0)]
    if only_a or only_b:
        problems.append(f"{len(only_a)} row values differ, e.g. got {only_a[:show]} want {only_b[:show]}")
    return problems
