"""Multiset comparison of result rows with a tolerance for floating point values."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple(
        ("~f" if isinstance(v, float) else repr(v)) for v in row
    )


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol
    return a == b


def assert_same_rows(got, expected, tol=1e-6, columns=None):
    got = [tuple(_norm(v) for v in r) for r in got]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    got_sorted = sorted(got, key=lambda r: (_key(r), tuple(v if isinstance(v, float) else 0.0 for v in r)))
    exp_sorted = sorted(expected, key=lambda r: (_key(r), tuple(v if isinstance(v, float) else 0.0 for v in r)))
    for g, e in zip(got_sorted, exp_sorted):
        assert len(g) == len(e), (g, e)
        for a, b in zip(g, e):
            assert _close(a, b, tol), f"row {g} differs from {e} (columns {columns})"
