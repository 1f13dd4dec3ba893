"""Row comparison between a Spark result and a reference result, as multisets.

Values are normalised so that engines agree on representation: floats are rounded, time
zones dropped to naive UTC, arrays, structs and maps become tuples of their values.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def normalise(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(normalise(x, digits) for x in r) for r in rows)


def difference(left_rows, right_rows, digits: int = 9) -> tuple[Counter, Counter]:
    """(rows only on the left, rows only on the right), counting repeats."""
    a, b = as_multiset(left_rows, digits), as_multiset(right_rows, digits)
    return a - b, b - a
