"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    a, b = rows_of(actual), rows_of(expected)
    missing = [r for r in b if r not in a][:3]
    extra = [r for r in a if r not in b][:3]
    assert len(a) == len(b) and a == b, f"rows differ: {len(a)} vs {len(b)}; missing {missing}; extra {extra}"
