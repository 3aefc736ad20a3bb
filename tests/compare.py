"""Compare a Spark result with rows from DuckDB or from plain Python.

Rows are canonicalised recursively (structs become tuples in field order,
doubles are rounded, decimals become floats) and compared as multisets, so
row order never matters but repeated rows do.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import Row


def canon(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def canon_rows(rows, digits: int = 6) -> Counter:
    return Counter(canon(tuple(r), digits) for r in rows)


def _skeleton(v):
    """The value with every float replaced by a marker, and its floats."""
    if isinstance(v, float):
        return "<f>", [v]
    if isinstance(v, tuple):
        parts = [_skeleton(x) for x in v]
        return tuple(p[0] for p in parts), [f for p in parts for f in p[1]]
    return v, []


def diff(spark_rows, other_rows, digits: int = 9, show: int = 5, rel: float = 1e-9, abs_tol: float = 1e-6) -> str:
    """Empty when both row sets are equal as multisets; floats compare with
    a relative tolerance, everything else exactly."""
    groups: dict = {}
    for side, rows in ((0, spark_rows), (1, other_rows)):
        for r in rows:
            key, floats = _skeleton(canon(tuple(r), 12))
            groups.setdefault(key, ([], []))[side].append(floats)
    only_a, only_b = [], []
    na = nb = 0
    for key, (a, b) in groups.items():
        na += len(a)
        nb += len(b)
        a = sorted(a, key=lambda f: [x if x == x else 0 for x in f])
        b = sorted(b, key=lambda f: [x if x == x else 0 for x in f])
        if len(a) != len(b):
            (only_a if len(a) > len(b) else only_b).append((key, abs(len(a) - len(b))))
            continue
        for fa, fb in zip(a, b):
            if not all(math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol) for x, y in zip(fa, fb)):
                only_a.append((key, fa))
                only_b.append((key, fb))
    if not only_a and not only_b:
        return ""
    return f"spark rows {na}, expected rows {nb}\nonly in spark: {only_a[:show]}\nonly in expected: {only_b[:show]}"
