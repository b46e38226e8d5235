"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal(1))) if v == v.to_integral_value() else str(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, x[1]) if isinstance(x, tuple) and x and x[0] == "f"
                 else (2, repr(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, tuple) and a and a[0] == "f" and isinstance(b, tuple) and b and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9):
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_close(a, b, rel) for a, b in zip(g, e)), f"{g} != {e}"
