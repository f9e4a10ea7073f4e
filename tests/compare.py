"""Order-insensitive comparison of Spark rows with DuckDB rows, with a float tolerance."""

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.6g}"
    if isinstance(v, list):
        return "[" + ",".join(_key(x) for x in v) + "]"
    return repr(v)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, duck_rows, columns, rel=1e-9, abs_tol=1e-9):
    """Assert both row sets are equal up to order and float tolerance; returns None."""
    left = [[_norm(r[c]) for c in columns] for r in spark_rows]
    right = [[_norm(x) for x in r] for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    left.sort(key=lambda r: [_key(x) for x in r])
    right.sort(key=lambda r: [_key(x) for x in r])
    for a, b in zip(left, right):
        assert all(close(x, y, rel, abs_tol) for x, y in zip(a, b)), f"rows differ:\n spark  {a}\n duckdb {b}"
