"""Writing doubles as text the way the JVM programs print them, but always shortest.

A coordinate is written as the shortest decimal that reads back to the same
double.  When 0.001 <= |x| < 10^7 it is plain notation with at least one digit
after the point (``1.0``, ``0.3333333333333333``); otherwise one digit before
the point, at least one after, ``E`` and the exponent (``1.0E-4``, ``1.0E7``).
Zero is ``0.0``.  The JVM's own double-to-string on older runtimes sometimes
prints one digit more than needed (``9.999999999999999E22`` for 1e23), so the
shortest digits come from Python's round-trip ``repr``, applied per Arrow batch.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shortest_double(x: float) -> str:
    """Shortest round-trip text of ``x`` in JVM notation."""
    if x != x:
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if 1e-3 <= abs(x) < 1e7 or x == 0.0:
        return repr(x)  # plain notation in this range
    sign = "-" if x < 0 else ""
    text = repr(abs(x))
    mantissa, _, exp = text.partition("e")
    int_part, _, frac_part = mantissa.partition(".")
    digits = int_part + frac_part
    position = len(int_part) + (int(exp) if exp else 0)
    stripped = digits.lstrip("0")
    position -= len(digits) - len(stripped)
    digits = stripped.rstrip("0") or "0"
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(position - 1)


@F.pandas_udf(T.StringType())
def _format_double(values: pd.Series) -> pd.Series:
    # Each distinct value is written once; its bits tell -0.0 from 0.0.
    codes, distinct = pd.factorize(values.to_numpy(dtype="float64").view("int64"))
    return pd.Series([shortest_double(v) for v in distinct.view("float64").tolist()], dtype=object).take(codes)


@F.pandas_udf(T.StringType())
def _format_vector(values: pd.Series) -> pd.Series:
    return values.map(lambda arr: None if arr is None else ",".join(shortest_double(float(v)) for v in arr))


def format_double(c) -> Column:
    """Shortest round-trip text of a double column."""
    return _format_double(F.col(c) if isinstance(c, str) else c)


def format_vector(c) -> Column:
    """Coordinates of a vector column as shortest round-trip text joined by commas."""
    return _format_vector(F.col(c) if isinstance(c, str) else c)
