"""Distances between vector columns, as Catalyst expressions.

Squared Euclidean distance is the sum of squared coordinate differences,
folded left to right from 0.0.  The NumPy kernel in
:mod:`centrifuge.plans.kernel` uses the same order of operations, so the two
forms give bit-identical distances and therefore identical nearest-centroid
choices, ties included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this many coordinates a distance to a literal centroid is written out
# term by term (kept inside whole-stage code generation); beyond it the
# higher-order-function form keeps the generated code small.  Both compare the
# leading coordinates of a wider vector.
UNROLL_LIMIT = 32


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_distance(a, b) -> Column:
    """Sum of squared differences of two equal-length vector columns."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v)


def manhattan_distance(a, b) -> Column:
    """Sum of absolute differences of two equal-length vector columns."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: F.abs(x - y)), F.lit(0.0), lambda s, v: s + v)


def euclidean_distance(a, b) -> Column:
    """Square root of :func:`squared_distance`."""
    return F.sqrt(squared_distance(a, b))


def squared_distance_to(a, centroid: Sequence[float]) -> Column:
    """Squared distance from a vector column to one literal centroid."""
    a = _col(a)
    if len(centroid) <= UNROLL_LIMIT:
        acc = F.lit(0.0)
        for j, c in enumerate(centroid):
            diff = a[j] - F.lit(float(c))
            acc = acc + diff * diff
        return acc
    return squared_distance(F.slice(a, 1, len(centroid)), F.array(*[F.lit(float(c)) for c in centroid]))


def squared_distances(df: DataFrame, a: str, b: str, out: str = "sq_distance") -> DataFrame:
    """Add the squared Euclidean distance between vector columns ``a`` and ``b``."""
    return df.withColumn(out, squared_distance(a, b))


def euclidean_distances(df: DataFrame, a: str, b: str, out: str = "l2_distance") -> DataFrame:
    """Add the Euclidean (L2) distance between vector columns ``a`` and ``b``."""
    return df.withColumn(out, euclidean_distance(a, b))


def manhattan_distances(df: DataFrame, a: str, b: str, out: str = "l1_distance") -> DataFrame:
    """Add the Manhattan (L1) distance between vector columns ``a`` and ``b``."""
    return df.withColumn(out, manhattan_distance(a, b))
