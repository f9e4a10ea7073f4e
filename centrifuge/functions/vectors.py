"""Vector (``array<double>``) helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double_vector(c: Column) -> Column:
    """Widen an array of floats or integers to ``array<double>`` (exact for float)."""
    return c.cast("array<double>")


def is_valid_vector(c: Column, dim: int | None = None) -> Column:
    """True when the vector is non-null, non-empty, has ``dim`` elements (when given)
    and every element is a finite, non-null double."""
    size_ok = F.size(c) == dim if dim is not None else F.size(c) > 0
    all_finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(c.isNotNull() & size_ok & all_finite, F.lit(False))


def vector_problem(c: Column, dim: int) -> Column:
    """Reason a vector is not a valid ``dim``-element point, null when it is one."""
    return (
        F.when(c.isNull(), F.lit("null_features"))
        .when(F.size(c) != dim, F.lit("wrong_width"))
        .when(F.exists(c, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(c, lambda x: F.isnan(x)), F.lit("nan"))
        .when(F.exists(c, lambda x: F.abs(x) == F.lit(float("inf"))), F.lit("infinite"))
    )


def leading(c: Column, dim: int) -> Column:
    """The first ``dim`` elements."""
    return F.slice(c, 1, dim)


def literal_vector(values) -> Column:
    """A literal ``array<double>``."""
    return F.array(*[F.lit(float(v)) for v in values])
