"""Recognising decimal numbers in text fields, JVM-side.

A field is a *decimal number* when, after trimming white space, it is an
optional sign, digits with an optional fraction (or a bare fraction), and an
optional exponent: ``5``, ``-5.1``, ``.5``, ``5.130e+00``, ``1.0E12``.
``NaN``, ``Infinity`` and ``inf`` (any case, optional sign) are the
non-finite spellings; they are not decimal numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number: optional sign, digits with optional fraction or a bare fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Spellings of NaN and infinity, any case, optional sign.
NON_FINITE_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)\z"
# White space trimmed from fields and lines: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def trim_ws(c: Column) -> Column:
    """Trim leading and trailing white space (space, tab, CR, LF, VT, FF).

    A character-set trim, linear in the length of the text; a regular
    expression such as ``\\s+$`` backtracks quadratically on long runs of
    inner white space.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_blank(c: Column) -> Column:
    """True when the text is empty after trimming white space."""
    return F.length(trim_ws(c)) == 0


def is_decimal(trimmed: Column) -> Column:
    """True when an already trimmed field is a decimal number."""
    return trimmed.rlike(DECIMAL_PATTERN)


def is_non_finite_word(trimmed: Column) -> Column:
    """True when an already trimmed field spells NaN or infinity."""
    return trimmed.rlike(NON_FINITE_PATTERN)


def decimal_value(trimmed: Column) -> Column:
    """The double value of a trimmed decimal field, null when it is not one."""
    return F.when(is_decimal(trimmed), trimmed.try_cast("double"))


def is_finite(x: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


LARGEST_DOUBLE = 1.7976931348623157e308


def field_problem(trimmed: Column) -> Column:
    """Why a trimmed field is not a finite decimal number; null when it is one.

    ``not_finite`` for NaN/infinity spellings and for decimals that overflow to
    infinity, ``not_a_number`` for anything else that is not a decimal number
    (the empty field included).  A finite decimal number takes one pattern test and one cast.
    """
    in_range = F.coalesce(F.abs(trimmed.try_cast("double")) <= F.lit(LARGEST_DOUBLE), F.lit(False))
    return (
        F.when(is_decimal(trimmed) & in_range, F.lit(None).cast("string"))
        .when(is_non_finite_word(trimmed), F.lit("not_finite"))
        .when(~is_decimal(trimmed), F.lit("not_a_number"))
        .otherwise(F.lit("not_finite"))
    )
