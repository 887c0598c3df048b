"""Exact decimal results.

Means and shares are rounded half away from zero from their exact values. ``F.avg`` of a
decimal keeps only four extra places and double arithmetic drifts, so both would round
some exact halves the wrong way. ``exact_ratio`` divides whole numbers instead:

    round(a / b, d) = sign(a * b) * floor((2 * 10^d * |a| + |b|) / (2 * |b|)) / 10^d

with ``a`` and ``b`` scaled to integers, using Spark's integral ``div``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Inputs carry at most this many decimal places (money and fractions carry 2).
_INPUT_SCALE = 6


def decimal_type(places: int) -> T.DecimalType:
    return T.DecimalType(38, places)


def _as_integer_units(c: Column) -> Column:
    return (c.cast(T.DecimalType(38, _INPUT_SCALE)) * F.lit(10 ** _INPUT_SCALE)).cast(T.DecimalType(38, 0))


def exact_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``, as ``decimal(38, places)``.

    NULL when either side is NULL or the denominator is 0.
    """
    a = _as_integer_units(numerator)
    b = _as_integer_units(denominator)
    abs_b = F.abs(b)
    scaled = F.abs(a) * F.lit(2 * 10 ** places) + abs_b
    magnitude = F.call_function("div", scaled, abs_b * F.lit(2)).cast(T.DecimalType(38, 0))
    negative = (a < 0) != (b < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    value = (signed / F.lit(10 ** places)).cast(decimal_type(places))
    return F.when(b != 0, value)


def exact_mean(c: Column | str, places: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half away from zero."""
    c = F.col(c) if isinstance(c, str) else c
    return exact_ratio(F.sum(c), F.count(c), places)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """100 x part / whole, rounded half away from zero."""
    return exact_ratio(part * F.lit(100), whole, places)


def rounded(c: Column | str, places: int = 2) -> Column:
    """Round a decimal half away from zero and widen it to ``decimal(38, places)``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, places).cast(decimal_type(places))


def as_decimal(c: Column | str, places: int = 2) -> Column:
    """Widen an exact decimal to ``decimal(38, places)`` without changing its value."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(decimal_type(places))
