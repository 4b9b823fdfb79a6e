"""Exact, half-away-from-zero rounding on decimals.

Measures are fixed-point (decimal(18,2)); ratios, means and percentages are
computed in decimal arithmetic and rounded there, and only the final output
is cast to double.  Rounding doubles instead would make results depend on the
binary representation of values such as 1.005.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _as_decimal(c: Column) -> Column:
    # Integers and 2-place decimals fit decimal(28,2) for every realistic sum;
    # the narrow type leaves Spark room for 12+ fractional digits in a
    # division, so the final rounding sees the exact quotient.
    return c.cast("decimal(28,4)")


def round_half_up(col: Column | str, digits: int) -> Column:
    """Round a decimal (or integer) half away from zero."""
    return F.round(_c(col), digits)


def div_round(num: Column | str, den: Column | str, digits: int) -> Column:
    """``round(num / den, digits)`` in decimal arithmetic; NULL when either
    operand is NULL or the divisor is 0."""
    n, d = _as_decimal(_c(num)), _as_decimal(_c(den))
    return F.round(F.try_divide(n, d), digits)


def pct(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL on a zero divisor."""
    return div_round(_as_decimal(_c(num)) * F.lit(100), den, digits)


def pct_variance(value: Column | str, base: Column | str, digits: int = 2) -> Column:
    """``100 * (value - base) / base`` rounded; NULL if either is NULL or base is 0."""
    v, b = _as_decimal(_c(value)), _as_decimal(_c(base))
    return div_round((v - b) * F.lit(100), b, digits)


def to_cents(col: Column | str) -> Column:
    """A 2-place amount as a whole number of hundredths (bigint)."""
    return (_c(col).cast("decimal(28,2)") * F.lit(100)).cast("bigint")


def from_cents(col: Column | str) -> Column:
    """Hundredths (possibly fractional, e.g. an interpolated median) back to a
    2-place decimal, rounding half away from zero on the whole hundredth."""
    return F.round(_c(col).cast("decimal(38,4)"), 0) / F.lit(100)


def as_double(col: Column | str) -> Column:
    return _c(col).cast("double")
