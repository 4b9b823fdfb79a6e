"""Parsing of money text and identifiers, and clamping of measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign and at least one digit, nothing else.
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_currency(col: Column | str, scale: int = 0, precision: int = 18) -> Column:
    """Money text to a decimal: every ``$`` and ``,`` is deleted, outer spaces
    are ignored, and the number is rounded half away from zero to ``scale``
    places.  Unreadable text (``TBD``, ``N/A``, empty) gives NULL."""
    cleaned = F.trim(F.translate(_c(col), "$,", ""))
    return cleaned.try_cast(f"decimal({precision},{scale})")


def normalize_identifier(col: Column | str) -> Column:
    """Normalised provider identifier: delete every space and dot, read the
    rest as a whole number and write it back without leading zeros.  NULL when
    the text is empty or not a whole number.

    Dots are deleted before anything else, so ``1234567890.0`` becomes the
    11-digit ``12345678900``; :func:`normalize_identifier_strict` is the
    corrected variant.
    """
    s = F.translate(_c(col), " .", "")
    return F.when(s.rlike(WHOLE_NUMBER), s.try_cast("decimal(38,0)").cast("string"))


def normalize_identifier_strict(col: Column | str) -> Column:
    """Like :func:`normalize_identifier`, but first trims outer spaces and
    removes one trailing ``.0``, so ``1234567890.0`` stays ``1234567890``."""
    s = F.regexp_replace(F.trim(_c(col)), r"\.0\z", "")
    return normalize_identifier(s)


def clamp_non_negative(col: Column | str) -> Column:
    """NULL or negative becomes 0; other values pass through unchanged."""
    c = _c(col)
    return F.when(c.isNull() | (c < 0), F.lit(0)).otherwise(c)
