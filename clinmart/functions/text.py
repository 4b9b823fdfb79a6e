"""Text cleaning helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing space characters (U+0020 only).

    Tabs, inner spaces and case are kept, and empty text stays empty.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col)


def standardize_text(col: Column | str, case: str | None = None) -> Column:
    """Trim outer spaces, then optionally change case.

    ``case`` is ``"upper"``, ``"lower"`` or ``"title"``; any other value only
    trims.  Title case follows :func:`display_title_case`.
    """
    trimmed = trim_spaces(col)
    if case == "upper":
        return F.upper(trimmed)
    if case == "lower":
        return F.lower(trimmed)
    if case == "title":
        return display_title_case(trimmed)
    return trimmed


def display_title_case(col: Column | str) -> Column:
    """Title-case text: a letter is upper-case when it is the first character
    or follows a character that is neither a letter nor a digit, and
    lower-case otherwise.  Digits and punctuation are kept.

    Spark's ``initcap`` only starts words after spaces (``Follow-up``), so the
    word starts are found with a regular expression instead: every run of
    letters and digits is one word, and its first character is upper-cased.
    """
    c = F.col(col) if isinstance(col, str) else col
    lowered = F.lower(c)
    # Mark each word start with a NUL, upper-case the character after it, drop
    # the marks.  Spark's regexp_replace has no case-changing replacement, so
    # the split is done on word boundaries and each part is capitalised.
    parts = F.split(F.regexp_replace(lowered, r"(?<![\p{L}\p{N}])([\p{L}\p{N}])", "\u0000$1"), "\u0000")
    capitalised = F.transform(
        parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capitalised, ""))
