"""Data-quality check kinds and a runner that evaluates many checks in one scan.

A check is a name, an aggregate Column giving its issue count, and an
aggregate Column giving its ``expected`` text.  :func:`run_checks` folds every
check on one table into a single global aggregate and unpacks it into rows of
``(check_name, issue_count, expected)`` -- one pass over the table however
many checks there are.  Only repeated keys are counted in a pass of their own,
which shuffles nothing but the key.  A predicate that evaluates to NULL is never
a violation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

CHECK_COLUMNS = ["check_name", "issue_count", "expected"]


@dataclass(frozen=True)
class Check:
    name: str
    issues: Column
    expected: Column
    #: The issues are those of this column's values, grouped with their number ``n``.
    per_value_of: str | None = None


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text_of(value: Column, scale: int = 2) -> Column:
    """A number as plain text with a fixed number of places (never exponent form)."""
    return value.cast(f"decimal(38,{scale})").cast("string")


def count_where(pred: Column) -> Column:
    return F.count_if(pred)


def not_null(name: str, col: str, expected: str | None = None) -> Check:
    return Check(name, count_where(F.col(col).isNull()), F.lit(expected or f"0 rows with NULL {col}"))


def not_blank(name: str, col: str, expected: str | None = None) -> Check:
    return Check(
        name,
        count_where(F.coalesce(F.col(col), F.lit("")) == ""),
        F.lit(expected or f"0 rows with NULL or empty {col}"),
    )


def unique(name: str, col: str, expected: str | None = None) -> Check:
    """Rows minus distinct non-NULL values: NULL keys count as excess."""
    return Check(
        name,
        F.coalesce(F.sum("n") - F.count(F.col(col)), F.lit(0)),
        F.lit(expected or f"0 duplicate values of {col}"),
        per_value_of=col,
    )


def violations(name: str, pred: Column, expected: str) -> Check:
    """Rows where ``pred`` is true (range, order, date-window and formula checks)."""
    return Check(name, count_where(pred), F.lit(expected))


def trimmed(name: str, col: str) -> Check:
    c = F.col(col)
    return Check(name, count_where(c != F.trim(c)), F.lit(f"0 values of {col} with outer spaces"))


def accepted(name: str, col: str, values: Sequence[str | int]) -> Check:
    listed = ", ".join(str(v) for v in values)
    return Check(name, count_where(~F.col(col).isin(list(values))), F.lit(f"0 values of {col} outside: {listed}"))


def info(name: str, expected: Column) -> Check:
    """Informational row: issue count 0, the content in ``expected``."""
    return Check(name, F.lit(0), expected)


def row_count(name: str) -> Check:
    """Informational row carrying the number of rows as its issue count."""
    return Check(name, F.count(F.lit(1)), F.lit("row count of the table"))


def labelled(pairs: Sequence[tuple[str, Column]]) -> Column:
    """``label1=value1 label2=value2 ...``; NULL if any value is NULL."""
    parts: list[Column] = []
    for i, (label, value) in enumerate(pairs):
        parts.append(F.lit(("" if i == 0 else " ") + label + "="))
        parts.append(value)
    return F.concat(*parts)


def type_check(name: str, df: DataFrame, col: str, allow: str) -> Check:
    """0 when ``col`` has an allowed type (``"numeric"``: fixed-point or
    floating; ``"decimal"``: fixed-point only), else 1.  Read from the schema."""
    dtype = df.schema[col].dataType
    ok = isinstance(dtype, DecimalType) if allow == "decimal" else isinstance(dtype, NumericType)
    return Check(name, F.lit(0 if ok else 1), F.lit(f"{col} is {dtype.simpleString()}; expected {allow}"))


def _result(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    packed = F.array(
        *[
            F.struct(
                F.lit(c.name).alias("check_name"),
                c.issues.cast("bigint").alias("issue_count"),
                c.expected.cast("string").alias("expected"),
            )
            for c in checks
        ]
    )
    return df.agg(packed.alias("__checks")).select(F.inline("__checks"))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` over ``df``, which is read once, and once more for each
    key tested for repeats; one row per check.  Empty input still gives every row
    (counts 0)."""
    together = [c for c in checks if not c.per_value_of]
    parts = [_result(df, together)] if together else []
    parts += [_result(df.groupBy(c.per_value_of).agg(F.count("*").alias("n")), [c]) for c in checks if c.per_value_of]
    return reduce(DataFrame.unionByName, parts)


def from_rows(df: DataFrame, name: str, issues: Column, expected: str) -> DataFrame:
    """A check whose count comes from an already grouped table (e.g. months
    whose shares do not add up), as one check row."""
    return df.agg(
        F.lit(name).alias("check_name"), issues.cast("bigint").alias("issue_count"), F.lit(expected).alias("expected")
    )
