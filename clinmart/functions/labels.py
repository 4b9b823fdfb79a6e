"""Rule-based labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Efficiency labels: lower cost per wRVU than the benchmark is better.
ABOVE_AVERAGE = "Above Average"
AT_AVERAGE = "At Average"
BELOW_AVERAGE = "Below Average"
EFFICIENCY_CATEGORIES = (ABOVE_AVERAGE, AT_AVERAGE, BELOW_AVERAGE)


def versus_benchmark(value: Column, benchmark: Column) -> Column:
    """``Above Average`` when the value (a cost) is below the benchmark,
    ``Below Average`` when above, otherwise ``At Average`` -- NULLs included."""
    return (
        F.when(value < benchmark, F.lit(ABOVE_AVERAGE))
        .when(value > benchmark, F.lit(BELOW_AVERAGE))
        .otherwise(F.lit(AT_AVERAGE))
    )


def classify(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """First matching rule wins; rows matching none get ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def compensation_level(cost: Column, median: Column, band: float = 0.10) -> Column:
    """Cost per wRVU against the service-line median with a tolerance band:
    more than ``band`` above is over-compensated, more than ``band`` below is
    under-compensated; NULL when cost or median is NULL."""
    b = F.lit(str(band)).cast("decimal(10,6)")
    cost_d = cost.cast("decimal(28,4)")
    med_d = median.cast("decimal(28,4)")
    return (
        F.when(cost.isNull() | median.isNull(), F.lit(None).cast("string"))
        .when(cost_d > med_d * (F.lit(1) + b), F.lit("Over-Compensated"))
        .when(cost_d < med_d * (F.lit(1) - b), F.lit("Under-Compensated"))
        .otherwise(F.lit("Appropriately Compensated"))
    )
