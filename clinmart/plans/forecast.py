"""Forecasts of monthly completed visits, for capacity planning.

Several simple methods forecast the last months of the history from the months before
them, separately for each visit type. The one that came nearest is used from then on.
The plain average is among them, so a type never gets a method that did worse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR = 12
#: How many months the methods look back at most.
HISTORY = 2 * YEAR
BACKTEST = 3


def _mean(values: Column, n: int) -> Column:
    """The mean of the last n months."""
    return F.aggregate(F.slice(values, -n, n), F.lit(0.0), lambda total, v: total + v) / n


def _same_month(values: Column, ahead: Column) -> Column:
    """The latest known value of the month that lies ``ahead`` (from 0) after the history."""
    return F.get(values, F.lit(HISTORY - YEAR) + ahead % YEAR)


def _growth(values: Column) -> Column:
    """The last year over the year before; 1 if that had no visits."""
    before = _mean(F.slice(values, 1, YEAR), YEAR)
    return F.when(before > 0, _mean(values, YEAR) / before).otherwise(1.0)


#: Forecasts from HISTORY monthly values for a month ``ahead`` of them. The plain average comes first and wins ties.
METHODS: dict[str, Callable[[Column, Column], Column]] = {
    "average": lambda values, ahead: _mean(values, YEAR),
    "recent": lambda values, ahead: _mean(values, 3),
    "half year": lambda values, ahead: _mean(values, 6),
    "last year": _same_month,
    "last year with growth": lambda values, ahead: _same_month(values, ahead) * _growth(values),
}


def forecast_monthly_visits(trend: DataFrame, as_of: str | dt.date, horizon: int = 3) -> DataFrame:
    """Expected visits per visit type for ``horizon`` months from ``as_of`` (the first day of a month) on.

    ``trend`` has encounter_month, visit_type and completed_visits; months without a
    row had no visits, and rows from ``as_of`` on are not looked at. ``backtest_error``
    is the mean absolute error of the chosen method over the last three months of the
    history, ``baseline_error`` that of the plain average of twelve months.
    """
    start = F.lit(str(as_of)).cast("date")
    months = F.transform(
        F.sequence(F.lit(-HISTORY - BACKTEST), F.lit(-1)),
        lambda k: F.coalesce(F.try_element_at("visits", F.add_months(start, k)), F.lit(0)).cast("double"),
    )
    by_type = (
        trend.where(F.col("encounter_month") < start)
        .groupBy("visit_type")
        .agg(F.map_from_entries(F.collect_list(F.struct("encounter_month", "completed_visits"))).alias("visits"))
        .select("visit_type", months.alias("months"))
        .select("visit_type", F.slice("months", 1, HISTORY).alias("before"), F.slice("months", -HISTORY, HISTORY).alias("latest"),
                F.slice("months", -BACKTEST, BACKTEST).alias("actual"))
    )

    def error(method: Callable[[Column, Column], Column]) -> Column:
        missed = F.transform("actual", lambda v, i: F.abs(v - method(F.col("before"), i)))
        return _mean(missed, BACKTEST)

    tried = by_type.select("*", F.array(*[error(m) for m in METHODS.values()]).alias("errors"))
    chosen = (F.array_position("errors", F.array_min("errors")) - 1).cast("int")
    future = tried.withColumn("chosen", chosen).select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("ahead"))
    expected = F.get(F.array(*[m(F.col("latest"), F.col("ahead")) for m in METHODS.values()]), F.col("chosen"))
    return future.select(
        "visit_type",
        F.add_months(start, F.col("ahead")).alias("forecast_month"),
        expected.alias("forecast_visits"),
        F.array_min("errors").alias("backtest_error"),
        F.get("errors", F.lit(0)).alias("baseline_error"),
    )
