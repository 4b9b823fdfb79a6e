"""Reports over the marts and the monthly volume table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.functions import as_double, compensation_level, div_round, pct
from clinmart.functions.labels import ABOVE_AVERAGE, BELOW_AVERAGE
from clinmart.operators import (
    mean_of_amounts,
    median_of_amounts,
    percentile_of_amounts,
    period_growth,
    top_k_per_group,
)
from clinmart.plans import sqltext as _q
from clinmart.plans.marts import VOLUME_BASE as _VOLUME_BASE

# --------------------------------------------------------------------------
# Volume (input: encounter_volume_trend or monthly_encounter_volume)
# --------------------------------------------------------------------------


def volume_by_visit_type(trend: DataFrame) -> DataFrame:
    """Completed visits per type over the whole period, the mean of the monthly
    mean wRVU (each month weighs the same) and months covered."""
    return trend.groupBy("visit_type").agg(
        F.sum("completed_visits").cast("bigint").alias("annual_visits"),
        as_double(mean_of_amounts("avg_wrvu_per_encounter", 2)).alias("avg_wrvu"),
        F.count_distinct("encounter_month").alias("months_of_data"),
    )


def monthly_growth(trend: DataFrame) -> DataFrame:
    """Growth of completed visits on the previous month present for the type,
    at one place; NULL for the first month or a zero base."""
    g = period_growth(
        trend.select("encounter_month", "visit_type", "completed_visits"),
        ["visit_type"],
        "encounter_month",
        "completed_visits",
        "prev_month",
    )
    change = (F.col("completed_visits") - F.col("prev_month")).cast("decimal(28,4)") * F.lit(100)
    return g.withColumn("pct_growth", as_double(div_round(change, "prev_month", 1)))


def cancellation_rates(monthly: DataFrame) -> DataFrame:
    """Per visit type: completed, cancelled and no-show counts, the total over
    every status (others and NULL included) and two rates at one place."""

    def count_of(status: str):
        return F.sum(F.when(F.col("encounter_status") == status, F.col("encounter_count")).otherwise(0))

    g = monthly.groupBy("visit_type").agg(
        count_of("COMPLETED").cast("bigint").alias("completed"),
        count_of("CANCELLED").cast("bigint").alias("cancelled"),
        count_of("NO-SHOW").cast("bigint").alias("no_show"),
        F.sum("encounter_count").cast("bigint").alias("total"),
    )
    return g.select(
        "*",
        as_double(pct("cancelled", "total", 1)).alias("pct_cancelled"),
        as_double(pct("no_show", "total", 1)).alias("pct_no_show"),
    )


def volume_by_type_status(monthly: DataFrame) -> DataFrame:
    """Visits and the unweighted mean of monthly mean wRVU per type and status
    (a NULL status is its own value); the mean is not rounded."""
    g = monthly.groupBy("visit_type", "encounter_status").agg(
        F.sum("encounter_count").cast("bigint").alias("visits"),
        F.sum(F.col("avg_wrvu_per_encounter").cast("decimal(18,2)")).alias("__s"),
        F.count("avg_wrvu_per_encounter").alias("__n"),
    )
    # Exact quotient with 20 fractional digits, then the nearest double.
    mean = F.try_divide(F.col("__s").cast("decimal(38,20)"), F.col("__n").cast("decimal(19,0)"))
    return g.select("visit_type", "encounter_status", "visits", as_double(mean).alias("avg_wrvu"))


def volume_since_month(monthly: DataFrame, from_month="2024-06-01") -> DataFrame:
    """Monthly rows (all statuses) from ``from_month`` onward."""
    start = dt.date.fromisoformat(from_month) if isinstance(from_month, str) else from_month
    return monthly.where(F.col("encounter_month") >= F.lit(start)).select(
        "encounter_month", "visit_type", "encounter_count", "total_wrvu"
    )


def monthly_visit_mix(trend: DataFrame) -> DataFrame:
    """Completed visits and share per type, in rank order within each month."""
    return trend.orderBy("encounter_month", "rank_in_month").select(
        "encounter_month", "visit_type", "completed_visits", "pct_of_month_visits"
    )


# --------------------------------------------------------------------------
# Cost and efficiency (input: employee_cost_per_wrvu or cost_per_wrvu_mart)
# --------------------------------------------------------------------------


def employees_by_efficiency(cost: DataFrame, category: str = ABOVE_AVERAGE) -> DataFrame:
    """Employees in one efficiency category (matched exactly)."""
    return cost.where(F.col("efficiency_category") == category).select(
        "employee_key",
        "full_name",
        "service_line",
        "cost_per_wrvu",
        "service_line_median_cost_per_wrvu",
        "efficiency_category",
    )


def most_efficient_per_service_line(mart: DataFrame, k: int = 10) -> DataFrame:
    """Employees whose cost rank in their service line is within the first ``k``."""
    return top_k_per_group(mart, "cost_efficiency_rank", k).select(
        "employee_key",
        "full_name",
        "service_line",
        "annual_salary",
        "total_wrvu",
        "cost_per_wrvu",
        "efficiency_ratio",
        "cost_efficiency_rank",
    )


def variance_from_median(mart: DataFrame) -> DataFrame:
    """Every employee's cost beside the line median, ordered by line then cost."""
    return mart.orderBy(F.col("service_line").asc_nulls_first(), F.col("cost_per_wrvu").asc_nulls_last()).select(
        "employee_key",
        "full_name",
        "service_line",
        "annual_salary",
        "total_wrvu",
        "cost_per_wrvu",
        "service_line_median_cost_per_wrvu",
        "pct_variance_from_median",
        "efficiency_category",
    )


def service_line_efficiency(mart: DataFrame) -> DataFrame:
    """Per line: head count, median cost, mean output per FTE, and counts of
    above- and below-average employees."""
    return mart.groupBy("service_line").agg(
        F.count_distinct("employee_key").alias("employee_count"),
        as_double(median_of_amounts("cost_per_wrvu")).alias("median_cost_per_wrvu"),
        as_double(mean_of_amounts("wrvu_per_fte")).alias("avg_wrvu_per_fte"),
        F.count_if(F.col("efficiency_category") == ABOVE_AVERAGE).alias("above_avg_count"),
        F.count_if(F.col("efficiency_category") == BELOW_AVERAGE).alias("below_avg_count"),
    )


_COMP_COLUMNS = ["employee_key", "full_name", "service_line", "annual_salary", "total_wrvu", "cost_per_wrvu"]


def over_compensated(mart: DataFrame, min_rank: int = 30) -> DataFrame:
    """Below-average employees ranked beyond ``min_rank`` by cost in their line."""
    return mart.where(
        (F.col("efficiency_category") == BELOW_AVERAGE) & (F.col("cost_efficiency_rank") > min_rank)
    ).select(*_COMP_COLUMNS, "efficiency_category", "cost_efficiency_rank")


def under_compensated(mart: DataFrame, max_rank: int = 5) -> DataFrame:
    """Above-average employees among the ``max_rank`` most productive of their line."""
    return mart.where(
        (F.col("efficiency_category") == ABOVE_AVERAGE) & (F.col("productivity_rank") <= max_rank)
    ).select(*_COMP_COLUMNS, "efficiency_category", "productivity_rank")


def cost_quartile_distribution(mart: DataFrame) -> DataFrame:
    """Head count per service line and cost quartile (a line x quartile grid)."""
    grid = mart.groupBy("service_line").pivot("cost_per_wrvu_quartile", [1, 2, 3, 4]).count()
    return grid.select(
        "service_line", *[F.coalesce(F.col(str(q)), F.lit(0)).cast("bigint").alias(f"quartile_{q}") for q in range(1, 5)]
    )


def executive_summary(trend: DataFrame, mart: DataFrame) -> DataFrame:
    """One row of volume, staff and cost figures.  ``mart_rows`` counts month
    and type pairs, not encounters."""
    staff = mart.agg(
        F.count_distinct("employee_key").alias("total_employees"),
        mean_of_amounts("annual_salary", 0).alias("avg_employee_salary"),
        mean_of_amounts("cost_per_wrvu", 2).alias("avg_cost_per_wrvu"),
    )
    vol = trend.agg(
        F.count(F.lit(1)).alias("mart_rows"),
        F.sum("completed_visits").cast("bigint").alias("completed_visits"),
        F.round(F.sum(F.col("total_wrvu").cast("decimal(18,2)")), 0).alias("__total"),
    )
    return vol.select(
        "mart_rows",
        "completed_visits",
        as_double("__total").alias("total_wrvu"),
        as_double(div_round("__total", "completed_visits", 2)).alias("avg_wrvu_per_encounter"),
        staff.select("total_employees").scalar().alias("total_employees"),
        as_double(staff.select("avg_employee_salary").scalar()).alias("avg_employee_salary"),
        as_double(staff.select("avg_cost_per_wrvu").scalar()).alias("avg_cost_per_wrvu"),
    )


def service_line_productivity(mart: DataFrame) -> DataFrame:
    """Distribution of wRVU per FTE per line, in whole units: median and
    quartiles (interpolated), mean, extremes and sample standard deviation."""
    w = "wrvu_per_fte"
    return mart.groupBy("service_line").agg(
        F.count_distinct("employee_key").alias("employee_count"),
        as_double(percentile_of_amounts(w, 0.5, 0)).alias("median_wrvu_per_fte"),
        as_double(percentile_of_amounts(w, 0.25, 0)).alias("p25_wrvu_per_fte"),
        as_double(percentile_of_amounts(w, 0.75, 0)).alias("p75_wrvu_per_fte"),
        as_double(mean_of_amounts(w, 0)).alias("mean_wrvu_per_fte"),
        as_double(F.round(F.min(F.col(w).cast("decimal(18,2)")), 0)).alias("min_wrvu_per_fte"),
        as_double(F.round(F.max(F.col(w).cast("decimal(18,2)")), 0)).alias("max_wrvu_per_fte"),
        F.round(F.stddev_samp(w), 0).alias("stddev_wrvu_per_fte"),
    )


def compensation_matrix(mart: DataFrame) -> DataFrame:
    """Head count and mean salary, wRVU and cost per line and category."""
    return mart.groupBy("service_line", "efficiency_category").agg(
        F.count_distinct("employee_key").alias("employee_count"),
        as_double(mean_of_amounts("annual_salary", 0)).alias("avg_salary"),
        as_double(mean_of_amounts("total_wrvu", 0)).alias("avg_wrvu"),
        as_double(mean_of_amounts("cost_per_wrvu", 2)).alias("avg_cost_per_wrvu"),
    )


def compensation_vs_output(mart: DataFrame, band: float = 0.10) -> DataFrame:
    """Salary against annual wRVU, labelled against the line median cost with a
    tolerance ``band`` (a fraction)."""
    return mart.select(
        *_COMP_COLUMNS,
        compensation_level(F.col("cost_per_wrvu"), F.col("service_line_median_cost_per_wrvu"), band).alias(
            "compensation_level"
        ),
    )


# --------------------------------------------------------------------------
# Salary distribution (input: stage_employees)
# --------------------------------------------------------------------------


def approx_salary_percentiles(employees: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of annual salary per department.

    Each value is a salary of that department whose rank is within
    ``n / accuracy`` of the exact one (Spark's quantile sketch, merged
    map-side, so a department of any size costs a bounded buffer).  The
    default bound is well inside 1% of ``n``.
    """
    s = F.col("annual_salary")
    g = employees.groupBy("department").agg(
        F.count(s).alias("n_salaries"),
        F.percentile_approx(s, [0.25, 0.5, 0.75], accuracy).alias("__q"),
    )
    return g.select(
        "department",
        "n_salaries",
        *[F.col("__q")[i].cast("decimal(18,0)").alias(name) for i, name in enumerate(["salary_p25", "salary_p50", "salary_p75"])],
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables)
# --------------------------------------------------------------------------


CANCELLATION_RATES_SQL = _VOLUME_BASE + f""",
c AS (
    SELECT visit_type,
           CAST(sum(encounter_count) FILTER (WHERE encounter_status = 'COMPLETED') AS BIGINT) AS completed,
           CAST(coalesce(sum(encounter_count) FILTER (WHERE encounter_status = 'CANCELLED'), 0) AS BIGINT) AS cancelled,
           CAST(coalesce(sum(encounter_count) FILTER (WHERE encounter_status = 'NO-SHOW'), 0) AS BIGINT) AS no_show,
           CAST(sum(encounter_count) AS BIGINT) AS total
    FROM monthly_encounter_volume GROUP BY visit_type)
SELECT visit_type, coalesce(completed, 0) AS completed, cancelled, no_show, total,
       {_q.ratio('cancelled * 100', 'total', 1)} AS pct_cancelled, {_q.ratio('no_show * 100', 'total', 1)} AS pct_no_show
FROM c"""

VOLUME_BY_VISIT_TYPE_SQL = _VOLUME_BASE + f"""
SELECT visit_type, CAST(sum(completed_visits) AS BIGINT) AS annual_visits,
       {_q.hundredths_to_double(_q.rdiv('sum(CAST(round(avg_wrvu_per_encounter * 100) AS HUGEINT))',
                                        'count(avg_wrvu_per_encounter)'))} AS avg_wrvu,
       count(DISTINCT encounter_month) AS months_of_data
FROM encounter_volume_trend GROUP BY visit_type"""

MONTHLY_GROWTH_SQL = _VOLUME_BASE + f""",
g AS (
    SELECT encounter_month, visit_type, completed_visits,
           lag(completed_visits) OVER (PARTITION BY visit_type ORDER BY encounter_month) AS prev_month
    FROM encounter_volume_trend)
SELECT encounter_month, visit_type, completed_visits, prev_month,
       {_q.ratio('(completed_visits - prev_month) * 100', 'prev_month', 1)} AS pct_growth
FROM g"""
