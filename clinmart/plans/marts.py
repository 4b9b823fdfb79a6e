"""Marts.

* :func:`encounter_volume_trend` -- completed visits per month and visit
  type, with share of the month, running count by type and rank in the month.
* :func:`cost_per_wrvu_mart` -- the employee cost table with quartiles and
  ranks inside each service line and variance from the line's median cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.functions import as_double, pct_variance
from clinmart.operators import bucket_from_rank, rank_in_groups, rank_within, share_of_group
from clinmart.plans import sqltext as q
from clinmart.plans.intermediate import COST_CTE, MONTHLY_VOLUME_CTE
from clinmart.plans.staging import employees_cte, encounters_cte

VOLUME_TREND_CLUSTER = ["encounter_month", "visit_type"]
COST_MART_CLUSTER = ["service_line", "cost_efficiency_rank"]


def encounter_volume_trend(monthly: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Completed rows of the monthly volume table, one per (month, type).

    The filter comes first, so share and rank cover completed visits only.
    Equal counts take their ranks in visit-type order.  The windows run over
    months x types rows, never over encounters.  A table with several versions
    of the monthly volume, told apart by the columns ``per``, gives a trend for each.
    """
    done = monthly.where(F.col("encounter_status") == "COMPLETED").select(
        *per,
        "encounter_month",
        "visit_type",
        F.col("encounter_count").alias("completed_visits"),
        "total_wrvu",
        "avg_wrvu_per_encounter",
        F.col("cumulative_completed_count").alias("cumulative_visits_by_type"),
    )
    return done.select(
        *per,
        "encounter_month",
        "visit_type",
        "completed_visits",
        "total_wrvu",
        "avg_wrvu_per_encounter",
        as_double(share_of_group("completed_visits", [*per, "encounter_month"], 2)).alias("pct_of_month_visits"),
        "cumulative_visits_by_type",
        rank_within(
            [*per, "encounter_month"], [F.col("completed_visits").desc(), F.col("visit_type").asc_nulls_last()]
        ).alias("rank_in_month"),
    )


def cost_per_wrvu_mart(cost: DataFrame) -> DataFrame:
    """Adds, per service line (NULL lines form one group), quartiles and ranks
    by cost per wRVU ascending (NULL last) and by wRVU per FTE descending (NULL
    first) -- so 1 is best in all four -- and the percentage variance of cost
    from the line median.  Ties are broken by employee key.
    """
    by_cost = [F.col("cost_per_wrvu").asc_nulls_last(), F.col("employee_key").asc()]
    by_output = [F.col("wrvu_per_fte").desc_nulls_first(), F.col("employee_key").asc()]
    ranked = rank_in_groups(cost, ["service_line"], by_cost, "cost_efficiency_rank", "__size")
    ranked = rank_in_groups(ranked.drop("__size"), ["service_line"], by_output, "productivity_rank", "__size")
    return ranked.select(
        *cost.columns,
        bucket_from_rank(F.col("cost_efficiency_rank"), F.col("__size")).alias("cost_per_wrvu_quartile"),
        bucket_from_rank(F.col("productivity_rank"), F.col("__size")).alias("wrvu_per_fte_quartile"),
        "cost_efficiency_rank",
        "productivity_rank",
        as_double(pct_variance("cost_per_wrvu", "service_line_median_cost_per_wrvu", 2)).alias(
            "pct_variance_from_median"
        ),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

VOLUME_TREND_CTE = f"""
vt_base AS (
    SELECT encounter_month, visit_type, encounter_count AS completed_visits, total_wrvu, avg_wrvu_per_encounter,
           cumulative_completed_count AS cumulative_visits_by_type,
           sum(encounter_count) OVER (PARTITION BY encounter_month) AS month_total
    FROM monthly_encounter_volume WHERE encounter_status = 'COMPLETED'),
encounter_volume_trend AS (
    SELECT encounter_month, visit_type, completed_visits, total_wrvu, avg_wrvu_per_encounter,
           {q.ratio('completed_visits * 100', 'month_total', 2)} AS pct_of_month_visits,
           cumulative_visits_by_type,
           CAST(row_number() OVER (PARTITION BY encounter_month
                ORDER BY completed_visits DESC, visit_type ASC NULLS LAST) AS INTEGER) AS rank_in_month
    FROM vt_base)"""

COST_MART_CTE = f"""
cost_per_wrvu_mart AS (
    SELECT * EXCLUDE (cost_c, wpf_c, med_cost_c),
           CAST(ntile(4) OVER (PARTITION BY service_line ORDER BY cost_c ASC NULLS LAST, employee_key) AS INTEGER)
               AS cost_per_wrvu_quartile,
           CAST(ntile(4) OVER (PARTITION BY service_line ORDER BY wpf_c DESC NULLS FIRST, employee_key) AS INTEGER)
               AS wrvu_per_fte_quartile,
           CAST(row_number() OVER (PARTITION BY service_line ORDER BY cost_c ASC NULLS LAST, employee_key)
               AS INTEGER) AS cost_efficiency_rank,
           CAST(row_number() OVER (PARTITION BY service_line ORDER BY wpf_c DESC NULLS FIRST, employee_key)
               AS INTEGER) AS productivity_rank,
           {q.hundredths_to_double(q.rdiv('(cost_c - med_cost_c) * 10000', 'med_cost_c'))} AS pct_variance_from_median
    FROM employee_cost_per_wrvu)"""

VOLUME_BASE = "WITH" + encounters_cte() + "," + MONTHLY_VOLUME_CTE + "," + VOLUME_TREND_CTE
ENCOUNTER_VOLUME_TREND_SQL = VOLUME_BASE + "\nSELECT * FROM encounter_volume_trend"

COST_MART_BASE = "WITH" + employees_cte() + "," + encounters_cte() + "," + COST_CTE + "," + COST_MART_CTE
COST_PER_WRVU_MART_SQL = COST_MART_BASE + "\nSELECT * FROM cost_per_wrvu_mart"
