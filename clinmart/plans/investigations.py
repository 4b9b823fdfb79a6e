"""Investigations of the staged data: remaining NPI gaps after the fill, and
employees who do not appear in the cost analysis.

Every query here aggregates first (per provider or per NPI) and only then
ranks, joins or sorts, so the large staged table is scanned once and reduced
map-side; ranked windows run on at most ``k`` rows or on distinct counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinmart.functions import as_double, classify, pct
from clinmart.operators import (
    breakdown,
    list_distinct,
    mean_of_amounts,
    pareto,
    top_k,
    unmatched,
)
from clinmart.plans.quality import _date
from clinmart.plans import sqltext as _q
from clinmart.plans.intermediate import COST_CTE as _COST_CTE
from clinmart.plans.staging import employees_cte as _employees_cte
from clinmart.plans.staging import encounters_cte as _encounters_cte



def _no_npi():
    """Rows whose provider NPI is still missing after the fill."""
    return F.col("provider_npi").isNull()


# --------------------------------------------------------------------------
# NPI gaps (input: staged encounters)
# --------------------------------------------------------------------------


def null_npi_summary(enc: DataFrame) -> DataFrame:
    """Rows, rows still lacking an NPI, rows with one, and the missing share."""
    return enc.agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.count_if(_no_npi()).alias("remaining_null_npi"),
        F.count_if(~_no_npi()).alias("filled_npi_count"),
    ).withColumn("pct_null_remaining", as_double(pct("remaining_null_npi", "total_encounters", 2)))


def null_npi_providers(enc: DataFrame) -> DataFrame:
    """Providers among the rows lacking an NPI.  The filter comes first, so
    ``pct_null`` is always 100."""
    return (
        enc.where(_no_npi())
        .groupBy("provider_name")
        .agg(F.count(F.lit(1)).alias("encounter_count"))
        .select(
            "provider_name",
            "encounter_count",
            F.col("encounter_count").alias("null_npi_count"),
            F.lit(100.0).alias("pct_null"),
            F.lit("No known NPI in source data").alias("reason"),
        )
    )


def _per_provider(enc: DataFrame) -> DataFrame:
    """Rows and NPI gaps per provider name (NULL is one group)."""
    return enc.groupBy("provider_name").agg(
        F.count(F.lit(1)).alias("encounter_count"), F.count_if(_no_npi()).alias("null_npi_count")
    )


def null_npi_verification(enc: DataFrame) -> DataFrame:
    """For each named provider with a gap: all rows, gaps, and the distinct NPIs
    they do carry (sorted, comma-separated)."""
    pairs = enc.groupBy("provider_name", "provider_npi").agg(F.count(F.lit(1)).alias("__n"))
    return (
        pairs.groupBy("provider_name")
        .agg(
            F.sum("__n").alias("total_encounters"),
            F.sum(F.when(_no_npi(), F.col("__n")).otherwise(0)).alias("all_null_encounters"),
            F.count("provider_npi").alias("distinct_npi_values"),
            list_distinct("provider_npi").alias("npi_values"),
        )
        .where(F.col("provider_name").isNotNull() & (F.col("all_null_encounters") > 0))
        .select(
            "provider_name",
            F.col("total_encounters").cast("bigint"),
            F.col("all_null_encounters").cast("bigint"),
            F.col("distinct_npi_values").cast("bigint"),
            "npi_values",
        )
    )


SAMPLE_COLUMNS = [
    "encounter_id",
    "patient_id",
    "provider_name",
    "provider_npi",
    "encounter_date",
    "visit_type",
    "encounter_status",
    "wrvu",
    "charge_amount",
]


def null_npi_sample(enc: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` rows lacking an NPI by provider name and date (NULL
    last); the rest of the key breaks ties."""
    order = [
        F.col("provider_name").asc_nulls_last(),
        F.col("encounter_date").asc_nulls_last(),
        F.col("encounter_id").asc_nulls_last(),
        F.col("patient_id").asc_nulls_last(),
    ]
    return top_k(enc.where(_no_npi()), order, n).select(*SAMPLE_COLUMNS)


def null_npi_impact(enc: DataFrame) -> DataFrame:
    """Missing-NPI share by visit type and, separately, by status, in one scan."""
    b = breakdown(
        enc,
        {"By Visit Type": "visit_type", "By Status": "encounter_status"},
        [F.count(F.lit(1)).alias("total_encounters"), F.count_if(_no_npi()).alias("null_npi_count")],
    )
    return b.withColumn("pct_null", as_double(pct("null_npi_count", "total_encounters", 2)))


def null_npi_finding(enc: DataFrame) -> DataFrame:
    """A one-line finding with fixed advice and the affected and total counts."""
    return enc.agg(
        F.lit("Recommendation for Handling Remaining NULL NPIs").alias("finding"),
        F.lit("Providers with 100% NULL provider_npi cannot be matched to employee dimension").alias("issue"),
        F.lit("Consider excluding these encounters from provider-level metrics").alias("recommendation"),
        F.count_if(_no_npi()).alias("affected_encounters"),
        F.count(F.lit(1)).alias("total_encounters"),
    )


def null_npi_pareto(enc: DataFrame) -> DataFrame:
    """Each provider's share of all remaining gaps and the cumulative share,
    largest contributors first; equal counts share one cumulative value."""
    per = enc.where(_no_npi()).groupBy("provider_name").agg(F.count(F.lit(1)).alias("null_npi_count"))
    total = enc.agg(F.count_if(_no_npi())).scalar()
    with_total = per.withColumn("total_null_npi", total.cast("bigint"))
    out = pareto(with_total, "null_npi_count", F.col("total_null_npi"), 2)
    return out.select(
        "provider_name",
        "null_npi_count",
        "total_null_npi",
        as_double(pct("null_npi_count", "total_null_npi", 2)).alias("pct_of_total_null"),
        as_double(F.col("cumulative_pct")).alias("cumulative_pct"),
    )


def null_npi_rollup(enc: DataFrame) -> DataFrame:
    """One row: providers with gaps, total gaps, summed per-provider gap rates
    and the gap share of all rows."""
    per = _per_provider(enc).withColumn("__pct", pct("null_npi_count", "encounter_count", 2))
    kept = F.col("null_npi_count") > 0
    agg = per.agg(
        F.count_distinct(F.when(kept, F.col("provider_name"))).alias("num_providers_with_null"),
        F.sum(F.when(kept, F.col("null_npi_count")).otherwise(0)).cast("bigint").alias("total_null_npi"),
        F.round(F.sum(F.when(kept, F.col("__pct"))), 2).alias("__sum_pct"),
        F.sum("encounter_count").alias("__rows"),
    )
    return agg.select(
        "num_providers_with_null",
        "total_null_npi",
        as_double("__sum_pct").alias("sum_of_pct_null"),
        as_double(pct("total_null_npi", "__rows", 2)).alias("pct_of_all_encounters"),
    )


def null_npi_top_providers(enc: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` providers with the most gaps, with their own gap rate and share
    of all gaps; equal counts are ordered by name."""
    per = _per_provider(enc).where(F.col("null_npi_count") > 0)
    total = enc.agg(F.count_if(_no_npi())).scalar()
    order = [F.col("null_npi_count").desc(), F.col("provider_name").asc_nulls_last()]
    top = top_k(per, order, k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "provider_name",
        "encounter_count",
        "null_npi_count",
        as_double(pct("null_npi_count", "encounter_count", 2)).alias("pct_null_for_provider"),
        as_double(pct("null_npi_count", total, 2)).alias("pct_of_total_null_npi"),
    )


# --------------------------------------------------------------------------
# Employees missing from the cost analysis
# --------------------------------------------------------------------------

REASON_ORDER = [
    ("ADMIN", "ADMINISTRATIVE"),
    ("MANAGER", "MANAGER"),
    ("DIRECTOR", "DIRECTOR"),
    ("PHYSICIAN", "PHYSICIAN"),
]


def likely_reason(as_of=None):
    """First match wins: terminated; hired within 3 months of ``as_of``; then
    role words in the upper-cased title; otherwise OTHER."""
    today = _date(as_of)
    title = F.upper(F.col("job_title"))
    rules = [
        (F.col("termination_date").isNotNull(), "TERMINATED"),
        (F.col("hire_date") > F.add_months(today, -3), "NEW HIRE (<3 months)"),
    ] + [(title.contains(word), label) for word, label in REASON_ORDER]
    return classify(rules, "OTHER")


def unmatched_employees_base(emp: DataFrame, cost: DataFrame) -> DataFrame:
    """Staged employees whose key is absent from the cost analysis."""
    return unmatched(emp, cost, "employee_key")


def unmatched_employees(emp: DataFrame, cost: DataFrame, as_of=None) -> DataFrame:
    return unmatched_employees_base(emp, cost).select(
        "employee_key",
        "full_name",
        "job_title",
        "worker_type",
        "department",
        "fte",
        "annual_salary",
        "hire_date",
        "termination_date",
        likely_reason(as_of).alias("likely_reason"),
    )


def unmatched_by_reason(emp: DataFrame, cost: DataFrame, as_of=None) -> DataFrame:
    """Head count, total salary and mean FTE per likely reason."""
    u = unmatched_employees(emp, cost, as_of)
    return u.groupBy(F.col("likely_reason").alias("category")).agg(
        F.count_distinct("employee_key").alias("employee_count"),
        F.sum("annual_salary").cast("decimal(38,0)").alias("total_salary"),
        as_double(mean_of_amounts("fte", 2)).alias("avg_fte"),
    )


def unmatched_with_encounters(emp: DataFrame, cost: DataFrame, enc: DataFrame) -> DataFrame:
    """Unmatched employees with staged encounters under their NPI (any status).

    Encounters are reduced to one row per NPI before the join; the NULL-NPI
    count is 0 by construction, as the join needs an NPI.
    """
    per_npi = (
        enc.where(F.col("provider_npi").isNotNull())
        .groupBy("provider_npi")
        .agg(F.count_distinct("encounter_id").alias("total_encounters"), F.count(F.lit(1)).alias("npi_filled_count"))
    )
    u = unmatched_employees_base(emp, cost)
    j = u.join(per_npi, u["npi"] == per_npi["provider_npi"], "inner")
    return j.select(
        "employee_key",
        "full_name",
        "department",
        "total_encounters",
        F.lit(0).cast("bigint").alias("null_npi_count"),
        "npi_filled_count",
    )


def unmatched_tenure(emp: DataFrame, cost: DataFrame, as_of=None) -> DataFrame:
    """Days from hire to ``as_of`` (even for leavers) and from hire to termination."""
    today = _date(as_of)
    u = unmatched_employees_base(emp, cost)
    return u.select(
        "employee_key",
        "full_name",
        "hire_date",
        "termination_date",
        F.datediff(today, F.col("hire_date")).alias("days_employed"),
        F.datediff(F.col("termination_date"), F.col("hire_date")).alias("employment_duration_days"),
        "department",
        "job_title",
        "annual_salary",
        "fte",
    )


def coverage_gap(emp: DataFrame, cost: DataFrame) -> DataFrame:
    """Staff, staff covered by the cost analysis, the gap and its percentage."""
    covered = cost.agg(F.count_distinct("employee_key")).scalar()
    base = emp.agg(F.count_distinct("employee_key").alias("total_employees")).withColumn(
        "employees_with_encounters", covered
    )
    gap = F.col("total_employees") - F.col("employees_with_encounters")
    return base.select(
        "total_employees",
        "employees_with_encounters",
        gap.alias("no_encounter_gap"),
        as_double(pct(gap, "total_employees", 1)).alias("pct_no_encounter"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables)
# --------------------------------------------------------------------------


_ENC = "WITH" + _encounters_cte()

NULL_NPI_SUMMARY_SQL = _ENC + f"""
SELECT count(*) AS total_encounters, count(*) FILTER (WHERE provider_npi IS NULL) AS remaining_null_npi,
       count(provider_npi) AS filled_npi_count,
       {_q.ratio("count(*) FILTER (WHERE provider_npi IS NULL) * 100", "count(*)", 2)} AS pct_null_remaining
FROM stage_encounters"""

NULL_NPI_PROVIDERS_SQL = _ENC + """
SELECT provider_name, count(*) AS encounter_count, count(*) AS null_npi_count, 100.0 AS pct_null,
       'No known NPI in source data' AS reason
FROM stage_encounters WHERE provider_npi IS NULL GROUP BY provider_name"""

NULL_NPI_IMPACT_SQL = _ENC + f"""
SELECT 'By Visit Type' AS dimension, visit_type AS dimension_value, count(*) AS total_encounters,
       count(*) FILTER (WHERE provider_npi IS NULL) AS null_npi_count,
       {_q.ratio("count(*) FILTER (WHERE provider_npi IS NULL) * 100", "count(*)", 2)} AS pct_null
FROM stage_encounters GROUP BY visit_type
UNION ALL
SELECT 'By Status', encounter_status, count(*), count(*) FILTER (WHERE provider_npi IS NULL),
       {_q.ratio("count(*) FILTER (WHERE provider_npi IS NULL) * 100", "count(*)", 2)}
FROM stage_encounters GROUP BY encounter_status"""

COVERAGE_GAP_SQL = "WITH" + _employees_cte() + "," + _encounters_cte() + "," + _COST_CTE + f""",
t AS (SELECT (SELECT count(DISTINCT employee_key) FROM stage_employees) AS total_employees,
             (SELECT count(DISTINCT employee_key) FROM employee_cost_per_wrvu) AS employees_with_encounters)
SELECT total_employees, employees_with_encounters, total_employees - employees_with_encounters AS no_encounter_gap,
       {_q.ratio("(total_employees - employees_with_encounters) * 100", "total_employees", 1)} AS pct_no_encounter
FROM t"""
