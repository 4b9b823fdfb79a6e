"""Intermediate models.

* :func:`monthly_encounter_volume` -- encounter count and wRVU per month,
  visit type and status, with a running count of completed visits per type.
* :func:`employee_cost_per_wrvu` -- per employee with completed encounters:
  wRVU output, output per FTE and salary cost per wRVU against service-line
  peers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.functions import as_double, div_round, from_cents, to_cents, versus_benchmark
from clinmart.operators import mean_of_amounts, percentiles_in_groups, period_rollup, running_total
from clinmart.plans import sqltext as q
from clinmart.plans.staging import employees_cte, encounters_cte
from clinmart.sources.sinks import store_layer

COMPLETED = "COMPLETED"


def monthly_encounter_volume(encounters: DataFrame) -> DataFrame:
    """One row per (encounter_month, visit_type, encounter_status) over staged
    encounters with a date and a type; a NULL status is its own group.

    ``cumulative_completed_count`` counts completed visits of the type in this
    and all earlier months: equal on every status row of a month, never reset.
    The running sum runs on the aggregate (months x types x statuses), never on
    encounter rows.
    """
    rolled = period_rollup(
        encounters.where(F.col("encounter_date").isNotNull() & F.col("visit_type").isNotNull()),
        "encounter_date",
        ["visit_type", "encounter_status"],
        [
            F.count(F.lit(1)).alias("encounter_count"),
            F.sum("wrvu").alias("__wrvu"),
            F.count_if(F.col("encounter_status") == COMPLETED).alias("__completed"),
        ],
        period_name="encounter_month",
    )
    return rolled.select(
        "encounter_month",
        "visit_type",
        "encounter_status",
        "encounter_count",
        as_double(F.round("__wrvu", 2)).alias("total_wrvu"),
        as_double(div_round("__wrvu", "encounter_count", 2)).alias("avg_wrvu_per_encounter"),
        running_total(F.col("__completed"), ["visit_type"], "encounter_month")
        .cast("bigint")
        .alias("cumulative_completed_count"),
    )


def employee_output(employees: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per employee with at least one completed encounter under their NPI:
    completed encounters, unrounded wRVU sum ``S`` and the rounded
    ``total_wrvu``, ``wrvu_per_fte`` and ``cost_per_wrvu`` (as 2-place
    decimals).  Employees sharing an NPI each get full credit.

    Encounters are aggregated per NPI before the join (each employee carries
    one NPI, so the result is the same as joining first), which turns the
    large side into one row per NPI and absorbs any hot provider map-side.
    """
    per_npi = (
        encounters.where((F.col("encounter_status") == COMPLETED) & F.col("provider_npi").isNotNull())
        .groupBy("provider_npi")
        .agg(
            F.count_distinct("encounter_key").alias("completed_encounters"),
            F.sum("wrvu").alias("__S"),
        )
    )
    emp = employees.where(F.col("npi").isNotNull())
    joined = emp.join(per_npi, emp["npi"] == per_npi["provider_npi"], "inner")
    return joined.select(
        "employee_key",
        "full_name",
        F.col("department").alias("service_line"),
        "annual_salary",
        "fte",
        "completed_encounters",
        F.round("__S", 2).cast("decimal(28,2)").alias("total_wrvu"),
        div_round("__S", "fte", 2).cast("decimal(28,2)").alias("wrvu_per_fte"),
        div_round("annual_salary", "__S", 2).cast("decimal(28,2)").alias("cost_per_wrvu"),
    )


def service_line_benchmarks_of(output: DataFrame) -> DataFrame:
    """Peer statistics per service line (NULL is one line) over the rounded
    per-employee values: mean and median cost per wRVU, mean wRVU per FTE
    (NULLs ignored, 2 places) and head count (NULL costs included)."""
    means = output.groupBy("service_line").agg(
        mean_of_amounts("cost_per_wrvu").alias("avg_cost_per_wrvu"),
        mean_of_amounts("wrvu_per_fte").alias("avg_wrvu_per_fte"),
        F.count_distinct("employee_key").alias("employee_count"),
    )
    medians = percentiles_in_groups(output, ["service_line"], to_cents("cost_per_wrvu"), {"__median": 0.5})
    medians = medians.withColumnRenamed("service_line", "__line")
    return means.join(medians, F.col("service_line").eqNullSafe(F.col("__line")), "left").select(
        "service_line", "avg_cost_per_wrvu", from_cents("__median").alias("median_cost_per_wrvu"),
        "avg_wrvu_per_fte", "employee_count",
    )


def employee_cost_per_wrvu(employees: DataFrame, encounters: DataFrame) -> DataFrame:
    """Output and unit cost per employee against service-line peers.

    The per-employee output is stored once, reduced to a row of benchmarks per
    service line, and joined to them, so that no task holds a whole line.  A NULL
    service line gets NULL benchmarks and ``At Average``.  ``efficiency_ratio`` is
    cost over the line's mean cost; ``efficiency_category`` compares cost with the
    line's median (lower cost is ``Above Average``).
    """
    out = store_layer(employee_output(employees, encounters))
    with_bench = out.join(service_line_benchmarks_of(out), "service_line", "left")
    return with_bench.select(
        "employee_key",
        "full_name",
        "service_line",
        "annual_salary",
        "fte",
        "completed_encounters",
        as_double("total_wrvu").alias("total_wrvu"),
        as_double("wrvu_per_fte").alias("wrvu_per_fte"),
        as_double("cost_per_wrvu").alias("cost_per_wrvu"),
        as_double("avg_cost_per_wrvu").alias("service_line_avg_cost_per_wrvu"),
        as_double("median_cost_per_wrvu").alias("service_line_median_cost_per_wrvu"),
        as_double("avg_wrvu_per_fte").alias("service_line_avg_wrvu_per_fte"),
        F.col("employee_count").cast("bigint").alias("service_line_employee_count"),
        as_double(div_round("cost_per_wrvu", "avg_cost_per_wrvu", 2)).alias("efficiency_ratio"),
        versus_benchmark(F.col("cost_per_wrvu"), F.col("median_cost_per_wrvu")).alias("efficiency_category"),
    )


def service_line_benchmarks(employees: DataFrame, encounters: DataFrame) -> DataFrame:
    """Peer benchmarks per service line, as published columns."""
    b = service_line_benchmarks_of(store_layer(employee_output(employees, encounters)))
    return b.select(
        "service_line",
        as_double("avg_cost_per_wrvu").alias("avg_cost_per_wrvu"),
        as_double("median_cost_per_wrvu").alias("median_cost_per_wrvu"),
        as_double("avg_wrvu_per_fte").alias("avg_wrvu_per_fte"),
        "employee_count",
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).  Amounts are carried as whole hundredths (``*_c``).
# --------------------------------------------------------------------------

MONTHLY_VOLUME_CTE = f"""
mv_base AS (
    SELECT CAST(date_trunc('month', encounter_date) AS DATE) AS encounter_month, visit_type, encounter_status,
           count(*) AS encounter_count, {q.cents('sum(wrvu)')} AS wrvu_c,
           count(*) FILTER (WHERE encounter_status = 'COMPLETED') AS completed
    FROM stage_encounters WHERE encounter_date IS NOT NULL AND visit_type IS NOT NULL GROUP BY ALL),
monthly_encounter_volume AS (
    SELECT encounter_month, visit_type, encounter_status, CAST(encounter_count AS BIGINT) AS encounter_count,
           {q.hundredths_to_double('wrvu_c')} AS total_wrvu,
           {q.hundredths_to_double(q.rdiv('wrvu_c', 'encounter_count'))} AS avg_wrvu_per_encounter,
           CAST(sum(completed) OVER (PARTITION BY visit_type ORDER BY encounter_month
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_completed_count
    FROM mv_base)"""

COST_CTE = f"""
per_npi AS (
    SELECT provider_npi, count(DISTINCT encounter_key) AS completed_encounters, {q.cents('sum(wrvu)')} AS s_c
    FROM stage_encounters WHERE encounter_status = 'COMPLETED' AND provider_npi IS NOT NULL GROUP BY ALL),
per_emp AS (
    SELECT e.employee_key, e.full_name, e.department AS service_line, e.annual_salary, e.fte,
           p.completed_encounters, p.s_c AS total_c,
           {q.rdiv('p.s_c * 100', q.cents('e.fte'))} AS wpf_c,
           {q.rdiv('e.annual_salary * 10000', 'p.s_c')} AS cost_c
    FROM stage_employees e JOIN per_npi p ON e.npi = p.provider_npi),
bench AS (
    SELECT service_line, {q.rdiv('sum(cost_c)', 'count(cost_c)')} AS avg_cost_c,
           CAST(round(quantile_cont(CAST(cost_c AS BIGINT), 0.5)) AS HUGEINT) AS med_cost_c,
           {q.rdiv('sum(wpf_c)', 'count(wpf_c)')} AS avg_wpf_c,
           count(DISTINCT employee_key) AS employee_count
    FROM per_emp GROUP BY ALL),
cost_c AS (
    SELECT p.*, b.avg_cost_c, b.med_cost_c, b.avg_wpf_c, b.employee_count,
           {q.rdiv('p.cost_c * 100', 'b.avg_cost_c')} AS ratio_c
    FROM per_emp p LEFT JOIN bench b ON p.service_line = b.service_line),
employee_cost_per_wrvu AS (
    SELECT employee_key, full_name, service_line, annual_salary, fte,
           CAST(completed_encounters AS BIGINT) AS completed_encounters,
           {q.hundredths_to_double('total_c')} AS total_wrvu,
           {q.hundredths_to_double('wpf_c')} AS wrvu_per_fte,
           {q.hundredths_to_double('cost_c')} AS cost_per_wrvu,
           {q.hundredths_to_double('avg_cost_c')} AS service_line_avg_cost_per_wrvu,
           {q.hundredths_to_double('med_cost_c')} AS service_line_median_cost_per_wrvu,
           {q.hundredths_to_double('avg_wpf_c')} AS service_line_avg_wrvu_per_fte,
           CAST(employee_count AS BIGINT) AS service_line_employee_count,
           {q.hundredths_to_double('ratio_c')} AS efficiency_ratio,
           CASE WHEN cost_c < med_cost_c THEN 'Above Average' WHEN cost_c > med_cost_c THEN 'Below Average'
                ELSE 'At Average' END AS efficiency_category,
           cost_c, wpf_c, med_cost_c
    FROM cost_c)"""

_BASE = "WITH" + encounters_cte() + ","
MONTHLY_ENCOUNTER_VOLUME_SQL = _BASE + MONTHLY_VOLUME_CTE + "\nSELECT * FROM monthly_encounter_volume"

_COST_BASE = "WITH" + employees_cte() + "," + encounters_cte() + "," + COST_CTE
EMPLOYEE_COST_PER_WRVU_SQL = (
    _COST_BASE + "\nSELECT * EXCLUDE (cost_c, wpf_c, med_cost_c) FROM employee_cost_per_wrvu"
)
SERVICE_LINE_BENCHMARKS_SQL = (
    _COST_BASE
    + f"""
SELECT service_line, {q.hundredths_to_double('avg_cost_c')} AS avg_cost_per_wrvu,
       {q.hundredths_to_double('med_cost_c')} AS median_cost_per_wrvu,
       {q.hundredths_to_double('avg_wpf_c')} AS avg_wrvu_per_fte, CAST(employee_count AS BIGINT) AS employee_count
FROM bench"""
)
