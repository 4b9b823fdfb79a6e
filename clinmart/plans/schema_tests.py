"""The declared column tests of every layer (74 tests) and the source tests.

The test list is data: (table, column, test[, accepted values]) in the order
the layers are built.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.operators.column_tests import ColumnTest, run_column_tests

T = ColumnTest
VISIT_TYPES = ("FOLLOW-UP", "NEW PATIENT", "PROCEDURE", "TELEHEALTH")
STATUSES = ("COMPLETED", "CANCELLED", "NO-SHOW")
CATEGORIES = ("Above Average", "Below Average", "At Average")
RANKS = (1, 2, 3, 4)

# Columns of the cost tables that must never be NULL.
_COST_NOT_NULL = (
    "employee_key",
    "full_name",
    "service_line",
    "annual_salary",
    "fte",
    "completed_encounters",
    "total_wrvu",
    "wrvu_per_fte",
    "cost_per_wrvu",
    "service_line_avg_cost_per_wrvu",
    "service_line_median_cost_per_wrvu",
    "service_line_avg_wrvu_per_fte",
    "service_line_employee_count",
    "efficiency_ratio",
    "efficiency_category",
)

SOURCE_TESTS = [
    T("hr_employees", "EMPLOYEE_ID", "not_null"),
    T("clinic_encounters", "ENCOUNTER_ID", "not_null"),
    T("clinic_encounters", "PATIENT_MRN", "not_null"),
    T("clinic_encounters", "ENCOUNTER_DATE", "not_null"),
]

STAGING_TESTS = [
    T("stage_employees", "employee_key", "unique"),
    T("stage_employees", "employee_key", "not_null"),
    T("stage_employees", "employee_id", "not_null"),
    T("stage_employees", "full_name", "not_null"),
    T("stage_employees", "hire_date", "not_null"),
    T("stage_encounters", "encounter_key", "not_null"),
    T("stage_encounters", "encounter_id", "not_null"),
    T("stage_encounters", "patient_id", "not_null"),
    T("stage_encounters", "encounter_date", "not_null"),
]

INTERMEDIATE_TESTS = [
    T("monthly_encounter_volume", "encounter_month", "not_null"),
    T("monthly_encounter_volume", "visit_type", "not_null"),
    T("monthly_encounter_volume", "visit_type", "accepted_values", VISIT_TYPES),
    T("monthly_encounter_volume", "encounter_status", "not_null"),
    T("monthly_encounter_volume", "encounter_status", "accepted_values", STATUSES),
    T("monthly_encounter_volume", "encounter_count", "not_null"),
    T("monthly_encounter_volume", "encounter_count", "not_constant"),
    T("monthly_encounter_volume", "total_wrvu", "not_null"),
    T("monthly_encounter_volume", "avg_wrvu_per_encounter", "not_null"),
    T("monthly_encounter_volume", "cumulative_completed_count", "not_null"),
    *[T("employee_cost_per_wrvu", c, "not_null") for c in _COST_NOT_NULL],
    T("employee_cost_per_wrvu", "employee_key", "unique"),
    T("employee_cost_per_wrvu", "efficiency_category", "accepted_values", CATEGORIES),
]

MART_TESTS = [
    T("encounter_volume_trend", "encounter_month", "not_null"),
    T("encounter_volume_trend", "visit_type", "not_null"),
    T("encounter_volume_trend", "visit_type", "accepted_values", VISIT_TYPES),
    T("encounter_volume_trend", "completed_visits", "not_null"),
    T("encounter_volume_trend", "total_wrvu", "not_null"),
    T("encounter_volume_trend", "avg_wrvu_per_encounter", "not_null"),
    T("encounter_volume_trend", "pct_of_month_visits", "not_null"),
    T("encounter_volume_trend", "cumulative_visits_by_type", "not_null"),
    T("encounter_volume_trend", "rank_in_month", "not_null"),
    T("encounter_volume_trend", "rank_in_month", "accepted_values", RANKS),
    *[T("cost_per_wrvu_mart", c, "not_null") for c in _COST_NOT_NULL],
    T("cost_per_wrvu_mart", "employee_key", "unique"),
    T("cost_per_wrvu_mart", "efficiency_category", "accepted_values", CATEGORIES),
    T("cost_per_wrvu_mart", "cost_per_wrvu_quartile", "not_null"),
    T("cost_per_wrvu_mart", "cost_per_wrvu_quartile", "accepted_values", RANKS),
    T("cost_per_wrvu_mart", "wrvu_per_fte_quartile", "not_null"),
    T("cost_per_wrvu_mart", "wrvu_per_fte_quartile", "accepted_values", RANKS),
    T("cost_per_wrvu_mart", "cost_efficiency_rank", "not_null"),
    T("cost_per_wrvu_mart", "productivity_rank", "not_null"),
    T("cost_per_wrvu_mart", "pct_variance_from_median", "not_null"),
]

ALL_TESTS = SOURCE_TESTS + STAGING_TESTS + INTERMEDIATE_TESTS + MART_TESTS


def schema_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run every declared test whose table is given; one row per test."""
    return run_column_tests(tables, ALL_TESTS)


def source_not_null_tests(employees_raw: DataFrame, encounters_raw: DataFrame) -> DataFrame:
    """The four not-null tests on the raw sources: failing rows (repeats
    counted each time) and whether the test passed.  Blank text is not NULL."""
    res = run_column_tests({"hr_employees": employees_raw, "clinic_encounters": encounters_raw}, SOURCE_TESTS)
    return res.select(
        "table_name", "column_name", F.col("failures").alias("failing_rows"), (F.col("failures") == 0).alias("passed")
    )


SOURCE_NOT_NULL_TESTS_SQL = """
SELECT 'hr_employees' AS table_name, 'EMPLOYEE_ID' AS column_name,
       CAST(count(*) FILTER (WHERE EMPLOYEE_ID IS NULL) AS BIGINT) AS failing_rows,
       count(*) FILTER (WHERE EMPLOYEE_ID IS NULL) = 0 AS passed FROM hr_employees
UNION ALL
SELECT 'clinic_encounters', 'ENCOUNTER_ID', CAST(count(*) FILTER (WHERE ENCOUNTER_ID IS NULL) AS BIGINT),
       count(*) FILTER (WHERE ENCOUNTER_ID IS NULL) = 0 FROM clinic_encounters
UNION ALL
SELECT 'clinic_encounters', 'PATIENT_MRN', CAST(count(*) FILTER (WHERE PATIENT_MRN IS NULL) AS BIGINT),
       count(*) FILTER (WHERE PATIENT_MRN IS NULL) = 0 FROM clinic_encounters
UNION ALL
SELECT 'clinic_encounters', 'ENCOUNTER_DATE', CAST(count(*) FILTER (WHERE ENCOUNTER_DATE IS NULL) AS BIGINT),
       count(*) FILTER (WHERE ENCOUNTER_DATE IS NULL) = 0 FROM clinic_encounters"""
