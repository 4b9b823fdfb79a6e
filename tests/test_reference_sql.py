"""Each model and query with a reference statement is compared with it, run in
DuckDB over the same raw tables, on the regular sample and on the sample with
NULLs, repeated rows and repeated keys."""

import pytest

from clinmart import jobs
from clinmart.plans import (
    alerts, archive, drilldown, history, intermediate, investigations, marts, patients, profiling, reports, schema_tests, staging,
    trends,
)
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("stage_employees", staging.STAGE_EMPLOYEES_SQL, ("loaded_at",)),
    ("stage_encounters", staging.STAGE_ENCOUNTERS_SQL, ("loaded_at",)),
    ("stage_encounters_strict_npi", staging.STAGE_ENCOUNTERS_STRICT_NPI_SQL, ("loaded_at",)),
    ("stage_employees_default_fte", staging.STAGE_EMPLOYEES_DEFAULT_FTE_SQL, ("loaded_at",)),
    ("provider_npi_lookup", staging.PROVIDER_NPI_LOOKUP_SQL, ()),
    ("monthly_encounter_volume", intermediate.MONTHLY_ENCOUNTER_VOLUME_SQL, ()),
    ("employee_cost_per_wrvu", intermediate.EMPLOYEE_COST_PER_WRVU_SQL, ()),
    ("service_line_benchmarks", intermediate.SERVICE_LINE_BENCHMARKS_SQL, ()),
    ("encounter_volume_trend", marts.ENCOUNTER_VOLUME_TREND_SQL, ()),
    ("cost_per_wrvu_mart", marts.COST_PER_WRVU_MART_SQL, ()),
    ("source_not_null_tests", schema_tests.SOURCE_NOT_NULL_TESTS_SQL, ()),
    ("raw_encounter_status_counts", profiling.RAW_ENCOUNTER_STATUS_COUNTS_SQL, ()),
    ("raw_visit_type_counts", profiling.RAW_VISIT_TYPE_COUNTS_SQL, ()),
    ("raw_npi_null_rate", profiling.RAW_NPI_NULL_RATE_SQL, ()),
    ("raw_duplicate_encounter_ids", profiling.RAW_DUPLICATE_ENCOUNTER_IDS_SQL, ()),
    ("npi_conflicts", profiling.NPI_CONFLICTS_SQL, ()),
    ("encounter_dedup_summary", profiling.ENCOUNTER_DEDUP_SUMMARY_SQL, ()),
    ("null_npi_summary", investigations.NULL_NPI_SUMMARY_SQL, ()),
    ("null_npi_providers", investigations.NULL_NPI_PROVIDERS_SQL, ()),
    ("null_npi_impact", investigations.NULL_NPI_IMPACT_SQL, ()),
    ("coverage_gap", investigations.COVERAGE_GAP_SQL, ()),
    ("cancellation_rates", reports.CANCELLATION_RATES_SQL, ()),
    ("volume_by_visit_type", reports.VOLUME_BY_VISIT_TYPE_SQL, ()),
    ("monthly_growth", reports.MONTHLY_GROWTH_SQL, ()),
    ("provider_monthly_output", trends.PROVIDER_MONTHLY_OUTPUT_SQL, ()),
    ("service_line_monthly_cost", trends.SERVICE_LINE_MONTHLY_COST_SQL, ()),
    ("patient_cohorts", trends.PATIENT_COHORTS_SQL, ()),
    ("unattributed_encounters", trends.UNATTRIBUTED_ENCOUNTERS_SQL, ()),
    ("stale_delivery_report", history.STALE_DELIVERY_REPORT_SQL, ()),
    ("patients_to_recall", patients.PATIENTS_TO_RECALL_SQL, ()),
    ("patient_panels", patients.PATIENT_PANELS_SQL, ()),
    ("charge_exceptions", alerts.CHARGE_EXCEPTIONS_SQL, ()),
    ("volume_alerts", alerts.VOLUME_ALERTS_SQL, ()),
    ("output_drilldown", drilldown.OUTPUT_DRILLDOWN_SQL, ()),
    ("archive_volume_mart", archive.VOLUME_CHANGES_SQL, ()),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name, sql, drop", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, sql, drop):
    path = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(df, duck_for(path), sql, drop)
