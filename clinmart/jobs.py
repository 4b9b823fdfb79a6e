"""Published queries: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw extracts as ``<name>.parquet`` (hr_employees,
hr_employee_updates, hr_deliveries, clinic_encounters, encounter_updates,
encounter_deliveries).  Each function
reads what it needs with the declared schemas, builds the plan and returns a
DataFrame.  The six models, the merges, the build and the refresh also store
their tables, each in place of its previous version.
Parameters that the queries document (``as_of``, ``k``, ranks, ``band``,
``from_month``, ``category``) are keyword arguments with their defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinmart.plans import (
    alerts,
    archive,
    build,
    deliveries,
    drilldown,
    forecast,
    history,
    intermediate,
    investigations,
    marts,
    patients,
    profiling,
    quality,
    reports,
    schema_tests,
    staging,
    trends,
)
from clinmart.sources import (
    read_employee_updates,
    read_employees,
    read_encounter_updates,
    read_encounters,
)
from clinmart.sources.tables import (
    CLINIC_ENCOUNTERS,
    HR_EMPLOYEES,
    read_employee_deliveries,
    read_encounter_deliveries,
    table_version,
)
from clinmart.sources.sinks import publish_table, publish_view, read_published, store_layer, table_exists


class Models:
    """The model chain over one data folder.

    With ``stored``, for jobs that use a model more than once, each layer is computed
    once and read back from shared storage.
    """

    def __init__(self, spark: SparkSession, data_dir: str, loaded_at=None, stored: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.loaded_at = loaded_at
        self.stored = stored
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, make):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    def _layer(self, name, make):
        return self._get(name, lambda: store_layer(make()) if self.stored else make())

    @property
    def raw_employees(self):
        return self._get("raw_employees", lambda: read_employees(self.spark, self.data_dir))

    @property
    def raw_encounters(self):
        return self._get("raw_encounters", lambda: read_encounters(self.spark, self.data_dir))

    @property
    def employees(self):
        return self._layer("employees", lambda: staging.stage_employees(self.raw_employees, self.loaded_at))

    @property
    def encounters(self):
        return self._layer("encounters", lambda: staging.stage_encounters(self.raw_encounters, self.loaded_at))

    @property
    def monthly(self):
        return self._layer("monthly", lambda: intermediate.monthly_encounter_volume(self.encounters))

    @property
    def cost(self):
        return self._layer("cost", lambda: intermediate.employee_cost_per_wrvu(self.employees, self.encounters))

    @property
    def trend(self):
        return self._layer("trend", lambda: marts.encounter_volume_trend(self.monthly))

    @property
    def mart(self):
        return self._layer("mart", lambda: marts.cost_per_wrvu_mart(self.cost))

    def suites(self, as_of=None) -> dict[str, DataFrame]:
        return {
            "quality_checks_employees": quality.quality_checks_employees(self.employees, as_of),
            "quality_checks_encounters": quality.quality_checks_encounters(self.encounters, as_of),
            "quality_checks_intermediate": quality.quality_checks_intermediate(self.monthly, self.cost),
            "quality_checks_mart": quality.quality_checks_mart(self.trend, self.mart),
        }


# -- models ------------------------------------------------------------------


def stage_employees(spark, data_dir, database=None):
    m = Models(spark, data_dir)
    build.store_source_tests(m.raw_employees, HR_EMPLOYEES, "stage_employees", database)
    return build.store_model(m.employees, "stage_employees", database)


def stage_encounters(spark, data_dir, database=None):
    m = Models(spark, data_dir)
    build.store_source_tests(m.raw_encounters, CLINIC_ENCOUNTERS, "stage_encounters", database)
    return build.store_model(m.encounters, "stage_encounters", database)


def monthly_encounter_volume(spark, data_dir, database=None):
    return build.store_model(Models(spark, data_dir).monthly, "monthly_encounter_volume", database)


def employee_cost_per_wrvu(spark, data_dir, database=None):
    return build.store_model(Models(spark, data_dir).cost, "employee_cost_per_wrvu", database)


def encounter_volume_trend(spark, data_dir, database=None):
    return build.store_model(Models(spark, data_dir).trend, "encounter_volume_trend", database)


def cost_per_wrvu_mart(spark, data_dir, database=None):
    return build.store_model(Models(spark, data_dir).mart, "cost_per_wrvu_mart", database)


def stage_employees_default_fte(spark, data_dir):
    return staging.stage_employees(read_employees(spark, data_dir), default_fte="1.00")


def stage_encounters_strict_npi(spark, data_dir):
    return staging.stage_encounters(read_encounters(spark, data_dir), strict_npi=True)


def provider_npi_lookup(spark, data_dir):
    return staging.provider_npi_lookup(read_encounters(spark, data_dir))


def service_line_benchmarks(spark, data_dir):
    m = Models(spark, data_dir)
    return intermediate.service_line_benchmarks(m.employees, m.encounters)


# -- build, refresh, merges ---------------------------------------------------


def build_all_models(spark, data_dir, database=None, as_of=None):
    m = Models(spark, data_dir)
    return build.build_all_models(m.raw_employees, m.raw_encounters, database=database, as_of=as_of)


def daily_refresh(spark, data_dir, database=None, as_of=None):
    return build.daily_refresh(
        read_employees(spark, data_dir),
        read_employee_updates(spark, data_dir),
        read_encounters(spark, data_dir),
        read_encounter_updates(spark, data_dir),
        feeds=(table_version(spark, data_dir, HR_EMPLOYEES), table_version(spark, data_dir, CLINIC_ENCOUNTERS)),
        database=database,
        as_of=as_of,
    )


def merge_employee_updates(spark, data_dir, database=None):
    feed = table_version(spark, data_dir, HR_EMPLOYEES)
    raw, delivery = read_employees(spark, data_dir), read_employee_updates(spark, data_dir)
    return deliveries.apply_employee_delivery(raw, delivery, feed, database)


def merge_encounter_updates(spark, data_dir, database=None):
    feed = table_version(spark, data_dir, CLINIC_ENCOUNTERS)
    raw, delivery = read_encounters(spark, data_dir), read_encounter_updates(spark, data_dir)
    return deliveries.apply_encounter_delivery(raw, delivery, feed, database)


def encounter_delivery_ledger(spark, data_dir, database=None):
    """Applies all logged deliveries to the stored encounters and reports on each."""
    feed = f"{table_version(spark, data_dir, CLINIC_ENCOUNTERS)}_log"
    raw, log = read_encounters(spark, data_dir), read_encounter_deliveries(spark, data_dir)
    deliveries.apply_encounter_log(raw, log, feed, database)
    return deliveries.delivery_ledger(raw, log)


def archive_volume_mart(spark, data_dir, database=None):
    """Keeps the monthly volume mart of every logged delivery, and reports what each one changed in it."""
    name = f"encounter_volume_archive_{table_version(spark, data_dir, CLINIC_ENCOUNTERS)}"
    raw, log = read_encounters(spark, data_dir), read_encounter_deliveries(spark, data_dir)
    return archive.archive_volume_mart(raw, log, name, database)


def staging_freshness(spark, data_dir, database=None):
    """The latest load stamp of the stored staged encounter table, which is stored first only if there is none."""
    if not table_exists(spark, "stage_encounters", database):
        publish_table(Models(spark, data_dir).encounters, "stage_encounters", database=database)
    return build.staging_freshness(read_published(spark, "stage_encounters", database))


# -- quality ------------------------------------------------------------------


def quality_checks_employees(spark, data_dir, as_of=None):
    checks = quality.quality_checks_employees(Models(spark, data_dir, stored=True).employees, as_of)
    return publish_view(checks, "quality_checks_employees")


def quality_checks_encounters(spark, data_dir, as_of=None):
    checks = quality.quality_checks_encounters(Models(spark, data_dir, stored=True).encounters, as_of)
    return publish_view(checks, "quality_checks_encounters")


def quality_checks_intermediate(spark, data_dir):
    m = Models(spark, data_dir, stored=True)
    return publish_view(quality.quality_checks_intermediate(m.monthly, m.cost), "quality_checks_intermediate")


def quality_checks_mart(spark, data_dir):
    m = Models(spark, data_dir, stored=True)
    return publish_view(quality.quality_checks_mart(m.trend, m.mart), "quality_checks_mart")


def audit_employees(spark, data_dir, as_of=None):
    return quality.audit_employees(Models(spark, data_dir, stored=True).employees, as_of)


def audit_encounters(spark, data_dir, as_of=None):
    return quality.audit_encounters(Models(spark, data_dir, stored=True).encounters, as_of)


def failing_checks(spark, data_dir, as_of=None):
    return quality.failing_checks(Models(spark, data_dir, stored=True).suites(as_of))


def quality_scorecard(spark, data_dir, as_of=None):
    return quality.quality_scorecard(Models(spark, data_dir, stored=True).suites(as_of))


def schema_tests_all(spark, data_dir):
    m = Models(spark, data_dir, stored=True)
    return schema_tests.schema_tests(
        {
            "hr_employees": m.raw_employees,
            "clinic_encounters": m.raw_encounters,
            "stage_employees": m.employees,
            "stage_encounters": m.encounters,
            "monthly_encounter_volume": m.monthly,
            "employee_cost_per_wrvu": m.cost,
            "encounter_volume_trend": m.trend,
            "cost_per_wrvu_mart": m.mart,
        }
    )


def source_not_null_tests(spark, data_dir):
    return schema_tests.source_not_null_tests(read_employees(spark, data_dir), read_encounters(spark, data_dir))


# -- NPI gap investigations ------------------------------------------------------


def null_npi_summary(spark, data_dir):
    return investigations.null_npi_summary(Models(spark, data_dir).encounters)


def null_npi_providers(spark, data_dir):
    return investigations.null_npi_providers(Models(spark, data_dir).encounters)


def null_npi_verification(spark, data_dir):
    return investigations.null_npi_verification(Models(spark, data_dir).encounters)


def null_npi_sample(spark, data_dir, n=50):
    return investigations.null_npi_sample(Models(spark, data_dir).encounters, n)


def null_npi_impact(spark, data_dir):
    return investigations.null_npi_impact(Models(spark, data_dir).encounters)


def null_npi_finding(spark, data_dir):
    return investigations.null_npi_finding(Models(spark, data_dir).encounters)


def null_npi_pareto(spark, data_dir):
    return investigations.null_npi_pareto(Models(spark, data_dir, stored=True).encounters)


def null_npi_rollup(spark, data_dir):
    return investigations.null_npi_rollup(Models(spark, data_dir).encounters)


def null_npi_top_providers(spark, data_dir, k=10):
    return investigations.null_npi_top_providers(Models(spark, data_dir, stored=True).encounters, k)


# -- unmatched employees -------------------------------------------------------------


def unmatched_employees(spark, data_dir, as_of=None):
    m = Models(spark, data_dir)
    return investigations.unmatched_employees(m.employees, m.cost, as_of)


def unmatched_by_reason(spark, data_dir, as_of=None):
    m = Models(spark, data_dir)
    return investigations.unmatched_by_reason(m.employees, m.cost, as_of)


def unmatched_with_encounters(spark, data_dir):
    m = Models(spark, data_dir, stored=True)
    return investigations.unmatched_with_encounters(m.employees, m.cost, m.encounters)


def unmatched_tenure(spark, data_dir, as_of=None):
    m = Models(spark, data_dir)
    return investigations.unmatched_tenure(m.employees, m.cost, as_of)


def coverage_gap(spark, data_dir):
    m = Models(spark, data_dir)
    return investigations.coverage_gap(m.employees, m.cost)


# -- raw profiles and row accounting ----------------------------------------------------


def raw_encounter_status_counts(spark, data_dir):
    return profiling.raw_encounter_status_counts(read_encounters(spark, data_dir))


def raw_visit_type_counts(spark, data_dir):
    return profiling.raw_visit_type_counts(read_encounters(spark, data_dir))


def raw_duplicate_encounter_ids(spark, data_dir, k=20):
    return profiling.raw_duplicate_encounter_ids(read_encounters(spark, data_dir), k)


def raw_npi_null_rate(spark, data_dir):
    return profiling.raw_npi_null_rate(read_encounters(spark, data_dir))


def npi_conflicts(spark, data_dir):
    return profiling.npi_conflicts(read_encounters(spark, data_dir))


def encounter_dedup_summary(spark, data_dir):
    return profiling.encounter_dedup_summary(read_encounters(spark, data_dir))


def npi_fill_effect(spark, data_dir):
    return profiling.npi_fill_effect(read_encounters(spark, data_dir))


def employee_version_summary(spark, data_dir):
    return profiling.employee_version_summary(read_employees(spark, data_dir))


def provider_name_variants(spark, data_dir):
    return profiling.provider_name_variants(read_encounters(spark, data_dir))


# -- reports ---------------------------------------------------------------------------


def volume_by_visit_type(spark, data_dir):
    return reports.volume_by_visit_type(Models(spark, data_dir).trend)


def monthly_growth(spark, data_dir):
    return reports.monthly_growth(Models(spark, data_dir).trend)


def cancellation_rates(spark, data_dir):
    return reports.cancellation_rates(Models(spark, data_dir).monthly)


def volume_by_type_status(spark, data_dir):
    return reports.volume_by_type_status(Models(spark, data_dir).monthly)


def volume_since_month(spark, data_dir, from_month="2024-06-01"):
    return reports.volume_since_month(Models(spark, data_dir).monthly, from_month)


def monthly_visit_mix(spark, data_dir):
    return reports.monthly_visit_mix(Models(spark, data_dir).trend)


def employees_by_efficiency(spark, data_dir, category="Above Average"):
    return reports.employees_by_efficiency(Models(spark, data_dir).cost, category)


def most_efficient_per_service_line(spark, data_dir, k=10):
    return reports.most_efficient_per_service_line(Models(spark, data_dir).mart, k)


def variance_from_median(spark, data_dir):
    return reports.variance_from_median(Models(spark, data_dir).mart)


def service_line_efficiency(spark, data_dir):
    return reports.service_line_efficiency(Models(spark, data_dir).mart)


def over_compensated(spark, data_dir, min_rank=30):
    return reports.over_compensated(Models(spark, data_dir).mart, min_rank)


def under_compensated(spark, data_dir, max_rank=5):
    return reports.under_compensated(Models(spark, data_dir).mart, max_rank)


def cost_quartile_distribution(spark, data_dir):
    return reports.cost_quartile_distribution(Models(spark, data_dir).mart)


def executive_summary(spark, data_dir):
    m = Models(spark, data_dir, stored=True)
    return reports.executive_summary(m.trend, m.mart)


def service_line_productivity(spark, data_dir):
    return reports.service_line_productivity(Models(spark, data_dir).mart)


def compensation_matrix(spark, data_dir):
    return reports.compensation_matrix(Models(spark, data_dir).mart)


def compensation_vs_output(spark, data_dir, band=0.10):
    return reports.compensation_vs_output(Models(spark, data_dir).mart, band)


def approx_salary_percentiles(spark, data_dir):
    return reports.approx_salary_percentiles(Models(spark, data_dir).employees)


# -- over time -------------------------------------------------------------------------


def forecast_monthly_visits(spark, data_dir, as_of="2026-01-01", horizon=3):
    return forecast.forecast_monthly_visits(Models(spark, data_dir).trend, as_of, horizon)


def provider_monthly_output(spark, data_dir):
    m = Models(spark, data_dir)
    return trends.provider_monthly_output(m.employees, m.encounters)


def service_line_monthly_cost(spark, data_dir):
    m = Models(spark, data_dir, stored=True)
    return trends.service_line_monthly_cost(m.employees, m.encounters)


def patient_cohorts(spark, data_dir):
    return trends.patient_cohorts(Models(spark, data_dir).encounters)


def unattributed_encounters(spark, data_dir):
    m = Models(spark, data_dir)
    return trends.unattributed_encounters(m.raw_employees, m.employees, m.encounters)


def employee_history(spark, data_dir, database=None):
    versions = history.employee_history(read_employees(spark, data_dir), read_employee_deliveries(spark, data_dir))
    return build.store_model(versions, "employee_history", database)


def stale_delivery_report(spark, data_dir):
    return history.stale_delivery_report(read_employees(spark, data_dir), read_employee_deliveries(spark, data_dir))


def yearly_cost_per_wrvu(spark, data_dir):
    m = Models(spark, data_dir)
    return history.yearly_cost_per_wrvu(store_layer(history.yearly_output(m.raw_employees, m.employees, m.encounters)))


# -- follow-up ---------------------------------------------------------------------------


def patients_to_recall(spark, data_dir, as_of="2026-01-01"):
    return patients.patients_to_recall(read_encounters(spark, data_dir), as_of)


def patient_panels(spark, data_dir, as_of="2026-01-01"):
    return patients.patient_panels(staging.completed_visits(read_encounters(spark, data_dir), strict_npi=True), as_of)


def charge_exceptions(spark, data_dir):
    visits = staging.completed_visits(read_encounters(spark, data_dir), highest="charge_amount")
    return alerts.charge_exceptions(store_layer(visits))


def volume_alerts(spark, data_dir, first_month="2024-01-01", as_of="2026-01-01", threshold=3.5):
    visits = store_layer(staging.completed_visits(read_encounters(spark, data_dir)))
    trend = marts.encounter_volume_trend(intermediate.monthly_encounter_volume(visits))
    output = trends.provider_monthly_output(Models(spark, data_dir).employees, visits)
    return alerts.volume_alerts(trend, output, first_month, as_of, threshold)


def output_drilldown(spark, data_dir):
    visits = staging.completed_visits(read_encounters(spark, data_dir), highest="wrvu")
    return drilldown.output_drilldown(Models(spark, data_dir).employees, visits)
