"""Build and refresh entry points.

* :func:`build_all_models` -- stage both sources, build both intermediates
  and both marts in order, store each as a table, expose views, run the
  column tests and refresh the quality views.
* :func:`daily_refresh` -- apply the latest deliveries, then rebuild.

Each stored table is read back before the next layer is built from it, so
every layer is computed once and later layers start from stored Parquet
rather than re-running the staging plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.operators.column_tests import run_column_tests
from clinmart.plans import deliveries, intermediate, marts, quality, schema_tests, staging
from clinmart.sources.sinks import publish_table, publish_view, read_published

MODEL_ORDER = [
    "stage_employees",
    "stage_encounters",
    "monthly_encounter_volume",
    "employee_cost_per_wrvu",
    "encounter_volume_trend",
    "cost_per_wrvu_mart",
]

CLUSTERING = {
    "encounter_volume_trend": marts.VOLUME_TREND_CLUSTER,
    "cost_per_wrvu_mart": marts.COST_MART_CLUSTER,
}


def store_model(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Replace the stored table of a model, clustered where it is a mart, and read it back."""
    publish_table(df, name, cluster_by=CLUSTERING.get(name), database=database)
    return read_published(df.sparkSession, name, database)


def store_source_tests(raw: DataFrame, source: str, model: str, database: str | None = None) -> None:
    """Report the declared tests of a model's raw source in the table ``<model>_source_tests``."""
    publish_table(run_column_tests({source: raw}, schema_tests.SOURCE_TESTS), f"{model}_source_tests", database=database)


def _counts(spark: SparkSession, names, database) -> DataFrame:
    out = None
    for name in names:
        part = read_published(spark, name, database).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def build_from_staged(
    spark: SparkSession, sources: dict[str, DataFrame], database: str | None, as_of=None
) -> DataFrame:
    """Build the intermediates and marts from the stored staged tables, store
    them, run the column tests (those of the raw ``sources`` included) and
    refresh the quality views."""
    emp = read_published(spark, "stage_employees", database)
    enc = read_published(spark, "stage_encounters", database)
    publish_view(emp, "stage_employees")
    publish_view(enc, "stage_encounters")

    monthly = store_model(intermediate.monthly_encounter_volume(enc), "monthly_encounter_volume", database)
    cost = store_model(intermediate.employee_cost_per_wrvu(emp, enc), "employee_cost_per_wrvu", database)
    trend = store_model(marts.encounter_volume_trend(monthly), "encounter_volume_trend", database)
    mart = store_model(marts.cost_per_wrvu_mart(cost), "cost_per_wrvu_mart", database)

    tests = schema_tests.schema_tests(
        {
            **sources,
            "stage_employees": emp,
            "stage_encounters": enc,
            "monthly_encounter_volume": monthly,
            "employee_cost_per_wrvu": cost,
            "encounter_volume_trend": trend,
            "cost_per_wrvu_mart": mart,
        }
    )
    publish_table(tests, "schema_test_results", database=database)
    publish_view(read_published(spark, "schema_test_results", database).where("status = 'FAIL'"), "schema_test_failures")

    publish_view(quality.quality_checks_employees(emp, as_of), "quality_checks_employees")
    publish_view(quality.quality_checks_encounters(enc, as_of), "quality_checks_encounters")
    publish_view(quality.quality_checks_intermediate(monthly, cost), "quality_checks_intermediate")
    publish_view(quality.quality_checks_mart(trend, mart), "quality_checks_mart")
    return _counts(spark, MODEL_ORDER, database)


def build_all_models(
    employees_raw: DataFrame,
    encounters_raw: DataFrame,
    database: str | None = None,
    as_of=None,
    loaded_at=None,
) -> DataFrame:
    """Daily full rebuild: six stored tables (each replacing its previous
    version) and one row per model with the rows stored."""
    spark = employees_raw.sparkSession
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    publish_table(staging.stage_employees(employees_raw, stamp), "stage_employees", database=database)
    publish_table(staging.stage_encounters(encounters_raw, stamp), "stage_encounters", database=database)
    sources = {"hr_employees": employees_raw, "clinic_encounters": encounters_raw}
    return build_from_staged(spark, sources, database, as_of)


def daily_refresh(
    employees_raw: DataFrame,
    employee_delivery: DataFrame,
    encounters_raw: DataFrame,
    encounter_delivery: DataFrame,
    feeds: tuple[str, str],
    database: str | None = None,
    as_of=None,
    loaded_at=None,
) -> DataFrame:
    """Apply the latest HR and encounter deliveries as upserts, then rebuild
    the intermediates and marts from the merged staged tables.  Earlier
    deliveries stay applied; running it again with the same ones stores the same
    rows.  ``feeds`` names the versions of both raw feeds."""
    spark = employees_raw.sparkSession
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    deliveries.apply_employee_delivery(employees_raw, employee_delivery, feeds[0], database, stamp)
    deliveries.apply_encounter_delivery(encounters_raw, encounter_delivery, feeds[1], database, stamp)
    sources = {"hr_employees": employees_raw, "clinic_encounters": encounters_raw}
    return build_from_staged(spark, sources, database, as_of)


def staging_freshness(staged_encounters: DataFrame) -> DataFrame:
    """When the stored staged encounter table was last loaded."""
    return staged_encounters.agg(F.max("loaded_at").alias("latest_loaded_at"))
