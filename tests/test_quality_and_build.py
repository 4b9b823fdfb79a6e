import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clinmart import jobs
from clinmart.operators import checks as k
from clinmart.plans import deliveries, quality, reports, staging
from clinmart.sources import read_employee_updates, read_employees, read_encounter_updates, read_encounters
from clinmart.sources.sinks import read_published
from clinmart.sources.schemas import EMPLOYEE_SCHEMA
from pyspark.sql.types import StructField, StructType
from tests.conftest import duck_for

AS_OF = "2025-12-31"


def counts(df):
    return {r["check_name"]: r["issue_count"] for r in df.collect()}


def test_suite_sizes(spark, sf001):
    m = jobs.Models(spark, sf001)
    suites = m.suites(AS_OF)
    sizes = {k: len(counts(v)) for k, v in suites.items()}
    assert sizes == {
        "quality_checks_employees": 21,
        "quality_checks_encounters": 18,
        "quality_checks_intermediate": 21,
        "quality_checks_mart": 20,
    }
    card = quality.quality_scorecard(suites).collect()
    assert len(card) == 80
    assert {r["status"] for r in card} <= {"PASS", "FAIL", "INFO"}
    fails = quality.failing_checks(suites).collect()
    assert all(r["issue_count"] > 0 for r in fails)
    assert len(counts(quality.audit_employees(m.employees, AS_OF))) == 24
    assert len(counts(quality.audit_encounters(m.encounters, AS_OF))) == 20


def test_every_employee_check_fires(spark):
    # Made-up staged rows, each breaking one rule, fed to the suite directly.
    cols = [f.name for f in staging.stage_employees(spark.createDataFrame([], EMPLOYEE_SCHEMA)).schema.fields]
    good = dict(employee_key="E1", employee_id="E1", full_name="A B", npi="1234567890", job_title="Physician",
                worker_type="EMPLOYEE", department="Primary Care", cost_center="CC-1", fte=Decimal("1.00"),
                annual_salary=Decimal("100"), hire_date=dt.date(2020, 1, 1), termination_date=None,
                location="Site", last_updated=None, loaded_at=None)
    bad = [
        dict(employee_id=None, employee_key="E2"),
        dict(hire_date=None),
        dict(hire_date=dt.date(2030, 1, 1)),
        dict(termination_date=dt.date(2019, 1, 1)),
        dict(full_name=None),
        dict(full_name=" A "),
        dict(fte=Decimal("2.50")),
        dict(annual_salary=Decimal("-1")),
        dict(npi="12345"),
        dict(job_title=None),
        dict(job_title=" X "),
        dict(worker_type="CONTRACTOR"),
        dict(department=""),
        dict(department=" Y "),
        dict(cost_center=" CC "),
        dict(location="\tS "),
    ]
    rows = [good, good] + [{**good, **b} for b in bad]
    staged = staging.stage_employees(spark.createDataFrame([], EMPLOYEE_SCHEMA)).schema
    schema = StructType([StructField(f.name, f.dataType, True) for f in staged.fields])
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    got = counts(quality.quality_checks_employees(df, AS_OF))
    zero_ok = {"annual_salary_statistics", "fte_statistics", "active_vs_terminated_count"}
    for name, n in got.items():
        if name not in zero_ok:
            assert n > 0, name


def test_merges_match_union_definition(spark, sf001):
    emp_all = read_employees(spark, sf001).unionByName(read_employee_updates(spark, sf001))
    want = staging.stage_employees(emp_all).drop("loaded_at")
    got = jobs.merge_employee_updates(spark, sf001).drop("loaded_at")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    # Applying the delivery twice changes nothing.
    versions = staging.current_employee_versions(staging.clean_employees(read_employees(spark, sf001)))
    once = deliveries.merged_employee_versions(versions, read_employee_updates(spark, sf001))
    twice = deliveries.merged_employee_versions(once, read_employee_updates(spark, sf001))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_merge_encounters_prefers_latest_delivery(spark, sf001):
    merged = jobs.merge_encounter_updates(spark, sf001)
    keys = ["encounter_id", "patient_id", "encounter_date"]
    assert merged.count() == merged.select(*keys).distinct().count()
    upd = staging.clean_encounters(read_encounter_updates(spark, sf001))
    latest = staging.finish_encounters(
        staging.fill_provider_npi(upd, staging.provider_npi_lookup(read_encounter_updates(spark, sf001))),
        newest_first="LOADED_AT",
    )
    joined = latest.alias("u").join(merged.alias("m"), keys)
    assert joined.where(~F.col("u.encounter_status").eqNullSafe(F.col("m.encounter_status"))).count() == 0


def test_build_all_models_replaces_tables(spark, sf0001):
    first = {r["model"]: r["row_count"] for r in jobs.build_all_models(spark, sf0001, database="t_build").collect()}
    second = {r["model"]: r["row_count"] for r in jobs.build_all_models(spark, sf0001, database="t_build").collect()}
    assert first == second and len(first) == 6
    assert first["cost_per_wrvu_mart"] == jobs.cost_per_wrvu_mart(spark, sf0001).count()
    assert read_published(spark, "cost_per_wrvu_mart", "t_build").count() == first["cost_per_wrvu_mart"]
    assert spark.table("quality_checks_mart").count() == 20
    fresh = jobs.staging_freshness(spark, sf0001, database="t_build").first()["latest_loaded_at"]
    assert fresh is not None
    assert jobs.staging_freshness(spark, sf0001, database="t_build").first()["latest_loaded_at"] == fresh
    # All 74 declared tests run, those of the raw tables included.
    assert read_published(spark, "schema_test_results", "t_build").count() == 74


def test_daily_refresh_is_repeatable(spark, sf0001):
    a = {r["model"]: r["row_count"] for r in jobs.daily_refresh(spark, sf0001, database="t_refresh").collect()}
    b = {r["model"]: r["row_count"] for r in jobs.daily_refresh(spark, sf0001, database="t_refresh").collect()}
    assert a == b
    assert a["stage_encounters"] == jobs.merge_encounter_updates(spark, sf0001).count()


def test_models_are_stored(spark, sf0001):
    for model in (jobs.stage_employees, jobs.monthly_encounter_volume, jobs.cost_per_wrvu_mart):
        returned = model(spark, sf0001, database="t_models")
        assert spark.table(f"t_models.{model.__name__}").count() == returned.count() > 0


def test_staging_reports_its_source_tests(spark, odd):
    con = duck_for(odd)
    for job, source in ((jobs.stage_employees, "hr_employees"), (jobs.stage_encounters, "clinic_encounters")):
        job(spark, odd, database="t_source")
        for r in spark.table(f"t_source.{job.__name__}_source_tests").collect():
            [[missing]] = con.sql(f"SELECT count(*) FILTER ({r['column_name']} IS NULL) FROM {source}").fetchall()
            assert (r["table_name"], r["failures"], r["status"]) == (source, missing, "FAIL" if missing else "PASS")


def test_repeated_keys_are_counted_by_themselves(spark):
    rows = spark.createDataFrame([(i % 3 or None, "x" * i) for i in range(9)] + [(7, None)], "id long, text string")
    checks = [k.unique("repeats", "id"), k.not_null("missing", "text"), k.row_count("rows")]
    counts = lambda df: {r["check_name"]: r["issue_count"] for r in k.run_checks(df, checks).collect()}
    assert counts(rows) == {"repeats": 7, "missing": 1, "rows": 10} and counts(rows.where("id > 9")) == {"repeats": 0, "missing": 0, "rows": 0}
    plan = k.run_checks(rows, checks[:1])._jdf.queryExecution().optimizedPlan().toString()
    assert "Project [id#" in plan  # only the key is shuffled


def test_deliveries_accumulate(spark, sf0001):
    employees, encounters = read_employees(spark, sf0001), read_encounters(spark, sf0001)
    people, visits = read_employee_updates(spark, sf0001), read_encounter_updates(spark, sf0001)

    def apply(database, parts):
        for keep in parts:
            staff = deliveries.apply_employee_delivery(
                employees, people.where(keep.format("EMPLOYEE_ID")), "feed", database)
            seen = deliveries.apply_encounter_delivery(
                encounters, visits.where(keep.format("ENCOUNTER_ID")), "feed", database)
        return [sorted(map(tuple, t.drop("loaded_at").collect()), key=repr) for t in (staff, seen)]

    half = "coalesce(crc32({}) % 2, 0) = "
    once = apply("t_once", ["true"])
    assert apply("t_once", ["true"]) == once
    assert apply("t_halves", [half + "0", half + "1"]) == once
    # The NPI lookup counts the rows of both tables, as over their union.
    both = encounters.unionByName(visits.drop("LOADED_AT"))
    lookup = {r["provider_name"]: r["known_npi"] for r in staging.provider_npi_lookup(both).collect()}
    votes = read_published(spark, "npi_votes_feed", "t_once")
    assert {r["provider_name"]: r["known_npi"] for r in staging.lookup_from_votes(votes).collect()} == lookup


def test_jobs_stage_the_feed_once(spark, sf0001):
    for job in (jobs.failing_checks, jobs.executive_summary, jobs.null_npi_top_providers, jobs.unmatched_with_encounters):
        result = job(spark, sf0001)
        assert not [f for f in result.inputFiles() if "clinic_encounters" in f], job.__name__
    plain, summary = jobs.Models(spark, sf0001), jobs.executive_summary(spark, sf0001)
    assert summary.collect() == reports.executive_summary(plain.trend, plain.mart).collect()
