"""A hand-worked case: eight employee versions and ten encounter rows whose
staged, intermediate and mart values were derived by hand.  All names and
identifiers are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinmart import jobs
from clinmart.operators import metrics
from clinmart.plans import intermediate, investigations, marts, quality, reports, staging
from clinmart.sources.schemas import EMPLOYEE_SCHEMA, ENCOUNTER_SCHEMA

D = Decimal
T24 = dt.datetime(2024, 12, 31)
T03 = dt.datetime(2024, 3, 31)
HIRE = dt.date(2020, 1, 1)


def emp(eid, npi, fte, salary, stamp):
    return (eid, f"Name {eid}", npi, "Physician", "Employee", "A", "CC-1", fte, salary, HIRE, None, "Site", stamp)


EMPLOYEES = [
    emp("E1", "1000000001", D("1.0"), "$300,000", T24),
    emp("E1", "1000000001", D("0.8"), "$250,000", T03),
    emp("E2", "1000000002", D("0.5"), "$99,999.50", T24),
    emp("E3", "1000000003", D("0.4"), "$240,000", T24),
    emp("E4", "1000000004", D("1.0"), "$150,000", T24),
    emp("E5", "1000000005", None, "$180,000", T24),
    emp("E5", "1000000005", D("1.0"), "$170,000", T03),
    emp("E6", None, D("1.0"), "TBD", T24),
]


def enc(eid, mrn, name, npi, day, vtype, status, wrvu):
    return (eid, mrn, name, npi, day, "Clinic", vtype, status, None if wrvu is None else D(wrvu), D("100.00"))


ENCOUNTERS = [
    enc("V1", "P1", "Ada", "1000000001", dt.date(2024, 1, 5), "Follow-up", "Completed", "2"),
    enc("V1", "P1", "Ada", "1000000001", dt.date(2024, 1, 5), "Follow-up", "Completed", "2"),
    enc("V2", "P2", " Ada ", None, dt.date(2024, 1, 20), "Follow-up", "Completed", "4"),
    enc("V3", "P3", "Ada", "1000000001", dt.date(2024, 1, 21), "Follow-up", "Cancelled", "1"),
    enc("V4", "P4", "Ben", "10000 00002", dt.date(2024, 1, 9), "Procedure", "Completed", "4"),
    enc("V5", "P5", "Cy", "1000000003", dt.date(2024, 2, 2), "Follow-up", "Completed", "3"),
    enc("V6", "P6", "Cy", "1000000003.0", dt.date(2024, 2, 3), "Follow-up", "Completed", "5"),
    enc("V7", "P7", "Dee", "1000000004", dt.date(2024, 2, 10), "Procedure", "Completed", "-1"),
    enc("V8", "P8", "Eli", None, dt.date(2024, 2, 11), "Telehealth", "No-Show", None),
    enc("V9", None, "Ada", "1000000001", dt.date(2024, 2, 12), "Follow-up", "Completed", "9"),
]


@pytest.fixture(scope="module")
def models(spark):
    raw_emp = spark.createDataFrame(EMPLOYEES, EMPLOYEE_SCHEMA)
    raw_enc = spark.createDataFrame(ENCOUNTERS, ENCOUNTER_SCHEMA)
    e = staging.stage_employees(raw_emp)
    n = staging.stage_encounters(raw_enc)
    mv = intermediate.monthly_encounter_volume(n)
    cost = intermediate.employee_cost_per_wrvu(e, n)
    return {"emp": e, "enc": n, "monthly": mv, "cost": cost, "trend": marts.encounter_volume_trend(mv),
            "mart": marts.cost_per_wrvu_mart(cost)}


def test_staged_employees(models):
    rows = {r["employee_key"]: r for r in models["emp"].collect()}
    assert sorted(rows) == ["E1", "E2", "E3", "E4", "E6"]
    assert rows["E1"]["annual_salary"] == D("300000")
    assert rows["E2"]["annual_salary"] == D("100000")
    assert rows["E6"]["annual_salary"] is None


def test_staged_encounters(models):
    rows = {r["encounter_id"]: r for r in models["enc"].collect()}
    assert sorted(rows) == ["V1", "V2", "V3", "V4", "V5", "V6", "V7", "V8"]
    assert rows["V2"]["provider_npi"] == "1000000001"
    assert rows["V2"]["provider_name"] == "Ada"
    assert rows["V4"]["provider_npi"] == "1000000002"
    assert rows["V6"]["provider_npi"] == "10000000030"
    assert rows["V7"]["wrvu"] == D("0.00")
    assert rows["V8"]["provider_npi"] is None
    assert rows["V8"]["wrvu"] == D("0.00")


def test_monthly_volume_and_trend(models):
    mv = {(str(r[0]), r[1], r[2]): tuple(r[3:]) for r in models["monthly"].collect()}
    assert mv == {
        ("2024-01-01", "FOLLOW-UP", "CANCELLED"): (1, 1.0, 1.0, 2),
        ("2024-01-01", "FOLLOW-UP", "COMPLETED"): (2, 6.0, 3.0, 2),
        ("2024-01-01", "PROCEDURE", "COMPLETED"): (1, 4.0, 4.0, 1),
        ("2024-02-01", "FOLLOW-UP", "COMPLETED"): (2, 8.0, 4.0, 4),
        ("2024-02-01", "PROCEDURE", "COMPLETED"): (1, 0.0, 0.0, 2),
        ("2024-02-01", "TELEHEALTH", "NO-SHOW"): (1, 0.0, 0.0, 0),
    }
    trend = {(str(r["encounter_month"]), r["visit_type"]): (r["pct_of_month_visits"], r["rank_in_month"])
             for r in models["trend"].collect()}
    assert trend == {
        ("2024-01-01", "FOLLOW-UP"): (66.67, 1),
        ("2024-01-01", "PROCEDURE"): (33.33, 2),
        ("2024-02-01", "FOLLOW-UP"): (66.67, 1),
        ("2024-02-01", "PROCEDURE"): (33.33, 2),
    }


def test_cost_mart(models):
    rows = {r["employee_key"]: r for r in models["mart"].collect()}
    assert sorted(rows) == ["E1", "E2", "E3", "E4"]
    want = {
        "E2": (1, 4.0, 8.0, 25000.0, 0.48, "Above Average", 1, 1, -50.0),
        "E1": (2, 6.0, 6.0, 50000.0, 0.97, "At Average", 2, 3, 0.0),
        "E3": (1, 3.0, 7.5, 80000.0, 1.55, "Below Average", 3, 2, 60.0),
        "E4": (1, 0.0, 0.0, None, None, "At Average", 4, 4, None),
    }
    for key, w in want.items():
        r = rows[key]
        got = (r["completed_encounters"], r["total_wrvu"], r["wrvu_per_fte"], r["cost_per_wrvu"],
               r["efficiency_ratio"], r["efficiency_category"], r["cost_efficiency_rank"],
               r["productivity_rank"], r["pct_variance_from_median"])
        assert got == w, key
        assert r["cost_per_wrvu_quartile"] == r["cost_efficiency_rank"]
        assert r["wrvu_per_fte_quartile"] == r["productivity_rank"]
        assert r["service_line_avg_cost_per_wrvu"] == 51666.67
        assert r["service_line_median_cost_per_wrvu"] == 50000.0
        assert r["service_line_avg_wrvu_per_fte"] == 5.38
        assert r["service_line_employee_count"] == 4


def test_suites_and_coverage(models):
    enc_checks = {r["check_name"]: r["issue_count"] for r in
                  quality.quality_checks_encounters(models["enc"], "2024-12-31").collect()}
    assert enc_checks["provider_npi_null"] == 1 and enc_checks["total_records"] == 8
    mart_checks = {r["check_name"]: r["issue_count"] for r in
                   quality.quality_checks_mart(models["trend"], models["mart"]).collect()}
    assert mart_checks["cost_per_wrvu_null"] == 1 and len(mart_checks) == 20
    gap = investigations.coverage_gap(models["emp"], models["cost"]).first()
    assert tuple(gap) == (5, 4, 1, 20.0)


def test_empty_encounters_still_give_every_check(spark):
    empty = staging.stage_encounters(spark.createDataFrame([], ENCOUNTER_SCHEMA))
    rows = quality.quality_checks_encounters(empty, "2024-12-31").collect()
    assert len(rows) == 18 and all(r["issue_count"] == 0 for r in rows)


def test_null_department_gets_null_benchmarks(spark):
    e = [emp("E1", "1000000001", D("1.0"), "$100,000", T24)]
    e = [tuple(None if i == 5 else v for i, v in enumerate(e[0]))]
    n = [enc("V1", "P1", "Ada", "1000000001", dt.date(2024, 1, 5), "Follow-up", "Completed", "2")]
    cost = intermediate.employee_cost_per_wrvu(
        staging.stage_employees(spark.createDataFrame(e, EMPLOYEE_SCHEMA)),
        staging.stage_encounters(spark.createDataFrame(n, ENCOUNTER_SCHEMA)),
    ).first()
    assert cost["service_line"] is None
    assert cost["service_line_median_cost_per_wrvu"] is None
    assert cost["efficiency_category"] == "At Average"


def test_zero_fte_gives_null_output_per_fte(spark):
    e = [emp("E1", "1000000001", D("0.00"), "$100,000", T24)]
    n = [enc("V1", "P1", "Ada", "1000000001", dt.date(2024, 1, 5), "Follow-up", "Completed", "2")]
    cost = intermediate.employee_cost_per_wrvu(
        staging.stage_employees(spark.createDataFrame(e, EMPLOYEE_SCHEMA)),
        staging.stage_encounters(spark.createDataFrame(n, ENCOUNTER_SCHEMA)),
    ).first()
    assert cost["wrvu_per_fte"] is None


def test_null_stamp_counts_as_newest(spark):
    rows = [emp("E1", "1", D("1.0"), "$1", T24), emp("E1", "2", D("1.0"), "$2", None)]
    got = staging.stage_employees(spark.createDataFrame(rows, EMPLOYEE_SCHEMA)).first()
    assert got["npi"] == "2"


def test_missing_npis_come_from_the_feed_as_it_is_now(spark, tmp_path):
    """A feed replaced between two runs of one session fills from its new values."""
    def deliver(npi):
        row = spark.createDataFrame(ENCOUNTERS, ENCOUNTER_SCHEMA).where("ENCOUNTER_ID = 'V1'")
        known = row.withColumn("PROVIDER_NPI", F.lit(npi))
        missing = row.withColumn("PROVIDER_NPI", F.lit(None).cast("string")).withColumn("ENCOUNTER_ID", F.lit("V9"))
        known.union(missing).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "clinic_encounters.parquet"))
        staged = jobs.stage_encounters(spark, str(tmp_path)).where("encounter_id = 'V9'")
        return staged.first()["provider_npi"]

    assert deliver("1000000001") == "1000000001"
    spark.catalog.refreshByPath(str(tmp_path / "clinic_encounters.parquet"))
    assert deliver("2000000002") == "2000000002"


def test_departments_without_a_salary_have_null_percentiles(spark):
    rows = spark.createDataFrame([("A", D("100")), ("A", D("300")), ("B", None)], "department string, annual_salary decimal(18,2)")
    got = {r["department"]: r for r in reports.approx_salary_percentiles(rows).collect()}
    assert got["A"]["n_salaries"] == 2 and got["B"]["n_salaries"] == 0
    assert [v for k, v in got["B"].asDict().items() if k not in ("department", "n_salaries")] == [None] * (len(got["B"]) - 2)


def test_percentiles_are_rounded_once(spark):
    rows = spark.createDataFrame([(D("12.49"),), (D("12.50"),)], "x decimal(18,2)")
    assert rows.agg(metrics.median_of_amounts("x", 0)).first()[0] == 12
