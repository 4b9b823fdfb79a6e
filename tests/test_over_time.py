"""Hand-worked employee versions: late, undated, repeated and differing rows."""

from datetime import datetime

from pyspark.sql import functions as F

from clinmart import jobs
from clinmart.plans import history
from clinmart.sources.schemas import EMPLOYEE_DELIVERY_SCHEMA, EMPLOYEE_SCHEMA

JAN, FEB, MAR = (datetime(2025, m, 1, 8) for m in (1, 2, 3))


def _rows(spark, rows, schema):
    """Made-up employee rows with only the named columns filled."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _master(spark):
    return _rows(spark, [
        {"EMPLOYEE_ID": "a", "LAST_UPDATED": JAN, "ANNUAL_SALARY": "$1,000", "DEPARTMENT": " X "},
        {"EMPLOYEE_ID": "a", "LAST_UPDATED": MAR, "ANNUAL_SALARY": "3000"},
        {"EMPLOYEE_ID": "b", "LAST_UPDATED": None, "ANNUAL_SALARY": "5"},
        {"EMPLOYEE_ID": None, "LAST_UPDATED": JAN},
    ], EMPLOYEE_SCHEMA)


def _deliveries(spark):
    late = {"DELIVERY_ID": 1, "EMPLOYEE_ID": "a", "LAST_UPDATED": FEB, "ANNUAL_SALARY": "2000"}
    return _rows(spark, [
        late, late, {**late, "DELIVERY_ID": 2},
        {"DELIVERY_ID": 1, "EMPLOYEE_ID": "b", "LAST_UPDATED": MAR, "ANNUAL_SALARY": "4"},
        {"DELIVERY_ID": 1, "EMPLOYEE_ID": "c", "LAST_UPDATED": MAR},
        {"DELIVERY_ID": 2, "EMPLOYEE_ID": "c", "LAST_UPDATED": MAR},
        {"DELIVERY_ID": 2, "EMPLOYEE_ID": "a", "LAST_UPDATED": None, "ANNUAL_SALARY": "9"},
    ], EMPLOYEE_DELIVERY_SCHEMA)


def test_history_places_late_versions_by_their_stamp(spark):
    got = history.employee_history(_master(spark), _deliveries(spark))
    columns = ["employee_id", "version", "valid_from", "valid_to", "is_current", "annual_salary"]
    assert sorted(tuple(r) for r in got.select(*columns).collect()) == [
        ("a", 1, JAN, FEB, False, 1000), ("a", 2, FEB, MAR, False, 2000), ("a", 3, MAR, None, False, 3000),
        ("a", 4, None, None, True, 9), ("b", 1, MAR, None, False, 4), ("b", 2, None, None, True, 5),
        ("c", 1, MAR, None, True, None),
    ]
    assert got.where("version = 1 AND employee_id = 'a'").first()["department"] == "X"


def test_stale_rows_are_older_than_the_stored_version(spark):
    got = history.stale_delivery_report(_master(spark), _deliveries(spark))
    assert sorted((tuple(r) for r in got.collect()), key=str) == [
        (1, "a", FEB, MAR, 28, 2), (1, "b", MAR, None, None, 2), (2, "a", FEB, MAR, 28, 1),
    ]


def test_history_is_stored_and_whole(spark, sf0001):
    first = jobs.employee_history(spark, sf0001).collect()
    again = jobs.employee_history(spark, sf0001)
    assert sorted(map(str, first)) == sorted(map(str, again.collect()))
    assert again.where("is_current").count() == again.select("employee_id").distinct().count() > 0
    assert spark.table("clinmart.employee_history").count() == len(first)


def test_yearly_cost_uses_the_version_in_force(spark):
    raw = _rows(spark, [
        {"EMPLOYEE_ID": "a", "LAST_UPDATED": datetime(2023, 12, 31, 23), "ANNUAL_SALARY": "100"},
        {"EMPLOYEE_ID": "a", "LAST_UPDATED": datetime(2024, 1, 1), "ANNUAL_SALARY": "150"},
        {"EMPLOYEE_ID": "a", "LAST_UPDATED": None, "ANNUAL_SALARY": "999"},
        {"EMPLOYEE_ID": "b", "LAST_UPDATED": None, "ANNUAL_SALARY": "300"},
    ], EMPLOYEE_SCHEMA)
    employees = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", None)], "employee_id string, npi string")
    visits = [("1", 2022, 10), ("1", 2023, 10), ("1", 2024, 10), ("2", 2024, 10), ("2", 2026, 0), (None, 2024, 7)]
    encounters = spark.createDataFrame(
        [(npi, datetime(year, 12, 31).date(), "COMPLETED", wrvu) for npi, year, wrvu in visits],
        "provider_npi string, encounter_date date, encounter_status string, wrvu int",
    ).withColumn("wrvu", F.col("wrvu").cast("decimal(18,2)"))
    got = history.yearly_cost_per_wrvu(history.yearly_output(raw, employees, encounters))
    columns = ["employee_key", "year", "cost_per_wrvu", "line_median_cost", "prev_year_cost", "pct_change"]
    assert sorted(tuple(r) for r in got.select(*columns).collect()) == [
        ("a", 2022, 10.0, 10.0, None, None), ("a", 2023, 10.0, 10.0, 10.0, 0.0), ("a", 2024, 15.0, 22.5, 10.0, 50.0),
        ("b", 2024, 30.0, 22.5, None, None), ("b", 2026, None, None, None, None),
    ]


def test_yearly_output_adds_up_to_the_total(spark, odd):
    yearly = jobs.yearly_cost_per_wrvu(spark, odd).groupBy("employee_key").agg(F.round(F.sum("total_wrvu"), 2).alias("w"))
    total = jobs.employee_cost_per_wrvu(spark, odd).select("employee_key", "total_wrvu")
    assert sorted(map(tuple, yearly.collect())) == sorted(map(tuple, total.collect()))
