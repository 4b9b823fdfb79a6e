"""Call-backs, panels, unusual charges and months, the drill-down and the archive, on visits made up for the tests."""

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from clinmart.plans import alerts, archive, drilldown, patients, staging
from clinmart.sources.schemas import ENCOUNTER_DELIVERY_SCHEMA, ENCOUNTER_SCHEMA
from clinmart.sources.sinks import read_published

ANN, BEN = "1111111111", "2222222222"


def day(n, month=3):
    return dt.date(2025, month, n)


def visit(i, patient, date, status="Completed", npi=ANN, department="Eyes", wrvu=1, charge=100, kind="Procedure"):
    return (i, patient, f"DOE, {npi}", npi, date, department, kind, status, Decimal(wrvu), Decimal(charge))


def feed(spark, rows):
    return spark.createDataFrame(rows, ENCOUNTER_SCHEMA)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_patients_wait_from_their_first_open_visit(spark):
    raw = feed(spark, [
        visit("a1", "a", day(1)), visit("a2", "a", day(2), " cancelled "), visit("a2", "a", day(2), "CANCELLED"),
        visit("a3", "a", day(5), "No-Show", department=" Ears "),
        visit("b1", "b", day(2), "Cancelled"), visit("b2", "b", day(2)),  # completed another visit that day
        visit("c1", "c", day(3), "Cancelled"), visit("c1", "c", day(3)),  # one copy says completed
        visit("d1", "d", day(4), "Cancelled", department=None), visit("d2", "d", day(20)),  # completed after the report
        visit("e1", "e", day(4), "Pending"), visit("f1", "f", None, "Cancelled"), visit(None, "g", day(4), "Cancelled"),
    ])
    assert rows_of(patients.patients_to_recall(raw, day(10))) == [
        ("a", 2, day(2), day(5), day(1), 8, "Ears"), ("d", 1, day(4), day(4), None, 6, None),
    ]


def test_panels_break_ties_by_the_last_visit(spark):
    raw = feed(spark, [
        visit("a1", "a", day(1)), visit("a2", "a", day(2), npi=BEN), visit("a2", "a", day(2), npi=BEN),
        visit("b1", "b", day(1)), visit("b2", "b", day(1), npi=BEN), visit("b3", "b", day(9), npi="77"),
        visit("c1", "c", day(1), npi="unknown"), visit("d1", "d", day(1), "Cancelled"),
        visit("e1", "e", day(3)), visit("e2", "e", day(28), npi=BEN),
    ])
    got = patients.patient_panels(staging.completed_visits(raw, strict_npi=True), day(10))
    assert rows_of(got) == [
        ("a", BEN, 1, 2, day(2), 1), ("b", ANN, 1, 3, day(9), 2), ("c", None, 0, 1, day(1), None), ("e", ANN, 1, 1, day(3), 2),
    ]


@pytest.mark.parametrize("factor", [1, 8])
def test_unusual_charges_do_not_depend_on_the_price_level(spark, factor):
    # Quartiles 100 and 400: usual charges lie between 12.5 and 3200.
    charges = {"a": 100, "b": 100, "c": 200, "d": 400, "e": 400, "f": 3201, "g": 12, "h": 0, "i": -5}
    rows = [visit(i, "p", day(1), charge=c * factor, department=None) for i, c in charges.items()]
    rows += [visit("h", "p", day(1), "Cancelled", charge=70, department=None), visit("z", "p", day(1), charge=0, kind="Alone")]
    got = alerts.charge_exceptions(staging.completed_visits(feed(spark, rows), highest="charge_amount"))
    assert rows_of(got.select("encounter_id", "usual_charge", "issue")) == [
        ("f", 200.0 * factor, "HIGH"), ("g", 200.0 * factor, "LOW"), ("h", 200.0 * factor, "MISSING"),
        ("i", 200.0 * factor, "MISSING"), ("z", None, "MISSING"),
    ]


def test_alerts_tell_outliers_from_shifts(spark):
    months = [dt.date(2024 + k // 12, k % 12 + 1, 1) for k in range(24)]
    counts = {"STEADY": [10] * 24, "PEAK": [10] * 15 + [30] + [10] * 8, "DROP": [10] * 22 + [0, 2], "UP AND DOWN": [10] * 19 + [40, 0, 10, 10, 10]}
    rows = [(m, name, n) for name, series in counts.items() for m, n in zip(months, series) if n]
    rows += [(dt.date(2023, 5, 1), "STEADY", 900), (dt.date(2026, 1, 1), "STEADY", 900), (months[12], "NEW", 5)]
    trend = spark.createDataFrame(rows, "encounter_month date, visit_type string, completed_visits long")
    nobody = spark.createDataFrame([], "employee_key string, encounter_month date, completed_visits long")
    got = rows_of(alerts.volume_alerts(trend, nobody, "2024-01-01", "2026-01-01"))
    assert [(r[1], r[2], r[3], r[6]) for r in got] == [
        ("DROP", months[22], 0, "SHIFT"), ("DROP", months[23], 2, "SHIFT"), ("PEAK", months[15], 30, "OUTLIER"),
        ("UP AND DOWN", months[19], 40, "OUTLIER"), ("UP AND DOWN", months[20], 0, "OUTLIER"),
    ]
    assert {r[4] for r in got} == {10.0} and got[2][5] == pytest.approx(0.6745 * 20)


def test_staff_who_share_an_npi_count_once_in_a_line(spark):
    staff = [("e1", ANN, "Eyes"), ("e2", ANN, "Eyes"), ("e3", ANN, None), ("e4", None, "Eyes")]
    employees = spark.createDataFrame(staff, "employee_key string, npi string, department string")
    raw = feed(spark, [
        visit("1", "p", day(1), wrvu=2), visit("2", "p", day(2), department="Ears", npi=BEN), visit("3", "q", day(2), department=None),
    ])
    got = drilldown.output_drilldown(employees, staging.completed_visits(raw, highest="wrvu"))
    assert rows_of(got) == sorted([
        (0, None, None, None, 3, 4.0, 2),
        (1, "Eyes", None, None, 1, 2.0, 1), (1, "Ears", None, None, 1, 1.0, 1), (1, None, None, None, 1, 1.0, 1),
        (2, "Eyes", "Eyes", None, 1, 2.0, 1), (2, "Eyes", None, None, 1, 2.0, 1), (2, "Ears", None, None, 1, 1.0, 1),
        (2, None, "Eyes", None, 1, 1.0, 1), (2, None, None, None, 1, 1.0, 1),
        *[(3, "Eyes", line, e, 1, 2.0, 1) for e, _, line in staff[:3]], (3, "Ears", None, None, 1, 1.0, 1),
        *[(3, None, line, e, 1, 1.0, 1) for e, _, line in staff[:3]],
    ], key=repr)


def test_the_archive_keeps_every_state(spark):
    raw = feed(spark, [visit("1", "p", day(1)), visit("2", "p", day(2), wrvu=3), visit("3", "p", day(3), "Cancelled")])
    first = [(5, *visit("1", "p", day(1), "Cancelled")), (5, *visit("3", "p", day(3))), (5, *visit("4", "p", day(1, 4)))]
    second = [(7, *visit("4", "p", day(1, 4), "No-Show")), (7, *visit("2", "p", day(2), wrvu=4)), (9, *visit("2", "p", day(2), wrvu=4))]
    log = lambda rows: spark.createDataFrame(rows, ENCOUNTER_DELIVERY_SCHEMA)
    database = f"t_{uuid.uuid4().hex}"
    april = (5, day(1, 4), "PROCEDURE", 0, 1, 0.0, 1.0)
    changes = [april, (7, day(1), "PROCEDURE", 2, 2, 4.0, 5.0), (7, day(1, 4), "PROCEDURE", 1, 0, 1.0, 0.0)]
    assert rows_of(archive.archive_volume_mart(raw, log(first), "kept", database)) == [april]
    earlier = rows_of(read_published(spark, "kept", database))
    for rows in (first + second, 2 * (first + second)):
        assert rows_of(archive.archive_volume_mart(raw, log(rows), "kept", database)) == changes
        stored = read_published(spark, "kept", database)
        assert rows_of(stored.where("snapshot <= 5")) == earlier and stored.where("snapshot = 9").count() == 1
    assert rows_of(archive.archive_volume_mart(raw, log([]), "alone", database)) == []
