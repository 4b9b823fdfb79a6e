"""Forecasts of visits, and what logged deliveries changed."""

import datetime as dt
import uuid

import pytest

from clinmart import jobs
from clinmart.plans import deliveries, forecast, staging
from clinmart.sources.schemas import ENCOUNTER_DELIVERY_SCHEMA, ENCOUNTER_SCHEMA
from clinmart.sources.sinks import read_published
from clinmart.sources.tables import read_encounter_deliveries, read_encounters
from tests.conftest import assert_same_rows, duck_for

AS_OF = dt.date(2026, 1, 1)


def months_before(n):
    """The first days of the n months before AS_OF, the earliest first."""
    return [dt.date(2026 - (k + 11) // 12, 12 - (k - 1) % 12, 1) for k in range(n, 0, -1)]


@pytest.fixture(scope="module")
def trend(spark):
    rows = [(m, "STEADY", 50) for m in months_before(27)]
    rows += [(m, "SEASONAL", 100 * m.month) for m in months_before(27)]
    rows += [(m, "RISING", 40 if i < 20 else 90) for i, m in enumerate(months_before(27))]
    rows += [(dt.date(2019, 5, 1), "GONE", 8), (dt.date(2025, 11, 1), "RARE", 24), (AS_OF, "LATER", 9), (AS_OF, "STEADY", 900)]
    return spark.createDataFrame(rows, "encounter_month date, visit_type string, completed_visits long")


def test_each_type_gets_the_method_that_came_nearest(trend):
    got = {}
    for r in forecast.forecast_monthly_visits(trend, AS_OF, 14).collect():
        got.setdefault(r["visit_type"], {})[r["forecast_month"]] = tuple(r)[2:]
    assert set(got) == {"STEADY", "SEASONAL", "RISING", "GONE", "RARE"} and {len(v) for v in got.values()} == {14}
    assert set(got["STEADY"].values()) == {(50, 0, 0)} and set(got["GONE"].values()) == {(0, 0, 0)}
    assert all(v == (100 * m.month, 0, 450) for m, v in got["SEASONAL"].items())
    [rising] = set(got["RISING"].values())
    assert rising == pytest.approx((90, 0, 90 - (40 * 8 + 90 * 4) / 12))
    # A month without a row had no visits: the plain average of nothing is off by 24 in one of three months.
    assert set(got["RARE"].values()) == {(2, 8, 8)}


def test_forecasts_of_the_feed(spark, sf0001):
    rows = jobs.forecast_monthly_visits(spark, sf0001).collect()
    assert rows and all(r["forecast_visits"] >= 0 and r["backtest_error"] <= r["baseline_error"] for r in rows)
    assert len({(r["visit_type"], r["forecast_month"]) for r in rows}) == len(rows) == 3 * len({r["visit_type"] for r in rows})


def visit(i, status="Completed", date=dt.date(2025, 3, 3), wrvu=None):
    """An invented encounter."""
    return (f"ENC{i}" if i else None, f"MRN{i}", "DOE, ANN", "1111111111", date, "Primary Care", "Procedure", status, wrvu, None)


def test_a_log_is_applied_in_order(spark):
    raw = spark.createDataFrame([visit(1), visit(2)], ENCOUNTER_SCHEMA)
    log = [
        (8, *visit(1, "Cancelled")), (8, *visit(3)), (8, *visit(3)), (8, *visit(0)), (8, *visit(0)),
        (7, *visit(1, " COMPLETED ")), (7, *visit(2, "No-Show")), (7, *visit(4, date=dt.date(2025, 5, 1))), (7, *visit(5, date=None)),
        (9, *visit(1, "cancelled")), (10, *visit(6, date=None)),
    ]
    rows = spark.createDataFrame(log, ENCOUNTER_DELIVERY_SCHEMA)
    want = [(7, 3, 1, 1, 1, 1, 2), (8, 2, 1, 1, 0, 1, 1), (9, 1, 0, 0, 1, 0, 0), (10, 0, 0, 0, 0, 1, 0)]
    assert sorted(map(tuple, deliveries.delivery_ledger(raw, rows).collect())) == want
    assert sorted(map(tuple, deliveries.delivery_ledger(raw, rows.union(rows)).collect())) == want
    database = f"t_{uuid.uuid4().hex}"
    status = lambda df: sorted((r["encounter_id"], r["encounter_status"]) for r in df.collect())
    once = status(deliveries.apply_encounter_log(raw, rows, "log", database))
    assert once == [("ENC1", "CANCELLED"), ("ENC2", "NO-SHOW"), ("ENC3", "COMPLETED"), ("ENC4", "COMPLETED")]
    assert status(deliveries.apply_encounter_log(raw, rows, "log", database)) == once


def test_ledger_of_the_stored_log(spark, odd):
    database = f"t_{uuid.uuid4().hex}"
    assert_same_rows(jobs.encounter_delivery_ledger(spark, odd, database), duck_for(odd), deliveries.DELIVERY_LEDGER_SQL)
    # Every delivered visit is stored once.
    raw, log = read_encounters(spark, odd), read_encounter_deliveries(spark, odd)
    both = staging.clean_encounters(raw).unionByName(staging.clean_encounters(log))
    assert read_published(spark, "stage_encounters", database).count() == staging.one_copy_per_encounter(both).count()
