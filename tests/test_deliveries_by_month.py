"""Deliveries rewrite only the months that they change."""

import datetime as dt
import uuid

import pytest

from clinmart.plans import deliveries, staging
from clinmart.sources.schemas import ENCOUNTER_DELIVERY_SCHEMA, ENCOUNTER_SCHEMA
from clinmart.sources.sinks import publish_parts, publish_table, read_parts, read_published


def visit(i, month, npi, status="Completed", name="DOE, ANN"):
    """An invented encounter."""
    return (f"ENC{i}", f"MRN{i}", name, npi, dt.date(2025, month, 3), "Primary Care", "Procedure", status, None, None)


def files_by_month(df):
    """The months of a table's files, as the folders name them, with the files."""
    found = {}
    for f in df.inputFiles():
        found.setdefault(int(f.split("month=")[1][:6]), set()).add(f)
    return found


@pytest.fixture
def state(spark):
    """A way to apply a delivery to invented encounters of three months, in a database of its own."""
    raw = spark.createDataFrame([visit(1, 1, "1111111111"), visit(2, 2, "1111111111"), visit(3, 3, None), visit(4, 3, None, name=None)], ENCOUNTER_SCHEMA)
    database = f"t_{uuid.uuid4().hex}"
    return raw, lambda rows: deliveries.apply_encounter_delivery(raw, spark.createDataFrame(rows, ENCOUNTER_SCHEMA), "feed", database)


def npis(df):
    return {r["encounter_id"]: r["provider_npi"] for r in df.collect()}


def test_a_delivery_rewrites_its_months(state):
    _, deliver = state
    before = files_by_month(deliver([visit(1, 1, "1111111111")]))
    after = deliver([visit(2, 2, "1111111111", "Cancelled"), visit(5, 2, None)])
    now = files_by_month(after)
    assert now[202501] == before[202501] and now[202503] == before[202503] and not now[202502] & before[202502]
    assert npis(after) == {"ENC1": "1111111111", "ENC2": "1111111111", "ENC3": "1111111111", "ENC4": None, "ENC5": "1111111111"}
    assert {r["encounter_status"] for r in after.where("encounter_id = 'ENC2'").collect()} == {"CANCELLED"}


def test_a_new_most_frequent_npi_reaches_other_months(spark, state):
    raw, deliver = state
    before = files_by_month(deliver([visit(1, 1, "1111111111")]))
    rows = [visit(i, 4, "2222222222") for i in range(10, 15)]
    after = deliver(rows)
    now = files_by_month(after)
    assert now[202501] == before[202501] and now[202502] == before[202502] and now[202503] != before[202503]
    want = staging.stage_encounters(raw.union(spark.createDataFrame(rows, ENCOUNTER_SCHEMA)))
    assert npis(after) == npis(want) and npis(after)["ENC3"] == "2222222222"


def test_an_empty_delivery_changes_nothing(state):
    _, deliver = state
    before = deliver([])
    assert files_by_month(before) == files_by_month(deliver([])) and before.count() == 4


def test_a_log_rewrites_a_month_once(spark, state, monkeypatch):
    raw, _ = state
    written = []
    monkeypatch.setattr(deliveries, "publish_parts", lambda df, name, *rest: written.append(name) or publish_parts(df, name, *rest))
    log = [(i, *visit(1, 1, None, status)) for i, status in enumerate(["Cancelled", "No-Show", "Completed", "Pending"], 1)]
    rows = spark.createDataFrame(log[::-1], ENCOUNTER_DELIVERY_SCHEMA)
    after = deliveries.apply_encounter_log(raw, rows, "log", f"t_{uuid.uuid4().hex}")
    assert written == ["encounter_copies_log", "merged_encounters_log"]
    assert [r["encounter_status"] for r in after.where("encounter_id = 'ENC1'").collect()] == ["PENDING"] and after.count() == 4


def test_parts_of_a_table(spark):
    database = f"t_{uuid.uuid4().hex}"
    publish_table(spark.range(3).toDF("x"), "numbers", database=database)
    publish_parts(spark.createDataFrame([(1, 10), (2, 20)], "x int, part int"), "numbers", "part", database)
    publish_parts(spark.createDataFrame([(5, 20), (6, 30)], "x int, part int"), "numbers", "part", database)
    rows = lambda df: sorted(r["x"] for r in df.collect())
    assert rows(read_published(spark, "numbers", database)) == [1, 5, 6]
    assert rows(read_parts(spark, "numbers", "part", {20, 30, 40}, database)) == [5, 6]
    assert rows(read_parts(spark, "numbers", "part", {40}, database)) == []
    publish_table(spark.range(2).toDF("x"), "numbers", database=database)
    assert rows(read_published(spark, "numbers", database)) == [0, 1]
    publish_parts(spark.createDataFrame([], "x int, part int"), "nothing", "part", database)
    assert read_published(spark, "nothing", database).columns == ["x"]
