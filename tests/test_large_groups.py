"""Ranks, percentiles and fills of groups that span many tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from clinmart.operators import bucket_from_rank, fill_from_lookup, percentiles_in_groups, rank_in_groups


@pytest.fixture(scope="module")
def costs(spark):
    """Invented costs: nine in ten rows in one group, a NULL group, a group of one, ties and NULL values."""
    rng = random.Random(6)
    rows = [
        (i, rng.choice(["large"] * 18 + [None, "small"]), None if i % 50 == 0 else rng.choice([5, -70_000, rng.randrange(10**9)]))
        for i in range(4000)
    ]
    return spark.createDataFrame([*rows, (9000, "one", 7), (9001, "none", None)], "id long, line string, cost long").repartition(7)


def test_ranks_equal_a_window(spark, costs):
    order = [F.col("cost").desc_nulls_first(), F.col("id")]
    line = Window.partitionBy("line")
    want = costs.withColumn("place", F.row_number().over(line.orderBy(*order))).withColumn("n", F.count("*").over(line))
    want = want.withColumn("quarter", F.ntile(4).over(line.orderBy(*order)))
    got = rank_in_groups(costs, ["line"], order, "place", "n").withColumn("quarter", bucket_from_rank(F.col("place"), F.col("n")))
    assert sorted(map(tuple, got.select(want.columns).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_a_large_group_is_ranked_in_many_tasks(spark, costs):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = rank_in_groups(costs, ["line"], [F.col("cost"), F.col("id")], "place", "n")
        sizes = ranked.where("line = 'large'").groupBy(F.spark_partition_id()).count().collect()
        assert max(r[1] for r in sizes) < 0.5 * sum(r[1] for r in sizes)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_percentiles_equal_the_aggregate(costs):
    points = {"low": 0.25, "mid": 0.5, "high": 0.9, "least": 0.0, "most": 1.0}
    want = costs.where("cost IS NOT NULL").groupBy("line").agg(*[F.percentile("cost", p).alias(n) for n, p in points.items()])
    got = percentiles_in_groups(costs, ["line"], F.col("cost"), points)
    key = lambda r: str(r[0])
    for a, b in zip(sorted(got.collect(), key=key), sorted(want.collect(), key=key), strict=True):
        assert a[0] == b[0] and tuple(a)[1:] == pytest.approx(tuple(b)[1:])


def test_percentiles_sort_no_rows_to_count_values(costs, capsys):
    percentiles_in_groups(costs, ["line"], F.col("cost"), {"mid": 0.5}).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_no_rows(costs):
    none = costs.where("id < 0")
    assert rank_in_groups(none, ["line"], [F.col("cost")], "place", "n").count() == 0
    assert percentiles_in_groups(none, ["line"], F.col("cost"), {"mid": 0.5}).count() == 0


def test_rows_of_a_frequent_key_are_filled_in_many_tasks(spark):
    own, key = F.when(F.col("id") % 2 == 0, "own"), F.when(F.col("id") % 10 > 0, "A")
    rows = spark.range(0, 4000, 1, 1).select("id", key.alias("key"), own.alias("value"))
    lookup = spark.createDataFrame([("A", "found"), ("B", "other"), ("C", None)], "k string, v string")
    # Spark must neither copy the lookup to all tasks nor put small tasks together.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        filled = fill_from_lookup(rows, lookup, "key", "value", "k", "v", "value").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r["id"]: r["value"] for r in filled} == {i: "own" if i % 2 == 0 else "found" for i in range(4000)}
    assert len(filled) == 4000 and max(Counter(r["task"] for r in filled).values()) < 2000
