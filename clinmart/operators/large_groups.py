"""Exact ranks and percentiles for groups that are too large for one task.

A window over a group sorts all of its rows in one task, however large the group is.
These operators divide every group into ranges of the ordering value, work on each
range by itself, and bring in from the other ranges only how many rows they hold.
They compute their input once and store it under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinmart.sources.sinks import store_layer

#: Values that agree in all but their last bits are one range: up to 65,536 distinct ones.
RANGE_BITS = 16


def _join_groups(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join in which NULL keys match each other."""
    renamed = other.withColumnsRenamed({k: f"__{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return df.join(renamed, same, "left").drop(*[f"__{k}" for k in keys])


def rank_in_groups(df: DataFrame, groups: Sequence[str], order_by: Sequence[Column], rank: str, size: str) -> DataFrame:
    """Adds each row's place (1, 2, ...) in its group, and the number of rows of the group.

    The table is sorted into ranges of groups and order, so a large group spans many
    tasks and a task holds one range. Rows are numbered within their range, after the
    rows that the group has in earlier ranges. NULL is a group of its own. The order
    must tell rows apart for the ranks to be the same on every run.
    """
    ranges = store_layer(df.repartitionByRange(*groups, *order_by).withColumn("range", F.spark_partition_id()))
    keys = [*groups, "range"]
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        ranges.groupBy(*keys).agg(F.count("*").alias("__n"))
        .withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
        .withColumn(size, F.sum("__n").over(Window.partitionBy(*groups)))
        .drop("__n")
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = _join_groups(ranges.withColumn("__place", place), counts, keys)
    return ranked.withColumn(rank, (F.col("__before") + F.col("__place")).cast("int")).drop("range", "__place", "__before")


def percentiles_in_groups(df: DataFrame, groups: Sequence[str], value: Column, points: Mapping[str, float]) -> DataFrame:
    """The groups with an exact, linearly interpolated percentile of a whole number for each of ``points``.

    Counts of values per range tell which range of each group holds the values in
    question; only those ranges are then looked into. NULL values don't count, and
    a group without others is left out.
    """
    values = store_layer(df.select(*groups, value.cast("long").alias("__v")).where("__v IS NOT NULL"))
    values = values.withColumn("__range", F.shiftright("__v", RANGE_BITS))
    own, keys = Window.partitionBy(*groups), [*groups, "__range"]
    at = F.array(*[F.lit(float(p)) * (F.col("__size") - 1) for p in points.values()])
    around = F.array_distinct(F.flatten(F.transform(at, lambda x: F.array(F.floor(x), F.ceil(x)))))
    ranges = (
        values.groupBy(*keys).agg(F.count("*").alias("__n"))
        .withColumn("__size", F.sum("__n").over(own))
        .withColumn("__before", F.sum("__n").over(own.orderBy("__range")) - F.col("__n"))
        .withColumn("__wanted", F.filter(around, lambda k: (k >= F.col("__before")) & (k < F.col("__before") + F.col("__n"))))
        .where(F.size("__wanted") > 0)
    )
    # Numbers alone are aggregated in a hash table of the distinct values; an array among them would make each task sort all its rows.
    counted = _join_groups(values, ranges.drop("__n", "__wanted"), keys).where("__size IS NOT NULL").groupBy(*keys, "__v").agg(
        F.count("*").alias("__n"), *[F.any_value(c).alias(c) for c in ("__size", "__before")]
    )
    last = F.col("__before") + F.sum("__n").over(Window.partitionBy(*keys).orderBy("__v"))
    held = F.filter(around, lambda k: (k >= F.col("__last") - F.col("__n")) & (k < F.col("__last")))
    found = counted.withColumn("__last", last).select(*groups, "__size", "__v", F.explode(held).alias("__k"))
    # At most two values for each point are left of a group.
    by_place = F.map_from_entries(F.collect_list(F.struct("__k", "__v")))

    def percentile(p: float) -> Column:
        x = F.lit(float(p)) * (F.col("__size") - 1)
        low, high = F.col("__by")[F.floor(x)], F.col("__by")[F.ceil(x)]
        return F.when(F.floor(x) == F.ceil(x), low).otherwise((F.ceil(x) - x) * low + (x - F.floor(x)) * high).cast("double")

    grouped = found.groupBy(*groups, "__size").agg(by_place.alias("__by"))
    return grouped.select(*groups, *[percentile(p).alias(name) for name, p in points.items()])
