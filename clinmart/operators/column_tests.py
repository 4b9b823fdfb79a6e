"""Declarative column tests: not null, unique, accepted values, not constant.

Each test yields its number of failures; a test passes with 0.

* ``not_null`` -- rows where the column is NULL.
* ``unique`` -- non-NULL values that occur twice or more.
* ``accepted_values`` -- distinct non-NULL values outside the list.
* ``not_constant`` -- 1 when the column has exactly one distinct value.

:func:`run_column_tests` evaluates all tests of one table in one aggregate,
plus one grouped pass per ``unique`` test.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["table_name", "column_name", "test_name", "failures", "status"]


@dataclass(frozen=True)
class ColumnTest:
    table: str
    column: str
    test: str
    values: tuple = ()


def _failures(t: ColumnTest):
    c = F.col(t.column)
    if t.test == "not_null":
        return F.count_if(c.isNull())
    if t.test == "accepted_values":
        return F.count_distinct(F.when(~c.isin(list(t.values)), c))
    if t.test == "not_constant":
        return F.when(F.count_distinct(c) == 1, F.lit(1)).otherwise(F.lit(0))
    raise ValueError(f"unknown column test {t.test!r}")


def _rows(table: str, pairs: Sequence[tuple[ColumnTest, object]], df: DataFrame) -> DataFrame:
    packed = F.array(
        *[
            F.struct(
                F.lit(t.table).alias("table_name"),
                F.lit(t.column).alias("column_name"),
                F.lit(t.test).alias("test_name"),
                expr.cast("bigint").alias("failures"),
            )
            for t, expr in pairs
        ]
    )
    return df.agg(packed.alias("__t")).select(F.inline("__t"))


def run_column_tests(tables: Mapping[str, DataFrame], tests: Sequence[ColumnTest]) -> DataFrame:
    """One row per test: table_name, column_name, test_name, failures, status."""
    parts: list[DataFrame] = []
    for table, df in tables.items():
        mine = [t for t in tests if t.table == table]
        simple = [(t, _failures(t)) for t in mine if t.test != "unique"]
        if simple:
            parts.append(_rows(table, simple, df))
        for t in mine:
            if t.test == "unique":
                dup_values = df.where(F.col(t.column).isNotNull()).groupBy(t.column).count().where("count > 1")
                parts.append(
                    dup_values.agg(
                        F.lit(t.table).alias("table_name"),
                        F.lit(t.column).alias("column_name"),
                        F.lit("unique").alias("test_name"),
                        F.count(F.lit(1)).cast("bigint").alias("failures"),
                    )
                )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "PASS").otherwise("FAIL"))
