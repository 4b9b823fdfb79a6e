"""Record-level operators: versioning, deduplication, group-mode imputation,
and semi/anti joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


#: Rows to fill that share a key are spread over this many tasks, at the price of as many copies of the lookup.
FILL_PARTS = 16


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def _default_order(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in keys]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[Column],
) -> DataFrame:
    """Keep one row per key: the first in ``newest_first`` order.

    ``newest_first`` should end with tie-breakers that make the order total,
    so reruns (and recomputed tasks after an executor loss) keep the same row.
    Spark plans this as a partial top-1 before the shuffle, so a key with very
    many versions is reduced map-side and never lands whole in one task.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*newest_first)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per composite key.  When copies differ, the first in ``order``
    wins (by default: the remaining columns ascending, NULL first), which is a
    deterministic choice among copies."""
    return latest_per_key(df, keys, list(order) if order is not None else _default_order(df, keys))


def most_frequent(
    df: DataFrame,
    key: Column,
    value: Column,
    key_name: str = "key",
    value_name: str = "value",
) -> DataFrame:
    """The most frequent ``value`` per ``key`` (the group mode).

    NULL values count as a candidate and can win; a NULL key is a group.  Ties
    go to the greatest value (NULL lowest).  Returns ``key_name``,
    ``value_name``, ``frequency`` (rows of the winner) and ``candidates``
    (distinct values, NULL included).

    Both steps aggregate with map-side combining, so a key holding a large
    share of the rows is reduced before any shuffle.
    """
    pairs = df.groupBy(key.alias(key_name), value.alias(value_name)).agg(F.count(F.lit(1)).alias("__n"))
    best = pairs.groupBy(key_name).agg(
        F.max(F.struct(F.col("__n"), F.col(value_name))).alias("__best"),
        F.count(F.lit(1)).alias("candidates"),
    )
    return best.select(
        F.col(key_name),
        F.col("__best")[value_name].alias(value_name),
        F.col("__best")["__n"].alias("frequency"),
        F.col("candidates"),
    )


def fill_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    value: str,
    lookup_key: str,
    lookup_value: str,
    out: str,
) -> DataFrame:
    """``out`` = ``value`` when present, else the lookup's value for ``key``.

    A present value is never overwritten and a NULL key gets no fill.  The
    lookup is read with the query, never kept between queries, so a replaced
    feed is filled from its own values.

    A very frequent key doesn't gather its rows in one task: rows that need no
    fill are spread over all tasks by their content, the others over
    ``FILL_PARTS`` parts of their key, each of which meets a copy of the lookup.
    Only the lookup is held in memory for the join, the rows are not sorted.
    """
    lk = lookup.where(F.col(lookup_key).isNotNull() & F.col(lookup_value).isNotNull()).select(
        F.col(lookup_key).alias("__lk_key"),
        F.col(lookup_value).alias("__lk_value"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(FILL_PARTS - 1).cast("long"))).alias("__lk_part"),
    )
    content = F.xxhash64(*_cols(df.columns))
    to_fill = F.col(value).isNull() & F.col(key).isNotNull()
    # Parts below 0 meet no lookup row.
    part = F.when(to_fill, F.pmod(content, F.lit(FILL_PARTS))).otherwise(F.least(content, -1 - content))
    # Output keeps df's column order, with ``out`` in place of ``value`` when
    # the names agree, else appended.
    order = list(df.columns) if out in df.columns else [*df.columns, out]
    filled = F.coalesce(F.col(value), F.col("__lk_value"))
    parted = df.withColumn("__part", part)
    same = (parted[key] == lk["__lk_key"]) & (parted["__part"] == lk["__lk_part"])
    joined = parted.join(lk.hint("shuffle_hash"), same, "left")
    return joined.select(*[filled.alias(out) if c == out else F.col(c) for c in order])


def unmatched(df: DataFrame, other: DataFrame, on: str, other_on: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value does not occur in ``other`` (anti join)."""
    o = other.select(F.col(other_on or on).alias("__k")).where(F.col("__k").isNotNull())
    return df.join(o, df[on] == o["__k"], "left_anti")


def matched(df: DataFrame, other: DataFrame, on: str, other_on: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in ``other`` (semi join)."""
    o = other.select(F.col(other_on or on).alias("__k"))
    return df.join(o, df[on] == o["__k"], "left_semi")
