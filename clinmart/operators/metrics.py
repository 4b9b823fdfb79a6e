"""Aggregation, ranking and trend operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from clinmart.functions.numeric import div_round, from_cents, to_cents


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --------------------------------------------------------------------------
# Aggregates over 2-place amounts, exact to the hundredth.
# --------------------------------------------------------------------------


def mean_of_amounts(col: Column | str, digits: int = 2) -> Column:
    """Mean of a 2-place amount (NULLs ignored), rounded half away from zero.

    Computed as an exact decimal sum over a count rather than ``avg``, whose
    6-place intermediate result would round twice.
    """
    c = _c(col).cast("decimal(18,2)")
    return div_round(F.sum(c), F.count(c), digits)


def percentile_of_amounts(col: Column | str, p: float, digits: int = 2) -> Column:
    """Exact, linearly interpolated percentile of a 2-place amount.

    The percentile is taken over whole hundredths (integers), where the
    interpolation at 1/4, 1/2 and 3/4 is exact in binary, then rounded half
    away from zero to ``digits`` places.  Spark keeps one counter per distinct
    value per group, so the buffer grows with distinct amounts, not rows.
    """
    cents = F.percentile(to_cents(col), F.lit(p))
    if digits >= 2:
        return from_cents(cents)
    # Interpolated hundredths keep their quarters here, so that only one rounding takes place.
    return F.round(cents.cast("decimal(22,2)") / F.lit(100).cast("decimal(3,0)"), digits)


def median_of_amounts(col: Column | str, digits: int = 2) -> Column:
    """Exact interpolated median of a 2-place amount (see :func:`percentile_of_amounts`)."""
    return percentile_of_amounts(col, 0.5, digits)


def list_distinct(col: Column | str, sep: str = ", ") -> Column:
    """Distinct non-NULL values sorted ascending as text and joined with ``sep``;
    empty text when there are none."""
    return F.coalesce(F.array_join(F.array_sort(F.collect_set(_c(col).cast("string"))), sep), F.lit(""))


# --------------------------------------------------------------------------
# Grouping
# --------------------------------------------------------------------------


def period_rollup(
    df: DataFrame,
    date_col: str,
    dims: Sequence[str],
    aggs: Sequence[Column],
    period_name: str = "period_start",
    unit: str = "month",
) -> DataFrame:
    """Aggregate per calendar period (first day of the ``unit``) and dimensions.
    NULL dimension values form their own groups."""
    return df.groupBy(F.trunc(F.col(date_col), unit).alias(period_name), *[F.col(d) for d in dims]).agg(*aggs)


def breakdown(
    df: DataFrame,
    dimensions: Mapping[str, str],
    aggs: Sequence[Column],
    label_name: str = "dimension",
    value_name: str = "dimension_value",
) -> DataFrame:
    """The same aggregates per dimension, stacked with a label per block.

    ``dimensions`` maps a block label to a column.  One scan feeds every block
    (grouping sets), and a NULL value is its own row in its block.
    """
    labels = list(dimensions.keys())
    cols = [dimensions[k] for k in labels]
    grouped = df.groupingSets([[F.col(c)] for c in cols], *[F.col(c) for c in cols]).agg(
        *aggs, *[F.grouping(F.col(c)).alias(f"__g{i}") for i, c in enumerate(cols)]
    )
    label = None
    value = None
    for i, (lab, c) in enumerate(zip(labels, cols)):
        is_block = F.col(f"__g{i}") == 0
        label = F.when(is_block, F.lit(lab)) if label is None else label.when(is_block, F.lit(lab))
        v = F.col(c).cast("string")
        value = F.when(is_block, v) if value is None else value.when(is_block, v)
    agg_names = [c for c in grouped.columns if c not in cols and not c.startswith("__g")]
    return grouped.select(label.alias(label_name), value.alias(value_name), *agg_names)


# --------------------------------------------------------------------------
# Windows.  The partitions these run on are aggregates of bounded size
# (months x types, one service line's staff); none runs unpartitioned over a
# fact table.
# --------------------------------------------------------------------------


def running_total(value: Column, partition_by: Sequence[str], order_by: str) -> Column:
    """Running sum in ``order_by`` order that includes every row with the same
    ordering value (a RANGE frame), so peers share one total."""
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(F.col(order_by))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(w)


def share_of_group(value: str, partition_by: Sequence[str], digits: int = 2) -> Column:
    """``100 * value / total of the partition``, rounded half away from zero."""
    total = F.sum(F.col(value)).over(Window.partitionBy(*partition_by))
    return div_round(F.col(value).cast("decimal(28,4)") * F.lit(100), total, digits)


def rank_within(partition_by: Sequence[str], order_by: Sequence[Column]) -> Column:
    """1, 2, ... in ``order_by`` order within each partition, each row a distinct rank."""
    return F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))


def quantile_bucket(partition_by: Sequence[str], order_by: Sequence[Column], n: int = 4) -> Column:
    """Bucket 1..n in ``order_by`` order; the first (size mod n) buckets hold one
    extra row (six rows in quartiles: 1, 1, 2, 2, 3, 4)."""
    return F.ntile(n).over(Window.partitionBy(*partition_by).orderBy(*order_by))


def bucket_from_rank(rank: Column, size: Column, n: int = 4) -> Column:
    """The bucket (1..n) of the row at 1-based ``rank`` in a group of ``size``
    rows, with the same rule as :func:`quantile_bucket`.  Lets a bucket be
    derived from a rank already computed, without another sort."""
    base = F.floor(size / n)
    extra = size - base * n
    big = base + 1
    head = extra * big
    return F.when(rank <= head, F.floor((rank - 1) / big) + 1).otherwise(
        extra + F.floor((rank - head - 1) / F.greatest(base, F.lit(1))) + 1
    ).cast("int")


def period_growth(df: DataFrame, partition_by: Sequence[str], order_by: str, value: str, prev_name: str) -> DataFrame:
    """Adds the previous row's ``value`` in ``order_by`` order (gaps are not
    filled: the previous row present is used)."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(order_by))
    return df.withColumn(prev_name, F.lag(F.col(value)).over(w))


def pareto(df: DataFrame, count_col: str, total: Column, digits: int = 2) -> DataFrame:
    """Adds ``cumulative_pct``: 100 x (sum of ``count_col`` over all rows whose
    count is at least this row's) / ``total``; equal counts share one value.

    The cumulative sum runs over the distinct count values only -- at most
    about sqrt(2 x total) of them -- and is joined back, so no window ever
    holds the whole input in one task.
    """
    per_value = df.groupBy(F.col(count_col).alias("__v")).agg(F.sum(F.col(count_col)).alias("__s"))
    w = Window.orderBy(F.col("__v").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_value.select("__v", F.sum("__s").over(w).alias("__cum"))
    out = df.join(cum, df[count_col] == cum["__v"], "left")
    return out.withColumn(
        "cumulative_pct", div_round(F.col("__cum").cast("decimal(28,4)") * F.lit(100), total, digits)
    ).drop("__v", "__cum")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order (a per-partition top-k, then a
    merge; never a full sort)."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(df: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows whose within-group rank is at most ``k``."""
    return df.where(F.col(rank_col) <= k)
