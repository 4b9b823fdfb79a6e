"""Reusable DataFrame operators.  They take column names, so they work on any
table; the plans bind them to the clinical schema.  None collects rows to the driver,
and all stay lazy but those of ``large_groups``, which store their input once."""

from clinmart.operators.records import (
    latest_per_key,
    dedupe,
    most_frequent,
    fill_from_lookup,
    unmatched,
    matched,
)
from clinmart.operators.large_groups import percentiles_in_groups, rank_in_groups
from clinmart.operators.metrics import (
    period_rollup,
    running_total,
    share_of_group,
    rank_within,
    quantile_bucket,
    bucket_from_rank,
    pareto,
    period_growth,
    top_k,
    top_k_per_group,
    breakdown,
    list_distinct,
    median_of_amounts,
    percentile_of_amounts,
    mean_of_amounts,
)

__all__ = [
    "latest_per_key",
    "dedupe",
    "most_frequent",
    "fill_from_lookup",
    "unmatched",
    "matched",
    "period_rollup",
    "running_total",
    "share_of_group",
    "rank_within",
    "quantile_bucket",
    "bucket_from_rank",
    "rank_in_groups",
    "percentiles_in_groups",
    "pareto",
    "period_growth",
    "top_k",
    "top_k_per_group",
    "breakdown",
    "list_distinct",
    "median_of_amounts",
    "percentile_of_amounts",
    "mean_of_amounts",
]
