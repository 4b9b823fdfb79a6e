"""Column functions: every helper takes and returns ``pyspark.sql.Column`` so
Catalyst sees (and codegens) the whole expression."""

from clinmart.functions.text import standardize_text, display_title_case, trim_spaces
from clinmart.functions.parse import (
    parse_currency,
    normalize_identifier,
    normalize_identifier_strict,
    clamp_non_negative,
)
from clinmart.functions.numeric import (
    div_round,
    pct,
    pct_variance,
    to_cents,
    from_cents,
    round_half_up,
    as_double,
)
from clinmart.functions.labels import versus_benchmark, classify, compensation_level

__all__ = [
    "standardize_text",
    "display_title_case",
    "trim_spaces",
    "parse_currency",
    "normalize_identifier",
    "normalize_identifier_strict",
    "clamp_non_negative",
    "div_round",
    "pct",
    "pct_variance",
    "to_cents",
    "from_cents",
    "round_half_up",
    "as_double",
    "versus_benchmark",
    "classify",
    "compensation_level",
]
