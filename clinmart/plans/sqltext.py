"""Fragments for the reference SQL statements kept beside each plan.

The statements run in DuckDB over the raw tables.  DuckDB divides decimals as
doubles, so exact half-away-from-zero rounding is spelled out in 128-bit
integer arithmetic: ``rdiv(n, d)`` is ``n / d`` rounded to a whole number.
"""


def rdiv(n: str, d: str) -> str:
    """SQL for ``n / d`` rounded half away from zero to an integer (HUGEINT);
    NULL when either is NULL or ``d`` is 0.  ``n`` and ``d`` must be integral."""
    N = f"CAST(({n}) AS HUGEINT)"
    D = f"CAST(({d}) AS HUGEINT)"
    return (
        f"(CASE WHEN {D} = 0 THEN NULL ELSE "
        f"sign({N}) * sign({D}) * ((2 * abs({N}) + abs({D})) // (2 * abs({D}))) END)"
    )


def hundredths_to_double(h: str) -> str:
    """Whole hundredths to the double nearest the 2-place value."""
    return f"(CAST(({h}) AS DOUBLE) / 100.0)"


def ratio(n: str, d: str, digits: int) -> str:
    """SQL for ``round(n / d, digits)`` as a double, with integral ``n``, ``d``."""
    scale = 10**digits
    return f"(CAST({rdiv(f'({n}) * {scale}', d)} AS DOUBLE) / {scale}.0)"


def norm_npi(col: str) -> str:
    """Normalised identifier: spaces and dots deleted, read as a whole number."""
    s = f"replace(replace({col}, ' ', ''), '.', '')"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') "
        f"THEN CAST(TRY_CAST({s} AS DECIMAL(38,0)) AS VARCHAR) END)"
    )


def norm_npi_strict(col: str) -> str:
    """As :func:`norm_npi` after trimming and removing one trailing ``.0``."""
    return norm_npi(f"regexp_replace(trim({col}), '\\.0$', '')")


def cents(col: str) -> str:
    return f"CAST(({col}) * 100 AS HUGEINT)"
