"""Staging models: the cleaned, current view of each raw extract.

* :func:`stage_employees` -- newest version per employee, text trimmed,
  salary parsed; an employee whose newest version lacks FTE is removed.
* :func:`stage_encounters` -- encounters with text standardised, measures
  clamped, missing provider NPIs filled from the provider's most frequent
  NPI, and one row per (encounter id, patient, date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.functions import (
    clamp_non_negative,
    normalize_identifier,
    normalize_identifier_strict,
    parse_currency,
    standardize_text,
)
from clinmart.operators import dedupe, fill_from_lookup, latest_per_key, most_frequent
from clinmart.plans import sqltext as q

EMPLOYEE_COLUMNS = [
    "employee_key",
    "employee_id",
    "full_name",
    "npi",
    "job_title",
    "worker_type",
    "department",
    "cost_center",
    "fte",
    "annual_salary",
    "hire_date",
    "termination_date",
    "location",
    "last_updated",
    "loaded_at",
]

ENCOUNTER_COLUMNS = [
    "encounter_key",
    "encounter_id",
    "patient_id",
    "provider_name",
    "provider_npi",
    "encounter_date",
    "department",
    "visit_type",
    "encounter_status",
    "wrvu",
    "charge_amount",
    "loaded_at",
]

ENCOUNTER_KEY = ["encounter_id", "patient_id", "encounter_date"]


def _stamp(loaded_at) -> Column:
    """The load stamp: one timestamp per run (``current_timestamp`` is fixed
    for the whole query) unless a pinned value is given."""
    if loaded_at is None:
        return F.current_timestamp()
    return F.lit(loaded_at).cast("timestamp")


# --------------------------------------------------------------------------
# Employees
# --------------------------------------------------------------------------


def clean_employees(raw: DataFrame) -> DataFrame:
    """Rows with an id, renamed to lower case, text trimmed (worker type also
    upper-cased) and salary parsed to whole dollars.  Every version is kept."""
    return raw.where(F.col("EMPLOYEE_ID").isNotNull()).select(
        F.col("EMPLOYEE_ID").alias("employee_id"),
        standardize_text("FULL_NAME").alias("full_name"),
        F.col("NPI").alias("npi"),
        standardize_text("JOB_TITLE").alias("job_title"),
        standardize_text("WORKER_TYPE", "upper").alias("worker_type"),
        standardize_text("DEPARTMENT").alias("department"),
        standardize_text("COST_CENTER").alias("cost_center"),
        F.col("FTE").cast("decimal(18,2)").alias("fte"),
        parse_currency("ANNUAL_SALARY").alias("annual_salary"),
        F.col("HIRE_DATE").alias("hire_date"),
        F.col("TERMINATION_DATE").alias("termination_date"),
        standardize_text("LOCATION").alias("location"),
        F.col("LAST_UPDATED").alias("last_updated"),
    )


def employee_version_order(df: DataFrame) -> list[Column]:
    """Newest first; a NULL stamp counts as newest.  The remaining columns
    break ties so the choice is the same on every run."""
    rest = [c for c in df.columns if c not in ("employee_id", "last_updated")]
    return [F.col("last_updated").desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]


def current_employee_versions(cleaned: DataFrame) -> DataFrame:
    """The newest cleaned version of every employee, before the FTE rule."""
    return latest_per_key(cleaned, ["employee_id"], employee_version_order(cleaned))


def finish_employees(current: DataFrame, loaded_at=None, default_fte: str | None = None) -> DataFrame:
    """Apply the FTE rule to the newest versions and add the key and stamp.

    By default an employee whose newest version lacks FTE is dropped (an older
    version never takes over); with ``default_fte`` it is kept with that FTE.
    """
    if default_fte is None:
        kept = current.where(F.col("fte").isNotNull())
    else:
        kept = current.withColumn("fte", F.coalesce(F.col("fte"), F.lit(default_fte).cast("decimal(18,2)")))
    return kept.select(
        F.col("employee_id").alias("employee_key"),
        *[F.col(c) for c in EMPLOYEE_COLUMNS[1:-1]],
        _stamp(loaded_at).alias("loaded_at"),
    )


def stage_employees(raw: DataFrame, loaded_at=None, default_fte: str | None = None) -> DataFrame:
    """Current cleaned employee roster (see module docstring)."""
    return finish_employees(current_employee_versions(clean_employees(raw)), loaded_at, default_fte)


# --------------------------------------------------------------------------
# Encounters
# --------------------------------------------------------------------------


def provider_npi_lookup(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Per space-trimmed provider name (case-sensitive; NULL is one group), the
    most frequent normalised NPI over every raw row that has an NPI -- rows
    without an id and repeated rows vote too.  A value that normalises to NULL
    is a candidate and can win.  Columns: provider_name, known_npi,
    npi_frequency, candidates."""
    norm = normalize_identifier_strict if strict else normalize_identifier
    voters = raw.where(F.col("PROVIDER_NPI").isNotNull())
    return most_frequent(
        voters,
        standardize_text("PROVIDER_NAME"),
        norm("PROVIDER_NPI"),
        key_name="provider_name",
        value_name="known_npi",
    ).withColumnRenamed("frequency", "npi_frequency")


def lookup_from_votes(votes: DataFrame) -> DataFrame:
    """The lookup's (provider_name, known_npi) from row counts ``n`` per pair, which may be spread over several rows."""
    pairs = votes.groupBy("provider_name", "known_npi").agg(F.sum("n").alias("n"))
    best = pairs.groupBy("provider_name").agg(F.max(F.struct("n", "known_npi")).alias("best"))
    return best.select("provider_name", "best.known_npi")


def clean_encounters(raw: DataFrame, strict: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Rows with an id, renamed, text standardised, own NPI normalised and
    measures clamped (NULL or negative becomes 0).  A delivery's LOADED_AT and
    the raw columns in ``keep`` are carried through."""
    norm = normalize_identifier_strict if strict else normalize_identifier
    extra = [c for c in raw.columns if c == "LOADED_AT" or c in (keep or [])]
    return raw.where(F.col("ENCOUNTER_ID").isNotNull()).select(
        F.col("ENCOUNTER_ID").alias("encounter_id"),
        F.col("PATIENT_MRN").alias("patient_id"),
        standardize_text("PROVIDER_NAME").alias("provider_name"),
        norm("PROVIDER_NPI").alias("provider_npi"),
        F.col("ENCOUNTER_DATE").alias("encounter_date"),
        standardize_text("DEPARTMENT").alias("department"),
        standardize_text("VISIT_TYPE", "upper").alias("visit_type"),
        standardize_text("ENCOUNTER_STATUS", "upper").alias("encounter_status"),
        clamp_non_negative("WRVU").cast("decimal(18,2)").alias("wrvu"),
        clamp_non_negative("CHARGE_AMOUNT").cast("decimal(18,2)").alias("charge_amount"),
        *[F.col(c) for c in extra],
    )


def fill_provider_npi(cleaned: DataFrame, lookup: DataFrame) -> DataFrame:
    """A missing NPI takes the lookup's value for the provider's trimmed name;
    a present NPI is never overwritten and a NULL name gets no fill."""
    return fill_from_lookup(
        cleaned,
        lookup,
        key="provider_name",
        value="provider_npi",
        lookup_key="provider_name",
        lookup_value="known_npi",
        out="provider_npi",
    )


def encounter_copy_order(df: DataFrame, newest_first: str | None = None) -> list[Column]:
    """Which copy of an (id, patient, date) key survives: with
    ``newest_first``, the latest stamp in that column (NULL counting as
    earliest); then the cleaned columns, ascending with NULL first, so the
    choice among differing copies is deterministic."""
    cols = [c for c in ENCOUNTER_COLUMNS[1:-1] if c not in ENCOUNTER_KEY]
    order = [F.col(newest_first).desc_nulls_last()] if newest_first else []
    return order + [F.col(c).asc_nulls_first() for c in cols]


def one_copy_per_encounter(
    rows: DataFrame, newest_first: str | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Keep one row per (id, patient, date) and drop keys lacking a patient or
    a date (removing them before the shuffle gives the same rows).  The columns
    in ``keep`` break remaining ties, after the published columns."""
    complete = rows.where(F.col("patient_id").isNotNull() & F.col("encounter_date").isNotNull())
    order = encounter_copy_order(complete, newest_first) + [F.col(c).asc_nulls_first() for c in keep or []]
    return dedupe(complete, ENCOUNTER_KEY, order)


def finish_encounters(
    filled: DataFrame, loaded_at=None, newest_first: str | None = None, keep: list[str] | None = None
) -> DataFrame:
    """One row per encounter with its key and stamp.  ``keep`` names extra columns to carry along."""
    return stamp_encounters(one_copy_per_encounter(filled, newest_first, keep), loaded_at, keep)


def stamp_encounters(rows: DataFrame, loaded_at=None, keep: list[str] | None = None) -> DataFrame:
    """The published columns, with the key, the load stamp and the columns in ``keep``."""
    return rows.select(
        F.col("encounter_id").alias("encounter_key"),
        *[F.col(c) for c in ENCOUNTER_COLUMNS[1:-1]],
        _stamp(loaded_at).alias("loaded_at"),
        *[F.col(c) for c in keep or []],
    )


def stage_encounters(raw: DataFrame, loaded_at=None, strict_npi: bool = False) -> DataFrame:
    """Cleaned, NPI-filled, deduplicated encounters (see module docstring).

    ``strict_npi`` switches both the row NPIs and the lookup to the corrected
    normalisation that removes a trailing ``.0`` before deleting dots.
    """
    lookup = provider_npi_lookup(raw, strict=strict_npi)
    filled = fill_provider_npi(clean_encounters(raw, strict=strict_npi), lookup)
    return finish_encounters(filled, loaded_at)


def completed_visits(raw: DataFrame, highest: str | None = None, strict_npi: bool = False) -> DataFrame:
    """Staged encounters of which any copy is completed, for reports on work done.

    Of several completed copies, the one with the ``highest`` value of a column is
    taken. Of equally frequent NPIs of a provider, the first one in text order fills
    gaps. Other copies are removed before any shuffle.
    """
    norm = normalize_identifier_strict if strict_npi else normalize_identifier
    pairs = (
        raw.where("PROVIDER_NPI IS NOT NULL")
        .groupBy(standardize_text("PROVIDER_NAME").alias("provider_name"), norm("PROVIDER_NPI").alias("known_npi"))
        .agg(F.count("*").alias("n"))
    )
    first = F.min(F.struct(-F.col("n"), F.col("known_npi").isNull(), "known_npi")).alias("first")
    lookup = pairs.groupBy("provider_name").agg(first).select("provider_name", "first.known_npi")
    done = clean_encounters(raw, strict_npi).where("encounter_status = 'COMPLETED' AND patient_id IS NOT NULL AND encounter_date IS NOT NULL")
    filled = fill_provider_npi(done, lookup)
    order = ([F.col(highest).desc()] if highest else []) + encounter_copy_order(filled)
    return stamp_encounters(dedupe(filled, ENCOUNTER_KEY, order))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables).  The staged tables carry a load
# stamp that differs per run, so these select NULL for it.
# --------------------------------------------------------------------------

_EMP_CLEAN = """
    SELECT EMPLOYEE_ID AS employee_id, trim(FULL_NAME) AS full_name, NPI AS npi,
           trim(JOB_TITLE) AS job_title, upper(trim(WORKER_TYPE)) AS worker_type,
           trim(DEPARTMENT) AS department, trim(COST_CENTER) AS cost_center,
           CAST(FTE AS DECIMAL(18,2)) AS fte,
           TRY_CAST(trim(replace(replace(ANNUAL_SALARY, '$', ''), ',', '')) AS DECIMAL(18,0)) AS annual_salary,
           HIRE_DATE AS hire_date, TERMINATION_DATE AS termination_date,
           trim(LOCATION) AS location, LAST_UPDATED AS last_updated
    FROM {source} WHERE EMPLOYEE_ID IS NOT NULL"""

_EMP_ORDER = (
    "last_updated DESC NULLS FIRST, full_name NULLS FIRST, npi NULLS FIRST, job_title NULLS FIRST, "
    "worker_type NULLS FIRST, department NULLS FIRST, cost_center NULLS FIRST, fte NULLS FIRST, "
    "annual_salary NULLS FIRST, hire_date NULLS FIRST, termination_date NULLS FIRST, location NULLS FIRST"
)


def employees_cte(source: str = "hr_employees", fte_rule: str = "drop") -> str:
    """CTE text defining ``stage_employees`` over ``source``."""
    fte = "fte" if fte_rule == "drop" else "coalesce(fte, CAST(1.00 AS DECIMAL(18,2)))"
    where = "AND fte IS NOT NULL" if fte_rule == "drop" else ""
    return f"""
emp_clean AS ({_EMP_CLEAN.format(source=source)}),
emp_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY {_EMP_ORDER}) AS rn FROM emp_clean),
stage_employees AS (
    SELECT employee_id AS employee_key, employee_id, full_name, npi, job_title, worker_type, department,
           cost_center, {fte} AS fte, annual_salary, hire_date, termination_date, location, last_updated,
           CAST(NULL AS TIMESTAMP) AS loaded_at
    FROM emp_ranked WHERE rn = 1 {where})"""


def encounters_cte(source: str = "clinic_encounters", strict: bool = False, stamp: str | None = None, first: str | None = None) -> str:
    """CTE text defining ``stage_encounters`` over ``source``.  Copies that come ``first``
    are preferred, and then the first of equally frequent NPIs fills gaps, not the last."""
    npi_order = "known_npi NULLS LAST" if first else "known_npi DESC NULLS LAST"
    norm = q.norm_npi_strict if strict else q.norm_npi
    stamp_sel = f", {stamp} AS __stamp" if stamp else ""
    stamp_order = ("__stamp DESC NULLS LAST, " if stamp else "") + (f"{first}, " if first else "")
    return f"""
enc_lookup_counts AS (
    SELECT trim(PROVIDER_NAME) AS provider_name, {norm('PROVIDER_NPI')} AS known_npi, count(*) AS n
    FROM {source} WHERE PROVIDER_NPI IS NOT NULL GROUP BY ALL),
enc_lookup AS (
    SELECT provider_name, known_npi FROM (
        SELECT *, row_number() OVER (PARTITION BY provider_name ORDER BY n DESC, {npi_order}) AS rn
        FROM enc_lookup_counts) WHERE rn = 1),
enc_clean AS (
    SELECT e.ENCOUNTER_ID AS encounter_id, e.PATIENT_MRN AS patient_id, trim(e.PROVIDER_NAME) AS provider_name,
           coalesce({norm('e.PROVIDER_NPI')}, l.known_npi) AS provider_npi, e.ENCOUNTER_DATE AS encounter_date,
           trim(e.DEPARTMENT) AS department, upper(trim(e.VISIT_TYPE)) AS visit_type,
           upper(trim(e.ENCOUNTER_STATUS)) AS encounter_status,
           CAST(CASE WHEN e.WRVU IS NULL OR e.WRVU < 0 THEN 0 ELSE e.WRVU END AS DECIMAL(18,2)) AS wrvu,
           CAST(CASE WHEN e.CHARGE_AMOUNT IS NULL OR e.CHARGE_AMOUNT < 0 THEN 0 ELSE e.CHARGE_AMOUNT END
                AS DECIMAL(18,2)) AS charge_amount{stamp_sel}
    FROM {source} e LEFT JOIN enc_lookup l ON trim(e.PROVIDER_NAME) = l.provider_name
    WHERE e.ENCOUNTER_ID IS NOT NULL),
enc_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY encounter_id, patient_id, encounter_date
        ORDER BY {stamp_order}provider_name NULLS FIRST, provider_npi NULLS FIRST, department NULLS FIRST,
                 visit_type NULLS FIRST, encounter_status NULLS FIRST, wrvu NULLS FIRST,
                 charge_amount NULLS FIRST) AS rn
    FROM enc_clean WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL),
stage_encounters AS (
    SELECT encounter_id AS encounter_key, encounter_id, patient_id, provider_name, provider_npi,
           encounter_date, department, visit_type, encounter_status, wrvu, charge_amount,
           CAST(NULL AS TIMESTAMP) AS loaded_at
    FROM enc_ranked WHERE rn = 1)"""


#: For ``first`` of :func:`encounters_cte`: prefer completed copies.
COMPLETED_FIRST = "encounter_status = 'COMPLETED' DESC NULLS LAST"

STAGE_EMPLOYEES_SQL = "WITH" + employees_cte() + "\nSELECT * FROM stage_employees"
STAGE_EMPLOYEES_DEFAULT_FTE_SQL = "WITH" + employees_cte(fte_rule="default") + "\nSELECT * FROM stage_employees"
STAGE_ENCOUNTERS_SQL = "WITH" + encounters_cte() + "\nSELECT * FROM stage_encounters"
STAGE_ENCOUNTERS_STRICT_NPI_SQL = "WITH" + encounters_cte(strict=True) + "\nSELECT * FROM stage_encounters"

PROVIDER_NPI_LOOKUP_SQL = f"""
WITH c AS (
    SELECT trim(PROVIDER_NAME) AS provider_name, {q.norm_npi('PROVIDER_NPI')} AS known_npi, count(*) AS n
    FROM clinic_encounters WHERE PROVIDER_NPI IS NOT NULL GROUP BY ALL),
r AS (
    SELECT *, row_number() OVER (PARTITION BY provider_name ORDER BY n DESC, known_npi DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY provider_name) AS candidates
    FROM c)
SELECT provider_name, known_npi, n AS npi_frequency, candidates FROM r WHERE rn = 1"""
