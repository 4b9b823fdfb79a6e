"""Profiles of the raw extracts and row accounting of the staging steps:
spelling variants, repeated ids, NPI gaps before and after the fill, and how
many rows each staging rule removes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.functions import (
    as_double,
    display_title_case,
    normalize_identifier,
    normalize_identifier_strict,
    pct,
    standardize_text,
)
from clinmart.operators import top_k
from clinmart.plans import sqltext as q
from clinmart.plans.staging import (
    clean_employees,
    clean_encounters,
    current_employee_versions,
    fill_provider_npi,
    finish_encounters,
    provider_npi_lookup,
)


def raw_value_counts(raw: DataFrame, column: str, name: str) -> DataFrame:
    """Rows per distinct raw value exactly as stored (NULL is one value)."""
    return raw.groupBy(F.col(column).alias(name)).agg(F.count(F.lit(1)).alias("count"))


def raw_encounter_status_counts(raw: DataFrame) -> DataFrame:
    return raw_value_counts(raw, "ENCOUNTER_STATUS", "encounter_status")


def raw_visit_type_counts(raw: DataFrame) -> DataFrame:
    return raw_value_counts(raw, "VISIT_TYPE", "visit_type")


def raw_duplicate_encounter_ids(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` raw ids loaded most often (more than once), with distinct
    patients; equal counts are ordered by id."""
    per_id = (
        raw.groupBy(F.col("ENCOUNTER_ID").alias("encounter_id"))
        .agg(F.count(F.lit(1)).alias("encounter_count"), F.count_distinct("PATIENT_MRN").alias("distinct_patients"))
        .where(F.col("encounter_count") > 1)
    )
    return top_k(per_id, [F.col("encounter_count").desc(), F.col("encounter_id").asc_nulls_first()], k)


def raw_npi_null_rate(raw: DataFrame) -> DataFrame:
    """Share of raw rows with no NPI at all (junk text is not NULL)."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_encounters"), F.count_if(F.col("PROVIDER_NPI").isNull()).alias("null_npi_count")
    ).withColumn("pct_null", as_double(pct("null_npi_count", "total_encounters", 2)))


def npi_conflicts(raw: DataFrame) -> DataFrame:
    """Provider names that came with more than one readable NPI, with each NPI's
    share of the name's rows and how many names use it, to find shared or mistyped
    NPIs before the fill.  Every raw row counts, as it does in the fill."""
    pairs = (
        raw.select(
            standardize_text("PROVIDER_NAME").alias("provider_name"),
            normalize_identifier_strict("PROVIDER_NPI").alias("npi"),
        )
        .dropna()
        .groupBy("provider_name", "npi")
        .agg(F.count(F.lit(1)).alias("encounter_rows"))
    )
    names = pairs.groupBy("provider_name").agg(
        F.sum("encounter_rows").alias("name_rows"), F.count(F.lit(1)).alias("npis_of_name")
    )
    users = pairs.groupBy("npi").agg(F.count(F.lit(1)).alias("names_of_npi"))
    return (
        pairs.join(names.where("npis_of_name > 1"), "provider_name")
        .join(users, "npi")
        .select(
            "provider_name",
            "npi",
            "encounter_rows",
            as_double(pct("encounter_rows", "name_rows", 2)).alias("pct_of_name"),
            "npis_of_name",
            "names_of_npi",
        )
    )


def encounter_dedup_summary(raw: DataFrame) -> DataFrame:
    """Row accounting of encounter staging, from one grouping of the raw keys:
    raw rows = rows without id + duplicate copies + incomplete keys + staged rows."""
    keys = raw.groupBy("ENCOUNTER_ID", "PATIENT_MRN", "ENCOUNTER_DATE").agg(F.count(F.lit(1)).alias("__n"))
    has_id = F.col("ENCOUNTER_ID").isNotNull()
    incomplete = has_id & (F.col("PATIENT_MRN").isNull() | F.col("ENCOUNTER_DATE").isNull())
    s = keys.agg(
        F.sum("__n").alias("raw_rows"),
        F.sum(F.when(~has_id, F.col("__n")).otherwise(0)).alias("rows_without_id"),
        F.sum(F.when(has_id, F.col("__n") - 1).otherwise(0)).alias("duplicates_removed"),
        F.count_if(incomplete).alias("incomplete_keys_dropped"),
        F.count_if(has_id & ~incomplete).alias("staged_rows"),
    )
    return s.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in s.columns])


def npi_fill_effect(raw: DataFrame) -> DataFrame:
    """Missing NPIs in the raw feed, how many staged rows the lookup filled, and
    named providers still without one."""
    raw_side = raw.agg(
        F.count_if(F.col("PROVIDER_NPI").isNull()).alias("raw_null_npi"),
        F.count_if(F.col("PROVIDER_NPI").isNotNull() & normalize_identifier("PROVIDER_NPI").isNull()).alias(
            "raw_unreadable_npi"
        ),
    )
    cleaned = clean_encounters(raw).withColumn("own_npi", F.col("provider_npi"))
    staged = finish_encounters(fill_provider_npi(cleaned, provider_npi_lookup(raw)), keep=["own_npi"])
    stats = staged.agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col("own_npi").isNull()).alias("staged_missing_before_fill"),
        F.count_if(F.col("provider_npi").isNull()).alias("staged_null_npi"),
        F.count_distinct(F.when(F.col("provider_npi").isNull(), F.col("provider_name"))).alias(
            "providers_still_missing"
        ),
    )
    # The raw figures enter as scalar subqueries over one aggregate (Spark
    # merges them into a single scan); the staged figures are the main row.
    return stats.select(
        raw_side.select("raw_null_npi").scalar().alias("raw_null_npi"),
        raw_side.select("raw_unreadable_npi").scalar().alias("raw_unreadable_npi"),
        "staged_rows",
        "staged_missing_before_fill",
        "staged_null_npi",
        (F.col("staged_missing_before_fill") - F.col("staged_null_npi")).alias("filled_rows"),
        "providers_still_missing",
    )


def employee_version_summary(raw: DataFrame) -> DataFrame:
    """Row accounting of employee staging: raw versions, rows without id,
    distinct employees, superseded versions, employees dropped because their
    newest version lacks FTE, and staged employees."""
    current = current_employee_versions(clean_employees(raw))
    dropped = current.agg(F.count_if(F.col("fte").isNull())).scalar()
    s = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("EMPLOYEE_ID").isNull()).alias("rows_without_id"),
        F.count_distinct("EMPLOYEE_ID").alias("distinct_employees"),
    )
    return s.select(
        "raw_rows",
        "rows_without_id",
        "distinct_employees",
        (F.col("raw_rows") - F.col("rows_without_id") - F.col("distinct_employees")).alias("superseded_versions"),
        dropped.cast("bigint").alias("dropped_null_fte"),
        (F.col("distinct_employees") - dropped).cast("bigint").alias("staged_employees"),
    )


def provider_name_variants(raw: DataFrame) -> DataFrame:
    """Provider names that differ only in case or spacing, grouped under one
    title-cased display name, with the number of spellings and raw rows."""
    named = raw.where(F.col("PROVIDER_NAME").isNotNull()).select(standardize_text("PROVIDER_NAME").alias("__s"))
    per_spelling = named.groupBy("__s").agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_spelling.groupBy(display_title_case("__s").alias("display_name"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("__n").cast("bigint").alias("encounter_rows"))
        .where(F.col("spellings") >= 2)
    )


RAW_ENCOUNTER_STATUS_COUNTS_SQL = (
    "SELECT ENCOUNTER_STATUS AS encounter_status, count(*) AS count FROM clinic_encounters GROUP BY ALL"
)
RAW_VISIT_TYPE_COUNTS_SQL = "SELECT VISIT_TYPE AS visit_type, count(*) AS count FROM clinic_encounters GROUP BY ALL"
RAW_NPI_NULL_RATE_SQL = f"""
SELECT count(*) AS total_encounters, count(*) FILTER (WHERE PROVIDER_NPI IS NULL) AS null_npi_count,
       {q.ratio('count(*) FILTER (WHERE PROVIDER_NPI IS NULL) * 100', 'count(*)', 2)} AS pct_null
FROM clinic_encounters"""
NPI_CONFLICTS_SQL = f"""
WITH pairs AS (
    SELECT trim(PROVIDER_NAME) AS provider_name, {q.norm_npi_strict('PROVIDER_NPI')} AS npi, count(*) AS encounter_rows
    FROM clinic_encounters GROUP BY ALL),
shares AS (
    SELECT provider_name, npi, encounter_rows,
           {q.ratio('encounter_rows * 100', 'sum(encounter_rows) OVER (PARTITION BY provider_name)', 2)} AS pct_of_name,
           count(*) OVER (PARTITION BY provider_name) AS npis_of_name, count(*) OVER (PARTITION BY npi) AS names_of_npi
    FROM pairs WHERE provider_name IS NOT NULL AND npi IS NOT NULL)
SELECT * FROM shares WHERE npis_of_name > 1"""
RAW_DUPLICATE_ENCOUNTER_IDS_SQL = """
SELECT ENCOUNTER_ID AS encounter_id, count(*) AS encounter_count, count(DISTINCT PATIENT_MRN) AS distinct_patients
FROM clinic_encounters GROUP BY ALL HAVING count(*) > 1
ORDER BY encounter_count DESC, encounter_id ASC NULLS FIRST LIMIT 20"""
ENCOUNTER_DEDUP_SUMMARY_SQL = """
WITH k AS (SELECT ENCOUNTER_ID, PATIENT_MRN, ENCOUNTER_DATE, count(*) AS n FROM clinic_encounters GROUP BY ALL)
SELECT CAST(sum(n) AS BIGINT) AS raw_rows,
       CAST(coalesce(sum(n) FILTER (WHERE ENCOUNTER_ID IS NULL), 0) AS BIGINT) AS rows_without_id,
       CAST(coalesce(sum(n - 1) FILTER (WHERE ENCOUNTER_ID IS NOT NULL), 0) AS BIGINT) AS duplicates_removed,
       count(*) FILTER (WHERE ENCOUNTER_ID IS NOT NULL AND (PATIENT_MRN IS NULL OR ENCOUNTER_DATE IS NULL))
           AS incomplete_keys_dropped,
       count(*) FILTER (WHERE ENCOUNTER_ID IS NOT NULL AND PATIENT_MRN IS NOT NULL AND ENCOUNTER_DATE IS NOT NULL)
           AS staged_rows
FROM k"""
