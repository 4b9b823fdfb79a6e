"""Reports on patients: whom to call back, and who is mainly responsible for whom."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.plans.staging import COMPLETED_FIRST, clean_encounters, encounters_cte

MISSED = ("CANCELLED", "NO-SHOW")


def patients_to_recall(raw: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Patients who cancelled or missed a visit and completed none on that day or later, up to ``as_of``.

    A visit with a completed copy is completed, whatever its other copies say. Its
    date is then that of a completed visit, so comparing dates settles this as well.
    """
    day = F.lit(str(as_of)).cast("date")
    rows = clean_encounters(raw).where(F.col("patient_id").isNotNull() & (F.col("encounter_date") <= day))
    completed = (
        rows.where("encounter_status = 'COMPLETED'").groupBy("patient_id").agg(F.max("encounter_date").alias("last_completed"))
    )
    missed = (
        rows.where(F.col("encounter_status").isin(*MISSED))
        .groupBy("patient_id", "encounter_id", "encounter_date").agg(F.min("department").alias("department"))
    )
    still_open = missed.join(completed, "patient_id", "left").where(
        "last_completed IS NULL OR encounter_date > last_completed"
    )
    return (
        still_open.groupBy("patient_id")
        .agg(
            F.count("*").alias("open_visits"),
            F.min("encounter_date").alias("first_missed"),
            F.max("encounter_date").alias("last_missed"),
            F.max("last_completed").alias("last_completed"),
            F.max(F.struct("encounter_date", "department")).alias("latest"),
        )
        .select(
            "patient_id", "open_visits", "first_missed", "last_missed", "last_completed",
            F.date_diff(day, "first_missed").alias("days_waiting"), "latest.department",
        )
    )


def patient_panels(visits: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The provider mainly responsible for each patient, and how many patients that provider has.

    ``visits`` are completed ones. The provider with most of them is responsible, of
    several the one seen last, then the first NPI. Only ten digits name a provider.
    """
    npi = F.when(F.col("provider_npi").rlike(r"\A[0-9]{10}\z"), F.col("provider_npi"))
    seen = (
        visits.where(F.col("encounter_date") <= F.lit(str(as_of)).cast("date"))
        .groupBy("patient_id", npi.alias("npi"))
        .agg(F.count("*").alias("n"), F.max("encounter_date").alias("last"))
    )
    order = F.struct((-F.col("n")).alias("n"), (-F.unix_date("last")).alias("last"), "npi")
    patients = (
        seen.groupBy("patient_id")
        .agg(
            F.min(F.when(F.col("npi").isNotNull(), order)).alias("main"),
            F.sum("n").alias("completed_visits"),
            F.max("last").alias("last_visit"),
        )
        .select(
            "patient_id", F.col("main.npi").alias("provider_npi"),
            F.coalesce(-F.col("main.n"), F.lit(0)).alias("visits_with_provider"), "completed_visits", "last_visit",
        )
    )
    panels = patients.where("provider_npi IS NOT NULL").groupBy("provider_npi").agg(F.count("*").alias("panel_patients"))
    return patients.join(panels, "provider_npi", "left").select(*patients.columns, "panel_patients")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), as of 2026-01-01
# --------------------------------------------------------------------------

PATIENTS_TO_RECALL_SQL = """
WITH visits AS (
    SELECT ENCOUNTER_ID, PATIENT_MRN AS patient_id, ENCOUNTER_DATE AS d,
           coalesce(bool_or(upper(trim(ENCOUNTER_STATUS)) = 'COMPLETED'), false) AS done,
           min(trim(DEPARTMENT)) FILTER (WHERE upper(trim(ENCOUNTER_STATUS)) IN ('CANCELLED', 'NO-SHOW')) AS department,
           coalesce(bool_or(upper(trim(ENCOUNTER_STATUS)) IN ('CANCELLED', 'NO-SHOW')), false) AS missed
    FROM clinic_encounters
    WHERE ENCOUNTER_ID IS NOT NULL AND PATIENT_MRN IS NOT NULL AND ENCOUNTER_DATE <= DATE '2026-01-01' GROUP BY ALL),
still_open AS (
    SELECT * FROM visits v WHERE missed AND NOT done
      AND NOT EXISTS (FROM visits c WHERE c.done AND c.patient_id = v.patient_id AND c.d >= v.d))
SELECT patient_id, count(*) AS open_visits, min(d) AS first_missed, max(d) AS last_missed,
       (SELECT max(d) FROM visits c WHERE c.done AND c.patient_id = o.patient_id) AS last_completed,
       CAST(DATE '2026-01-01' - min(d) AS INTEGER) AS days_waiting,
       (SELECT max(department) FROM still_open l WHERE l.patient_id = o.patient_id AND l.d = max(o.d)) AS department
FROM still_open o GROUP BY patient_id"""

PATIENT_PANELS_SQL = "WITH" + encounters_cte(strict=True, first=COMPLETED_FIRST) + """,
visits AS (
    SELECT patient_id, encounter_date, CASE WHEN regexp_full_match(provider_npi, '[0-9]{10}') THEN provider_npi END AS npi
    FROM stage_encounters WHERE encounter_status = 'COMPLETED' AND encounter_date <= DATE '2026-01-01'),
main AS (
    SELECT patient_id, npi, count(*) AS n,
           row_number() OVER (PARTITION BY patient_id ORDER BY count(*) DESC, max(encounter_date) DESC, npi) AS place
    FROM visits WHERE npi IS NOT NULL GROUP BY patient_id, npi),
patients AS (
    SELECT v.patient_id, m.npi AS provider_npi, coalesce(any_value(m.n), 0) AS visits_with_provider,
           count(*) AS completed_visits, max(encounter_date) AS last_visit
    FROM visits v LEFT JOIN main m ON m.patient_id = v.patient_id AND place = 1 GROUP BY ALL)
SELECT *, CASE WHEN provider_npi IS NOT NULL THEN count(*) OVER (PARTITION BY provider_npi) END AS panel_patients
FROM patients"""
