"""Upserts of later deliveries into stored state.

What a delivery has to be compared with is kept as tables, so each delivery costs
one pass over the state and not over the history behind it:

* employees -- the newest cleaned version of each, before the FTE rule, so that an
  employee dropped for a missing FTE is still known;
* encounters -- the surviving copy of each with its own NPI, before the fill, in a
  part for each month;
* NPI votes -- how often each provider name came with each NPI, per distinct
  delivered row, so that a delivery applied twice votes once.

State belongs to one version of the raw feed, named by ``feed``. A changed feed
starts anew, as it is taken to hold what was delivered before. Applying a delivery
again, or in parts, stores the same rows. After a failure, apply it again.

An encounter never leaves its month, so a delivery of encounters rewrites only the
months that it has rows of, and those in which a missing NPI is filled differently
because a provider's most frequent NPI has changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinmart.functions import normalize_identifier, standardize_text
from clinmart.plans import staging
from clinmart.sources.sinks import publish_alias, publish_parts, publish_table, read_parts, read_published, table_exists


def merged_employee_versions(current_versions: DataFrame, delivery: DataFrame) -> DataFrame:
    """The newest version of every employee, whichever side holds it."""
    delivered = staging.clean_employees(delivery)
    return staging.current_employee_versions(current_versions.unionByName(delivered))


def _stamped(rows: DataFrame) -> DataFrame:
    """Feed rows carry a NULL load stamp: earlier than any delivery."""
    return rows if "LOADED_AT" in rows.columns else rows.withColumn("LOADED_AT", F.lit(None).cast("timestamp_ntz"))


def merged_encounter_copies(copies: DataFrame, delivery: DataFrame) -> DataFrame:
    """The latest delivered copy of every encounter, with its own NPI only."""
    rows = copies.unionByName(staging.clean_encounters(_stamped(delivery)))
    return staging.one_copy_per_encounter(rows, "LOADED_AT")


def _votes(raw: DataFrame, row: Column) -> DataFrame:
    return (
        raw.where(F.col("PROVIDER_NPI").isNotNull())
        .groupBy(
            row.alias("delivered_row"),
            standardize_text("PROVIDER_NAME").alias("provider_name"),
            normalize_identifier("PROVIDER_NPI").alias("known_npi"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


def npi_votes(raw: DataFrame) -> DataFrame:
    """Rows of the feed per provider name and normalised NPI."""
    return _votes(raw, F.lit(None).cast("string"))


def merged_npi_votes(votes: DataFrame, delivery: DataFrame) -> DataFrame:
    """Adds the delivery's rows. A row known from before counts as often as the delivery with most copies of it holds it."""
    row = F.sha2(F.to_json(F.struct(*delivery.columns)), 256)
    return (
        votes.unionByName(_votes(delivery, row))
        .groupBy("delivered_row", "provider_name", "known_npi")
        .agg(F.max("n").alias("n"))
    )


def staged_encounters(copies: DataFrame, votes: DataFrame, loaded_at=None) -> DataFrame:
    """Staged encounters from the surviving copies, filled by the votes of all rows."""
    filled = staging.fill_provider_npi(copies, staging.lookup_from_votes(votes))
    return staging.stamp_encounters(filled, loaded_at)


def _state(name: str, feed: str, database: str | None, first: DataFrame) -> DataFrame:
    """The stored state, or what the feed alone gives if there is none."""
    spark = first.sparkSession
    return read_published(spark, f"{name}_{feed}", database) if table_exists(spark, f"{name}_{feed}", database) else first


def _store(df: DataFrame, name: str, database: str | None) -> DataFrame:
    publish_table(df, name, database=database)
    return read_published(df.sparkSession, name, database)


def apply_employee_delivery(
    raw: DataFrame, delivery: DataFrame, feed: str, database: str | None = None, loaded_at=None
) -> DataFrame:
    """Updates the stored staged employees from a delivery and returns them."""
    first = staging.current_employee_versions(staging.clean_employees(raw))
    versions = merged_employee_versions(_state("employee_versions", feed, database, first), delivery)
    versions = _store(versions, f"employee_versions_{feed}", database)
    return _store(staging.finish_employees(versions, loaded_at), "stage_employees", database)


MONTH = "month"


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, F.year("encounter_date") * 100 + F.month("encounter_date"))


def _complete(raw: DataFrame) -> DataFrame:
    """The rows that can be stored, with their date."""
    complete = raw.where("ENCOUNTER_ID IS NOT NULL AND PATIENT_MRN IS NOT NULL AND ENCOUNTER_DATE IS NOT NULL")
    return complete.withColumnRenamed("ENCOUNTER_DATE", "encounter_date")


def _months(rows: DataFrame) -> set[int]:
    return {r[0] for r in _with_month(rows).select(MONTH).where(f"{MONTH} IS NOT NULL").distinct().collect()}


def refilled_encounters(copies: DataFrame, lookup: DataFrame, new_lookup: DataFrame) -> DataFrame:
    """The copies without an NPI of their own whose provider gets another one from the new lookup."""
    new = new_lookup.select(F.col("provider_name"), F.col("known_npi").alias("new_npi"))
    changed = lookup.join(new, "provider_name", "full").where(~F.col("known_npi").eqNullSafe(F.col("new_npi")))
    return copies.where("provider_npi IS NULL").join(changed.select("provider_name"), "provider_name", "left_semi")


def _merge_copies(raw: DataFrame, delivery: DataFrame, months: set[int], name: str, database: str | None) -> None:
    """Applies a delivery, which has complete rows of the given months, to the stored copies."""
    stored = table_exists(raw.sparkSession, name, database)
    copies = read_parts(raw.sparkSession, name, MONTH, months, database) if stored else staging.clean_encounters(_stamped(raw))
    merged = _with_month(merged_encounter_copies(copies, delivery))
    publish_parts(merged, name, MONTH, database, months if stored else None)


def _restage(
    spark: SparkSession, months: set[int], votes: DataFrame, feed: str, database: str | None, loaded_at
) -> DataFrame:
    """Stages the given months anew, and those that the votes fill differently, and returns all staged encounters.

    The lookup is stored last: after a failure, the next run compares with the one that staged rows were filled by.
    """
    name, copies_name, lookup_name = f"merged_encounters_{feed}", f"encounter_copies_{feed}", f"npi_lookup_{feed}"
    copies, lookup = read_published(spark, copies_name, database), staging.lookup_from_votes(votes)
    if table_exists(spark, lookup_name, database):
        months = months | _months(refilled_encounters(copies, read_published(spark, lookup_name, database), lookup))
    else:
        months = _months(copies)
    changed = staged_encounters(read_parts(spark, copies_name, MONTH, months, database), votes, loaded_at)
    publish_parts(_with_month(changed), name, MONTH, database)
    publish_alias(spark, "stage_encounters", name, database)
    publish_table(lookup, lookup_name, database=database)
    return read_published(spark, "stage_encounters", database)


def apply_encounter_delivery(
    raw: DataFrame, delivery: DataFrame, feed: str, database: str | None = None, loaded_at=None
) -> DataFrame:
    """Updates the stored staged encounters from a delivery and returns them."""
    votes = merged_npi_votes(_state("npi_votes", feed, database, npi_votes(raw)), delivery)
    votes = _store(votes, f"npi_votes_{feed}", database)
    months = _months(_complete(delivery))
    _merge_copies(raw, delivery, months, f"encounter_copies_{feed}", database)
    return _restage(raw.sparkSession, months, votes, feed, database, loaded_at)


def apply_encounter_log(
    raw: DataFrame, log: DataFrame, feed: str, database: str | None = None, loaded_at=None
) -> DataFrame:
    """Applies logged deliveries (with DELIVERY_ID), stages what they changed and returns all staged encounters.

    The latest copy of an encounter is the same whether deliveries are applied one by one
    or together, so each month is rewritten once, however many deliveries have rows of it.
    Rows that a delivery repeats count once.
    """
    # Ids rise in the order of receipt, which is all that the stamp has to tell.
    stamp = F.timestamp_seconds("DELIVERY_ID").cast("timestamp_ntz").alias("LOADED_AT")
    rows = log.distinct().select("DELIVERY_ID", *[c for c in log.columns if c != "DELIVERY_ID"], stamp)
    votes = merged_npi_votes(_state("npi_votes", feed, database, npi_votes(raw)), rows)
    votes = _store(votes, f"npi_votes_{feed}", database)
    months = _months(_complete(log))
    _merge_copies(raw, rows.drop("DELIVERY_ID"), months, f"encounter_copies_{feed}", database)
    return _restage(raw.sparkSession, months, votes, feed, database, loaded_at)


def delivery_ledger(raw: DataFrame, log: DataFrame) -> DataFrame:
    """What each logged delivery added, corrected and repeated.

    A visit is a complete (id, patient, date); its content is the set of its distinct
    cleaned types, statuses and amounts. It is compared with the latest earlier
    delivery that has the visit, the feed counting as the earliest. Rows without an
    id, a patient or a date are counted as incomplete, repeated ones once.
    """
    key = staging.ENCOUNTER_KEY
    rows = log.distinct()
    missing = F.col("ENCOUNTER_ID").isNull() | F.col("PATIENT_MRN").isNull() | F.col("ENCOUNTER_DATE").isNull()
    delivered = staging.clean_encounters(rows.where(~missing), keep=["DELIVERY_ID"])
    known = staging.clean_encounters(raw).withColumn("DELIVERY_ID", F.lit(None).cast("long"))
    known = known.join(delivered.select(*key).distinct(), key, "left_semi").select(*delivered.columns)
    content = F.sort_array(F.collect_set(F.struct("visit_type", "encounter_status", "wrvu", "charge_amount")))
    visits = known.unionByName(delivered).groupBy(*key, "DELIVERY_ID").agg(content.alias("content"))
    before = F.lag("content").over(Window.partitionBy(*key).orderBy("DELIVERY_ID"))
    kind = F.when(before.isNull(), "new").when(before == F.col("content"), "unchanged").otherwise("corrected")
    seen = visits.withColumn("kind", kind).where("DELIVERY_ID IS NOT NULL")
    months = F.when(F.col("kind") != "unchanged", F.trunc("encounter_date", "month"))
    counts = seen.groupBy("DELIVERY_ID").agg(
        F.count("*").alias("delivered_visits"),
        *[F.count_if(F.col("kind") == k).alias(f"{k}_visits") for k in ("new", "corrected", "unchanged")],
        F.size(F.collect_set(months)).cast("long").alias("months_touched"),
    )
    incomplete = rows.groupBy("DELIVERY_ID").agg(F.count_if(missing).alias("incomplete_rows"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return incomplete.join(counts, "DELIVERY_ID", "left").select(
        F.col("DELIVERY_ID").alias("delivery_id"),
        *[count(c) for c in ("delivered_visits", "new_visits", "corrected_visits", "unchanged_visits", "incomplete_rows", "months_touched")],
    )


DELIVERY_LEDGER_SQL = """
WITH log AS (SELECT DISTINCT * FROM encounter_deliveries),
rows AS (
    SELECT DELIVERY_ID, ENCOUNTER_ID, PATIENT_MRN, ENCOUNTER_DATE, VISIT_TYPE, ENCOUNTER_STATUS, WRVU, CHARGE_AMOUNT FROM log
    UNION ALL
    SELECT NULL, ENCOUNTER_ID, PATIENT_MRN, ENCOUNTER_DATE, VISIT_TYPE, ENCOUNTER_STATUS, WRVU, CHARGE_AMOUNT
    FROM clinic_encounters),
visits AS (
    SELECT DELIVERY_ID, ENCOUNTER_ID, PATIENT_MRN, ENCOUNTER_DATE,
           list_sort(list(DISTINCT concat_ws('|', coalesce(upper(trim(VISIT_TYPE)), '-'), coalesce(upper(trim(ENCOUNTER_STATUS)), '-'),
               greatest(coalesce(WRVU, 0), 0), greatest(coalesce(CHARGE_AMOUNT, 0), 0)))) AS content
    FROM rows WHERE ENCOUNTER_ID IS NOT NULL AND PATIENT_MRN IS NOT NULL AND ENCOUNTER_DATE IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, lag(content) OVER (PARTITION BY ENCOUNTER_ID, PATIENT_MRN, ENCOUNTER_DATE ORDER BY DELIVERY_ID NULLS FIRST) AS before
    FROM visits),
counts AS (
    SELECT DELIVERY_ID, count(*) AS delivered_visits, count(*) FILTER (WHERE before IS NULL) AS new_visits,
           count(*) FILTER (WHERE before <> content) AS corrected_visits,
           count(*) FILTER (WHERE before = content) AS unchanged_visits,
           count(DISTINCT date_trunc('month', ENCOUNTER_DATE)) FILTER (WHERE before IS NULL OR before <> content) AS months_touched
    FROM compared WHERE DELIVERY_ID IS NOT NULL GROUP BY ALL),
incomplete AS (
    SELECT DELIVERY_ID, count(*) FILTER (WHERE ENCOUNTER_ID IS NULL OR PATIENT_MRN IS NULL OR ENCOUNTER_DATE IS NULL) AS n
    FROM log GROUP BY ALL)
SELECT i.DELIVERY_ID AS delivery_id, coalesce(delivered_visits, 0) AS delivered_visits, coalesce(new_visits, 0) AS new_visits,
       coalesce(corrected_visits, 0) AS corrected_visits, coalesce(unchanged_visits, 0) AS unchanged_visits,
       i.n AS incomplete_rows, coalesce(months_touched, 0) AS months_touched
FROM incomplete i LEFT JOIN counts c ON i.DELIVERY_ID = c.DELIVERY_ID"""
