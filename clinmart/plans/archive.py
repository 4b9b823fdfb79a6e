"""An archive of the monthly volume mart as it stood after every encounter delivery.

Published figures change when a later delivery corrects visits. The archive keeps
each state of the mart, so that a report can be traced to the figures of its day.

All states come from one pass over the visits: a version of a visit adds to its month
from its delivery on, until the next version takes its place. Summing these changes
over deliveries works on months and types, not on visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinmart.functions import as_double, div_round
from clinmart.operators import running_total
from clinmart.plans.marts import encounter_volume_trend
from clinmart.plans.staging import ENCOUNTER_KEY, clean_encounters
from clinmart.sources.sinks import publish_parts, read_published, stored_parts

#: The state before any delivery. Delivery ids are not negative.
FEED = -1
FIGURE = ["encounter_month", "visit_type"]


def delivery_ids(log: DataFrame) -> list[int]:
    """The ids of the logged deliveries in the order of receipt: one number for each delivery, not for each row."""
    return [r[0] for r in log.select("DELIVERY_ID").distinct().orderBy("DELIVERY_ID").collect()]


def volume_snapshots(raw: DataFrame, log: DataFrame, ids: list[int]) -> DataFrame:
    """The volume mart of the feed and after each delivery, told apart by ``snapshot``.

    A visit takes its values from the newest delivery that has it. Of several copies
    there, completed ones come first, then the highest wRVU.
    """
    rows = clean_encounters(raw.withColumn("DELIVERY_ID", F.lit(FEED).cast("long")), keep=["DELIVERY_ID"]).unionByName(
        clean_encounters(log, keep=["DELIVERY_ID"])
    )
    done = F.coalesce(F.col("encounter_status") == "COMPLETED", F.lit(False)).alias("done")
    versions = (
        rows.where("patient_id IS NOT NULL AND encounter_date IS NOT NULL")
        .groupBy(*ENCOUNTER_KEY, F.col("DELIVERY_ID").alias("snapshot"))
        .agg(F.max(F.struct(done, "wrvu", "visit_type")).alias("v"))
    )
    until = F.lead("snapshot").over(Window.partitionBy(*ENCOUNTER_KEY).orderBy("snapshot"))
    effects = F.array(
        F.struct("snapshot", F.lit(1).alias("sign")), F.struct(F.col("until").alias("snapshot"), F.lit(-1).alias("sign"))
    )
    changes = (
        versions.withColumn("until", until).where("v.done AND v.visit_type IS NOT NULL")
        .select(F.trunc("encounter_date", "month").alias("encounter_month"), "v.visit_type", "v.wrvu", F.inline(effects))
        .where("snapshot IS NOT NULL")
        .groupBy("snapshot", *FIGURE).agg(F.sum("sign").alias("n"), F.sum(F.col("wrvu") * F.col("sign")).alias("w"))
    )
    # Months and types also have figures in the states that didn't change them.
    every = F.explode(F.array(*[F.lit(i).cast("long") for i in [FEED, *ids]])).alias("snapshot")
    unchanged = changes.select(*FIGURE).distinct().select(
        every, *FIGURE, F.lit(0).cast("long").alias("n"), F.lit(0).cast("decimal(28,2)").alias("w")
    )
    so_far = Window.partitionBy(*FIGURE).orderBy("snapshot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (
        changes.unionByName(unchanged).groupBy("snapshot", *FIGURE).agg(F.sum("n").alias("n"), F.sum("w").alias("w"))
        .select("snapshot", *FIGURE, F.sum("n").over(so_far).alias("n"), F.sum("w").over(so_far).alias("w"))
        .where("n > 0")
    )
    monthly = totals.select(
        "snapshot", *FIGURE, F.lit("COMPLETED").alias("encounter_status"), F.col("n").alias("encounter_count"),
        as_double("w").alias("total_wrvu"), as_double(div_round("w", "n", 2)).alias("avg_wrvu_per_encounter"),
        running_total(F.col("n"), ["snapshot", "visit_type"], "encounter_month").alias("cumulative_completed_count"),
    )
    return encounter_volume_trend(monthly, per=["snapshot"])


def archive_volume_mart(raw: DataFrame, log: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Stores the mart of every delivery that the archive lacks, and reports which figures each delivery changed.

    States that are archived already stay as they are.
    """
    spark, ids = raw.sparkSession, delivery_ids(log)
    missing = {FEED, *ids} - stored_parts(spark, name, database)
    if missing:
        wanted = volume_snapshots(raw, log, ids).where(F.col("snapshot").isin(*missing))
        publish_parts(wanted.withColumn("part", F.col("snapshot")), name, "part", database)
    return changed_figures(read_published(spark, name, database), ids)


def changed_figures(archive: DataFrame, ids: list[int]) -> DataFrame:
    """Figures that differ from those of the delivery before; a missing one is 0."""
    following = F.create_map(*[F.lit(i).cast("long") for pair in zip([FEED, *ids], ids) for i in pair]) if ids else F.lit(None)
    figures = ["completed_visits", "total_wrvu"]
    now = archive.select(F.col("snapshot").alias("delivery_id"), *FIGURE, *figures)
    before = archive.select(
        (F.try_element_at(following, "snapshot") if ids else following.cast("long")).alias("delivery_id"), *FIGURE,
        F.col("completed_visits").alias("previous_visits"), F.col("total_wrvu").alias("previous_wrvu"),
    )
    value = lambda c, zero: F.coalesce(F.max(c), F.lit(zero)).alias(c)
    return (
        now.unionByName(before, allowMissingColumns=True).where(F.col("delivery_id").isin(*ids))
        .groupBy("delivery_id", *FIGURE)
        .agg(value("previous_visits", 0), value("completed_visits", 0), value("previous_wrvu", 0.0), value("total_wrvu", 0.0))
        .where("previous_visits <> completed_visits OR previous_wrvu <> total_wrvu")
    )


VOLUME_CHANGES_SQL = """
WITH raw AS (
    SELECT -1 AS id, ENCOUNTER_ID, PATIENT_MRN, ENCOUNTER_DATE, VISIT_TYPE, ENCOUNTER_STATUS, WRVU FROM clinic_encounters
    UNION ALL
    SELECT DELIVERY_ID, ENCOUNTER_ID, PATIENT_MRN, ENCOUNTER_DATE, VISIT_TYPE, ENCOUNTER_STATUS, WRVU FROM encounter_deliveries),
snapshots AS (SELECT DISTINCT id FROM raw),
latest AS (
    SELECT s.id, ENCOUNTER_DATE AS d, upper(trim(VISIT_TYPE)) AS visit_type, upper(trim(ENCOUNTER_STATUS)) AS status,
           CAST(greatest(coalesce(WRVU, 0), 0) * 100 AS HUGEINT) AS w,
           row_number() OVER (
               PARTITION BY s.id, ENCOUNTER_ID, PATIENT_MRN, ENCOUNTER_DATE
               ORDER BY r.id DESC, upper(trim(ENCOUNTER_STATUS)) = 'COMPLETED' DESC NULLS LAST, WRVU DESC NULLS LAST,
                        upper(trim(VISIT_TYPE)) DESC NULLS LAST) AS place
    FROM snapshots s JOIN raw r ON r.id <= s.id
    WHERE ENCOUNTER_ID IS NOT NULL AND PATIENT_MRN IS NOT NULL AND ENCOUNTER_DATE IS NOT NULL),
figures AS (
    SELECT id, CAST(date_trunc('month', d) AS DATE) AS encounter_month, visit_type, count(*) AS n, sum(w) / 100.0 AS w
    FROM latest WHERE place = 1 AND status = 'COMPLETED' AND visit_type IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT s.id, encounter_month, visit_type, coalesce(n, 0) AS n, coalesce(w, 0) AS w
    FROM snapshots s CROSS JOIN (SELECT DISTINCT encounter_month, visit_type FROM figures)
    LEFT JOIN figures USING (id, encounter_month, visit_type)),
compared AS (
    SELECT *, lag(n) OVER same AS pn, lag(w) OVER same AS pw FROM grid
    WINDOW same AS (PARTITION BY encounter_month, visit_type ORDER BY id))
SELECT id AS delivery_id, encounter_month, visit_type, pn AS previous_visits, n AS completed_visits,
       CAST(pw AS DOUBLE) AS previous_wrvu, CAST(w AS DOUBLE) AS total_wrvu
FROM compared WHERE pn <> n OR pw <> w"""
