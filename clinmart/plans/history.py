"""Employee versions over time, from the HR master and all logged deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinmart.functions import as_double, div_round, pct_variance
from clinmart.operators import dedupe, median_of_amounts
from clinmart.plans.intermediate import COMPLETED
from clinmart.plans.staging import clean_employees


def employee_history(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One dated version per employee and stamp; an undated version is the last one.

    A version is valid until the next one starts. Late and repeated deliveries
    change nothing but the versions they add.
    """
    rows = clean_employees(raw.unionByName(deliveries.select(*raw.columns)))
    rest = [F.col(c).asc_nulls_first() for c in rows.columns if c not in ("employee_id", "last_updated")]
    versions = dedupe(rows, ["employee_id", "last_updated"], rest)
    in_order = Window.partitionBy("employee_id").orderBy(F.col("last_updated").asc_nulls_last())
    return versions.select(
        "employee_id",
        F.row_number().over(in_order).cast("bigint").alias("version"),
        F.col("last_updated").alias("valid_from"),
        F.lead("last_updated").over(in_order).alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
        "job_title", "department", "fte", "annual_salary", "termination_date",
    )


def stale_delivery_report(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered rows that are older than the employee version stored before their delivery.

    An undated version is later than any dated one. Deliveries apply in the order
    of their ids, after the HR master.
    """
    stamps = (
        raw.select(F.lit(None).cast("bigint").alias("delivery_id"), "EMPLOYEE_ID", "LAST_UPDATED")
        .union(deliveries.select("DELIVERY_ID", "EMPLOYEE_ID", "LAST_UPDATED"))
        .where("EMPLOYEE_ID IS NOT NULL")
        .select("delivery_id", F.col("EMPLOYEE_ID").alias("employee_id"), F.col("LAST_UPDATED").alias("delivered_stamp"))
    )
    newest = stamps.groupBy("employee_id", "delivery_id").agg(
        F.max(F.struct(F.col("delivered_stamp").isNull().alias("undated"), F.col("delivered_stamp").alias("stamp"))).alias("_top")
    )
    before = (
        Window.partitionBy("employee_id").orderBy(F.col("delivery_id").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stored = newest.select("employee_id", "delivery_id", F.max("_top").over(before).alias("_stored"))
    stale = (
        stamps.where("delivery_id IS NOT NULL AND delivered_stamp IS NOT NULL").distinct()
        .join(stored, ["employee_id", "delivery_id"])
        .where("_stored.undated OR delivered_stamp < _stored.stamp")
    )
    counts = stale.groupBy("delivery_id").agg(F.count("*").alias("stale_in_delivery"))
    return stale.join(counts, "delivery_id").select(
        "delivery_id", "employee_id", "delivered_stamp", F.col("_stored.stamp").alias("stored_stamp"),
        F.date_diff(F.col("_stored.stamp"), "delivered_stamp").alias("days_behind"), "stale_in_delivery",
    )


def yearly_output(raw: DataFrame, employees: DataFrame, encounters: DataFrame) -> DataFrame:
    """wRVU and cost per wRVU of each employee and calendar year with completed visits.

    Salary and service line are those in force at the year's end: the latest version
    up to then, else the earliest. An undated version is later than any date.
    """
    per_npi = (
        encounters.where((F.col("encounter_status") == COMPLETED) & F.col("provider_npi").isNotNull())
        .groupBy("provider_npi", F.year("encounter_date").alias("year")).agg(F.sum("wrvu").alias("total_wrvu"))
    )
    output = employees.join(per_npi, F.col("npi") == F.col("provider_npi")).select("employee_id", "year", "total_wrvu")
    stamp = F.col("last_updated")
    version = F.struct(stamp.isNull().alias("undated"), stamp, "annual_salary", "department")
    in_time = F.year(stamp) <= F.col("year")
    return (
        output.join(clean_employees(raw), "employee_id").groupBy("employee_id", "year", "total_wrvu")
        .agg(F.coalesce(F.max(F.when(in_time, version)), F.min(version)).alias("_version"))
        .select(
            F.col("employee_id").alias("employee_key"), "year", F.col("_version.department").alias("service_line"),
            "_version.annual_salary", "total_wrvu",
            div_round("_version.annual_salary", "total_wrvu", 2).cast("decimal(28,2)").alias("cost_per_wrvu"),
        )
    )


def yearly_cost_per_wrvu(output: DataFrame) -> DataFrame:
    """Each year's cost per wRVU beside the service line's median and the employee's year before.

    ``output`` is used twice; pass a stored copy of :func:`yearly_output`.
    """
    medians = output.groupBy(F.col("year").alias("_year"), F.col("service_line").alias("_line")).agg(
        median_of_amounts("cost_per_wrvu").alias("_median")
    )
    by_year = Window.partitionBy("employee_key").orderBy("year")
    previous = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("cost_per_wrvu").over(by_year))
    same_line = (F.col("year") == F.col("_year")) & F.col("service_line").eqNullSafe(F.col("_line"))
    return output.withColumn("_previous", previous).join(medians, same_line).select(
        "employee_key", "year", "service_line", "annual_salary",
        as_double("total_wrvu").alias("total_wrvu"),
        as_double("cost_per_wrvu").alias("cost_per_wrvu"),
        as_double("_median").alias("line_median_cost"),
        as_double("_previous").alias("prev_year_cost"),
        as_double(pct_variance("cost_per_wrvu", "_previous")).alias("pct_change"),
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

STALE_DELIVERY_REPORT_SQL = """
WITH stale AS (
    SELECT DISTINCT d.DELIVERY_ID AS delivery_id, d.EMPLOYEE_ID AS employee_id, d.LAST_UPDATED AS delivered_stamp,
           (SELECT max(coalesce(s.LAST_UPDATED, TIMESTAMP '9999-12-31'))
            FROM (SELECT EMPLOYEE_ID, LAST_UPDATED, NULL AS id FROM hr_employees
                  UNION ALL SELECT EMPLOYEE_ID, LAST_UPDATED, DELIVERY_ID FROM hr_deliveries) s
            WHERE s.EMPLOYEE_ID = d.EMPLOYEE_ID AND (s.id IS NULL OR s.id < d.DELIVERY_ID)) AS stored
    FROM hr_deliveries d)
SELECT delivery_id, employee_id, delivered_stamp, nullif(stored, TIMESTAMP '9999-12-31') AS stored_stamp,
       CAST(date_diff('day', delivered_stamp, nullif(stored, TIMESTAMP '9999-12-31')) AS INTEGER) AS days_behind,
       count(*) OVER (PARTITION BY delivery_id) AS stale_in_delivery
FROM stale WHERE delivered_stamp < stored"""
