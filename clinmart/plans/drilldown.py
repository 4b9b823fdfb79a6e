"""Output of the whole network, opened step by step down to the single provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinmart.functions import as_double
from clinmart.plans.staging import COMPLETED_FIRST, employees_cte, encounters_cte


def output_drilldown(employees: DataFrame, visits: DataFrame) -> DataFrame:
    """Completed visits, wRVU and patients in all (level 0), then by department (1), service line (2) and employee (3).

    Visits are first reduced to one row per department, NPI and patient. Each of these
    then counts once in every row that it belongs to, also where employees share an NPI.
    """
    place = lambda level, line, key: F.struct(
        F.lit(level).alias("level"), line.cast("string").alias("service_line"), key.cast("string").alias("employee_key")
    )
    none = F.lit(None)
    credited = (
        employees.where("npi IS NOT NULL").groupBy("npi")
        .agg(F.collect_set(place(2, F.col("department"), none)).alias("lines"),
             F.collect_set(place(3, F.col("department"), F.col("employee_key"))).alias("people"))
        .select(F.col("npi").alias("provider_npi"), F.concat("lines", "people").alias("credited"))
    )
    nobody = F.array(place(2, none, none), place(3, none, none))
    places = F.concat(F.array(place(0, none, none), place(1, none, none)), F.coalesce("credited", nobody))
    reduced = visits.groupBy("department", "provider_npi", "patient_id").agg(
        F.count("*").alias("_visits"), F.sum("wrvu").alias("_wrvu")
    )
    rows = reduced.join(credited, "provider_npi", "left").select(
        F.col("department").alias("_department"), "patient_id", "_visits", "_wrvu", F.inline(places)
    )
    return (
        rows.groupBy("level", F.when(F.col("level") > 0, F.col("_department")).alias("department"), "service_line", "employee_key")
        .agg(
            F.sum("_visits").alias("completed_visits"),
            as_double(F.sum("_wrvu")).alias("total_wrvu"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )


OUTPUT_DRILLDOWN_SQL = "WITH" + employees_cte() + "," + encounters_cte(first=COMPLETED_FIRST + ", wrvu DESC") + """,
done AS (SELECT * FROM stage_encounters WHERE encounter_status = 'COMPLETED'),
credited AS (
    SELECT d.*, e.department AS service_line, e.employee_key
    FROM done d LEFT JOIN stage_employees e ON e.npi = d.provider_npi),
placed AS (
    SELECT 0 AS level, NULL AS department, NULL AS service_line, NULL AS employee_key,
           encounter_id, patient_id, encounter_date, wrvu FROM done
    UNION ALL SELECT 1, department, NULL, NULL, encounter_id, patient_id, encounter_date, wrvu FROM done
    UNION ALL SELECT DISTINCT 2, department, service_line, NULL, encounter_id, patient_id, encounter_date, wrvu FROM credited
    UNION ALL SELECT 3, department, service_line, employee_key, encounter_id, patient_id, encounter_date, wrvu FROM credited)
SELECT level, department, service_line, employee_key, count(*) AS completed_visits,
       CAST(sum(wrvu) AS DOUBLE) AS total_wrvu, count(DISTINCT patient_id) AS patients
FROM placed GROUP BY ALL"""
