"""Reports over time and on credit: output and salary cost per month, returning
patients, and completed visits that no employee is credited for.

Encounters are reduced to one row per NPI (and month) or per patient and month
before any join, so the joins see aggregates only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinmart.functions import as_double, div_round, pct
from clinmart.plans import sqltext as q
from clinmart.plans.intermediate import COMPLETED
from clinmart.plans.staging import employees_cte, encounters_cte

SPACES = " \t\n\x0b\x0c\r"


def _month(date: str) -> Column:
    return F.trunc(date, "month")


def _monthly_output(encounters: DataFrame) -> DataFrame:
    """Completed visits and wRVU per NPI and calendar month."""
    return (
        encounters.where((F.col("encounter_status") == COMPLETED) & F.col("provider_npi").isNotNull())
        .groupBy("provider_npi", _month("encounter_date").alias("encounter_month"))
        .agg(F.count_distinct("encounter_key").alias("completed_visits"), F.sum("wrvu").alias("_wrvu"))
    )


def provider_monthly_output(employees: DataFrame, encounters: DataFrame) -> DataFrame:
    """Visits, wRVU and a twelfth of the salary per wRVU for each employee and month with completed visits.

    Employees who share an NPI each get full credit.
    """
    per_npi = _monthly_output(encounters)
    return employees.join(per_npi, F.col("npi") == F.col("provider_npi")).select(
        "employee_key",
        "encounter_month",
        "full_name",
        F.col("department").alias("service_line"),
        "completed_visits",
        as_double("_wrvu").alias("total_wrvu"),
        as_double(div_round("annual_salary", F.col("_wrvu") * 12, 2)).alias("cost_per_wrvu"),
    )


def service_line_monthly_cost(employees: DataFrame, encounters: DataFrame) -> DataFrame:
    """Salaries paid by each service line in a month, per wRVU of that month.

    A line pays all its employees who ever completed a visit, by FTE and days
    employed. A visit counts once for a line, even where its staff share an NPI.
    """
    per_npi = _monthly_output(encounters)
    line = F.struct(F.col("department").alias("service_line")).alias("line")  # makes NULL a joinable line
    output = (
        employees.select(line, "npi").distinct()
        .join(per_npi, F.col("npi") == F.col("provider_npi"))
        .groupBy("line", "encounter_month").agg(F.sum("_wrvu").alias("_wrvu"))
    )
    active = per_npi.select(F.col("provider_npi").alias("npi")).distinct()
    staff = employees.join(active, "npi", "left_semi").select(
        line, "hire_date", "termination_date",
        (F.coalesce("annual_salary", F.lit(0)) * F.col("fte")).cast("decimal(24,2)").alias("_pay"),
    )
    first, last = F.col("encounter_month"), F.last_day("encounter_month")
    start = F.greatest(first, "hire_date")
    end = F.least(last, "termination_date")
    ended_first = F.coalesce(F.col("termination_date") < F.col("hire_date"), F.lit(False))
    days = F.when(ended_first, 0).otherwise(F.greatest(F.date_diff(end, start) + 1, F.lit(0)))
    year_days = F.dayofyear(F.make_date(F.year("encounter_month"), F.lit(12), F.lit(31)))
    paid = (
        output.join(staff, "line").withColumn("_days", days)
        .groupBy("line", "encounter_month", "_wrvu")
        .agg(F.count_if(F.col("_days") > 0).alias("employees_paid"), F.sum(F.col("_pay") * F.col("_days")).alias("_paid"))
    )
    return paid.select(
        "line.service_line",
        "encounter_month",
        "employees_paid",
        as_double(div_round("_paid", year_days, 2)).alias("salary_cost"),
        as_double("_wrvu").alias("total_wrvu"),
        as_double(div_round("_paid", F.col("_wrvu") * year_days, 2)).alias("cost_per_wrvu"),
    )


def patient_cohorts(encounters: DataFrame) -> DataFrame:
    """How many patients of each first-visit month return in each later month."""
    months = (
        encounters.where(F.col("encounter_status") == COMPLETED)
        .groupBy("patient_id", _month("encounter_date").alias("_month")).agg(F.count("*").alias("_visits"))
        .withColumn("cohort_month", F.min("_month").over(Window.partitionBy("patient_id")))
    )
    since = 12 * (F.year("_month") - F.year("cohort_month")) + F.month("_month") - F.month("cohort_month")
    active = months.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count("*").alias("active_patients"), F.sum("_visits").alias("completed_visits")
    )
    # Every patient has a visit in the month of the first one.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_patients"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_patients", size).select(
        "cohort_month", "months_since", "cohort_patients", "active_patients", "completed_visits",
        as_double(pct("active_patients", "cohort_patients")).alias("pct_active"),
    )


def unattributed_encounters(raw_employees: DataFrame, employees: DataFrame, encounters: DataFrame) -> DataFrame:
    """Completed encounters whose NPI belongs to no staged employee, why, and who has the provider's name.

    Encounters name providers as 'Last, First', the HR master as 'First Last'.
    """
    credited = employees.select(F.col("npi").alias("provider_npi")).where("provider_npi IS NOT NULL").distinct()
    lost = (
        encounters.where(F.col("encounter_status") == COMPLETED)
        .groupBy("provider_name", "provider_npi")
        .agg(F.count("*").alias("completed_encounters"), F.sum("wrvu").alias("_wrvu"))
        .join(credited, "provider_npi", "left_anti")
    )
    known = raw_employees.select(F.col("NPI").alias("provider_npi"), F.lit(True).alias("_known")).distinct()
    trimmed = lambda text: F.btrim(text, F.lit(SPACES))
    names = (
        raw_employees.groupBy(F.lower(trimmed(F.col("FULL_NAME"))).alias("_name"))
        .agg(F.count_distinct("EMPLOYEE_ID").alias("_people"), F.min("EMPLOYEE_ID").alias("_id"))
    )
    parts = F.split("provider_name", ",")
    name = F.lower(F.concat(trimmed(F.get(parts, F.lit(1))), F.lit(" "), trimmed(F.get(parts, F.lit(0)))))
    reason = (
        F.when(F.col("provider_npi").isNull(), "NO NPI")
        .when(~F.col("provider_npi").rlike(r"\A[0-9]{10}\z"), "MALFORMED NPI")
        .when(F.col("_known"), "NOT STAGED")
        .otherwise("NOT IN ROSTER")
    )
    return (
        lost.withColumn("_name", name).join(known, "provider_npi", "left").join(names, "_name", "left")
        .select(
            "provider_name", "provider_npi", "completed_encounters", as_double("_wrvu").alias("lost_wrvu"),
            reason.alias("reason"),
            F.coalesce("_people", F.lit(0)).cast("bigint").alias("namesakes"),
            F.when(F.col("_people") == 1, F.col("_id")).alias("suggested_employee_id"),
        )
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).  Amounts are carried as whole hundredths (``*_c``).
# --------------------------------------------------------------------------


def _bare(text: str) -> str:
    """SQL for a text without white space at both ends."""
    return f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"


_STAGED = "WITH" + employees_cte() + "," + encounters_cte()
_MONTHLY_OUTPUT = """,
done AS (
    SELECT *, CAST(date_trunc('month', encounter_date) AS DATE) AS encounter_month
    FROM stage_encounters WHERE encounter_status = 'COMPLETED')"""

PROVIDER_MONTHLY_OUTPUT_SQL = _STAGED + _MONTHLY_OUTPUT + f"""
SELECT employee_key, encounter_month, full_name, e.department AS service_line,
       count(DISTINCT encounter_key) AS completed_visits, {q.hundredths_to_double(q.cents('sum(wrvu)'))} AS total_wrvu,
       {q.hundredths_to_double(q.rdiv('any_value(annual_salary) * 10000', '12 * ' + q.cents('sum(wrvu)')))} AS cost_per_wrvu
FROM stage_employees e JOIN done d ON e.npi = d.provider_npi GROUP BY ALL"""

SERVICE_LINE_MONTHLY_COST_SQL = _STAGED + _MONTHLY_OUTPUT + f""",
staff AS (SELECT * FROM stage_employees WHERE npi IN (SELECT provider_npi FROM done)),
lines AS (
    SELECT s.department, encounter_month, {q.cents('sum(wrvu)')} AS w_c
    FROM (SELECT DISTINCT department, npi FROM staff) s JOIN done ON npi = provider_npi GROUP BY ALL),
days AS (
    SELECT l.*, coalesce(annual_salary, 0) * CAST(fte * 100 AS HUGEINT) AS pay_c,
           (SELECT count(*) FROM generate_series(0, 30) g(i)
            WHERE date_trunc('month', encounter_month + CAST(i AS INTEGER)) = encounter_month
              AND encounter_month + CAST(i AS INTEGER) >= coalesce(hire_date, DATE '0001-01-01')
              AND encounter_month + CAST(i AS INTEGER) <= coalesce(termination_date, DATE '9999-12-31')) AS d,
           dayofyear(make_date(year(encounter_month), 12, 31)) AS y
    FROM lines l JOIN staff s ON s.department IS NOT DISTINCT FROM l.department)
SELECT department AS service_line, encounter_month, count(*) FILTER (WHERE d > 0) AS employees_paid,
       {q.hundredths_to_double(q.rdiv('sum(pay_c * d)', 'y'))} AS salary_cost, {q.hundredths_to_double('w_c')} AS total_wrvu,
       {q.hundredths_to_double(q.rdiv('sum(pay_c * d) * 100', 'y * w_c'))} AS cost_per_wrvu
FROM days GROUP BY department, encounter_month, w_c, y"""

PATIENT_COHORTS_SQL = "WITH" + encounters_cte() + _MONTHLY_OUTPUT + f""",
first AS (SELECT patient_id, min(encounter_month) AS cohort_month FROM done GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_patients FROM first GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, encounter_month) AS INTEGER) AS months_since, cohort_patients,
       count(DISTINCT patient_id) AS active_patients, count(*) AS completed_visits,
       {q.ratio('100 * count(DISTINCT patient_id)', 'cohort_patients', 2)} AS pct_active
FROM done JOIN first USING (patient_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, encounter_month, cohort_patients"""

UNATTRIBUTED_ENCOUNTERS_SQL = _STAGED + f""",
lost AS (
    SELECT provider_name, provider_npi, count(*) AS completed_encounters, {q.cents('sum(wrvu)')} AS w_c,
           string_split(lower(provider_name), ',') AS p
    FROM stage_encounters s WHERE encounter_status = 'COMPLETED'
      AND NOT EXISTS (FROM stage_employees e WHERE e.npi = s.provider_npi) GROUP BY ALL),
named AS (
    SELECT provider_name, provider_npi, count(DISTINCT EMPLOYEE_ID) AS n, min(EMPLOYEE_ID) AS id
    FROM lost JOIN hr_employees ON {_bare('lower(FULL_NAME)')} = {_bare('p[2]')} || ' ' || {_bare('p[1]')} GROUP BY ALL)
SELECT l.provider_name, l.provider_npi, completed_encounters, {q.hundredths_to_double('w_c')} AS lost_wrvu,
       CASE WHEN l.provider_npi IS NULL THEN 'NO NPI'
            WHEN NOT regexp_full_match(l.provider_npi, '[0-9]{{10}}') THEN 'MALFORMED NPI'
            WHEN l.provider_npi IN (SELECT NPI FROM hr_employees WHERE NPI IS NOT NULL) THEN 'NOT STAGED'
            ELSE 'NOT IN ROSTER' END AS reason,
       coalesce(n, 0) AS namesakes, CASE WHEN n = 1 THEN id END AS suggested_employee_id
FROM lost l LEFT JOIN named n ON l.provider_name = n.provider_name AND l.provider_npi IS NOT DISTINCT FROM n.provider_npi"""
