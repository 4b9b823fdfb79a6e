"""What deserves a second look: unusual charges, and months with unusually many or few visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.functions.numeric import to_cents
from clinmart.operators import percentiles_in_groups
from clinmart.plans.staging import COMPLETED_FIRST, employees_cte, encounters_cte

#: How far the usual range of charges reaches beyond the quartiles, in distances between them on a logarithmic scale.
REACH = 1.5
#: Months that a month is compared with.
WINDOW = 12
#: Makes the median absolute difference comparable to a standard deviation.
NORMAL = 0.6745


def charge_exceptions(visits: DataFrame) -> DataFrame:
    """Completed visits whose charge is missing, or far from those of the same visit type and department.

    Charges vary by factors, so the quartiles' ratio sets the usual range. Quartiles
    are exact, and found across tasks however large a department is. ``visits`` is
    read several times.
    """
    peers = ["visit_type", "department"]
    usual = percentiles_in_groups(
        visits.where("charge_amount > 0"), peers, to_cents("charge_amount"), {"q1": 0.25, "usual": 0.5, "q3": 0.75}
    ).withColumnsRenamed({"visit_type": "peer_type", "department": "peer_department"})
    same = F.col("visit_type").eqNullSafe(F.col("peer_type")) & F.col("department").eqNullSafe(F.col("peer_department"))
    charge, reach = to_cents("charge_amount"), F.pow(F.col("q3") / F.col("q1"), F.lit(REACH))
    issue = (
        F.when(charge == 0, "MISSING").when(charge > F.col("q3") * reach, "HIGH").when(charge < F.col("q1") / reach, "LOW")
    )
    return visits.join(usual, same, "left").withColumn("issue", issue).where("issue IS NOT NULL").select(
        "encounter_id", "patient_id", "encounter_date", "provider_name", "department", "visit_type", "charge_amount",
        (F.col("usual") / 100).alias("usual_charge"), "issue",
    )


def _median(values: Column) -> Column:
    """The median of WINDOW numbers."""
    ordered = F.array_sort(values)
    return (F.get(ordered, F.lit(WINDOW // 2 - 1)) + F.get(ordered, F.lit(WINDOW // 2))) / 2


def volume_alerts(
    trend: DataFrame, output: DataFrame, first_month: str | dt.date, as_of: str | dt.date, threshold: float = 3.5
) -> DataFrame:
    """Months in which a visit type or an employee has far more or fewer visits than in the twelve months before.

    ``trend`` holds monthly visits per type, ``output`` per employee; months without
    visits count as 0. Neighbouring alerts in the same direction are a lasting shift.
    """
    end = F.trunc(F.lit(str(as_of)).cast("date"), "month")
    columns = ["scope", "name", "encounter_month", "completed_visits"]
    monthly = (
        trend.select(F.lit("VISIT TYPE").alias("scope"), F.col("visit_type").alias("name"), *columns[2:])
        .unionByName(output.select(F.lit("EMPLOYEE").alias("scope"), F.col("employee_key").alias("name"), *columns[2:]))
        .where((F.col("encounter_month") >= F.lit(str(first_month)).cast("date")) & (F.col("encounter_month") < end))
    )
    # A series has one entry a month, so it stays small however many visits there are.
    series = monthly.groupBy("scope", "name").agg(
        F.map_from_entries(F.collect_list(F.struct("encounter_month", "completed_visits"))).alias("known"),
        F.min("encounter_month").alias("start"),
    )
    months = F.sequence("start", F.add_months(end, -1), F.expr("INTERVAL 1 MONTH"))
    visits = F.transform("months", lambda m: F.coalesce(F.try_element_at("known", m), F.lit(0)))
    later = F.sequence(F.lit(WINDOW), F.size("months") - 1)

    def compared(i: Column) -> Column:
        before = F.slice("visits", i - WINDOW + 1, WINDOW)
        return F.struct(
            F.get("months", i).alias("encounter_month"), F.get("visits", i).alias("completed_visits"),
            _median(before).alias("expected_visits"), before.alias("before"),
        )

    def scored(m: Column) -> Column:
        spread = _median(F.transform(m["before"], lambda v: F.abs(v - m["expected_visits"])))
        score = NORMAL * (m["completed_visits"] - m["expected_visits"]) / F.greatest(spread, F.lit(1.0))
        return F.struct(m["encounter_month"], m["completed_visits"], m["expected_visits"], score.alias("score"))

    def sign(i: Column) -> Column:
        """1 or -1 for an alert, 0 for a usual month or none."""
        score = F.when(i >= 0, F.get("scores", i)["score"])
        return F.when(F.abs(score) > threshold, F.signum(score)).otherwise(0.0)

    def labelled(m: Column, i: Column) -> Column:
        lasting = (sign(i) == sign(i - 1)) | (sign(i) == sign(i + 1))
        return F.struct(m["encounter_month"], m["completed_visits"], m["expected_visits"], m["score"],
                        F.when(lasting, "SHIFT").otherwise("OUTLIER").alias("kind"))

    return (
        series.withColumn("months", months).where(F.size("months") > WINDOW)
        .withColumn("visits", visits)
        .withColumn("scores", F.transform(F.transform(later, compared), scored))
        .select("scope", "name", F.inline(F.transform("scores", labelled)))
        .where(F.abs("score") > threshold)
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), with the default parameters of the jobs
# --------------------------------------------------------------------------

CHARGE_EXCEPTIONS_SQL = "WITH" + encounters_cte(first=COMPLETED_FIRST + ", charge_amount DESC") + """,
done AS (SELECT * FROM stage_encounters WHERE encounter_status = 'COMPLETED'),
usual AS (
    SELECT visit_type, department, quantile_cont(CAST(charge_amount AS DOUBLE), [0.25, 0.5, 0.75]) AS q
    FROM done WHERE charge_amount > 0 GROUP BY ALL),
judged AS (
    SELECT d.*, q[2] AS usual_charge,
           CASE WHEN charge_amount = 0 THEN 'MISSING' WHEN charge_amount > q[3] * (q[3] / q[1]) ** 1.5 THEN 'HIGH'
                WHEN charge_amount < q[1] / (q[3] / q[1]) ** 1.5 THEN 'LOW' END AS issue
    FROM done d LEFT JOIN usual u
      ON d.visit_type IS NOT DISTINCT FROM u.visit_type AND d.department IS NOT DISTINCT FROM u.department)
SELECT encounter_id, patient_id, encounter_date, provider_name, department, visit_type, charge_amount, usual_charge, issue
FROM judged WHERE issue IS NOT NULL"""

VOLUME_ALERTS_SQL = "WITH" + employees_cte() + "," + encounters_cte(first=COMPLETED_FIRST) + """,
done AS (
    SELECT *, CAST(date_trunc('month', encounter_date) AS DATE) AS m FROM stage_encounters
    WHERE encounter_status = 'COMPLETED' AND encounter_date >= DATE '2024-01-01' AND encounter_date < DATE '2026-01-01'),
known AS (
    SELECT 'VISIT TYPE' AS scope, visit_type AS name, m, count(*) AS n FROM done WHERE visit_type IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'EMPLOYEE', employee_key, m, count(DISTINCT encounter_key) FROM done JOIN stage_employees ON npi = provider_npi
    GROUP BY ALL),
starts AS (SELECT scope, name, min(m) AS start FROM known GROUP BY ALL),
grid AS (
    SELECT scope, name, CAST(unnest(generate_series(start, DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS m FROM starts),
series AS (SELECT scope, name, m, coalesce(n, 0) AS n FROM grid LEFT JOIN known USING (scope, name, m)),
expected AS (
    SELECT a.scope, a.name, a.m, a.n, median(b.n) AS e, list(b.n) AS before
    FROM series a JOIN series b ON a.scope = b.scope AND a.name = b.name AND b.m < a.m AND b.m >= a.m - INTERVAL 12 MONTH
    GROUP BY ALL HAVING count(*) = 12),
scored AS (
    SELECT *, 0.6745::DOUBLE * (n - e) / greatest(list_median(list_transform(before, lambda v: abs(v - e))), 1) AS score
    FROM expected),
alerts AS (SELECT * FROM scored WHERE abs(score) > 3.5)
SELECT scope, name, m AS encounter_month, n AS completed_visits, e AS expected_visits, score,
       CASE WHEN EXISTS (FROM alerts b WHERE b.scope = a.scope AND b.name = a.name AND sign(b.score) = sign(a.score)
                         AND (b.m = a.m + INTERVAL 1 MONTH OR b.m = a.m - INTERVAL 1 MONTH)) THEN 'SHIFT' ELSE 'OUTLIER' END AS kind
FROM alerts a"""
