"""Quality suites: one row per check with its violation count.

* :func:`quality_checks_employees` (21 checks on the staged roster)
* :func:`quality_checks_encounters` (18 checks on the staged encounters)
* :func:`quality_checks_intermediate` (21 checks on the two intermediates)
* :func:`quality_checks_mart` (20 checks on the two marts)
* :func:`audit_employees`, :func:`audit_encounters` -- ad-hoc variants
* :func:`failing_checks`, :func:`quality_scorecard` -- across the four suites

Every suite reads each input table once (the share-sum check adds one small
grouped pass over the volume mart).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinmart.functions import div_round
from clinmart.functions.labels import EFFICIENCY_CATEGORIES
from clinmart.operators import checks as k
from clinmart.operators import mean_of_amounts, median_of_amounts

# Cleaned category values the models expect.
ENCOUNTER_STATUSES = ["COMPLETED", "CANCELLED", "NO-SHOW"]
VISIT_TYPES = ["FOLLOW-UP", "NEW PATIENT", "PROCEDURE", "TELEHEALTH"]
WORKER_TYPES = ["EMPLOYEE", "CONTINGENT WORKER"]
# Lists used by the ad-hoc audits.
AUDIT_WORKER_TYPES = ["EMPLOYEE", "CONTINGENT_WORKER"]
AUDIT_ENCOUNTER_STATUSES = ["COMPLETED", "CANCELLED", "NO-SHOW", "PENDING"]
AUDIT_VISIT_TYPES = ["OFFICE", "TELEHEALTH", "ED", "INPATIENT", "PROCEDURE"]
QUARTILES = [1, 2, 3, 4]

SUITES = [
    "quality_checks_employees",
    "quality_checks_encounters",
    "quality_checks_intermediate",
    "quality_checks_mart",
]


def _date(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def _amount(c: str) -> Column:
    return k.text_of(F.col(c).cast("decimal(38,2)"))


# --------------------------------------------------------------------------
# Employees
# --------------------------------------------------------------------------


def employee_checks(as_of=None, worker_types=WORKER_TYPES) -> list[k.Check]:
    today = _date(as_of)
    return [
        k.not_null("employee_id_null", "employee_id"),
        k.unique("duplicate_employee_ids", "employee_id"),
        k.not_null("hire_date_null", "hire_date"),
        k.violations("hire_date_out_of_range", F.col("hire_date") > today, "0 hire dates after the as-of date"),
        k.violations(
            "termination_before_hire",
            F.col("termination_date") < F.col("hire_date"),
            "0 termination dates before the hire date",
        ),
        k.not_null("full_name_null", "full_name"),
        k.trimmed("full_name_trim_check", "full_name"),
        k.violations("fte_out_of_range", (F.col("fte") < 0) | (F.col("fte") > 2), "0 FTE values outside 0 to 2"),
        k.violations("annual_salary_negative", F.col("annual_salary") < 0, "0 negative salaries"),
        k.violations(
            "npi_format_check",
            F.col("npi").isNotNull() & ~F.col("npi").rlike(r"\A[0-9]{10}\z"),
            "0 NPIs that are not exactly 10 digits",
        ),
        k.not_null("job_title_null", "job_title"),
        k.trimmed("job_title_trim_check", "job_title"),
        k.accepted("unexpected_worker_type", "worker_type", worker_types),
        k.not_blank("department_null", "department"),
        k.trimmed("department_trim_check", "department"),
        k.trimmed("cost_center_trim_check", "cost_center"),
        k.trimmed("location_trim_check", "location"),
        k.info(
            "annual_salary_statistics",
            k.labelled(
                [
                    ("min", k.text_of(F.min("annual_salary"), 0)),
                    ("max", k.text_of(F.max("annual_salary"), 0)),
                    ("median", k.text_of(median_of_amounts("annual_salary"), 2)),
                ]
            ),
        ),
        k.info(
            "fte_statistics",
            k.labelled(
                [
                    ("min", k.text_of(F.min("fte"))),
                    ("max", k.text_of(F.max("fte"))),
                    ("avg", k.text_of(mean_of_amounts("fte"))),
                ]
            ),
        ),
        k.info(
            "active_vs_terminated_count",
            k.labelled(
                [
                    ("active", F.count_if(F.col("termination_date").isNull()).cast("string")),
                    ("terminated", F.count_if(F.col("termination_date").isNotNull()).cast("string")),
                ]
            ),
        ),
        k.row_count("total_records"),
    ]


def quality_checks_employees(employees: DataFrame, as_of=None) -> DataFrame:
    """21 checks on the staged employee roster."""
    return k.run_checks(employees, employee_checks(as_of))


def audit_employees(employees: DataFrame, as_of=None) -> DataFrame:
    """24 checks: the roster checks with the worker-type list spelled with an
    underscore, plus NULL FTE and the numeric-type checks of salary and FTE."""
    checks = employee_checks(as_of, AUDIT_WORKER_TYPES) + [
        k.not_null("fte_null_values", "fte"),
        k.type_check("annual_salary_data_type_check", employees, "annual_salary", "numeric"),
        k.type_check("fte_data_type_check", employees, "fte", "numeric"),
    ]
    return k.run_checks(employees, checks)


# --------------------------------------------------------------------------
# Encounters
# --------------------------------------------------------------------------


def encounter_checks(as_of=None, statuses=ENCOUNTER_STATUSES, visit_types=VISIT_TYPES) -> list[k.Check]:
    today = _date(as_of)
    d = F.col("encounter_date")
    return [
        k.not_null("encounter_date_null_count", "encounter_date"),
        k.violations(
            "encounter_date_out_of_range",
            (d < F.add_months(today, -36)) | (d > today),
            "0 dates more than 3 years before or after the as-of date",
        ),
        k.not_null("wrvu_null_after_transformation", "wrvu"),
        k.violations("wrvu_negative_values", F.col("wrvu") < 0, "0 negative wRVU values"),
        k.not_null("charge_amount_null_after_transformation", "charge_amount"),
        k.violations("charge_amount_negative_values", F.col("charge_amount") < 0, "0 negative charges"),
        k.not_null("encounter_id_null", "encounter_id"),
        k.not_null("patient_id_null", "patient_id"),
        k.not_null("provider_npi_null", "provider_npi"),
        k.unique("duplicate_encounter_ids", "encounter_id"),
        k.accepted("unexpected_encounter_status", "encounter_status", statuses),
        k.accepted("unexpected_visit_type", "visit_type", visit_types),
        k.info(
            "wrvu_statistics",
            k.labelled(
                [
                    ("min", _min_amount("wrvu")),
                    ("max", _max_amount("wrvu")),
                    ("avg", k.text_of(mean_of_amounts("wrvu"))),
                ]
            ),
        ),
        k.info(
            "charge_amount_statistics",
            k.labelled(
                [
                    ("min", _min_amount("charge_amount")),
                    ("max", _max_amount("charge_amount")),
                    ("avg", k.text_of(mean_of_amounts("charge_amount"))),
                ]
            ),
        ),
        k.trimmed("provider_name_trim_check", "provider_name"),
        k.trimmed("department_trim_check", "department"),
        k.trimmed("encounter_status_trim_check", "encounter_status"),
        k.row_count("total_records"),
    ]


def _min_amount(c: str) -> Column:
    return k.text_of(F.min(F.col(c)))


def _max_amount(c: str) -> Column:
    return k.text_of(F.max(F.col(c)))


def quality_checks_encounters(encounters: DataFrame, as_of=None) -> DataFrame:
    """18 checks on the staged encounters."""
    return k.run_checks(encounters, encounter_checks(as_of))


def audit_encounters(encounters: DataFrame, as_of=None) -> DataFrame:
    """20 checks: the encounter checks with PENDING allowed, another visit-type
    list, and fixed-point type checks of wRVU and charge."""
    checks = encounter_checks(as_of, AUDIT_ENCOUNTER_STATUSES, AUDIT_VISIT_TYPES) + [
        k.type_check("wrvu_data_type_check", encounters, "wrvu", "decimal"),
        k.type_check("charge_amount_data_type_check", encounters, "charge_amount", "decimal"),
    ]
    return k.run_checks(encounters, checks)


# --------------------------------------------------------------------------
# Intermediates and marts
# --------------------------------------------------------------------------


def _totals_by(cat: str, measure: str, values) -> Column:
    return k.labelled([(v, F.sum(F.when(F.col(cat) == v, F.col(measure)).otherwise(0)).cast("string")) for v in values])


def _month_range() -> Column:
    return k.labelled(
        [("first", F.min("encounter_month").cast("string")), ("last", F.max("encounter_month").cast("string"))]
    )


def _cost_stats() -> Column:
    return k.labelled(
        [
            ("min", k.text_of(F.min("cost_per_wrvu"))),
            ("max", k.text_of(F.max("cost_per_wrvu"))),
            ("median", k.text_of(median_of_amounts("cost_per_wrvu"))),
        ]
    )


def _dec(c: str) -> Column:
    return F.col(c).cast("decimal(28,2)")


def quality_checks_intermediate(monthly: DataFrame, cost: DataFrame) -> DataFrame:
    """21 checks: 11 on the monthly volume table, 10 on the employee cost table."""
    volume = k.run_checks(
        monthly,
        [
            k.not_null("encounter_month_null", "encounter_month"),
            k.not_null("encounter_count_null", "encounter_count"),
            k.violations("encounter_count_zero", F.col("encounter_count") <= 0, "0 groups with no encounters"),
            k.violations("total_wrvu_negative", F.col("total_wrvu") < 0, "0 negative wRVU totals"),
            k.violations(
                "avg_wrvu_consistency",
                _dec("avg_wrvu_per_encounter") != div_round(_dec("total_wrvu"), "encounter_count", 2),
                "0 means differing from total / count",
            ),
            k.accepted("unexpected_visit_type", "visit_type", VISIT_TYPES),
            k.accepted("unexpected_encounter_status", "encounter_status", ENCOUNTER_STATUSES),
            k.info("total_encounter_count_by_status", _totals_by("encounter_status", "encounter_count", ENCOUNTER_STATUSES)),
            k.info("total_encounter_count_by_visit_type", _totals_by("visit_type", "encounter_count", VISIT_TYPES)),
            k.info("date_range_coverage", _month_range()),
            k.row_count("int_encounter_volume_total_records"),
        ],
    )
    employees = k.run_checks(
        cost,
        [
            k.not_null("cost_per_wrvu_employee_key_null", "employee_key"),
            k.not_null("cost_per_wrvu_null", "cost_per_wrvu"),
            k.violations("cost_per_wrvu_negative", F.col("cost_per_wrvu") < 0, "0 negative costs per wRVU"),
            k.violations("efficiency_ratio_out_of_range", F.col("efficiency_ratio") <= 0, "0 ratios at or below 0"),
            k.accepted("unexpected_efficiency_category", "efficiency_category", list(EFFICIENCY_CATEGORIES)),
            k.violations(
                "wrvu_per_fte_consistency",
                _dec("wrvu_per_fte") != div_round(_dec("total_wrvu"), "fte", 2),
                "0 values differing from total wRVU / FTE",
            ),
            k.violations(
                "cost_per_wrvu_calculation_consistency",
                _dec("cost_per_wrvu") != div_round("annual_salary", _dec("total_wrvu"), 2),
                "0 values differing from salary / total wRVU",
            ),
            k.info("employees_by_service_line", k.labelled([("employees", F.count_distinct("employee_key").cast("string"))])),
            k.info("cost_per_wrvu_statistics", _cost_stats()),
            k.row_count("int_cost_per_wrvu_total_records"),
        ],
    )
    return volume.unionByName(employees)


def quality_checks_mart(trend: DataFrame, mart: DataFrame) -> DataFrame:
    """20 checks: 10 on the volume trend mart (including that each month's
    shares add to 100 at one place), 10 on the cost mart."""
    volume = k.run_checks(
        trend,
        [
            k.not_null("encounter_month_null", "encounter_month"),
            k.not_null("completed_visits_null", "completed_visits"),
            k.violations("completed_visits_zero", F.col("completed_visits") <= 0, "0 rows without visits"),
            k.violations(
                "pct_of_month_visits_out_of_range",
                (F.col("pct_of_month_visits") < 0) | (F.col("pct_of_month_visits") > 100),
                "0 shares outside 0 to 100",
            ),
            k.violations(
                "rank_in_month_out_of_range",
                (F.col("rank_in_month") < 1) | (F.col("rank_in_month") > 4),
                "0 ranks outside 1 to 4",
            ),
            k.accepted("unexpected_visit_type", "visit_type", VISIT_TYPES),
            k.row_count("total_records"),
            k.info("total_completed_visits_by_type", _totals_by("visit_type", "completed_visits", VISIT_TYPES)),
            k.info("date_range_coverage", _month_range()),
        ],
    )
    month_sums = trend.groupBy("encounter_month").agg(F.sum(_dec("pct_of_month_visits")).alias("__s"))
    shares = k.from_rows(
        month_sums,
        "percentages_dont_sum_to_100",
        F.count_if(F.round("__s", 1) != F.lit(100)),
        "0 months whose shares do not add to 100.0",
    )
    costs = k.run_checks(
        mart,
        [
            k.not_null("cost_per_wrvu_employee_key_null", "employee_key"),
            k.not_null("cost_per_wrvu_null", "cost_per_wrvu"),
            k.violations("cost_per_wrvu_negative", F.col("cost_per_wrvu") < 0, "0 negative costs per wRVU"),
            k.accepted("cost_per_wrvu_quartile_invalid", "cost_per_wrvu_quartile", QUARTILES),
            k.accepted("wrvu_per_fte_quartile_invalid", "wrvu_per_fte_quartile", QUARTILES),
            k.accepted("unexpected_efficiency_category", "efficiency_category", list(EFFICIENCY_CATEGORIES)),
            k.violations("efficiency_ratio_non_positive", F.col("efficiency_ratio") <= 0, "0 ratios at or below 0"),
            k.info("employees_by_service_line", k.labelled([("employees", F.count_distinct("employee_key").cast("string"))])),
            k.info("cost_per_wrvu_service_line_stats", _cost_stats()),
            k.row_count("mart_cost_per_wrvu_total_records"),
        ],
    )
    return volume.unionByName(shares).unionByName(costs)


# --------------------------------------------------------------------------
# Across suites
# --------------------------------------------------------------------------

INFO_SUFFIXES = ("_statistics", "_stats", "total_records")
INFO_NAMES = ("active_vs_terminated_count", "date_range_coverage", "employees_by_service_line")
INFO_PREFIXES = ("total_encounter_count_by", "total_completed_visits_by")


def all_checks(suites: dict[str, DataFrame]) -> DataFrame:
    """The rows of several suites stacked, with the suite's name."""
    out = None
    for name, df in suites.items():
        part = df.select(F.lit(name).alias("suite"), *k.CHECK_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def failing_checks(suites: dict[str, DataFrame]) -> DataFrame:
    """Every check whose issue count is positive (row-count checks included
    whenever their table has rows)."""
    return all_checks(suites).where(F.col("issue_count") > 0)


def check_status(name: Column, issues: Column) -> Column:
    """INFO for informational checks, else FAIL when issues > 0, else PASS."""
    is_info = F.lit(False)
    for s in INFO_SUFFIXES:
        is_info = is_info | name.endswith(s)
    for p in INFO_PREFIXES:
        is_info = is_info | name.startswith(p)
    is_info = is_info | name.isin(list(INFO_NAMES))
    return F.when(is_info, F.lit("INFO")).when(issues > 0, F.lit("FAIL")).otherwise(F.lit("PASS"))


def quality_scorecard(suites: dict[str, DataFrame]) -> DataFrame:
    """All checks of the suites, each labelled PASS, FAIL or INFO."""
    rows = all_checks(suites)
    return rows.withColumn("status", check_status(F.col("check_name"), F.col("issue_count")))
