"""Readers for the raw extracts.

Each reader applies the declared schema (no inference, so a drifted file fails
loudly instead of silently changing types) and selects the named columns, so
Catalyst prunes everything else at the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinmart.sources.schemas import (
    EMPLOYEE_DELIVERY_SCHEMA,
    EMPLOYEE_SCHEMA,
    ENCOUNTER_DELIVERY_SCHEMA,
    ENCOUNTER_SCHEMA,
    ENCOUNTER_UPDATE_SCHEMA,
)

HR_EMPLOYEES = "hr_employees"
HR_EMPLOYEE_UPDATES = "hr_employee_updates"
CLINIC_ENCOUNTERS = "clinic_encounters"
ENCOUNTER_UPDATES = "encounter_updates"
HR_DELIVERIES = "hr_deliveries"
ENCOUNTER_DELIVERIES = "encounter_deliveries"


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*[f.name for f in schema.fields])


def read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HR employee master (one row per employee version)."""
    return _read(spark, data_dir, HR_EMPLOYEES, EMPLOYEE_SCHEMA)


def read_employee_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A later HR delivery with the same columns as the master."""
    return _read(spark, data_dir, HR_EMPLOYEE_UPDATES, EMPLOYEE_SCHEMA)


def read_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clinical encounter feed (one row per loaded visit record)."""
    return _read(spark, data_dir, CLINIC_ENCOUNTERS, ENCOUNTER_SCHEMA)


def read_encounter_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A later encounter delivery, with its LOADED_AT stamp."""
    return _read(spark, data_dir, ENCOUNTER_UPDATES, ENCOUNTER_UPDATE_SCHEMA)


def read_employee_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of all HR deliveries, each row with its DELIVERY_ID."""
    return _read(spark, data_dir, HR_DELIVERIES, EMPLOYEE_DELIVERY_SCHEMA)


def read_encounter_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of all encounter deliveries, each row with its DELIVERY_ID."""
    return _read(spark, data_dir, ENCOUNTER_DELIVERIES, ENCOUNTER_DELIVERY_SCHEMA)


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Names the stored state of a raw table by the paths, sizes and times of its files, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
    total = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return files.agg(F.md5(total.cast("string")).alias("version")).first()["version"]
