"""Schemas of the raw extracts.  Every field is nullable: the cleaning steps
must see bad rows, and no column is guaranteed present by the source."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)

# HR employee master and its later deliveries: one row per employee version.
EMPLOYEE_SCHEMA = StructType(
    [
        StructField("EMPLOYEE_ID", StringType()),
        StructField("FULL_NAME", StringType()),
        StructField("NPI", StringType()),
        StructField("JOB_TITLE", StringType()),
        StructField("WORKER_TYPE", StringType()),
        StructField("DEPARTMENT", StringType()),
        StructField("COST_CENTER", StringType()),
        StructField("FTE", DecimalType(18, 2)),
        StructField("ANNUAL_SALARY", StringType()),
        StructField("HIRE_DATE", DateType()),
        StructField("TERMINATION_DATE", DateType()),
        StructField("LOCATION", StringType()),
        StructField("LAST_UPDATED", TimestampNTZType()),
    ]
)

# Clinical encounter feed: one row per loaded visit record.
ENCOUNTER_SCHEMA = StructType(
    [
        StructField("ENCOUNTER_ID", StringType()),
        StructField("PATIENT_MRN", StringType()),
        StructField("PROVIDER_NAME", StringType()),
        StructField("PROVIDER_NPI", StringType()),
        StructField("ENCOUNTER_DATE", DateType()),
        StructField("DEPARTMENT", StringType()),
        StructField("VISIT_TYPE", StringType()),
        StructField("ENCOUNTER_STATUS", StringType()),
        StructField("WRVU", MONEY),
        StructField("CHARGE_AMOUNT", MONEY),
    ]
)

# A later encounter delivery: the feed's columns plus the load stamp.
ENCOUNTER_UPDATE_SCHEMA = StructType(
    ENCOUNTER_SCHEMA.fields + [StructField("LOADED_AT", TimestampNTZType())]
)

# The log of all HR deliveries: the master's columns plus the delivery's number.
EMPLOYEE_DELIVERY_SCHEMA = StructType([StructField("DELIVERY_ID", LongType())] + EMPLOYEE_SCHEMA.fields)

# The log of all encounter deliveries, likewise.
ENCOUNTER_DELIVERY_SCHEMA = StructType([StructField("DELIVERY_ID", LongType())] + ENCOUNTER_SCHEMA.fields)
