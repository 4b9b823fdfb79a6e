"""Declared schemas, readers for the raw extracts, and table sinks."""

from clinmart.sources.schemas import (
    EMPLOYEE_SCHEMA,
    ENCOUNTER_SCHEMA,
    ENCOUNTER_UPDATE_SCHEMA,
)
from clinmart.sources.tables import (
    read_employees,
    read_employee_updates,
    read_encounters,
    read_encounter_updates,
    table_path,
)
from clinmart.sources.sinks import (
    publish_view,
    publish_table,
    read_published,
    materialize,
    checkpoint_root,
)

__all__ = [
    "EMPLOYEE_SCHEMA",
    "ENCOUNTER_SCHEMA",
    "ENCOUNTER_UPDATE_SCHEMA",
    "read_employees",
    "read_employee_updates",
    "read_encounters",
    "read_encounter_updates",
    "table_path",
    "publish_view",
    "publish_table",
    "read_published",
    "materialize",
    "checkpoint_root",
]
