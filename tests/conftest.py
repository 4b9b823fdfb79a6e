import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["hr_employees", "hr_employee_updates", "clinic_encounters", "encounter_updates", "hr_deliveries", "encounter_deliveries"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("clinmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(rows, digits: int = 9):
    out = []
    for r in rows:
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def assert_same_rows(df, con, sql, drop=()):
    """Spark result equals the DuckDB result as a multiset (columns in order)."""
    cols = [c for c in df.columns if c not in drop]
    got = normalise(tuple(r) for r in df.select(*cols).collect())
    rel = con.sql(sql)
    want_cols = [c for c in rel.columns if c not in drop]
    assert want_cols == cols, (want_cols, cols)
    want = normalise(con.sql(f"SELECT {', '.join(want_cols)} FROM ({sql})").fetchall())
    assert len(got) == len(want)
    if got != want:
        missing = [w for w in want if w not in set(got)][:3]
        extra = [g for g in got if g not in set(want)][:3]
        raise AssertionError(f"rows differ; expected-only {missing}, spark-only {extra}")
