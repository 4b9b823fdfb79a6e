"""Sinks: session views, catalog tables and lineage cuts.

Tables are written under the warehouse folder the cluster configures and
registered in the session catalog. Each write goes to a folder of its own, and the
table then points to it: a rerun never leaves earlier rows in the table, readers
always find it whole, and writers at the same time don't disturb each other.
Folders of earlier versions stay for running readers; let the storage expire them.

A table that grows by deliveries is stored in parts, such as months. Each part has a
folder of its own, the table is a view of the current ones, and a write replaces only
the parts that it has rows of.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "clinmart"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` for this session (re-evaluated on read)."""
    df.createOrReplaceTempView(name)
    return df


def _qualified(spark: SparkSession, name: str, database: str | None) -> str:
    db = database or DEFAULT_DATABASE
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    return f"`{db}`.`{name}`"


def table_location(spark: SparkSession, name: str, database: str | None = None) -> str:
    """Where a published table's versions live: ``<warehouse>/<database>.db/<name>``."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{database or DEFAULT_DATABASE}.db/{name}"


def publish_table(
    df: DataFrame,
    name: str,
    *,
    cluster_by: Sequence[str] | None = None,
    database: str | None = None,
    partitions: int | None = None,
) -> str:
    """Replace the stored table ``name`` with the rows of ``df``.

    With ``cluster_by``, rows are range-partitioned and sorted on those
    columns before the write, so each file covers a narrow, non-overlapping key
    range and Parquet min/max statistics prune scans that filter on them.
    Returns the qualified table name.
    """
    spark = df.sparkSession
    target = _qualified(spark, name, database)
    path = f"{table_location(spark, name, database)}/{uuid.uuid4().hex}"
    out = df
    if cluster_by:
        cols = list(cluster_by)
        out = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
        out = out.sortWithinPartitions(*cols)
    out.write.parquet(path)
    if _is_view(spark, target):
        spark.sql(f"DROP VIEW {target}")
    elif table_exists(spark, name, database) and spark.table(target).dtypes != df.dtypes:
        spark.sql(f"DROP TABLE {target}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {target} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {target} SET LOCATION '{path}'")
    return target


def _is_view(spark: SparkSession, target: str) -> bool:
    return spark.catalog.tableExists(target) and spark.catalog.getTable(target).tableType == "VIEW"


def _folders(spark: SparkSession, target: str) -> dict[int, str]:
    """The current folder of each part of a table stored in parts; nothing for other tables."""
    if not _is_view(spark, target):
        return {}
    found = spark.sql(f"SHOW TBLPROPERTIES {target}").where("key = 'parts'").first()
    return {int(k): v for k, v in json.loads(found["value"]).items()} if found else {}


def stored_parts(spark: SparkSession, name: str, database: str | None = None) -> set[int]:
    """The parts that a table written by :func:`publish_parts` has."""
    return set(_folders(spark, _qualified(spark, name, database)))


def publish_parts(
    df: DataFrame, name: str, part: str, database: str | None = None, parts: Collection[int] | None = None
) -> None:
    """Replace those parts of the stored table ``name`` that ``df`` has rows of; the others stay as they are.

    The whole number in column ``part`` tells a row's part and is not stored itself.
    ``parts`` names exactly the parts with rows, if that is known, and saves looking.
    Readers see all replaced parts at once. A table of another kind is replaced in full.
    """
    spark = df.sparkSession
    target = _qualified(spark, name, database)
    root, version = table_location(spark, name, database), uuid.uuid4().hex
    # Large parts are split over several tasks and files, small ones are put together.
    df.hint("rebalance", part).write.partitionBy(part).parquet(f"{root}/{version}")
    if parts is None:
        parts = [r[0] for r in spark.read.schema(df.schema).parquet(f"{root}/{version}").select(part).distinct().collect()]
    folders = _folders(spark, target) | dict.fromkeys(parts, version)
    if not folders:
        publish_table(df.drop(part), name, database=database)
        return
    if table_exists(spark, name, database) and not _is_view(spark, target):
        spark.sql(f"DROP TABLE {target}")
    current = ",".join(f"{v}/{part}={k}" for k, v in sorted(folders.items()))
    columns = ", ".join(f"`{c}`" for c in df.columns if c != part)
    spark.sql(
        f"CREATE OR REPLACE VIEW {target} TBLPROPERTIES ('parts' = '{json.dumps(folders)}') "
        f"AS SELECT {columns} FROM parquet.`{root}/{{{current}}}`"
    )


def publish_alias(spark: SparkSession, name: str, source: str, database: str | None = None) -> None:
    """Let the stored table ``name`` show the rows of another one, now and after later writes to that."""
    target = _qualified(spark, name, database)
    if table_exists(spark, name, database) and not _is_view(spark, target):
        spark.sql(f"DROP TABLE {target}")
    spark.sql(f"CREATE OR REPLACE VIEW {target} AS SELECT * FROM {_qualified(spark, source, database)}")


def read_parts(spark: SparkSession, name: str, part: str, parts: Collection[int], database: str | None = None) -> DataFrame:
    """The rows of some parts of a table written by :func:`publish_parts`; no other files are looked at."""
    target = _qualified(spark, name, database)
    folders, root = _folders(spark, target), table_location(spark, name, database)
    schema = read_published(spark, name, database).schema
    paths = [f"{root}/{folders[p]}/{part}={p}" for p in sorted(parts) if p in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_published(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read the current version of a table written by :func:`publish_table`, from any session."""
    target = _qualified(spark, name, database)
    spark.catalog.refreshTable(target)
    return spark.table(target)


def table_exists(spark: SparkSession, name: str, database: str | None = None) -> bool:
    db = database or DEFAULT_DATABASE
    return spark.catalog.tableExists(f"{db}.{name}")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The SparkContext is pointed at it when it has no checkpoint folder yet.
    Raises when the setting is missing: lineage cuts must land on storage that
    survives the loss of any executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example the cluster's distributed file system)"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used before a result replaces a table it was read from, and wherever a
    small intermediate feeds several consumers.  The checkpoint lives under
    ``spark.checkpoint.dir`` so a lost executor does not lose the data.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_layer(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it as Parquet under ``spark.checkpoint.dir`` and read it back.

    For wide layers with several consumers: unlike after :func:`materialize`,
    each consumer reads only the columns that it needs.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/layer-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
