"""The audit ledger as a catalog table partitioned by run id.

Layout: ``PARTITIONED BY (run_id, job_name)``, which keeps the ledger's
column order (``job_status, run_id, job_name`` last) and lets a run replace
exactly its own rows with a static partition overwrite, leaving every other
run's files untouched.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_DDL = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in LEDGER_SCHEMA.fields)
_DATA_COLUMNS = [c for c in LEDGER_COLUMNS if c not in ("run_id", "job_name")]


def _ident(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid identifier {name!r}")
    return f"`{name}`"


def table_name(namespace: str, table: str) -> str:
    return f"{_ident(namespace)}.{_ident(table)}"


def ensure(spark: SparkSession, namespace: str, table: str, location: str) -> str:
    """Create the namespace and the eight-column ledger if they are missing.

    An existing ledger is left unchanged; calling this again is a no-op.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(namespace)}")
    name = table_name(namespace, table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_DDL}) USING parquet "
        f"PARTITIONED BY (run_id, job_name) LOCATION '{location}'"
    )
    return name


def describe(spark: SparkSession, name: str) -> DataFrame:
    """The ledger's columns: position from 1, name and type."""
    fields = spark.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def import_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append existing ledger rows (for instance a legacy extract) as they are,
    repeats included."""
    from linkforge.operators.sizing import spread

    spread(rows.select(*LEDGER_COLUMNS), ["run_id"], ["account_id", "campaign_id"]).write.insertInto(name)


def append_placed(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append rows that are stored with few runs to a file, without moving them."""
    rows.select(*LEDGER_COLUMNS).write.insertInto(name)


def append_run(spark: SparkSession, name: str, rows: DataFrame, run_id: str) -> None:
    """Replace the ledger rows of ``run_id`` with ``rows``; other runs stay.

    ``INSERT OVERWRITE ... PARTITION (run_id = <bound value>, job_name)`` in
    static overwrite mode deletes only the folders below ``run_id=<id>`` and
    writes the new rows, so repeating the write adds nothing.
    """
    view = f"ledger_rows_{uuid.uuid4().hex}"
    rows.where(F.col("run_id") == F.lit(run_id)).select(*_DATA_COLUMNS, "job_name").createOrReplaceTempView(view)
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "static")
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (run_id = :run_id, job_name) "
            f"SELECT {', '.join(_DATA_COLUMNS)}, job_name FROM {view}",
            args={"run_id": run_id},
        )
    finally:
        spark.conf.set(key, before)
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(name)


def replace_runs(spark: SparkSession, name: str, rows: DataFrame, run_ids: list[str], job_name: str) -> None:
    """Replace the ledger rows of many run ids in one write.

    One ``INSERT OVERWRITE ... PARTITION (run_id, job_name)`` in dynamic mode
    replaces the written (run id, job name) partitions. Run ids that would
    keep other rows that way (an earlier write under another job name, or no
    accepted row now) are replaced one by one with :func:`append_run`.
    """
    if not run_ids:
        return
    ids = F.col("run_id").isin(run_ids)
    existing = read(spark, name).where(ids).select("run_id", "job_name").distinct()
    odd = {r.run_id for r in existing.where(F.col("job_name") != F.lit(job_name)).collect()}
    written = {r.run_id for r in rows.where(ids).select("run_id").distinct().collect()}
    odd |= set(run_ids) - written
    bulk = rows.where(ids & ~F.col("run_id").isin(sorted(odd))) if odd else rows.where(ids)
    overwrite_partitions(spark, name, bulk)
    for run_id in sorted(odd):
        append_run(spark, name, rows, run_id)


def overwrite_partitions(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Replace the ledger's (run id, job name) partitions that ``rows`` has."""
    view = f"ledger_rows_{uuid.uuid4().hex}"
    from linkforge.operators.sizing import spread

    spread(rows.select(*_DATA_COLUMNS, "run_id", "job_name"), ["run_id"], ["account_id", "campaign_id"]) \
        .createOrReplaceTempView(view)
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (run_id, job_name) "
            f"SELECT {', '.join(_DATA_COLUMNS)}, run_id, job_name FROM {view}"
        )
    finally:
        spark.conf.set(key, before)
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(name)


def clear_partition(spark: SparkSession, name: str, run_id: str, job_name: str) -> None:
    """Leave a (run id, job name) partition of the ledger without rows."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "static")
    try:
        empty = ", ".join(f"CAST(NULL AS {LEDGER_SCHEMA[c].dataType.simpleString()})" for c in _DATA_COLUMNS)
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (run_id = :run_id, job_name = :job_name) SELECT {empty} WHERE false",
            args={"run_id": run_id, "job_name": job_name},
        )
    finally:
        spark.conf.set(key, before)
    spark.catalog.refreshTable(name)


def read(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).select(*LEDGER_COLUMNS)


def rows_of_run(spark: SparkSession, name: str, run_id: str) -> int:
    return read(spark, name).where(F.col("run_id") == F.lit(run_id)).count()
