"""Replayable audience snapshots: one Parquet partition per run date.

A snapshot carries ``run_date`` and ``due_date`` with the rows, so a replay
restores both dates from the data itself.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("campaign_id", T.LongType()),
    ]
)
_DATA_SCHEMA = T.StructType([f for f in SNAPSHOT_SCHEMA.fields if f.name != "run_date"])


def snapshot_path(root: str, run_date: date) -> str:
    return f"{root.rstrip('/')}/run_date={run_date.isoformat()}"


def write_snapshot(rows: DataFrame, root: str, run_date: date) -> str:
    """Replace the run date's snapshot with ``rows`` (other dates untouched).

    The partition folder is overwritten as a whole, so an empty audience
    leaves an empty, typed snapshot behind.
    """
    path = snapshot_path(root, run_date)
    (
        rows.where(F.col("run_date") == F.lit(run_date))
        .select("due_date", "account_id", "campaign_id")
        .write.mode("overwrite")
        .parquet(path)
    )
    return path


def clear_stale(rows: DataFrame, root: str, covered: list[date] | None) -> None:
    """Empty the stored snapshots of covered dates that ``rows`` has no row for."""
    from linkforge.workspace import path_exists

    spark = rows.sparkSession
    if not path_exists(spark, root):
        return
    stored = spark.read.schema(SNAPSHOT_SCHEMA).parquet(root).select("run_date").distinct()
    stale = stored.join(rows.select("run_date").distinct(), "run_date", "left_anti")
    for r in stale.collect():
        if covered is None or r.run_date in covered:
            write_snapshot(spark.createDataFrame([], SNAPSHOT_SCHEMA), root, r.run_date)


def write_snapshots(rows: DataFrame, root: str, tasks: int | None = None, covered: list[date] | None = None) -> None:
    """Write many run dates at once; each run date present in ``rows``
    replaces only its own partition (dynamic partition overwrite). Earlier
    snapshots of other dates in ``covered`` (default: all) become empty.

    Rows are range-partitioned by run date and account into a fixed number of
    write tasks (the session's shuffle partitions by default): most run dates
    are one file, a date holding much of the audience is split over several
    tasks, and a fixed count keeps adaptive execution from coalescing the
    writes into one task.
    """
    from linkforge.operators.sizing import spread

    spark = rows.sparkSession
    clear_stale(rows, root, covered)
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        spread(rows.select("run_date", "due_date", "account_id", "campaign_id"), ["run_date"],
               ["account_id", "campaign_id"], tasks=tasks)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(root)
    )


def read_snapshot(spark: SparkSession, root: str, run_date: date) -> DataFrame:
    """The run date's snapshot with its declared schema; a missing snapshot is
    a typed empty table, never an error."""
    from linkforge.workspace import path_exists

    path = snapshot_path(root, run_date)
    if not path_exists(spark, path):
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    data = spark.read.schema(_DATA_SCHEMA).parquet(path)
    return data.select(F.lit(run_date).cast("date").alias("run_date"), "due_date", "account_id", "campaign_id")
