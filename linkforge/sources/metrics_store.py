"""The run-metrics log: one eleven-field text record appended per run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.functions.stamps import (
    DEFAULT_ZONE,
    elapsed_hms,
    instant_literal,
    local_date,
    local_time_text,
)
from linkforge.sources.tables import RUN_METRICS_COLUMNS


def metrics_record(
    spark: SparkSession,
    automation: str,
    job_name: str,
    status: str,
    started: datetime,
    ended: datetime,
    user: str,
    log_path: str,
    tables: list[str],
    note: str,
    mode: str,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """The one-row record of a run; elapsed is whole seconds as HH:MM:SS."""
    start = instant_literal(started)
    seconds = F.floor((F.unix_micros(instant_literal(ended)) - F.unix_micros(start)) / 1_000_000)
    return spark.range(1).select(
        F.lit(automation).alias("automation"),
        F.lit(job_name).alias("job_name"),
        F.lit(status).alias("status"),
        elapsed_hms(F.greatest(seconds, F.lit(0))).alias("elapsed"),
        F.date_format(local_date(start, zone), "yyyy-MM-dd").alias("exec_date"),
        local_time_text(start, zone).alias("exec_time"),
        F.lit(user).alias("user"),
        F.lit(log_path).alias("log_path"),
        F.concat_ws(",", *[F.lit(t) for t in tables]).alias("tables"),
        F.lit(note).alias("note"),
        F.lit(mode).alias("mode"),
    )


def append(record: DataFrame, path: str) -> None:
    """Append records to the metrics log stored as Parquet at ``path``."""
    record.select(*RUN_METRICS_COLUMNS).coalesce(1).write.mode("append").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    from linkforge.sources.tables import SCHEMAS, RUN_LOG

    return spark.read.schema(SCHEMAS[RUN_LOG]).parquet(path)
