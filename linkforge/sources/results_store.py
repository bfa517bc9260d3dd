"""Delivery results stored once per run id.

The grouped handler runs again on every action over a lazy result, so the
result of a run is written once to ``<root>/run_id=<id>`` and every later
step (report, ledger, tally) reads those files. A rerun with the same run id
reuses the stored results and delivers only campaigns that have none.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linkforge.workspace import path_exists

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("log", T.StringType()),
    ]
)


def results_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/run_id={run_id}"


def deliver_once(spark: SparkSession, root: str, run_id: str, cleaned: DataFrame,
                 deliver: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Stored results of ``run_id`` for all campaigns of ``cleaned``.

    Only campaigns without a stored result are delivered; theirs are added.
    Results of campaigns that have left the audience stay stored, since their
    lists were delivered, but are not returned."""
    path = results_path(root, run_id)
    todo = cleaned
    if path_exists(spark, path):
        stored = spark.read.schema(RESULT_SCHEMA).parquet(path)
        todo = cleaned.join(stored.select("campaign_id"), "campaign_id", "left_anti")
    if not todo.where("campaign_id is not null").isEmpty() or not path_exists(spark, path):
        deliver(todo).write.mode("append").parquet(path)
    stored = spark.read.schema(RESULT_SCHEMA).parquet(path)
    return stored.join(cleaned.select("campaign_id").distinct(), "campaign_id", "left_semi")
