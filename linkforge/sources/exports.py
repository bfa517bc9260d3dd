"""Per-campaign account lists and the delivery report, as CSV.

Account lists are headerless one-column CSV file sets, one folder per
campaign (``campaign_id=<id>/part-*.csv``). Quoting uses double quotes with
inner quotes doubled; a null or empty account is written as ``""`` so no
record is lost, and spaces are kept.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

LIST_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": '""',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_LIST_SCHEMA = T.StructType(
    [T.StructField("account_id", T.StringType()), T.StructField("campaign_id", T.LongType())]
)
_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("log", T.StringType()),
    ]
)


def export_campaigns(cleaned: DataFrame, path: str, max_records_per_file: int = 5_000_000, keep_others: bool = False) -> str:
    """Write one account list per campaign under ``path``.

    Lists of other campaigns are replaced as well unless ``keep_others``.

    Rows are range-partitioned by campaign and account: a small campaign's
    list is one file, the large campaign is written by several tasks, and
    files also roll over at ``max_records_per_file``.
    """
    from linkforge.operators.sizing import spread

    (
        spread(cleaned.select("account_id", "campaign_id"), ["campaign_id"], ["account_id"])
        .write.mode("overwrite")
        .options(**LIST_OPTIONS)
        .option("maxRecordsPerFile", max_records_per_file)
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy("campaign_id")
        .csv(path)
    )
    return path


def clear_list(spark: SparkSession, path: str, campaign_id: int) -> None:
    """Leave a campaign's exported list without records."""
    spark.createDataFrame([], "account_id string").write.mode("overwrite").csv(f"{path.rstrip('/')}/campaign_id={campaign_id}")


def read_campaign_lists(spark: SparkSession, path: str, with_run_id: bool = False) -> DataFrame:
    """Every exported record read back: ``campaign_id`` (from the folder) and
    ``account_id`` as written; null and empty accounts both come back empty.
    ``with_run_id`` reads a multi-run export (``run_id=<id>/campaign_id=<id>``)."""
    from linkforge.workspace import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], "campaign_id bigint, account_id string")
    schema = _LIST_SCHEMA
    if with_run_id:
        schema = T.StructType([_LIST_SCHEMA.fields[0], T.StructField("run_id", T.StringType()), _LIST_SCHEMA.fields[1]])
    df = (
        spark.read.schema(schema)
        .options(header="false", quote='"', escape='"', multiLine="true",
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )
    extra = ["run_id"] if with_run_id else []
    return df.select(*extra, "campaign_id", F.coalesce("account_id", F.lit("")).alias("account_id"))


def reconcile(expected: DataFrame, exported: DataFrame) -> DataFrame:
    """Records per campaign on each side, whether they match, and a total row
    with a null campaign id. Mismatches are logged as warnings, not raised."""
    e = expected.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("expected"))
    x = exported.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("exported"))
    per = e.join(x, "campaign_id", "full_outer").select(
        "campaign_id",
        F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("exported", F.lit(0)).cast("bigint").alias("exported"),
    )
    total = per.agg(
        F.lit(None).cast("bigint").alias("campaign_id"),
        F.coalesce(F.sum("expected"), F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce(F.sum("exported"), F.lit(0)).cast("bigint").alias("exported"),
    )
    return per.unionByName(total).withColumn("matches", F.col("expected") == F.col("exported"))


def warn_mismatches(report: DataFrame) -> int:
    """Log one warning per mismatching row of a reconciliation; returns the
    number of mismatches. Only mismatching rows reach the driver."""
    bad = report.where(~F.col("matches"))
    n = 0
    for r in bad.toLocalIterator():
        n += 1
        where = "total" if r["campaign_id"] is None else f"campaign {r['campaign_id']}"
        log.warning("export mismatch (%s): expected=%d exported=%d", where, r["expected"], r["exported"])
    return n


def write_report(results: DataFrame, path: str) -> str:
    """One CSV report file with a header: campaign id, status and log."""
    (
        results.select("campaign_id", "status", "log")
        .coalesce(1)
        .write.mode("overwrite")
        .options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The report read back; multi-line logs stay one field, an empty log
    comes back null."""
    return (
        spark.read.schema(_REPORT_SCHEMA)
        .options(header="true", quote='"', escape='"', multiLine="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )
