"""The campaign-linking job and its variants.

``build_audience``: resolve the due date, clean the audience, save the
snapshot, export one account list per campaign and reconcile the export.
``link_campaigns``: build, deliver, write the report, project, validate and
write the ledger, then summarize and append a metrics record.
``replay_run``: the same from a saved snapshot, without reading the sources.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.operators import audience as aud
from linkforge.operators import calendar as cal
from linkforge.operators import delivery as dlv
from linkforge.operators import ledger as led
from linkforge.plans.run import RunContext, utc_now
from linkforge.sources import exports, ledger_store, metrics_store, results_store, snapshot

log = logging.getLogger(__name__)

SUCCESS, FAILURE, NO_DATA = "SUCCESS", "FAILURE", "NO_DATA"
CODES = {SUCCESS: 0, FAILURE: 1, NO_DATA: 2}

SUMMARY_SCHEMA = (
    "run_date date, due_date date, calendar_rows bigint, audience_rows bigint, "
    "campaigns_total bigint, campaigns_ok bigint, campaigns_failed bigint, "
    "rows_persisted bigint, destination string, status string, code int"
)


@dataclass
class AudienceBuild:
    snapshot: DataFrame
    due_date: date | None
    calendar_rows: int
    mismatches: int
    empty: bool


def build_audience(
    spark: SparkSession, calendar: DataFrame, audience: DataFrame, run_date, ctx: RunContext,
    export: bool = True,
) -> AudienceBuild:
    """Build, save and export a run date's cleaned audience.

    The run date is validated before anything is written. The snapshot is
    written first and every later step reads it back, so the sources are
    scanned once. An empty audience stops after the snapshot.
    """
    run_date = cal.parse_run_date_param(run_date, ctx.instant.date())
    due, candidates = cal.resolve_due_date(calendar, run_date)
    cleaned = aud.cleaned_audience(calendar, audience, run_date, due_date=due, resolved=True)
    snapshot.write_snapshot(cleaned, ctx.snapshot_root, run_date)
    snap = snapshot.read_snapshot(spark, ctx.snapshot_root, run_date)
    empty = due is None or snap.isEmpty()
    mismatches = 0
    if export and not empty:
        path = exports.export_campaigns(snap, ctx.export_path())
        report = exports.reconcile(snap, exports.read_campaign_lists(spark, path))
        mismatches = exports.warn_mismatches(report)
    return AudienceBuild(snap, due, candidates, mismatches, empty)


def run_summary(
    spark: SparkSession,
    calendar: DataFrame | None,
    snap: DataFrame,
    results: DataFrame,
    ledger: DataFrame | None,
    run_date: date | None,
    run_id: str,
    destination: str,
    write_failed: bool = False,
) -> DataFrame:
    """The nine-field run summary plus status and code, as one row.

    NO_DATA (2) when the snapshot is empty; FAILURE (1) when the run date was
    invalid or the ledger write raised; otherwise SUCCESS (0), even when every
    campaign failed (the counts show it).
    """
    if run_date is None:
        return spark.createDataFrame(
            [(None, None, 0, 0, 0, 0, 0, 0, destination, FAILURE, CODES[FAILURE])], SUMMARY_SCHEMA
        )
    if calendar is not None:
        pick = cal.due_date_pick(calendar.where(F.col("run_date") == F.lit(run_date)))
        cal_part = pick.select("due_date", F.col("candidates").alias("calendar_rows"))
    else:
        cal_part = snap.agg(F.min("due_date").alias("due_date"), F.lit(0).alias("calendar_rows"))
    cal_one = spark.range(1).join(cal_part, how="left").drop("id")
    snap_part = snap.agg(
        F.count(F.lit(1)).alias("audience_rows"), F.count_distinct("campaign_id").alias("campaigns_total")
    )
    res_part = dlv.outcome_tally(results)
    if ledger is None or write_failed:
        persisted = spark.range(1).select(F.lit(0).cast("bigint").alias("rows_persisted"))
    else:
        persisted = ledger.where(F.col("run_id") == F.lit(run_id)).agg(F.count(F.lit(1)).alias("rows_persisted"))
    status = (
        F.when(F.col("audience_rows") == 0, F.lit(NO_DATA))
        .when(F.lit(write_failed), F.lit(FAILURE))
        .otherwise(F.lit(SUCCESS))
    )
    code = F.when(status == NO_DATA, 2).when(status == FAILURE, 1).otherwise(0)
    return (
        cal_one.crossJoin(snap_part).crossJoin(res_part).crossJoin(persisted)
        .select(
            F.lit(run_date).cast("date").alias("run_date"),
            F.col("due_date"),
            F.coalesce("calendar_rows", F.lit(0)).cast("bigint").alias("calendar_rows"),
            F.col("audience_rows").cast("bigint"),
            F.col("campaigns_total").cast("bigint"),
            F.col("campaigns_ok").cast("bigint"),
            F.col("campaigns_failed").cast("bigint"),
            F.col("rows_persisted").cast("bigint"),
            F.lit(destination).alias("destination"),
            status.alias("status"),
            code.cast("int").alias("code"),
        )
    )


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Collect a one-row summary so it no longer depends on later writes."""
    return spark.createDataFrame(df.collect(), df.schema)


def _record_metrics(spark: SparkSession, ctx: RunContext, status: str) -> None:
    record = metrics_store.metrics_record(
        spark, ctx.automation, ctx.job_name, status, ctx.instant, utc_now(), ctx.user,
        ctx.log_path, list(ctx.tables), ctx.note, ctx.mode, ctx.zone,
    )
    metrics_store.append(record, ctx.metrics_path)


VALIDATED_SCHEMA = (
    "run_date date, due_date date, campaign_id bigint, account_id string, collected_at timestamp, "
    "job_status string, job_name string, reject_reason string, run_id string"
)


def _keep_by_run(spark: SparkSession, rows: DataFrame, root: str, run_id: str) -> DataFrame:
    """Write rows under ``root/run_id=<id>`` (replacing that run's folder only)
    and return the run's rows read back."""
    (
        rows.where(F.col("run_id") == F.lit(run_id)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(root)
    )
    return read_by_run(spark, root, run_id)


def read_by_run(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Validated or rejected ledger rows of one run, in ledger column order."""
    from linkforge.workspace import path_exists

    if not path_exists(spark, f"{root}/run_id={run_id}"):
        empty = spark.createDataFrame([], VALIDATED_SCHEMA)
        return empty.select(*led.LEDGER_COLUMNS, "reject_reason")
    rows = spark.read.schema(VALIDATED_SCHEMA).parquet(root).where(F.col("run_id") == F.lit(run_id))
    return rows.select(*led.LEDGER_COLUMNS, "reject_reason")


def deliver_and_record(
    spark: SparkSession,
    calendar: DataFrame | None,
    snap: DataFrame,
    run_date: date,
    handler,
    ctx: RunContext,
) -> DataFrame:
    """Delivery, report, ledger and summary for an audience snapshot."""
    x = ctx.run_id
    results = results_store.deliver_once(
        spark, ctx.results_root, x, snap,
        lambda todo: dlv.deliver(todo, handler, x, ctx.max_attempts, ctx.parallelism),
    )
    exports.write_report(results, ctx.report_path())
    validated = led.ledger_validate(led.ledger_projection(snap, results, x, ctx.instant, ctx.job_name))
    stored = _keep_by_run(spark, validated, f"{ctx.root}/validated", x)
    _keep_by_run(spark, led.rejected(stored), f"{ctx.root}/rejects", x)
    write_failed = False
    try:
        name = ledger_store.ensure(spark, *ctx.ledger.split(".", 1), ctx.ledger_path)
        ledger_store.append_run(spark, name, led.accepted(stored), x)
    except Exception:
        log.exception("ledger write failed for run %s", x)
        write_failed = True
    ledger = ledger_store.read(spark, ctx.ledger) if not write_failed else None
    summary = _materialize(
        spark, run_summary(spark, calendar, snap, results, ledger, run_date, x, ctx.ledger, write_failed)
    )
    return summary


def _invalid_run_date(spark: SparkSession, run_date, ctx: RunContext) -> DataFrame:
    """The FAILURE summary; nothing is written but the metrics record."""
    log.error("invalid run date %r", run_date)
    _record_metrics(spark, ctx, FAILURE)
    return run_summary(spark, None, None, None, None, None, ctx.run_id, ctx.ledger)


def link_campaigns(
    spark: SparkSession, calendar: DataFrame, audience: DataFrame, run_date, handler, ctx: RunContext
) -> DataFrame:
    """Run the whole job for one run date and return its one-row summary.

    Invalid run date: FAILURE, nothing written but the metrics record. No due
    date or an empty cleaned audience: NO_DATA after the snapshot, with no
    delivery and no ledger write. A metrics record is appended in every case.
    """
    try:
        parsed = cal.parse_run_date_param(run_date, ctx.instant.date())
    except ValueError:
        return _invalid_run_date(spark, run_date, ctx)
    built = build_audience(spark, calendar, audience, parsed, ctx)
    if built.empty:
        empty = spark.createDataFrame([], results_store.RESULT_SCHEMA)
        ledger = None
        try:
            name = ledger_store.table_name(*ctx.ledger.split(".", 1))
            if spark.catalog.tableExists(ctx.ledger):
                ledger = ledger_store.read(spark, name)
        except Exception:
            ledger = None
        summary = _materialize(
            spark, run_summary(spark, calendar, built.snapshot, empty, ledger, parsed, ctx.run_id, ctx.ledger)
        )
        _record_metrics(spark, ctx, NO_DATA)
        return summary
    summary = deliver_and_record(spark, calendar, built.snapshot, parsed, handler, ctx)
    _record_metrics(spark, ctx, summary.first()["status"])
    return summary


def replay_run(spark: SparkSession, calendar: DataFrame | None, run_date, handler, ctx: RunContext) -> DataFrame:
    """Delivery and ledger writing from a saved snapshot only.

    The snapshot's declared schema carries both dates; the sources are not
    read. A missing or empty snapshot means NO_DATA and an invalid run date
    FAILURE: nothing is written but the metrics record.
    """
    try:
        run_date = cal.parse_run_date_param(run_date, ctx.instant.date())
    except ValueError:
        return _invalid_run_date(spark, run_date, ctx)
    snap = snapshot.read_snapshot(spark, ctx.snapshot_root, run_date)
    if snap.isEmpty():
        _record_metrics(spark, ctx, NO_DATA)
        return spark.createDataFrame(
            [(run_date, None, 0, 0, 0, 0, 0, 0, ctx.ledger, NO_DATA, 2)], SUMMARY_SCHEMA
        )
    summary = deliver_and_record(spark, calendar, snap, run_date, handler, ctx)
    _record_metrics(spark, ctx, summary.first()["status"])
    return summary


__all__ = [
    "AudienceBuild", "build_audience", "run_summary", "link_campaigns", "replay_run",
    "deliver_and_record", "read_by_run",
]
