"""Backfill: link campaigns for every run date of a range.

Each date is a run with its own run id (the base instant plus one day per
date, read in local time). ``backfill`` does the whole range in one pass:
one audience scan and deduplication per due date, one snapshot write with a
partition per run date, one export write with a folder per run and campaign,
one delivery stage grouped by (run id, campaign), one ledger write replacing
exactly the partitions of the range's run ids, and one metrics append.
``backfill_each`` runs ``link_campaigns`` date by date and gives the same
result, and the one-pass plan is tested against it.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.functions.stamps import elapsed_hms, local_date, local_time_text, run_id_for, whole_second
from linkforge.functions.text import SUCCEEDED
from linkforge.operators import audience as aud
from linkforge.operators import calendar as cal
from linkforge.operators import ledger as led
from linkforge.operators.delivery import RecordedRunner, deliver_runs
from linkforge.operators.sizing import spread
from linkforge.plans import pipeline as pl
from linkforge.plans.run import RunContext, utc_now
from linkforge.sources import exports, ledger_store, metrics_store, results_store, snapshot
from linkforge.sources.tables import RUN_METRICS_COLUMNS
from linkforge.workspace import path_exists


def run_dates(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def _run_map(spark: SparkSession, calendar: DataFrame, first: date, last: date,
             base_instant: datetime, zone: str) -> DataFrame:
    """One row per date of the range: run id, instant, resolved due date and
    calendar rows. The range is a parameter, so this table is small."""
    rows = []
    for i, d in enumerate(run_dates(first, last)):
        instant = base_instant + timedelta(days=i)
        rows.append((d, run_id_for(instant, zone), instant))
    runs = spark.createDataFrame(rows, "run_date date, run_id string, instant timestamp")
    picked = cal.due_date_pick(calendar.where(F.col("run_date").between(F.lit(first), F.lit(last))))
    return runs.join(picked, "run_date", "left").select(
        "run_date", "run_id", "instant", "due_date", F.coalesce("candidates", F.lit(0)).alias("calendar_rows")
    )


def backfill(
    spark: SparkSession,
    calendar: DataFrame,
    audience: DataFrame,
    job_results: DataFrame | None,
    first: date,
    last: date,
    base_instant: datetime,
    ctx: RunContext,
    handler=None,
    chunk_days: int = 92,
) -> DataFrame:
    """One summary row per run date of the range, with the run id first.

    ``handler(campaign_id, accounts, run_id)`` delivers every run; by default
    the recorded job-runner answers of each chunk's run ids are replayed.
    The range is processed in chunks of ``chunk_days`` dates, each in one
    pass, so a chunk's run list stays short however long the range is.
    """
    dates = run_dates(first, last)
    if not dates:
        return spark.createDataFrame([], "run_id string, " + pl.SUMMARY_SCHEMA)
    out = []
    for start in range(0, len(dates), max(1, int(chunk_days))):
        chunk = dates[start:start + max(1, int(chunk_days))]
        out.append(_backfill_chunk(
            spark, calendar, audience, job_results, chunk[0], chunk[-1],
            base_instant + timedelta(days=start), ctx, handler,
        ))
    return reduce(DataFrame.unionByName, out)


def _backfill_chunk(
    spark: SparkSession,
    calendar: DataFrame,
    audience: DataFrame,
    job_results: DataFrame | None,
    first: date,
    last: date,
    base_instant: datetime,
    ctx: RunContext,
    handler=None,
) -> DataFrame:
    """One pass over a chunk of consecutive run dates."""
    runs = _run_map(spark, calendar, first, last, base_instant, ctx.zone).cache()
    plan = runs.collect()
    run_ids = [r.run_id for r in plan]
    if handler is None:
        handler = RecordedRunner(job_results, run_ids)

    # Snapshots: one pass over the audience for every due date of the range.
    resolved = runs.where(F.col("due_date").isNotNull()).select("run_date", "due_date")
    cleaned = aud.clean_pairs(aud.due_date_pairs(audience, resolved))
    rows = cleaned.join(resolved, "due_date").select(*aud.SNAPSHOT_COLUMNS)
    snapshot.write_snapshots(rows, ctx.snapshot_root, covered=[r.run_date for r in plan])
    snap_all = (
        spark.read.schema(snapshot.SNAPSHOT_SCHEMA).parquet(ctx.snapshot_root)
        .where(F.col("run_date").between(F.lit(first), F.lit(last)))
        if path_exists(spark, ctx.snapshot_root) else aud.empty_snapshot(spark)
    )
    present = {r.run_date for r in snap_all.select("run_date").distinct().collect()}
    for r in plan:
        if r.run_date not in present:
            snapshot.write_snapshot(aud.empty_snapshot(spark), ctx.snapshot_root, r.run_date)
    snap = snap_all.join(runs.select("run_date", "run_id", "instant"), "run_date")

    # Exports and their reconciliation, per run and campaign.
    export_root = f"{ctx.root}/exports"
    (
        spread(snap.select("account_id", "run_id", "campaign_id"), ["run_id", "campaign_id"], ["account_id"])
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .options(**exports.LIST_OPTIONS).partitionBy("run_id", "campaign_id").csv(export_root)
    )
    if path_exists(spark, export_root):
        written = exports.read_campaign_lists(spark, export_root, with_run_id=True)
        expected = snap.groupBy("run_id", "campaign_id").agg(F.count(F.lit(1)).alias("expected"))
        got = written.groupBy("run_id", "campaign_id").agg(F.count(F.lit(1)).alias("exported"))
        bad = expected.join(got, ["run_id", "campaign_id"], "full_outer").where(
            F.coalesce("expected", F.lit(0)) != F.coalesce("exported", F.lit(0))
        )
        for b in bad.toLocalIterator():
            pl.log.warning("export mismatch run %s campaign %s: expected=%s exported=%s",
                           b.run_id, b.campaign_id, b.expected or 0, b.exported or 0)

    # Delivery: campaigns with a stored result are not delivered again.
    todo = snap
    if path_exists(spark, ctx.results_root):
        done = spark.read.schema("campaign_id bigint, run_id string").parquet(ctx.results_root)
        todo = snap.join(done, ["run_id", "campaign_id"], "left_anti")
    (
        deliver_runs(todo, handler, ctx.max_attempts, ctx.parallelism * len(plan))
        .write.mode("append").partitionBy("run_id").parquet(ctx.results_root)
    )
    results = (
        spark.read.schema("campaign_id bigint, status string, log string, run_id string")
        .parquet(ctx.results_root).where(F.col("run_id").isin(run_ids))
        if path_exists(spark, ctx.results_root) else
        spark.createDataFrame([], "campaign_id bigint, status string, log string, run_id string")
    )
    # A rerun may find stored results of campaigns that have left the audience.
    results = results.join(snap.select("run_id", "campaign_id").distinct(), ["run_id", "campaign_id"], "left_semi") \
        .select("campaign_id", "status", "log", "run_id")
    (
        results.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").partitionBy("run_id").csv(f"{ctx.root}/reports")
    )

    # Ledger rows of every run, validated once and written once.
    statuses = results.select("run_id", "campaign_id", F.col("status").alias("job_status"), F.lit(True).alias("has"))
    projected = snap.join(statuses, ["run_id", "campaign_id"], "left").select(
        "run_date", "due_date", "campaign_id", F.col("account_id").cast("string").alias("account_id"),
        whole_second("instant").alias("collected_at"),
        F.when(F.col("has").isNull(), F.lit(led.UNKNOWN)).otherwise(F.col("job_status")).alias("job_status"),
        "run_id", F.lit(ctx.job_name).alias("job_name"),
    )
    validated_root = f"{ctx.root}/validated"
    checked = led.ledger_validate(projected)
    checked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("run_id").parquet(validated_root)
    validated = spark.read.schema(checked.schema).parquet(validated_root).where(F.col("run_id").isin(run_ids))
    led.rejected(validated).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("run_id").parquet(f"{ctx.root}/rejects")

    with_data = {r.run_id for r in snap.select("run_id").distinct().collect()}
    write_failed = False
    try:
        name = ledger_store.ensure(spark, *ctx.ledger.split(".", 1), ctx.ledger_path)
        ledger_store.replace_runs(spark, name, led.accepted(validated), sorted(with_data), ctx.job_name)
    except Exception:
        pl.log.exception("ledger write failed for the backfill %s..%s", first, last)
        write_failed = True

    summary = _summaries(spark, runs, snap, results, None if write_failed else ledger_store.read(spark, ctx.ledger),
                         ctx.ledger, write_failed)
    summary = spark.createDataFrame(summary.collect(), summary.schema)
    _metrics(spark, runs, summary, ctx)
    runs.unpersist()
    return summary


def _summaries(spark, runs, snap, results, ledger, destination, write_failed) -> DataFrame:
    aud_n = snap.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("audience_rows"), F.count_distinct("campaign_id").alias("campaigns_total")
    )
    ok = F.count_if(F.col("status") == F.lit(SUCCEEDED))
    res_n = results.groupBy("run_id").agg(ok.alias("campaigns_ok"), (F.count(F.lit(1)) - ok).alias("campaigns_failed"))
    if ledger is None:
        led_n = runs.select("run_id", F.lit(0).alias("rows_persisted"))
    else:
        led_n = ledger.join(runs.select("run_id"), "run_id", "left_semi").groupBy("run_id").agg(
            F.count(F.lit(1)).alias("rows_persisted")
        )
    out = runs.join(aud_n, "run_id", "left").join(res_n, "run_id", "left").join(led_n, "run_id", "left")
    n = F.coalesce("audience_rows", F.lit(0))
    status = F.when(n == 0, F.lit(pl.NO_DATA)).when(F.lit(write_failed), F.lit(pl.FAILURE)).otherwise(F.lit(pl.SUCCESS))
    return out.select(
        "run_id", "run_date", "due_date",
        F.col("calendar_rows").cast("bigint"),
        n.cast("bigint").alias("audience_rows"),
        F.coalesce("campaigns_total", F.lit(0)).cast("bigint").alias("campaigns_total"),
        F.when(n == 0, 0).otherwise(F.coalesce("campaigns_ok", F.lit(0))).cast("bigint").alias("campaigns_ok"),
        F.when(n == 0, 0).otherwise(F.coalesce("campaigns_failed", F.lit(0))).cast("bigint").alias("campaigns_failed"),
        F.coalesce("rows_persisted", F.lit(0)).cast("bigint").alias("rows_persisted"),
        F.lit(destination).alias("destination"),
        status.alias("status"),
        F.when(status == pl.NO_DATA, 2).when(status == pl.FAILURE, 1).otherwise(0).cast("int").alias("code"),
    )


def _metrics(spark, runs, summary, ctx: RunContext) -> None:
    """One metrics record per run date, appended in one write."""
    from linkforge.functions.stamps import instant_literal

    ended = instant_literal(utc_now())
    seconds = F.floor((F.unix_micros(ended) - F.unix_micros("instant")) / 1_000_000)
    records = runs.join(summary.select("run_id", "status"), "run_id").select(
        F.lit(ctx.automation).alias("automation"),
        F.lit(ctx.job_name).alias("job_name"),
        "status",
        elapsed_hms(F.greatest(seconds, F.lit(0))).alias("elapsed"),
        F.date_format(local_date("instant", ctx.zone), "yyyy-MM-dd").alias("exec_date"),
        local_time_text("instant", ctx.zone).alias("exec_time"),
        F.lit(ctx.user).alias("user"),
        F.concat(F.lit(f"{ctx.root}/logs/"), F.col("run_id"), F.lit(".log")).alias("log_path"),
        F.lit(",".join(ctx.tables)).alias("tables"),
        F.lit(ctx.note).alias("note"),
        F.lit(ctx.mode).alias("mode"),
    )
    metrics_store.append(records.select(*RUN_METRICS_COLUMNS), ctx.metrics_path)


def backfill_each(
    spark: SparkSession,
    calendar: DataFrame,
    audience: DataFrame,
    job_results: DataFrame | None,
    first: date,
    last: date,
    base_instant: datetime,
    ctx: RunContext,
    handler_for=None,
) -> DataFrame:
    """``link_campaigns`` date by date, one summary row per date."""
    if handler_for is None:
        def handler_for(run_id):
            return RecordedRunner(job_results, run_id)

    summaries = []
    for i, run_date in enumerate(run_dates(first, last)):
        run_ctx = replace(ctx, run_date=run_date, instant=base_instant + timedelta(days=i), run_id_override=None)
        summary = pl.link_campaigns(spark, calendar, audience, run_date, handler_for(run_ctx.run_id), run_ctx)
        summaries.append(summary.select(F.lit(run_ctx.run_id).alias("run_id"), "*"))
    if not summaries:
        return spark.createDataFrame([], "run_id string, " + pl.SUMMARY_SCHEMA)
    return reduce(DataFrame.unionByName, summaries)


