"""Ready-to-run jobs: each takes ``(spark, data_dir, **parameters)``, reads the
tables stored under ``data_dir`` and returns a DataFrame.

Parameters left out are derived from the tables themselves, so every job runs
on whatever data folder it is given:

* run date: the latest calendar run date that resolves to a valid due date;
* run id (jobs that use the job-runner history): the latest run id of
  ``job_results``; its run date is the id's date and its instant the id read
  as local time in America/Sao_Paulo.
"""

from __future__ import annotations

import uuid
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.functions.stamps import DEFAULT_ZONE, instant_for_run_id, instant_literal, run_id_for, whole_second
from linkforge.operators import audience as aud
from linkforge.operators import calendar as cal
from linkforge.operators import delivery as dlv
from linkforge.operators import ledger as led
from linkforge.operators import repairs as rep
from linkforge.operators import runlog as rl
from linkforge.plans import pipeline as pl
from linkforge.plans import upkeep as uk
from linkforge.plans.run import RunContext
from linkforge.sources import exports as ex
from linkforge.sources import ledger_store as ls
from linkforge.sources import metrics_store as ms
from linkforge.sources import pages as pg
from linkforge.sources import results_store as rs
from linkforge.sources import snapshot as sn
from linkforge.sources import tables as tb
from linkforge.workspace import fresh_dir

# --------------------------------------------------------------- parameters


def default_run_date(calendar: DataFrame) -> date | None:
    """Latest run date of the calendar that resolves to a valid due date."""
    row = cal.resolved_due_dates(calendar).agg(F.max("run_date").alias("r")).first()
    return row["r"] if row else None


def default_run_id(job_results: DataFrame) -> str | None:
    """Latest run id reported by the job runner."""
    row = job_results.agg(F.max("run_id").alias("x")).first()
    return row["x"] if row else None


def run_date_of(run_id: str) -> date:
    return datetime.strptime(run_id[:8], "%Y%m%d").date()


def _calendar(spark, data_dir):
    return tb.read_table(spark, data_dir, tb.CALENDAR)


def _audience(spark, data_dir):
    return tb.read_table(spark, data_dir, tb.AUDIENCE)


def _run_date(spark, data_dir, run_date):
    if run_date is None:
        return default_run_date(_calendar(spark, data_dir))
    return cal.parse_run_date_param(run_date, date.today()) if isinstance(run_date, str) else run_date


def _run(spark, data_dir, run_id, run_date, instant, zone=DEFAULT_ZONE):
    """Resolve (run id, run date, instant) for jobs driven by a run id."""
    if run_id is None:
        if instant is not None:
            run_id = run_id_for(instant, zone)
        else:
            run_id = default_run_id(tb.read_table(spark, data_dir, tb.JOB_RESULTS))
    if instant is None:
        instant = instant_for_run_id(run_id, zone)
    if run_date is None:
        run_date = run_date_of(run_id)
    elif isinstance(run_date, str):
        with suppress(ValueError):  # the job itself reports an invalid date
            run_date = cal.parse_run_date_param(run_date, date.today())
    return run_id, run_date, instant


# --------------------------------------------------------------- calendar


def calendar_filter(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    return cal.calendar_filter(_calendar(spark, data_dir), _run_date(spark, data_dir, run_date))


def due_date_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.due_date_trim(_calendar(spark, data_dir))


def due_date_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.due_date_pick(_calendar(spark, data_dir))


def calendar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.calendar_quality(_calendar(spark, data_dir))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal.calendar_gaps(_calendar(spark, data_dir))


def run_date_parse(spark: SparkSession, data_dir: str, current_date: date | None = None) -> DataFrame:
    """Strict run-date parsing of the calendar's due-date texts; the current
    date defaults to the calendar's last run date."""
    calendar = _calendar(spark, data_dir)
    if current_date is None:
        current_date = calendar.agg(F.max("run_date")).first()[0]
    return cal.run_date_parse(calendar, current_date)


# --------------------------------------------------------------- audience


def audience_filter(spark: SparkSession, data_dir: str, due_date: date | None = None) -> DataFrame:
    """Audience rows of one due date; defaults to the default run date's."""
    if due_date is None:
        due_date, _ = cal.resolve_due_date(_calendar(spark, data_dir), _run_date(spark, data_dir, None))
    return aud.audience_filter(_audience(spark, data_dir), due_date)


def audience_for_run_date(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    return aud.audience_for_run_date(_calendar(spark, data_dir), _audience(spark, data_dir),
                                     _run_date(spark, data_dir, run_date))


def audience_distinct(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    return aud.audience_distinct(_calendar(spark, data_dir), _audience(spark, data_dir),
                                 _run_date(spark, data_dir, run_date))


def campaign_id_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.campaign_id_clean(_audience(spark, data_dir))


def cleaned_audience(spark: SparkSession, data_dir: str, run_date=None, canonical: bool = False) -> DataFrame:
    return aud.cleaned_audience(_calendar(spark, data_dir), _audience(spark, data_dir),
                                _run_date(spark, data_dir, run_date), canonical=canonical)


def canonical_audience(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    return cleaned_audience(spark, data_dir, run_date, canonical=True)


def campaign_list(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    return aud.campaign_list(cleaned_audience(spark, data_dir, run_date))


def campaign_sizes(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    return aud.campaign_sizes(cleaned_audience(spark, data_dir, run_date))


def campaign_ordinal(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    return aud.campaign_ordinal(cleaned_audience(spark, data_dir, run_date))


def audience_counts(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    return aud.audience_counts(_calendar(spark, data_dir), _audience(spark, data_dir),
                               _run_date(spark, data_dir, run_date))


def audience_as_of(spark: SparkSession, data_dir: str, run_date=None, as_of: datetime | None = None) -> DataFrame:
    """Cleaned audience at an instant; defaults to local midnight ending the
    run date (what a run on that date could have seen)."""
    run_date = _run_date(spark, data_dir, run_date)
    if as_of is None:
        from datetime import time, timedelta
        from zoneinfo import ZoneInfo

        as_of = datetime.combine(run_date + timedelta(days=1), time(0), ZoneInfo(DEFAULT_ZONE))
    return aud.audience_as_of(_calendar(spark, data_dir), _audience(spark, data_dir), run_date, as_of)


def snapshot_all_run_dates_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.snapshot_all_run_dates(_calendar(spark, data_dir), _audience(spark, data_dir))


def campaign_sizes_all_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.campaign_sizes_all_run_dates(_calendar(spark, data_dir), _audience(spark, data_dir))


def top_campaigns_per_run_date(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return aud.top_campaigns_per_run_date(campaign_sizes_all_run_dates(spark, data_dir), k)


def campaign_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = cal.resolved_due_dates(_calendar(spark, data_dir))
    return aud.campaign_overlap_pairs(snapshot_all_run_dates_rows(spark, data_dir), runs)


def campaign_audience_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.campaign_audience_churn(_calendar(spark, data_dir), _audience(spark, data_dir))


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.late_rows_audit(_calendar(spark, data_dir), _audience(spark, data_dir))


def invalid_campaign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.invalid_campaign_ids(_audience(spark, data_dir))


def campaign_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.campaign_spelling_variants(_audience(spark, data_dir))


def account_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.account_spelling_collisions(_audience(spark, data_dir))


def audience_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.audience_quality_report(_audience(spark, data_dir))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.approx_distinct_accounts(_audience(spark, data_dir))


def approx_heavy_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.approx_heavy_campaigns(_audience(spark, data_dir))


# --------------------------------------------------------------- job runner history



def _results(spark, data_dir):
    return tb.read_table(spark, data_dir, tb.JOB_RESULTS)


def _ledger_history(spark, data_dir):
    return tb.read_table(spark, data_dir, tb.LEDGER_HISTORY)


def _run_log(spark, data_dir):
    return tb.read_table(spark, data_dir, tb.RUN_LOG)


def _pages(spark, data_dir):
    return tb.read_table(spark, data_dir, tb.SOURCE_PAGES)


def status_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.status_normalize(_results(spark, data_dir))


def duplicate_results_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.duplicate_results_check(_results(spark, data_dir))


def retry_outcomes(spark: SparkSession, data_dir: str, max_attempts: int = 3) -> DataFrame:
    return dlv.retry_outcomes(_results(spark, data_dir), max_attempts)


def recover_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.recovered_results(tb.read_table(spark, data_dir, tb.TRANSCRIPT))


def failure_log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.failure_log_patterns(_results(spark, data_dir))


def campaign_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.campaign_success_rates(dlv.retry_outcomes(_results(spark, data_dir), 3))


def run_stamps(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    from linkforge.functions import stamps as st

    ts = F.col("finished_at")
    return _results(spark, data_dir).select(
        "run_id", "campaign_id", "attempt",
        st.local_date(ts, zone).alias("exec_date"),
        st.local_time_text(ts, zone).alias("exec_time"),
        st.run_id_text(ts, zone).alias("stamp_id"),
        st.whole_second(ts).alias("collected_at"),
    )


def elapsed_hms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery span of each run id, whole seconds and HH:MM:SS."""
    from linkforge.functions import stamps as st

    spans = _results(spark, data_dir).groupBy("run_id").agg(
        F.floor((F.unix_micros(F.max("finished_at")) - F.unix_micros(F.min("finished_at"))) / 1_000_000)
        .cast("bigint").alias("seconds")
    )
    return spans.select("run_id", "seconds", st.elapsed_hms("seconds").alias("elapsed"))


def results_coverage(spark: SparkSession, data_dir: str, run_id: str | None = None, run_date=None) -> DataFrame:
    run_id, run_date, _ = _run(spark, data_dir, run_id, run_date, None)
    cleaned = aud.cleaned_audience(_calendar(spark, data_dir), _audience(spark, data_dir), run_date)
    return dlv.results_coverage(cleaned, _results(spark, data_dir), run_id)


# --------------------------------------------------------------- ledger history


def ledger_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.ledger_dedup(_ledger_history(spark, data_dir))


def ledger_daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.ledger_daily_status_counts(_ledger_history(spark, data_dir))


def ledger_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.ledger_run_totals(_ledger_history(spark, data_dir))


def ledger_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.ledger_latest_status(_ledger_history(spark, data_dir))


def latest_run_per_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.latest_run_per_run_date(_ledger_history(spark, data_dir))


def account_link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.account_link_history(_ledger_history(spark, data_dir))


def run_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.run_id_conflicts(_ledger_history(spark, data_dir), _results(spark, data_dir))


def ledger_vs_snapshot_diff(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Ledger links of a run against its cleaned audience; the run id
    defaults to the ledger's latest."""
    ledger = _ledger_history(spark, data_dir)
    if run_id is None:
        run_id = ledger.agg(F.max("run_id")).first()[0]
    run_date = ledger.where(F.col("run_id") == F.lit(run_id)).agg(F.min("run_date")).first()[0]
    if run_date is None:
        cleaned = aud.empty_snapshot(spark)
    else:
        cleaned = aud.cleaned_audience(_calendar(spark, data_dir), _audience(spark, data_dir), run_date)
    return led.ledger_vs_snapshot_diff(ledger, cleaned, run_id)


def ledger_account_audit(spark: SparkSession, data_dir: str, account_ids: list[str] | None = None) -> DataFrame:
    """Ledger trail of the given accounts; by default, every account the
    latest run linked to its largest campaign."""
    ledger = _ledger_history(spark, data_dir)
    return led.ledger_account_audit(ledger, _requested_accounts(spark, ledger, account_ids))


def _requested_accounts(spark, ledger: DataFrame, account_ids: list[str] | None) -> DataFrame:
    """``requested_id`` of the given accounts, by default every account the
    latest run linked to its largest campaign."""
    if account_ids is None:
        latest = ledger.agg(F.max("run_id")).first()[0]
        of_run = ledger.where(F.col("run_id") == F.lit(latest))
        top = of_run.groupBy("campaign_id").count().orderBy(F.desc("count"), "campaign_id").first()
        return of_run.where(F.col("campaign_id") == F.lit(top["campaign_id"] if top else None)).select(
            F.col("account_id").alias("requested_id")
        )
    return spark.createDataFrame([(a,) for a in account_ids], "requested_id string")


# --------------------------------------------------------------- run log


def run_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.run_log_parse(_run_log(spark, data_dir))


def run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.run_duration_quantiles(_run_log(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.failure_streaks(_run_log(spark, data_dir))


# --------------------------------------------------------------- saved responses


def page_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.page_union(_pages(spark, data_dir))


def decode_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.decode_result_pages(_pages(spark, data_dir))


def schema_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.schema_cast(_pages(spark, data_dir))


def source_query(spark: SparkSession, data_dir: str, due_date_text: str | None = None) -> DataFrame:
    """The audience source query with the due-date text bound as a value;
    the text defaults to the default run date's first calendar entry."""
    from linkforge.sources.query import audience_query

    if due_date_text is None:
        calendar = _calendar(spark, data_dir)
        run_date = default_run_date(calendar)
        valid = cal.resolve_due_date(calendar, run_date)[0]
        due_date_text = valid.isoformat() if valid else ""
    return audience_query(spark, _audience(spark, data_dir), due_date_text)


# --------------------------------------------------------------- sinks and pipelines



def _context(spark, data_dir, purpose, run_id=None, run_date=None, instant=None,
             job_name="AUDIENCE", ledger=None, seed_ledger=True) -> tuple[RunContext, date]:
    """A run context under a fresh folder. Without an existing ``ledger``
    (``namespace.table``) it gets one that starts as the stored history."""
    run_id, run_date, instant = _run(spark, data_dir, run_id, run_date, instant)
    root = fresh_dir(spark, purpose)
    seed_ledger = seed_ledger and ledger is None
    ledger = ledger or f"audit.ledger_{uuid.uuid4().hex[:12]}"
    ctx = RunContext(run_date=run_date, instant=instant, root=root, job_name=job_name,
                     ledger=ledger, run_id_override=run_id)
    if seed_ledger:
        name = ls.ensure(spark, "audit", ledger.split(".", 1)[1], ctx.ledger_path)
        ls.import_rows(spark, name, _ledger_history(spark, data_dir))
    return ctx, run_date


def _deliver(spark, data_dir, ctx: RunContext, cleaned: DataFrame) -> DataFrame:
    handler = dlv.RecordedRunner(_results(spark, data_dir), ctx.run_id)
    return rs.deliver_once(
        spark, ctx.results_root, ctx.run_id,
        cleaned, lambda todo: dlv.deliver(todo, handler, ctx.run_id, ctx.max_attempts, ctx.parallelism),
    )


def _snapshot(spark, data_dir, ctx: RunContext, run_date: date) -> DataFrame:
    cleaned = aud.cleaned_audience(_calendar(spark, data_dir), _audience(spark, data_dir), run_date)
    sn.write_snapshot(cleaned, ctx.snapshot_root, run_date)
    return sn.read_snapshot(spark, ctx.snapshot_root, run_date)


def snapshot_write(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Write the run date's snapshot and return it read back."""
    run_date = _run_date(spark, data_dir, run_date)
    root = fresh_dir(spark, "snapshot_write")
    cleaned = aud.cleaned_audience(_calendar(spark, data_dir), _audience(spark, data_dir), run_date)
    sn.write_snapshot(cleaned, root, run_date)
    return sn.read_snapshot(spark, root, run_date)


def snapshot_read(spark: SparkSession, data_dir: str, run_date=None, root: str | None = None) -> DataFrame:
    """Read a run date's snapshot under ``root``; without a root, the run
    date and the day before are written first to a fresh one."""
    run_date = _run_date(spark, data_dir, run_date)
    if root is None:
        root = fresh_dir(spark, "snapshot_read")
        calendar, audience = _calendar(spark, data_dir), _audience(spark, data_dir)
        for d in (run_date - timedelta(days=1), run_date):
            sn.write_snapshot(aud.cleaned_audience(calendar, audience, d), root, d)
    return sn.read_snapshot(spark, root, run_date)


def snapshot_all_run_dates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Snapshots of every calendar run date written in one pass (one
    partition per run date), returned read back."""
    root = root or fresh_dir(spark, "snapshot_all")
    rows = aud.snapshot_all_run_dates(_calendar(spark, data_dir), _audience(spark, data_dir))
    sn.write_snapshots(rows, root)
    return spark.read.schema(sn.SNAPSHOT_SCHEMA).parquet(root).select(*aud.SNAPSHOT_COLUMNS)


def build_audience(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    run_date = _run_date(spark, data_dir, run_date)
    ctx = RunContext(run_date=run_date, instant=datetime.now().astimezone(), root=fresh_dir(spark, "build"))
    return pl.build_audience(spark, _calendar(spark, data_dir), _audience(spark, data_dir), run_date, ctx).snapshot


def campaign_csv_export(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    run_date = _run_date(spark, data_dir, run_date)
    root = fresh_dir(spark, "csv_export")
    cleaned = aud.cleaned_audience(_calendar(spark, data_dir), _audience(spark, data_dir), run_date)
    sn.write_snapshot(cleaned, f"{root}/snapshots", run_date)
    snap = sn.read_snapshot(spark, f"{root}/snapshots", run_date)
    path = ex.export_campaigns(snap, f"{root}/exports")
    return ex.read_campaign_lists(spark, path)


def export_reconcile(spark: SparkSession, data_dir: str, run_date=None, export_path: str | None = None) -> DataFrame:
    """Reconcile an export location with the run date's cleaned audience;
    without a location, a fresh export is written first."""
    run_date = _run_date(spark, data_dir, run_date)
    cleaned = aud.cleaned_audience(_calendar(spark, data_dir), _audience(spark, data_dir), run_date)
    if export_path is None:
        root = fresh_dir(spark, "reconcile")
        sn.write_snapshot(cleaned, f"{root}/snapshots", run_date)
        cleaned = sn.read_snapshot(spark, f"{root}/snapshots", run_date)
        export_path = ex.export_campaigns(cleaned, f"{root}/exports")
    report = ex.reconcile(cleaned, ex.read_campaign_lists(spark, export_path))
    ex.warn_mismatches(report)
    return report


def campaign_deliver(spark: SparkSession, data_dir: str, run_id: str | None = None, run_date=None) -> DataFrame:
    """Deliver the run's campaigns through the recorded job-runner answers."""
    ctx, run_date = _context(spark, data_dir, "deliver", run_id, run_date, seed_ledger=False)
    return _deliver(spark, data_dir, ctx, _snapshot(spark, data_dir, ctx, run_date))


def campaign_report_export(spark: SparkSession, data_dir: str, run_id: str | None = None, run_date=None) -> DataFrame:
    ctx, run_date = _context(spark, data_dir, "report", run_id, run_date, seed_ledger=False)
    results = _deliver(spark, data_dir, ctx, _snapshot(spark, data_dir, ctx, run_date))
    ex.write_report(results, ctx.report_path())
    return ex.read_report(spark, ctx.report_path())


def outcome_tally(spark: SparkSession, data_dir: str, run_id: str | None = None, run_date=None) -> DataFrame:
    return dlv.outcome_tally(campaign_deliver(spark, data_dir, run_id, run_date))


def _projection(spark, data_dir, run_id, run_date, job_name, instant=None):
    ctx, run_date = _context(spark, data_dir, "ledger", run_id, run_date, instant, job_name, seed_ledger=False)
    snap = _snapshot(spark, data_dir, ctx, run_date)
    results = _deliver(spark, data_dir, ctx, snap)
    return ctx, snap, results


def status_lookup(spark: SparkSession, data_dir: str, run_id: str | None = None, run_date=None) -> DataFrame:
    ctx, snap, results = _projection(spark, data_dir, run_id, run_date, "AUDIENCE")
    return led.status_lookup(snap, results)


def ledger_projection(spark: SparkSession, data_dir: str, run_id: str | None = None, run_date=None,
                      job_name: str = "AUDIENCE", instant: datetime | None = None) -> DataFrame:
    ctx, snap, results = _projection(spark, data_dir, run_id, run_date, job_name, instant)
    return led.ledger_projection(snap, results, ctx.run_id, ctx.instant, ctx.job_name)


def ledger_validate(spark: SparkSession, data_dir: str, run_id: str | None = None, run_date=None,
                    job_name: str = "AUDIENCE") -> DataFrame:
    return led.ledger_validate(ledger_projection(spark, data_dir, run_id, run_date, job_name))


def write_accounting(spark: SparkSession, data_dir: str, run_id: str | None = None, run_date=None) -> DataFrame:
    return led.write_accounting(ledger_validate(spark, data_dir, run_id, run_date))


def ledger_ensure(spark: SparkSession, data_dir: str, namespace: str = "audit", table: str | None = None) -> DataFrame:
    """Create a ledger twice on an empty location and once over a location
    already holding the ledger history; return the ledger's columns."""
    table = table or f"ledger_{uuid.uuid4().hex[:12]}"
    root = fresh_dir(spark, "ensure")
    name = ls.ensure(spark, namespace, table, f"{root}/empty")
    ls.ensure(spark, namespace, table, f"{root}/empty")
    seeded = ls.ensure(spark, namespace, f"{table}_hist", f"{root}/history")
    ls.import_rows(spark, seeded, _ledger_history(spark, data_dir))
    ls.ensure(spark, namespace, f"{table}_hist", f"{root}/history")
    return ls.describe(spark, name)


def ledger_append(spark: SparkSession, data_dir: str, run_id: str | None = None, run_date=None) -> DataFrame:
    """Write the run's accepted ledger rows twice into a ledger that starts as
    the history; return the whole ledger."""
    ctx, run_date = _context(spark, data_dir, "append", run_id, run_date)
    snap = _snapshot(spark, data_dir, ctx, run_date)
    results = _deliver(spark, data_dir, ctx, snap)
    validated = led.ledger_validate(led.ledger_projection(snap, results, ctx.run_id, ctx.instant, ctx.job_name))
    rows = led.accepted(pl._keep_by_run(spark, validated, f"{ctx.root}/validated", ctx.run_id))
    ls.append_run(spark, ctx.ledger, rows, ctx.run_id)
    ls.append_run(spark, ctx.ledger, rows, ctx.run_id)
    return ls.read(spark, ctx.ledger)


def link_campaigns(spark: SparkSession, data_dir: str, run_id: str | None = None, run_date=None,
                   instant: datetime | None = None, job_name: str = "AUDIENCE",
                   handler=None, ledger: str | None = None) -> DataFrame:
    """The whole job for one run; returns the run summary.

    It delivers through ``handler``, by default the recorded answers of the
    job-runner history, and writes to the table ``ledger``, by default a new
    one that starts as the stored history. An invalid ``run_date`` text gives a
    FAILURE summary."""
    ctx, run_date = _context(spark, data_dir, "link", run_id, run_date, instant, job_name, ledger)
    handler = handler or dlv.RecordedRunner(_results(spark, data_dir), ctx.run_id)
    return pl.link_campaigns(spark, _calendar(spark, data_dir), _audience(spark, data_dir), run_date, handler, ctx)


def run_summary(spark: SparkSession, data_dir: str, run_id: str | None = None, run_date=None) -> DataFrame:
    return link_campaigns(spark, data_dir, run_id, run_date)


def replay_run(spark: SparkSession, data_dir: str, run_id: str | None = None, run_date=None,
               instant: datetime | None = None, job_name: str = "AUDIENCE",
               snapshot_root: str | None = None) -> DataFrame:
    """Replay delivery and the ledger from a saved snapshot alone.

    Returns the ledger rows of the run id, none if the snapshot is missing or
    empty or the run date invalid. Without ``snapshot_root`` the snapshot is
    built first."""
    ctx, run_date = _context(spark, data_dir, "replay", run_id, run_date, instant, job_name)
    if snapshot_root:
        ctx = replace(ctx, snapshot_location=snapshot_root)
    elif isinstance(run_date, date):
        _snapshot(spark, data_dir, ctx, run_date)
    handler = dlv.RecordedRunner(_results(spark, data_dir), ctx.run_id)
    summary = pl.replay_run(spark, None, run_date, handler, ctx).first()
    replayed = F.lit(summary["audience_rows"] > 0)
    return ls.read(spark, ctx.ledger).where(replayed).where(F.col("run_id") == F.lit(ctx.run_id))


def resume_after_stop(spark: SparkSession, data_dir: str, run_id: str | None = None, job_name: str = "AUDIENCE") -> DataFrame:
    """Rerun a run found in the ledger history under its own run id;
    returns the whole ledger afterwards."""
    history = _ledger_history(spark, data_dir)
    if run_id is None:
        run_id = history.agg(F.max("run_id")).first()[0]
    run_date = history.where(F.col("run_id") == F.lit(run_id)).agg(F.min("run_date")).first()[0]
    ctx, run_date = _context(spark, data_dir, "resume", run_id, run_date, None, job_name)
    calendar, audience = _calendar(spark, data_dir), _audience(spark, data_dir)
    handler = dlv.RecordedRunner(_results(spark, data_dir), ctx.run_id)
    pl.link_campaigns(spark, calendar, audience, run_date, handler, ctx)
    return ls.read(spark, ctx.ledger)


def run_metrics_append(spark: SparkSession, data_dir: str, started: datetime | None = None,
                       ended: datetime | None = None, status: str = "SUCCESS") -> DataFrame:
    """Append one record to a metrics log that starts as the stored run log.

    The start defaults to the latest job-runner run id's instant and the end
    to its last reported attempt."""
    path = fresh_dir(spark, "metrics")
    _run_log(spark, data_dir).write.parquet(path)
    if started is None or ended is None:
        results = _results(spark, data_dir)
        x = default_run_id(results)
        started = started or instant_for_run_id(x)
        ended = ended or results.where(F.col("run_id") == F.lit(x)).agg(F.unix_micros(F.max("finished_at"))).first()[0]
    if isinstance(ended, int):
        ended = datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=ended)
    record = ms.metrics_record(
        spark, "linkforge", "AUDIENCE", status, started, ended, "linkforge",
        f"logs/AUDIENCE/{run_id_for(started)}.log",
        ["due_calendar", "installment_audience", "link_ledger"], "AUTO", "AUTO",
    )
    ms.append(record, path)
    return ms.read(spark, path)


def load_source_extract(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Decode and type every saved response; unparsable payloads are written
    to a quarantine folder beside the typed cell table."""
    root = root or fresh_dir(spark, "extract")
    pages = _pages(spark, data_dir)
    pg.unparsable(pages).write.mode("overwrite").parquet(f"{root}/quarantine")
    pg.load_source_extract(pages).write.mode("overwrite").parquet(f"{root}/cells")
    return spark.read.parquet(f"{root}/cells")


def audience_from_responses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Cleaned audience of every completely saved audience query. Beside it
    are written the incomplete queries, with the rows they declare and hold,
    and the responses that can't be parsed."""
    root = root or fresh_dir(spark, "responses")
    pages = _pages(spark, data_dir)
    pg.unparsable(pages).write.mode("overwrite").parquet(f"{root}/quarantine")
    pg.response_totals(pages).write.mode("overwrite").parquet(f"{root}/totals")
    totals = spark.read.parquet(f"{root}/totals")
    totals.where("not complete").write.mode("overwrite").parquet(f"{root}/incomplete")
    return pg.audience_from_responses(pages, totals)


def reconcile_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.reconcile_runs(_run_log(spark, data_dir), _results(spark, data_dir), _ledger_history(spark, data_dir))


def _ledger_copy(spark, data_dir, root) -> str:
    name = ls.ensure(spark, "audit", f"ledger_{uuid.uuid4().hex[:12]}", f"{root}/ledger")
    ls.import_rows(spark, name, _ledger_history(spark, data_dir))
    return name


def resolve_unknown_statuses(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Write the job runner's outcomes into ledger rows of status UNKNOWN and
    return the whole ledger. Only runs with such an outcome are rewritten.
    ``ledger`` defaults to a new table that starts as the stored history."""
    root = fresh_dir(spark, "resolve")
    ledger = ledger or _ledger_copy(spark, data_dir, root)
    rows = rep.resolved_statuses(ls.read(spark, ledger), _results(spark, data_dir))
    runs = rows.where("resolved is not null").select("run_id").distinct()
    mended = rows.join(runs, "run_id", "left_semi").withColumn("job_status", F.coalesce("resolved", "job_status"))
    mended.select(*tb.LEDGER_COLUMNS).write.parquet(f"{root}/mended")
    ls.overwrite_partitions(spark, ledger, spark.read.schema(tb.LEDGER_SCHEMA).parquet(f"{root}/mended"))
    return ls.read(spark, ledger)


def deliver_missing_links(spark: SparkSession, data_dir: str, instant: datetime | None = None, handler=None,
                          ledger: str | None = None, job_name: str = "AUDIENCE") -> DataFrame:
    """Deliver the audience links of all run dates that never succeeded, one
    list per run date and campaign, and return the ledger rows added for them.

    The handler gets ``<run id>_<run date>`` as run id, since one campaign may
    have lists of several run dates. Without a handler this is a rehearsal. The
    instant defaults to one second after the ledger's latest run."""
    root = fresh_dir(spark, "missing_links")
    ledger = ledger or _ledger_copy(spark, data_dir, root)
    before = ls.read(spark, ledger)
    if instant is None:
        latest = before.agg(F.max("run_id")).first()[0]
        instant = instant_for_run_id(latest) + timedelta(seconds=1) if latest else datetime.now(timezone.utc)
    run_id = run_id_for(instant)
    if ls.rows_of_run(spark, ledger, run_id):
        raise ValueError(f"the ledger already has rows of run {run_id}")
    rep.missing_links(_calendar(spark, data_dir), _audience(spark, data_dir), before).withColumn(
        "run_id", F.concat(F.lit(f"{run_id}_"), F.date_format("run_date", "yyyyMMdd"))
    ).write.parquet(f"{root}/links")
    links = spark.read.parquet(f"{root}/links")
    dlv.deliver_runs(links, handler or dlv.rehearsal_handler, parallelism=None).write.parquet(f"{root}/results")
    results = spark.read.parquet(f"{root}/results").select("run_id", "campaign_id", F.col("status").alias("job_status"))
    rows = links.join(results, ["run_id", "campaign_id"]).withColumns({
        "collected_at": whole_second(instant_literal(instant)), "run_id": F.lit(run_id), "job_name": F.lit(job_name),
    })
    ls.append_run(spark, ledger, rows, run_id)
    return ls.read(spark, ledger).where(F.col("run_id") == F.lit(run_id))


def complete_ledger(spark: SparkSession, data_dir: str, instant: datetime | None = None,
                    ledger: str | None = None, job_name: str = "AUDIENCE") -> DataFrame:
    """Append the links that stopped runs delivered but never recorded, with
    the job runner's outcome, and return them. Nothing is delivered.

    ``ledger`` defaults to a new table that starts as the stored history. The
    rows are stored before they are appended; a second pass adds nothing. The
    instant written with them defaults to now."""
    root = fresh_dir(spark, "complete_ledger")
    ledger = ledger or _ledger_copy(spark, data_dir, root)
    missing = rep.unrecorded_links(_calendar(spark, data_dir), _audience(spark, data_dir), _results(spark, data_dir), ls.read(spark, ledger))
    stamped = missing.withColumns({"collected_at": whole_second(instant_literal(instant or datetime.now(timezone.utc))), "job_name": F.lit(job_name)})
    stamped.select(*tb.LEDGER_COLUMNS).write.parquet(f"{root}/rows")
    rows = spark.read.schema(tb.LEDGER_SCHEMA).parquet(f"{root}/rows")
    ls.append_placed(spark, ledger, rows)
    return rows


def refresh_snapshots(spark: SparkSession, data_dir: str, since: datetime | None = None, root: str | None = None) -> DataFrame:
    """Bring the snapshots of all run dates up to date with rows loaded after
    ``since``, by default the latest job-runner run, and report what they gained.

    Without ``root`` the snapshots are first written as they were at ``since``."""
    calendar, audience = _calendar(spark, data_dir), _audience(spark, data_dir)
    since = since or instant_for_run_id(default_run_id(_results(spark, data_dir)))
    work = fresh_dir(spark, "refresh")
    if root is None:
        root = f"{work}/snapshots"
        sn.write_snapshots(aud.snapshot_all_run_dates(calendar, audience.where(F.col("loaded_at") <= instant_literal(since))), root)
    return uk.refresh_snapshots(calendar, audience, since, root, f"{work}/steps")


def erase_accounts(spark: SparkSession, data_dir: str, account_ids: list[str] | None = None, ledger: str | None = None,
                   snapshot_root: str | None = None, lists: str | None = None) -> DataFrame:
    """Erase accounts from a ledger, the saved snapshots and the account lists
    exported to the folder ``lists``, and count the rows erased for each.

    ``account_ids`` defaults to every account the latest run linked to its
    largest campaign. The ledger and the snapshots default to new ones that hold
    the stored history and the audience of all run dates."""
    work = fresh_dir(spark, "erase")
    requested = _requested_accounts(spark, _ledger_history(spark, data_dir), account_ids)
    ledger = ledger or _ledger_copy(spark, data_dir, work)
    if snapshot_root is None:
        snapshot_root = f"{work}/snapshot_copies"
        sn.write_snapshots(snapshot_all_run_dates_rows(spark, data_dir), snapshot_root)
    return uk.erase_accounts(spark, requested, ledger, snapshot_root, f"{work}/steps", lists)


def backfill_run_dates(spark: SparkSession, data_dir: str, first=None, last=None,
                       base_instant: datetime | None = None, job_name: str = "AUDIENCE") -> DataFrame:
    """``link_campaigns`` for every run date of a range, into one ledger that
    starts as the history; one summary per date with its run id.

    Defaults: the week ending at the latest job-runner run, whose date gets
    that run's own instant.
    """
    if last is None:
        x = default_run_id(_results(spark, data_dir))
        last = run_date_of(x)
        base_instant = base_instant or instant_for_run_id(x) - timedelta(days=6)
    if first is None:
        first = last - timedelta(days=6)
    base_instant = base_instant or datetime.combine(first, datetime.min.time()).astimezone()
    from linkforge.plans.backfill import backfill

    ctx, _ = _context(spark, data_dir, "backfill", None, first, base_instant, job_name)
    return backfill(spark, _calendar(spark, data_dir), _audience(spark, data_dir), _results(spark, data_dir),
                    first, last, base_instant, ctx)


# --------------------------------------------------------------- streams


def _stream(spark, data_dir, name):
    return tb.read_table_stream(spark, data_dir, name)


def audience_stream_sizes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    from linkforge.streaming.queries import run_audience_stream_sizes

    return run_audience_stream_sizes(_stream(spark, data_dir, tb.AUDIENCE), root or fresh_dir(spark, "stream_sizes"))


def ontime_audience_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    from linkforge.streaming.queries import run_ontime_audience_stream

    return run_ontime_audience_stream(_stream(spark, data_dir, tb.AUDIENCE), root or fresh_dir(spark, "stream_ontime"))


def outcome_stream_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    from linkforge.streaming.queries import run_outcome_stream_upsert

    return run_outcome_stream_upsert(_stream(spark, data_dir, tb.JOB_RESULTS), root or fresh_dir(spark, "stream_outcomes"))


def pages_stream_decode(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    from linkforge.streaming.queries import run_pages_stream_decode

    return run_pages_stream_decode(_stream(spark, data_dir, tb.SOURCE_PAGES), root or fresh_dir(spark, "stream_pages"))


def ledger_stream_dedup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    from linkforge.streaming.queries import run_ledger_stream_dedup

    return run_ledger_stream_dedup(_stream(spark, data_dir, tb.LEDGER_HISTORY), root or fresh_dir(spark, "stream_ledger"))
