"""Audit-ledger operators: turning a run into ledger rows, validating them,
accounting for the write, and audits over the ledger's history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.functions.stamps import instant_literal, whole_second
from linkforge.functions.text import normalize_status, strip_ws
from linkforge.sources.tables import LEDGER_COLUMNS

UNKNOWN = "UNKNOWN"
REQUIRED = ["run_date", "due_date", "campaign_id", "account_id", "collected_at", "run_id", "job_name"]


class DuplicateResultError(ValueError):
    """A result table names one campaign more than once."""


def status_lookup(cleaned: DataFrame, results: DataFrame) -> DataFrame:
    """Each cleaned row with its campaign's delivery status, or UNKNOWN.

    A result table with a repeated campaign is rejected, so rows can never be
    multiplied by the join. Results hold one row per campaign, so the checked
    broadcast keeps the audience side in place.
    """
    repeated = results.groupBy("campaign_id").count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateResultError(f"campaign {repeated[0]['campaign_id']} has more than one result")
    statuses = (
        results.select("campaign_id", F.col("status").alias("job_status"), F.lit(True).alias("has_result"))
    )
    return cleaned.join(statuses, "campaign_id", "left").select(
        "run_date", "due_date", "account_id", "campaign_id",
        F.when(F.col("has_result").isNull(), F.lit(UNKNOWN)).otherwise(F.col("job_status")).alias("job_status"),
    )


def ledger_projection(
    cleaned: DataFrame, results: DataFrame, run_id: str, instant: datetime, job_name: str
) -> DataFrame:
    """Ledger rows of a run, in the ledger's column order; nothing is validated."""
    return status_lookup(cleaned, results).select(
        "run_date",
        "due_date",
        "campaign_id",
        F.col("account_id").cast("string").alias("account_id"),
        whole_second(instant_literal(instant)).alias("collected_at"),
        "job_status",
        F.lit(run_id).alias("run_id"),
        F.lit(job_name).alias("job_name"),
    )


def ledger_validate(projected: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the null required columns joined by commas, or
    null for an acceptable row. Empty text is not null."""
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])
    return projected.select(*LEDGER_COLUMNS, F.when(reason != "", reason).alias("reject_reason"))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNull()).select(*LEDGER_COLUMNS)


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNotNull())


def write_accounting(validated: DataFrame) -> DataFrame:
    """Processed, inserted and ignored ledger rows of a run."""
    processed = F.count(F.lit(1))
    inserted = processed - F.count("reject_reason")
    return validated.agg(
        processed.cast("bigint").alias("processed"),
        inserted.cast("bigint").alias("inserted"),
        F.greatest(processed - inserted, F.lit(0)).cast("bigint").alias("ignored"),
    )


# ---------------------------------------------------------------- history audits


def _norm_status():
    return normalize_status("job_status")


def ledger_dedup(ledger: DataFrame) -> DataFrame:
    """Distinct ledger rows with the number of copies of each."""
    return ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def ledger_daily_status_counts(ledger: DataFrame) -> DataFrame:
    """Rows, distinct rows, runs and campaigns per run date and normalized status."""
    full = ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return full.groupBy("run_date", _norm_status().alias("status")).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_distinct("run_id").cast("bigint").alias("runs"),
        F.count_distinct("campaign_id").cast("bigint").alias("campaigns"),
    )


def ledger_run_totals(ledger: DataFrame) -> DataFrame:
    """Per run id: dates, row counts, accounts, campaigns and status counts."""
    full = ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    s = _norm_status()
    return full.groupBy("run_id").agg(
        F.min("run_date").alias("run_date"),
        F.min("due_date").alias("due_date"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.count_distinct("account_id").cast("bigint").alias("accounts"),
        F.count_distinct("campaign_id").cast("bigint").alias("campaigns"),
        F.sum(F.when(s == "SUCCEEDED", F.col("n")).otherwise(0)).cast("bigint").alias("succeeded_rows"),
        F.sum(F.when(s == UNKNOWN, F.col("n")).otherwise(0)).cast("bigint").alias("unknown_rows"),
        F.sum(F.when(s.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_rows"),
        F.sum(F.when(s.isNotNull() & ~s.isin("SUCCEEDED", UNKNOWN), F.col("n")).otherwise(0))
        .cast("bigint").alias("other_rows"),
    )


def ledger_latest_status(ledger: DataFrame) -> DataFrame:
    """Per (due date, campaign, account): the row of the latest run and the
    number of runs that wrote the key.

    ``max_by`` over an ordered struct keeps this a single hash aggregation
    (partial per task), with no sort of the whole ledger.
    """
    order = F.struct(
        "collected_at", "run_id",
        F.col("job_status").isNotNull().alias("has_status"), "job_status", "run_date",
    )
    return (
        ledger.groupBy("due_date", "campaign_id", "account_id")
        .agg(F.max(order).alias("m"), F.size(F.collect_set("run_id")).cast("bigint").alias("runs"))
        .select(
            "due_date", "campaign_id", "account_id",
            F.col("m.run_id").alias("run_id"),
            F.col("m.run_date").alias("run_date"),
            F.col("m.collected_at").alias("collected_at"),
            F.col("m.job_status").alias("job_status"),
            "runs",
        )
    )


def latest_run_per_run_date(ledger: DataFrame) -> DataFrame:
    """Per run date: the run id whose rows are the effective record (latest
    collected_at, ties to the greater run id) and how many rows it supersedes."""
    per_run = ledger.groupBy("run_date", "run_id").agg(
        F.max("collected_at").alias("last_at"), F.count(F.lit(1)).alias("n")
    )
    return per_run.groupBy("run_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.max(F.struct("last_at", "run_id", "n")).alias("m"),
        F.sum("n").alias("total"),
    ).select(
        "run_date", "runs",
        F.col("m.run_id").alias("latest_run_id"),
        F.col("m.last_at").alias("latest_collected_at"),
        F.col("m.n").cast("bigint").alias("latest_rows"),
        (F.col("total") - F.col("m.n")).cast("bigint").alias("superseded_rows"),
    )


def ledger_vs_snapshot_diff(ledger: DataFrame, cleaned: DataFrame, run_id: str) -> DataFrame:
    """Links a run wrote to the ledger against its cleaned audience: pairs on
    one side only."""
    written = ledger.where(F.col("run_id") == F.lit(run_id)).select("campaign_id", "account_id").distinct()
    expected = cleaned.where(F.col("account_id").isNotNull()).select("campaign_id", "account_id").distinct()
    w = written.withColumn("in_ledger", F.lit(True))
    e = expected.withColumn("in_audience", F.lit(True))
    return (
        w.join(e, ["campaign_id", "account_id"], "full_outer")
        .where(F.col("in_ledger").isNull() | F.col("in_audience").isNull())
        .select(
            F.when(F.col("in_ledger").isNull(), F.lit("missing_in_ledger"))
            .otherwise(F.lit("extra_in_ledger")).alias("side"),
            "campaign_id",
            "account_id",
        )
    )


def account_link_history(ledger: DataFrame) -> DataFrame:
    """Per exact account text: runs, campaigns, due dates and failed rows."""
    s = _norm_status()
    return ledger.groupBy("account_id").agg(
        F.size(F.collect_set("run_id")).cast("bigint").alias("runs"),
        F.size(F.collect_set("campaign_id")).cast("bigint").alias("campaigns"),
        F.size(F.collect_set("due_date")).cast("bigint").alias("due_dates"),
        F.min("due_date").alias("first_due_date"),
        F.max("due_date").alias("last_due_date"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(s.isNotNull() & (s != "SUCCEEDED")).cast("bigint").alias("failed_rows"),
    )


def account_match_key(c) -> F.Column:
    """Comparison key of an account id: trimmed digits without leading zeros
    when the trimmed text is all digits, else the exact text."""
    t = strip_ws(c)
    return F.when(t.rlike("^[0-9]+$"), F.regexp_replace(t, "^0+(?=[0-9])", "")).otherwise(
        F.col(c) if isinstance(c, str) else c
    )


def ledger_account_audit(ledger: DataFrame, requested: DataFrame) -> DataFrame:
    """Full ledger trail of the requested accounts (column ``requested_id``).

    The request list is deduplicated and joined on the account key, so each
    matching ledger row appears once per distinct request that matches it.
    """
    req = requested.select("requested_id").distinct().withColumn("k", account_match_key("requested_id"))
    keyed = ledger.withColumn("k", account_match_key("account_id"))
    return keyed.join(req, "k").select("requested_id", *LEDGER_COLUMNS)


def run_id_conflicts(ledger: DataFrame, job_results: DataFrame) -> DataFrame:
    """Run ids whose ledger rows mix dates, instants or job names, or whose
    date stamp matches none of its run dates; plus presence in the runner
    history."""
    stamp_date = F.try_to_date(F.substring("run_id", 1, 8), "yyyyMMdd")
    stamps = ledger.select("run_id", "run_date", "due_date", "collected_at", "job_name").distinct()
    per_run = stamps.groupBy("run_id").agg(
        F.count_distinct("run_date").cast("bigint").alias("run_dates"),
        F.count_distinct("due_date").cast("bigint").alias("due_dates"),
        F.count_distinct("collected_at").cast("bigint").alias("collected"),
        F.count_distinct("job_name").cast("bigint").alias("job_names"),
        F.coalesce(F.max(F.col("run_date") == stamp_date), F.lit(False)).alias("date_match"),
    )
    in_results = job_results.select("run_id").distinct().withColumn("in_results", F.lit(True))
    return (
        per_run.where(
            (F.col("run_dates") > 1) | (F.col("due_dates") > 1) | (F.col("collected") > 1)
            | (F.col("job_names") > 1) | ~F.col("date_match")
        )
        .join(in_results, "run_id", "left")
        .select(
            "run_id", "run_dates", "due_dates", "collected", "job_names",
            (~F.col("date_match")).alias("date_mismatch"),
            F.coalesce("in_results", F.lit(False)).alias("in_results"),
        )
    )


