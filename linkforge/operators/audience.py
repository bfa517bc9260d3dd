"""Audience operators: selecting, deduplicating and cleaning the
(account, campaign) pairs of a due date, and the counts built on them.

A run date's *cleaned audience* is: the audience rows of its resolved due
date, reduced to distinct ``(account_id, campaign_id_raw)`` pairs compared as
exact text (null equal to null), with ``campaign_id`` read from the trimmed
raw text as a signed 64-bit integer and pairs whose id is invalid dropped.
Null accounts stay; two spellings of one campaign give two equal rows.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkforge.functions.stamps import DEFAULT_ZONE, instant_literal
from linkforge.functions.text import WHITESPACE_CLASS, campaign_id_value, strip_ws
from linkforge.operators.calendar import resolve_due_date, resolved_due_dates

SNAPSHOT_COLUMNS = ["run_date", "due_date", "account_id", "campaign_id"]
PAIR = ["account_id", "campaign_id_raw"]
PAIRS_PER_TASK = 1_000_000


def empty_snapshot(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "run_date date, due_date date, account_id string, campaign_id bigint"
    )


def audience_filter(audience: DataFrame, due_date: date | None) -> DataFrame:
    """Account and raw campaign of every audience row of one due date."""
    if due_date is None:
        return audience.where(F.lit(False)).select(*PAIR)
    return audience.where(F.col("due_date") == F.lit(due_date)).select(*PAIR)


def audience_for_run_date(calendar: DataFrame, audience: DataFrame, run_date: date) -> DataFrame:
    """Every audience row of the run date's resolved due date, repeats kept.

    Several calendar rows for the run date resolve to one due date, so rows
    never multiply; no valid due date gives no rows.
    """
    due, _ = resolve_due_date(calendar, run_date)
    return audience_filter(audience, due).select(
        F.lit(run_date).cast("date").alias("run_date"),
        F.lit(due).cast("date").alias("due_date"),
        *PAIR,
    )


def audience_distinct(calendar: DataFrame, audience: DataFrame, run_date: date) -> DataFrame:
    """Distinct exact-text (account, raw campaign) pairs of the run date."""
    due, _ = resolve_due_date(calendar, run_date)
    pairs = audience_filter(audience, due).distinct()
    return pairs.select(
        F.lit(run_date).cast("date").alias("run_date"),
        F.lit(due).cast("date").alias("due_date"),
        *PAIR,
    )


def campaign_id_clean(audience: DataFrame) -> DataFrame:
    """Rows whose raw campaign reads as a 64-bit id, with that id added."""
    cid = campaign_id_value("campaign_id_raw")
    return (
        audience.select("account_id", "campaign_id_raw", cid.alias("campaign_id"), "due_date", "loaded_at")
        .where(F.col("campaign_id").isNotNull())
    )


def clean_pairs(pairs: DataFrame, canonical: bool = False) -> DataFrame:
    """Cast the raw campaign and drop invalid ids.

    With ``canonical=False`` (the job's rule) pairs were deduplicated on the
    raw text, so ``'101'`` and ``'0101'`` stay two rows; ``canonical=True``
    deduplicates again on the cast id.
    """
    out = pairs.withColumn("campaign_id", campaign_id_value("campaign_id_raw")).where(
        F.col("campaign_id").isNotNull()
    )
    out = out.drop("campaign_id_raw")
    return out.distinct() if canonical else out


def cleaned_audience(
    calendar: DataFrame,
    audience: DataFrame,
    run_date: date,
    canonical: bool = False,
    due_date: date | None = None,
    resolved: bool = False,
) -> DataFrame:
    """The run date's cleaned audience: ``run_date, due_date, account_id,
    campaign_id``. ``due_date`` may be passed when already resolved."""
    if not resolved:
        due_date, _ = resolve_due_date(calendar, run_date)
    if due_date is None:
        return empty_snapshot(audience.sparkSession)
    pairs = audience_filter(audience, due_date)
    if canonical:
        cleaned = clean_pairs(pairs, canonical=True)
    else:
        cleaned = clean_pairs(pairs.distinct())
    return cleaned.select(
        F.lit(run_date).cast("date").alias("run_date"),
        F.lit(due_date).cast("date").alias("due_date"),
        "account_id",
        "campaign_id",
    )


def campaign_list(cleaned: DataFrame) -> DataFrame:
    """Distinct campaigns of a cleaned audience."""
    return cleaned.select("campaign_id").where(F.col("campaign_id").isNotNull()).distinct()


def campaign_sizes(cleaned: DataFrame) -> DataFrame:
    """Rows per campaign of a cleaned audience, null accounts included.

    The count is a partial aggregate on each task, so a campaign holding a
    large share of the rows ships one number per task, not its rows.
    """
    return cleaned.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_rows"))


def campaign_ordinal(cleaned: DataFrame) -> DataFrame:
    """Campaign sizes numbered from 1 in ascending campaign id order.

    The window runs over one row per campaign, so its single partition holds
    the campaign list only.
    """
    sizes = campaign_sizes(cleaned)
    w = Window.orderBy("campaign_id")
    return sizes.select(F.row_number().over(w).cast("int").alias("ordinal"), "campaign_id", "n_rows")


def audience_counts(calendar: DataFrame, audience: DataFrame, run_date: date) -> DataFrame:
    """Calendar rows, raw rows, cleaned rows and distinct campaigns of a run date.

    Rows are counted per distinct pair, then per campaign, so the audience is
    scanned once and only the last step brings all counts together.
    """
    due, candidates = resolve_due_date(calendar, run_date)
    pairs = audience_filter(audience, due).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"))
    per_campaign = pairs.groupBy(campaign_id_value("campaign_id_raw").alias("campaign_id")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("pairs")
    )
    valid = F.col("campaign_id").isNotNull()
    return per_campaign.agg(
        F.lit(candidates).cast("bigint").alias("calendar_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(valid, F.col("pairs"))), F.lit(0)).cast("bigint").alias("clean_rows"),
        F.count("campaign_id").cast("bigint").alias("campaigns"),
    )


def audience_as_of(
    calendar: DataFrame, audience: DataFrame, run_date: date, as_of: datetime
) -> DataFrame:
    """The cleaned audience as the warehouse held it at ``as_of``: rows loaded
    later are ignored."""
    visible = audience.where(F.col("loaded_at") <= instant_literal(as_of))
    return cleaned_audience(calendar, visible, run_date)


# ---------------------------------------------------------------- all run dates


def due_date_pairs(audience: DataFrame, due_dates: DataFrame) -> DataFrame:
    """Distinct exact-text pairs per due date, for the due dates listed.

    Deduplication runs once per due date, before fanning out to the run dates
    that share it.
    """
    due = due_dates.select("due_date").distinct()
    return audience.join(due, "due_date", "left_semi").select("due_date", *PAIR).distinct()


def snapshot_all_run_dates(calendar: DataFrame, audience: DataFrame) -> DataFrame:
    """The cleaned audience of every calendar run date in one pass."""
    runs = resolved_due_dates(calendar)
    cleaned = clean_pairs(due_date_pairs(audience, runs))
    return cleaned.join(runs, "due_date").select(*SNAPSHOT_COLUMNS)


def campaign_sizes_all_run_dates(calendar: DataFrame, audience: DataFrame) -> DataFrame:
    """Cleaned rows per (run date, campaign) for every run date at once.

    Sizes are counted per due date and only then joined to the run dates, so
    the fan-out multiplies campaign counts, not audience rows.
    """
    runs = resolved_due_dates(calendar)
    sizes = (
        clean_pairs(due_date_pairs(audience, runs))
        .groupBy("due_date", "campaign_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return sizes.join(runs, "due_date").select(
        "run_date", "campaign_id", "due_date", "n_rows"
    )


def top_campaigns_per_run_date(sizes_all: DataFrame, k: int = 5) -> DataFrame:
    """Per run date the ``k`` largest campaigns (ties: smaller id first) and
    their share of the run date's cleaned rows."""
    by_size = Window.partitionBy("run_date").orderBy(F.col("n_rows").desc(), F.col("campaign_id").asc())
    per_run = Window.partitionBy("run_date")
    return (
        sizes_all.select(
            "run_date",
            "campaign_id",
            "n_rows",
            F.row_number().over(by_size).alias("rank"),
            (F.col("n_rows") / F.sum("n_rows").over(per_run)).alias("share"),
        )
        .where(F.col("rank") <= k)
        .select("run_date", F.col("rank").cast("int"), "campaign_id", "n_rows", F.col("share").cast("double"))
    )


def campaign_overlap_pairs(snapshot_all: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Accounts shared by each pair of campaigns, per run date.

    Each account's campaign set is built once per due date; accounts with the
    same set are then collapsed into one weighted row before any pair is
    formed, so pairs are generated per distinct set (bounded by the campaign
    universe), never per account.
    """
    per_due = snapshot_all.select("due_date", "account_id", "campaign_id").where(
        F.col("account_id").isNotNull()
    )
    if runs is None:
        runs = snapshot_all.select("run_date", "due_date").distinct()
    else:
        runs = runs.select("run_date", "due_date")
    sets = (
        per_due.distinct()
        .groupBy("due_date", "account_id")
        .agg(F.array_sort(F.collect_list("campaign_id")).alias("campaigns"))
        .where(F.size("campaigns") >= 2)
        .groupBy("due_date", "campaigns")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    idx = F.sequence(F.lit(0), F.size("campaigns") - 1)
    pairs = sets.select(
        "due_date",
        "accounts",
        F.explode(
            F.flatten(
                F.transform(
                    idx,
                    lambda i: F.transform(
                        F.slice("campaigns", i + 2, F.size("campaigns")),
                        lambda b: F.struct(F.try_element_at("campaigns", i + 1).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("p"),
    )
    shared = pairs.groupBy("due_date", F.col("p.a").alias("campaign_a"), F.col("p.b").alias("campaign_b")).agg(
        F.sum("accounts").cast("bigint").alias("shared_accounts")
    )
    return shared.join(runs, "due_date").select("run_date", "campaign_a", "campaign_b", "shared_accounts")


def late_rows_audit(calendar: DataFrame, audience: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per resolved run date: audience rows of its due date that landed at or
    after local midnight ending the run date, and the pairs only late rows
    carry.

    Rows are counted without their pairs. Only the pairs of late rows are
    gathered, and looked up among the on-time rows by a sorted join whose number
    of tasks follows the audience, so a task's memory doesn't grow with it."""
    runs = resolved_due_dates(calendar).withColumn(
        "cutoff",
        F.make_timestamp(
            F.year(F.date_add("run_date", 1)),
            F.month(F.date_add("run_date", 1)),
            F.dayofmonth(F.date_add("run_date", 1)),
            F.lit(0), F.lit(0), F.lit(0), F.lit(zone),
        ),
    )
    rows = audience.select("due_date", *PAIR, "loaded_at").join(runs, "due_date")
    late = F.col("loaded_at") >= F.col("cutoff")
    counts = rows.groupBy("run_date", "due_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"), F.max("loaded_at").alias("last_loaded_at")
    )
    filled = [c for k in PAIR for c in (F.coalesce(k, F.lit("")).alias(k), F.isnull(k).alias(f"no_{k}"))]  # nulls are equal
    key = ["run_date", *PAIR, *(f"no_{k}" for k in PAIR)]
    tasks = max(int(audience.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + audience.count() // PAIRS_PER_TASK)
    late_pairs, on_time = (rows.where(which).select("run_date", *filled).repartition(tasks, *key) for which in (late, ~late))
    late_only = late_pairs.join(on_time, key, "left_anti")
    pairs = late_only.distinct().groupBy("run_date").agg(F.count(F.lit(1)).alias("late_pairs"))
    return counts.join(pairs, "run_date", "left").select(
        "run_date", "due_date", "rows", "late_rows", F.coalesce("late_pairs", F.lit(0)).cast("bigint").alias("late_pairs"), "last_loaded_at"
    )


def campaign_audience_churn(calendar: DataFrame, audience: DataFrame) -> DataFrame:
    """Per campaign and resolved due date: distinct accounts, and how many
    entered or left since the previous resolved due date.

    Membership is the distinct (due date, campaign, account) of valid,
    non-null rows. The previous membership is re-keyed to its successor due
    date through the calendar's small due-date sequence, then one full outer
    join on (due date, campaign, account) flags entries and exits; the hot
    campaign is spread by account across the join's partitions.
    """
    dues = resolved_due_dates(calendar).select("due_date").distinct()
    seq = dues.withColumn("previous_due_date", F.lag("due_date").over(Window.orderBy("due_date")))
    seq = seq
    members = (
        audience.join(dues, "due_date", "left_semi")
        .select("due_date", campaign_id_value("campaign_id_raw").alias("campaign_id"), "account_id")
        .where(F.col("campaign_id").isNotNull() & F.col("account_id").isNotNull())
        .distinct()
    )
    now = members.withColumn("is_now", F.lit(True))
    successor = seq.where(F.col("previous_due_date").isNotNull()).select(
        F.col("previous_due_date").alias("due_date"), F.col("due_date").alias("next_due_date")
    )
    before = members.join(successor, "due_date").select(
        F.col("next_due_date").alias("due_date"), "campaign_id", "account_id", F.lit(True).alias("was")
    )
    flags = now.join(before, ["due_date", "campaign_id", "account_id"], "full_outer")
    return (
        flags.groupBy("due_date", "campaign_id")
        .agg(
            F.count_if(F.col("is_now").isNotNull()).cast("bigint").alias("accounts"),
            F.count_if(F.col("is_now").isNotNull() & F.col("was").isNull()).cast("bigint").alias("entered"),
            F.count_if(F.col("is_now").isNull()).cast("bigint").alias("left"),
        )
        .join(seq, "due_date")
        .select("due_date", "campaign_id", "previous_due_date", "accounts", "entered", "left")
    )


# ---------------------------------------------------------------- quality audits


def invalid_campaign_ids(audience: DataFrame) -> DataFrame:
    """Quarantine report: each distinct raw campaign value that is not a
    valid id (null is one value), with rows, accounts and due-date span."""
    bad = audience.where(campaign_id_value("campaign_id_raw").isNull())
    return bad.groupBy("campaign_id_raw").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("account_id").alias("n_accounts"),
        F.min("due_date").alias("first_due_date"),
        F.max("due_date").alias("last_due_date"),
    )


def campaign_spelling_variants(audience: DataFrame) -> DataFrame:
    """Campaigns loaded under two or more raw spellings, one row per spelling."""
    per_text = (
        audience.select("campaign_id_raw", campaign_id_value("campaign_id_raw").alias("campaign_id"))
        .where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "campaign_id_raw")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    w = Window.partitionBy("campaign_id")
    return (
        per_text.withColumn("spellings", F.count(F.lit(1)).over(w))
        .where(F.col("spellings") >= 2)
        .select("campaign_id", "campaign_id_raw", "n_rows")
    )


def account_spelling_collisions(audience: DataFrame) -> DataFrame:
    """Numeric accounts stored under several raw texts (leading zeros,
    padding): the digit key, its spellings and the rows carrying them."""
    per_text = (
        audience.where(strip_ws("account_id").rlike("^[0-9]+$"))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("account_key", F.regexp_replace(strip_ws("account_id"), "^0+(?=[0-9])", ""))
    )
    return (
        per_text.groupBy("account_key")
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.array_sort(F.collect_list("account_id")).alias("spellings"),
            F.sum("n").cast("bigint").alias("n_rows"),
        )
        .where(F.col("n_spellings") >= 2)
    )


def audience_quality_report(audience: DataFrame) -> DataFrame:
    """Per due date (null as one group): rows, exact repeats, distinct pairs,
    null and blank accounts, invalid and non-canonical campaign ids."""
    cid = campaign_id_value("campaign_id_raw")
    blank = F.col("account_id").isNotNull() & (F.regexp_replace("account_id", f"{WHITESPACE_CLASS}+", "") == "")
    full = audience.groupBy("due_date", *PAIR, "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    pair = full.groupBy("due_date", *PAIR).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("full_rows"))
    per_pair = pair.select(
        "due_date",
        "n",
        "full_rows",
        F.when(F.col("account_id").isNull(), F.col("n")).otherwise(0).alias("null_acc"),
        F.when(blank, F.col("n")).otherwise(0).alias("blank_acc"),
        F.when(cid.isNull(), F.col("n")).otherwise(0).alias("invalid"),
        F.when(cid.isNotNull() & (cid.cast("string") != F.col("campaign_id_raw")), F.col("n"))
        .otherwise(0)
        .alias("noncanon"),
    )
    return per_pair.groupBy("due_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum("n") - F.sum("full_rows")).cast("bigint").alias("exact_repeats"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_pairs"),
        F.sum("null_acc").cast("bigint").alias("null_accounts"),
        F.sum("blank_acc").cast("bigint").alias("blank_accounts"),
        F.sum("invalid").cast("bigint").alias("invalid_campaigns"),
        F.sum("noncanon").cast("bigint").alias("noncanonical_campaigns"),
    )


# ---------------------------------------------------------------- sketches


def approx_distinct_accounts(audience: DataFrame, rsd: float = 0.01, exact_below: int = 2_000) -> DataFrame:
    """Distinct accounts per valid campaign, estimated with HyperLogLog++.

    Campaigns whose estimate is under ``exact_below`` are recounted exactly
    (their rows are few by definition), so small campaigns are exact and the
    large ones carry the sketch's relative error. The estimate pass is a
    partial aggregate (one sketch per campaign and task); the recount only
    shuffles the distinct (campaign, account) pairs of the small campaigns.
    """
    valid = audience.select(campaign_id_value("campaign_id_raw").alias("campaign_id"), "account_id").where(
        F.col("campaign_id").isNotNull() & F.col("account_id").isNotNull()
    )
    est = valid.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("account_id", rsd).alias("approx"),
    )
    small = est.where(F.col("approx") < exact_below).select("campaign_id")
    exact = (
        valid.join(small, "campaign_id", "left_semi")
        .groupBy("campaign_id")
        .agg(F.count_distinct("account_id").alias("exact"))
    )
    return est.join(exact, "campaign_id", "left").select(
        "campaign_id",
        F.col("rows").cast("bigint"),
        F.coalesce("exact", "approx").cast("bigint").alias("accounts"),
    )


def approx_heavy_campaigns(audience: DataFrame, share: float = 0.01) -> DataFrame:
    """Campaigns holding at least ``share`` of all valid audience rows.

    Per-campaign counts are combined map-side into one number per campaign
    and task, which is cheaper than any sketch and exact; the threshold is
    applied against the grand total of the same pass.
    """
    valid = audience.select(campaign_id_value("campaign_id_raw").alias("campaign_id")).where(
        F.col("campaign_id").isNotNull()
    )
    counts = valid.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows").alias("n_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("est_rows") >= F.col("n_total") * F.lit(share))
        .select("campaign_id", F.col("est_rows").cast("bigint"))
    )
