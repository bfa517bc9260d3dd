"""Delivery: hand each campaign's account list to a handler, retry on
failure, keep one result per campaign; and audits of the job-runner history.

A handler is any picklable callable ``handler(campaign_id, accounts, run_id)
-> (status, log)``, where ``accounts`` is a pandas Series holding the
campaign's whole account list. It runs inside Spark tasks (one call per
attempt), so it must be idempotent on ``(run_id, campaign_id)``: a lost
executor makes Spark run the task again.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from typing import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkforge.functions.text import SUCCEEDED, is_success, normalize_status, strip_ws

RESULT_SCHEMA = "campaign_id bigint, status string, log string"
FAILED = "FAILED"

# Same white-space set as linkforge.functions.text.WHITESPACE_CLASS.
_WS_PY = r"\t\n\x0b\x0c\r\x85 \xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_EDGE_WS_PY = re.compile(f"^[{_WS_PY}]+|[{_WS_PY}]+$")

Handler = Callable[[int, pd.Series, str], tuple]

# The retry rule and the recorded runner run inside Python workers; shipping
# the package's code by value means executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules["linkforge"])


def normalize_status_text(status) -> str | None:
    """Python twin of :func:`linkforge.functions.text.normalize_status`."""
    if status is None:
        return None
    return _EDGE_WS_PY.sub("", str(status)).upper()


def deliver_one(handler: Handler, campaign_id: int, accounts: pd.Series, run_id: str,
                max_attempts: int = 3) -> tuple[str, str]:
    """The bounded retry rule for one campaign.

    The first attempt whose normalized status is SUCCEEDED wins with its log;
    an exception fails the campaign at once with an empty log; otherwise the
    last attempt's log is kept with FAILED.
    """
    status, log = FAILED, ""
    for _ in range(max_attempts):
        try:
            reported, text = handler(campaign_id, accounts, run_id)
        except Exception:
            return FAILED, ""
        log = "" if text is None else str(text)
        if normalize_status_text(reported) == SUCCEEDED:
            return SUCCEEDED, log
    return status, log


def deliver(
    cleaned: DataFrame,
    handler: Handler | RecordedRunner,
    run_id: str,
    max_attempts: int = 3,
    parallelism: int = 5,
) -> DataFrame:
    """One ``(campaign_id, status, log)`` row per campaign of ``cleaned``.

    Rows are hash-partitioned by campaign into ``parallelism`` partitions (the
    number of concurrent deliveries) and each campaign's accounts are passed
    whole to the handler. A failure stays inside its
    campaign. The result is lazy: persist it (see
    :func:`linkforge.sources.results_store.deliver_once`) before reuse, or every
    action calls the handler again.
    """
    rows = cleaned.withColumn("run_id", F.lit(run_id))
    return deliver_runs(rows, handler, max_attempts, parallelism).drop("run_id")


class RecordedRunner:
    """Stands for a handler that replays what the job runner reported.

    Its k-th answer for campaign c of run X is the status and log of the
    recorded rows of ``(X, c, attempt k)`` when they agree (normalized status
    and log); without such a row, or when the rows disagree, it raises. The
    recorded rows stay in a DataFrame and meet the account lists in the tasks.
    """

    def __init__(self, job_results: DataFrame, run_ids: str | list[str] | None = None):
        ids = [run_ids] if isinstance(run_ids, str) else run_ids
        rows = job_results if ids is None else job_results.where(F.col("run_id").isin(ids))
        self.answers = rows.select("run_id", "campaign_id", "attempt", normalize_status("status").alias("status"), "log").distinct()


def rehearsal_handler(campaign_id: int, accounts: pd.Series, run_id: str) -> tuple[str, str]:
    """Uploads nothing: even campaign ids succeed and odd ones fail."""
    return (FAILED if campaign_id % 2 else SUCCEEDED), ""


def recorded_handler(answers: pd.DataFrame) -> Handler:
    """A handler for one campaign of one run that gives its recorded answers in turn."""
    calls = iter(range(1, sys.maxsize))

    def answer(campaign_id, accounts, run_id):
        attempt = next(calls)
        found = answers[answers["attempt"] == attempt]
        if len(found) != 1:
            raise RuntimeError(f"no single recorded answer for run {run_id} campaign {campaign_id} attempt {attempt}")
        return found["status"].iloc[0], found["log"].iloc[0]

    return answer


def deliver_runs(
    rows: DataFrame,
    handler: Handler | RecordedRunner,
    max_attempts: int = 3,
    parallelism: int | None = 5,
) -> DataFrame:
    """``deliver`` for many runs at once: ``rows`` carries ``run_id``, and each
    (run, campaign) list is passed whole to one handler call per attempt.
    ``parallelism`` is the number of concurrent deliveries; without it, and for
    recorded answers, Spark chooses the number of tasks.
    Returns ``run_id, campaign_id, status, log``."""
    attempts = int(max_attempts)
    key = ["run_id", "campaign_id"]
    schema = "run_id string, " + RESULT_SCHEMA

    def result(group: tuple, accounts: pd.DataFrame, call: Handler) -> pd.DataFrame:
        run_id, cid = str(group[0]), int(group[1])
        status, log = deliver_one(call, cid, accounts["account_id"], run_id, attempts)
        return pd.DataFrame({"run_id": [run_id], "campaign_id": [cid], "status": [status], "log": [log]})

    lists = rows.select(*key, "account_id").where(F.col("campaign_id").isNotNull())
    if isinstance(handler, RecordedRunner):

        def replay(group: tuple, accounts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            return result(group, accounts, recorded_handler(answers))

        answers = handler.answers.join(lists.select(*key).distinct(), key, "left_semi")
        return lists.groupBy(*key).cogroup(answers.groupBy(*key)).applyInPandas(replay, schema)

    def run_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [*key, "status", "log"]
        current, parts = None, []  # a list may go on in the next batch

        def row() -> tuple:
            return *current, *deliver_one(handler, int(current[1]), pd.concat(parts, ignore_index=True), str(current[0]), attempts)

        for batch in batches:
            done = []
            for group, accounts in batch.groupby(key, sort=False)["account_id"]:
                if parts and group != current:
                    done.append(row())
                    parts = []
                current = group
                parts.append(accounts)
            yield pd.DataFrame(done, columns=columns)
        if parts:
            yield pd.DataFrame([row()], columns=columns)

    placed = lists.repartition(int(parallelism), *key) if parallelism else lists.repartition(*key)
    return placed.sortWithinPartitions(*key).mapInPandas(run_lists, schema)


def outcome_tally(results: DataFrame) -> DataFrame:
    """Campaigns whose status equals SUCCEEDED, and all the others."""
    return results.agg(
        F.count_if(F.col("status") == F.lit(SUCCEEDED)).cast("bigint").alias("campaigns_ok"),
        (F.count(F.lit(1)) - F.count_if(F.col("status") == F.lit(SUCCEEDED))).cast("bigint").alias("campaigns_failed"),
    )


# ---------------------------------------------------------------- history audits


def status_normalize(job_results: DataFrame) -> DataFrame:
    """Normalized status, log with null as empty, and the success test."""
    return job_results.select(
        "run_id",
        "campaign_id",
        "attempt",
        normalize_status("status").alias("status"),
        F.coalesce(F.col("log"), F.lit("")).alias("log"),
        is_success("status").alias("ok"),
    )


def _answers(job_results: DataFrame) -> DataFrame:
    """Per (run, campaign, attempt): whether all reports agree, and the answer."""
    norm = job_results.select("run_id", "campaign_id", "attempt", normalize_status("status").alias("s"), "log")
    return norm.groupBy("run_id", "campaign_id", "attempt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("s", "log")).alias("variants"),
        F.first("s").alias("s"),
        F.first("log").alias("log"),
        F.array_sort(F.collect_set("s")).alias("statuses"),
    )


def duplicate_results_check(job_results: DataFrame) -> DataFrame:
    """Attempts reported more than once, and whether the reports disagree."""
    return (
        _answers(job_results)
        .where(F.col("n_rows") >= 2)
        .select(
            "run_id", "campaign_id", "attempt",
            F.col("n_rows").cast("bigint"),
            "statuses",
            (F.col("variants") > 1).alias("conflicting"),
        )
    )


def retry_outcomes(job_results: DataFrame, max_attempts: int = 3) -> DataFrame:
    """The bounded retry rule replayed over the whole job-runner history.

    Attempt k of a (run, campaign) is answered when all its reports agree;
    the first answered success ends SUCCEEDED with its log, a missing attempt
    ends FAILED with an empty log, and ``max_attempts`` answered failures end
    FAILED with the last log. Every group holds at most ``max_attempts``
    entries, so the rule is evaluated with array functions inside one row.
    """
    n = int(max_attempts)
    answers = (
        _answers(job_results.where(F.col("attempt").between(1, n)))
        .where(F.col("variants") == 1)
        .select(
            "run_id", "campaign_id",
            F.struct(
                F.col("attempt").alias("k"),
                F.coalesce(F.col("s") == F.lit(SUCCEEDED), F.lit(False)).alias("ok"),
                F.coalesce(F.col("log"), F.lit("")).alias("log"),
            ).alias("a"),
        )
        .groupBy("run_id", "campaign_id")
        .agg(F.collect_list("a").alias("answered"))
    )
    keys = job_results.select("run_id", "campaign_id").distinct()
    arr = F.coalesce(F.col("answered"), F.array().cast("array<struct<k:int,ok:boolean,log:string>>"))

    def at(k):
        return F.filter(arr, lambda x: x["k"] == k)

    stop = F.try_element_at(
        F.filter(F.sequence(F.lit(1), F.lit(n)), lambda k: (F.size(at(k)) == 0) | F.exists(at(k), lambda x: x["ok"])),
        F.lit(1),
    )
    last = F.try_element_at(at(F.lit(n)), F.lit(1))
    hit = F.try_element_at(at(F.col("stop")), F.lit(1))
    return (
        keys.join(answers, ["run_id", "campaign_id"], "left")
        .withColumn("stop", stop)
        .select(
            "run_id",
            "campaign_id",
            F.when(F.col("stop").isNull(), F.lit(FAILED))
            .when(F.coalesce(hit["ok"], F.lit(False)), F.lit(SUCCEEDED))
            .otherwise(F.lit(FAILED))
            .alias("status"),
            F.when(F.col("stop").isNull(), last["log"])
            .when(F.coalesce(hit["ok"], F.lit(False)), hit["log"])
            .otherwise(F.lit(""))
            .alias("log"),
            F.coalesce(F.col("stop"), F.lit(n)).cast("int").alias("attempts_used"),
        )
    )


def campaign_success_rates(outcomes: DataFrame) -> DataFrame:
    """Per campaign: runs, successes, failures, rate and first/last run id."""
    ok = F.count_if(F.col("status") == F.lit(SUCCEEDED))
    return outcomes.groupBy("campaign_id").agg(
        F.count_distinct("run_id").cast("bigint").alias("runs"),
        ok.cast("bigint").alias("succeeded"),
        (F.count_distinct("run_id") - ok).cast("bigint").alias("failed"),
        (ok / F.count_distinct("run_id")).cast("double").alias("success_rate"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
    )


def results_coverage(cleaned: DataFrame, job_results: DataFrame, run_id: str) -> DataFrame:
    """Campaigns of the audience against campaigns the runner reported for the
    run: membership on each side and the audience size."""
    sizes = cleaned.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_rows"))
    reported = (
        job_results.where(F.col("run_id") == F.lit(run_id)).select("campaign_id").distinct()
        .withColumn("in_results", F.lit(True))
    )
    return sizes.withColumn("in_audience", F.lit(True)).join(reported, "campaign_id", "full_outer").select(
        "campaign_id",
        F.coalesce("in_audience", F.lit(False)).alias("in_audience"),
        F.coalesce("in_results", F.lit(False)).alias("in_results"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def recovered_results(transcript: DataFrame, wait_seconds: int = 600) -> DataFrame:
    """Delivery results rebuilt from the job runner's events, one per run and campaign.

    An upload is confirmed when a success was recorded within ``wait_seconds``
    of its start; a later one came after the client had given up, so the list
    may have been uploaded, and its accounts linked, again. ``times_linked``
    counts every upload that succeeded at any time. All steps use one shuffle
    by run and campaign.
    """
    upload = ["run_id", "campaign_id", "upload_no"]
    placed = transcript.repartition("run_id", "campaign_id")
    start = F.min(F.when(F.col("event") == "UPLOAD", F.col("recorded_at"))).over(Window.partitionBy(*upload))
    success = (F.col("event") == "STATUS") & is_success("status")
    in_time = success & F.col("recorded_at").between(F.col("start"), F.col("start") + F.make_dt_interval(secs=F.lit(wait_seconds)))
    answer = F.struct(F.coalesce("log", F.lit("")).alias("log"))
    uploads = placed.withColumn("start", start).groupBy(*upload).agg(
        F.min_by(F.when(in_time, answer), F.when(in_time, F.struct("recorded_at", "event_id"))).alias("answer"),
        F.max(success).alias("linked"),
    )
    confirmed = F.col("answer").isNotNull()
    return uploads.groupBy("run_id", "campaign_id").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.when(F.max(confirmed), SUCCEEDED).otherwise(FAILED).alias("status"),
        F.coalesce(F.min_by("answer.log", F.when(confirmed, F.col("upload_no"))), F.lit("")).alias("log"),
        F.count_if("linked").alias("times_linked"),
    )


def failure_log_patterns(job_results: DataFrame) -> DataFrame:
    """Kinds of log line found in failed attempts, and how often successful ones have them.

    Numbers in a line are replaced by ``#``. Only attempts whose reports agree
    count, each once per kind of line. Rows are first reduced to one per
    pattern, run and campaign, so a line that every log has is spread over
    many tasks.
    """
    answers = _answers(job_results).where(F.col("variants") == 1)
    patterns = F.transform(F.split("log", "\n"), lambda line: F.regexp_replace(strip_ws(line), "[0-9]+", "#"))
    failed = ~F.coalesce(F.col("s") == SUCCEEDED, F.lit(False))
    lines = answers.select("run_id", "campaign_id", failed.alias("failed"), F.explode(F.array_distinct(patterns)).alias("pattern"))
    per_list = lines.where("pattern <> ''").groupBy("pattern", "run_id", "campaign_id").agg(
        F.count_if("failed").alias("failed"), F.count_if(~F.col("failed")).alias("succeeded")
    )
    hit = F.col("failed") > 0
    return per_list.groupBy("pattern").agg(
        F.sum("failed").alias("failed"), F.sum("succeeded").alias("succeeded"),
        F.count_distinct(F.when(hit, F.col("run_id"))).alias("runs"), F.count_distinct(F.when(hit, F.col("campaign_id"))).alias("campaigns"),
    ).where(hit).withColumn("failed_share", F.col("failed") / (F.col("failed") + F.col("succeeded")))
