"""Run-metrics log operators: typed parsing, duration quantiles and failure
streaks. Records are eleven text fields, one per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkforge.functions.stamps import DEFAULT_ZONE, hms_seconds, local_date
from linkforge.functions.text import strip_ws

_DATE = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_TIME = r"\A([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
RUN_CODES = {"SUCCESS": 0, "FAILURE": 1, "NO_DATA": 2}


def _started_at(zone: str) -> F.Column:
    d, t = F.col("exec_date"), F.col("exec_time")
    day = F.try_to_date(d, "yyyy-MM-dd")
    ok = d.rlike(_DATE) & t.rlike(_TIME) & day.isNotNull()
    return F.when(
        ok,
        F.make_timestamp(
            F.year(day), F.month(day), F.dayofmonth(day),
            F.regexp_extract(t, _TIME, 1).cast("int"),
            F.regexp_extract(t, _TIME, 2).cast("int"),
            F.regexp_extract(t, _TIME, 3).cast("int"),
            F.lit(zone),
        ),
    )


def log_run_id() -> F.Column:
    """The run id that a record's local start stands for, or null if its date
    or time isn't real."""
    d, t = F.col("exec_date"), F.col("exec_time")
    real = d.rlike(_DATE) & t.rlike(_TIME) & F.try_to_date(d, "yyyy-MM-dd").isNotNull()
    return F.when(real, F.concat_ws("_", F.replace(d, F.lit("-"), F.lit("")), F.replace(t, F.lit(":"), F.lit(""))))


def run_code(status) -> F.Column:
    s = F.upper(strip_ws(status))
    expr = None
    for name, code in RUN_CODES.items():
        expr = F.when(s == name, F.lit(code)) if expr is None else expr.when(s == name, F.lit(code))
    return expr.cast("int")


def run_log_parse(run_log: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Typed fields of every record: start instant (local date and time in
    ``zone``), elapsed seconds, run code and the list of table names."""
    parts = F.transform(F.split(F.col("tables"), ","), lambda x: strip_ws(x))
    return run_log.select(
        "job_name",
        _started_at(zone).alias("started_at"),
        hms_seconds("elapsed").alias("elapsed_seconds"),
        run_code("status").alias("code"),
        F.filter(parts, lambda x: x != "").alias("tables"),
        "user",
        "mode",
        "log_path",
    )


def run_duration_quantiles(run_log: DataFrame, zone: str = DEFAULT_ZONE, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of run durations per run code
    and local month of the start, over distinct records; max is exact."""
    parsed = run_log_parse(run_log.distinct(), zone).where(
        F.col("elapsed_seconds").isNotNull() & F.col("code").isNotNull() & F.col("started_at").isNotNull()
    )
    month = F.trunc(local_date("started_at", zone), "month")
    return parsed.groupBy("code", month.alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.percentile_approx("elapsed_seconds", 0.5, accuracy).cast("bigint").alias("p50"),
        F.percentile_approx("elapsed_seconds", 0.95, accuracy).cast("bigint").alias("p95"),
        F.max("elapsed_seconds").cast("bigint").alias("max_seconds"),
    )


def failure_streaks(run_log: DataFrame, zone: str = DEFAULT_ZONE, block_days: int = 32) -> DataFrame:
    """Longest run of consecutive unsuccessful records per job (ordered by
    start, ties by log path), where it started and ended, and the streak
    still open at the last record.

    No task sees a job's whole history. Records are cut into time blocks of
    ``block_days``; inside each (job, block) a running count of successes
    labels the failure streaks (gaps and islands). Streaks strictly between
    two successes of a block are final. A block's leading and trailing
    streaks (or its only streak, when it has no success) may continue into
    the neighbouring blocks, so each block contributes at most three edge
    rows -- leading run, a success marker, trailing run -- and the same
    labelling over those rows, one small sequence per job, merges them.
    """
    block_us = int(block_days) * 86_400 * 1_000_000
    recs = run_log.distinct().select(
        "job_name", "log_path",
        F.coalesce(F.upper(strip_ws("status")) != F.lit("SUCCESS"), F.lit(True)).alias("fail"),
        _started_at(zone).alias("started_at"),
    ).where(F.col("started_at").isNotNull())
    recs = recs.withColumn("block", F.floor(F.unix_micros("started_at") / F.lit(block_us)).cast("long"))
    in_block = Window.partitionBy("job_name", "block").orderBy("started_at", "log_path")
    marked = recs.select(
        "job_name", "block", "started_at", "fail",
        F.sum(F.when(F.col("fail"), 0).otherwise(1)).over(in_block).alias("island"),
    )
    blocks = marked.groupBy("job_name", "block").agg(
        F.count(F.lit(1)).alias("n"), F.max("island").alias("successes")
    )
    pieces = (
        marked.where("fail").groupBy("job_name", "block", "island")
        .agg(F.count(F.lit(1)).alias("len"), F.min("started_at").alias("start"), F.max("started_at").alias("end"))
        .join(blocks, ["job_name", "block"])
    )
    inner = pieces.where((F.col("island") > 0) & (F.col("island") < F.col("successes")))
    edges = pieces.where((F.col("island") == 0) | (F.col("island") == F.col("successes"))).select(
        "job_name", "block",
        F.when(F.col("island") == 0, 0).otherwise(2).alias("sub"),
        F.lit(False).alias("success"), "len", "start", "end",
    )
    markers = blocks.where(F.col("successes") > 0).select(
        "job_name", "block", F.lit(1).alias("sub"), F.lit(True).alias("success"),
        F.lit(0).cast("long").alias("len"),
        F.lit(None).cast("timestamp").alias("start"), F.lit(None).cast("timestamp").alias("end"),
    )
    seq = Window.partitionBy("job_name").orderBy("block", "sub")
    chain = edges.unionByName(markers).withColumn(
        "g", F.sum(F.when(F.col("success"), 1).otherwise(0)).over(seq)
    )
    merged = chain.where(~F.col("success")).groupBy("job_name", "g").agg(
        F.sum("len").alias("len"), F.min("start").alias("start"), F.max("end").alias("end")
    )
    streaks = merged.select("job_name", "len", "start", "end").unionByName(
        inner.select("job_name", "len", "start", "end")
    )
    best = streaks.groupBy("job_name").agg(
        F.max(F.struct("len", (-F.unix_micros("start")).alias("neg"), "start", "end")).alias("b")
    )
    last = chain.groupBy("job_name").agg(F.max_by(F.struct("success", "g"), F.struct("block", "sub")).alias("last"))
    open_streak = last.where(~F.col("last.success")).join(
        merged, (last["job_name"] == merged["job_name"]) & (F.col("last.g") == merged["g"])
    ).select(last["job_name"], F.col("len").alias("open_len"))
    runs = blocks.groupBy("job_name").agg(F.sum("n").alias("runs"))
    return (
        runs.join(best, "job_name", "left")
        .join(open_streak, "job_name", "left")
        .select(
            "job_name",
            F.col("runs").cast("bigint"),
            F.coalesce(F.col("b.len"), F.lit(0)).cast("bigint").alias("longest"),
            F.col("b.start").alias("streak_start"),
            F.col("b.end").alias("streak_end"),
            F.coalesce(F.col("open_len"), F.lit(0)).cast("bigint").alias("current"),
        )
    )
