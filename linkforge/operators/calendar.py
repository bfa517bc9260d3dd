"""Due-date calendar operators: lookup, trimming, resolution and audits.

The calendar holds one or more candidate due-date texts per run date. A
candidate is valid when, trimmed of Unicode white space, it reads as
``Y-M-D`` naming a real date; a run date resolves to its earliest valid
candidate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkforge.functions.text import strip_ws, ymd_date, ymd_date_strict


def calendar_filter(calendar: DataFrame, run_date: date) -> DataFrame:
    """Due-date texts listed for one run date, exactly as stored."""
    return calendar.where(F.col("run_date") == F.lit(run_date)).select("due_date_raw")


def due_date_trim(calendar: DataFrame) -> DataFrame:
    """Every calendar row with its due-date text stripped of edge white space."""
    return calendar.select("run_date", strip_ws("due_date_raw").alias("due_date_text"))


def due_date_pick(calendar: DataFrame) -> DataFrame:
    """One row per run date: earliest valid due date (or null) and the number
    of candidate rows, null, invalid and repeated ones included."""
    return calendar.groupBy("run_date").agg(
        F.min(ymd_date("due_date_raw")).alias("due_date"),
        F.count(F.lit(1)).alias("candidates"),
    )


def resolved_due_dates(calendar: DataFrame) -> DataFrame:
    """``(run_date, due_date)`` for run dates that resolve to a due date."""
    return due_date_pick(calendar).where(F.col("due_date").isNotNull()).select("run_date", "due_date")


def resolve_due_date(calendar: DataFrame, run_date: date) -> tuple[date | None, int]:
    """Resolve one run date on the driver: ``(due date or None, candidates)``.

    The calendar is filtered to the run date at the scan, so this reads a
    handful of rows; the due date then becomes a literal filter that reaches
    the audience scan (row-group and partition pruning).
    """
    row = (
        due_date_pick(calendar.where(F.col("run_date") == F.lit(run_date)))
        .select("due_date", "candidates")
        .first()
    )
    if row is None:
        return None, 0
    return row["due_date"], int(row["candidates"])


def calendar_quality(calendar: DataFrame) -> DataFrame:
    """Per run date: how many candidates are null, padded, invalid or valid,
    how many distinct valid dates there are and how many rows repeat."""
    raw = F.col("due_date_raw")
    parsed = ymd_date(raw)
    per_pair = calendar.groupBy("run_date", "due_date_raw").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("run_date")
        .agg(
            F.sum("n").alias("candidates"),
            F.sum(F.when(raw.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.sum(F.when(raw.isNotNull() & (strip_ws(raw) != raw), F.col("n")).otherwise(0)).alias("padded"),
            F.sum(F.when(raw.isNotNull() & parsed.isNull(), F.col("n")).otherwise(0)).alias("invalid"),
            F.sum(F.when(parsed.isNotNull(), F.col("n")).otherwise(0)).alias("valid"),
            F.count_distinct(parsed).alias("distinct_dates"),
            (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
        )
        .select(
            "run_date",
            *[F.col(c).cast("bigint").alias(c) for c in
              ["candidates", "nulls", "padded", "invalid", "valid", "distinct_dates", "repeated"]],
        )
    )


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Days between the first and last run date with no valid due date:
    ``missing`` when the day has no row, ``no_valid`` when none is valid.

    The span is the calendar's own date range, so the generated day list is
    bounded by the calendar, not by the audience.
    """
    span = calendar.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("run_date")
    )
    picked = due_date_pick(calendar).select("run_date", "due_date", F.lit(True).alias("listed"))
    return (
        days.join(picked, "run_date", "left")
        .where(F.col("due_date").isNull())
        .select(
            "run_date",
            F.when(F.col("listed").isNull(), F.lit("missing")).otherwise(F.lit("no_valid")).alias("reason"),
        )
    )


def run_date_parse(calendar: DataFrame, current_date: date) -> DataFrame:
    """Read each due-date text as a strict year-month-day run date.

    Null or empty text defaults to ``current_date``; any other text that is
    not exactly ``Y-M-D`` naming a real date (surrounding space included)
    gives null.
    """
    raw = F.col("due_date_raw")
    parsed = F.when(raw.isNull() | (raw == ""), F.lit(current_date)).otherwise(ymd_date_strict(raw))
    return calendar.select("run_date", "due_date_raw", parsed.alias("parsed"))


def parse_run_date_param(text: str | None, current_date: date) -> date:
    """Validate a run-date parameter; a missing one is ``current_date``.

    Same rule as :func:`run_date_parse`, but an invalid value raises
    ``ValueError`` so a job stops before it writes anything.
    """
    import re

    if text is None or text == "":
        return current_date
    if isinstance(text, date):
        return text
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
    if not m:
        raise ValueError(f"invalid run date {text!r}: expected year-month-day")
    try:
        return date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError as exc:
        raise ValueError(f"invalid run date {text!r}: {exc}") from None
