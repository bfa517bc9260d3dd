"""Column functions: white-space trimming, id and date parsing, statuses and
clock formatting, on small hand-made values."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from linkforge.functions import stamps, text
from linkforge.operators.calendar import parse_run_date_param


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_strip_ws_removes_unicode_edges(spark):
    df = one_col(spark, ["\t2024-01-05\n", "\xa02024-01-05 　", "  ", None, "a b"])
    got = [r[0] for r in df.select(text.strip_ws("v")).collect()]
    assert got == ["2024-01-05", "2024-01-05", "", None, "a b"]


def test_strip_ws_is_idempotent(spark):
    df = one_col(spark, [" \t x \xa0", "\n\ny", ""])
    once = df.select(text.strip_ws("v").alias("v"))
    assert once.collect() == once.select(text.strip_ws("v")).collect()


@pytest.mark.parametrize("raw", ["7", "007", "+7", " 7 ", "\t7\xa0"])
def test_campaign_id_accepts(spark, raw):
    assert one_col(spark, [raw]).select(text.campaign_id_value("v")).first()[0] == 7


@pytest.mark.parametrize("raw", ["7.0", "N/A", "", None, "9223372036854775808", "CMP7", "1e2", "7 7"])
def test_campaign_id_rejects(spark, raw):
    assert one_col(spark, [raw]).select(text.campaign_id_value("v")).first()[0] is None


def test_campaign_id_limits(spark):
    got = one_col(spark, ["9223372036854775807", "-9223372036854775808", "-0"]).select(
        text.campaign_id_value("v")).collect()
    assert [r[0] for r in got] == [9223372036854775807, -9223372036854775808, 0]


def test_ymd_dates(spark):
    vals = ["2024-01-05", "2024-1-5", " 2024-1-5 ", "2024-02-30", "05/01/2024", "2024-01", "", "2024-01-05 10:00", "TBD"]
    got = [r[0] for r in one_col(spark, vals).select(text.ymd_date("v")).collect()]
    d = date(2024, 1, 5)
    assert got == [d, d, d, None, None, None, None, None, None]
    strict = [r[0] for r in one_col(spark, vals).select(text.ymd_date_strict("v")).collect()]
    assert strict == [d, d, None, None, None, None, None, None, None]


def test_run_date_parameter():
    today = date(2030, 1, 1)
    assert parse_run_date_param("2024-1-5", today) == date(2024, 1, 5)
    assert parse_run_date_param(None, today) == today
    assert parse_run_date_param("", today) == today
    for bad in ["2024-02-30", "05/01/2024", "2024-01", " 2024-01-05", "x'; DROP TABLE t; --"]:
        with pytest.raises(ValueError):
            parse_run_date_param(bad, today)


def test_normalize_status_and_success(spark):
    df = one_col(spark, ["Succeeded ", " SUCCEEDED\n", "NOT SUCCEEDED", None, "failed"])
    got = df.select(text.normalize_status("v"), text.is_success("v")).collect()
    assert [tuple(r) for r in got] == [
        ("SUCCEEDED", True), ("SUCCEEDED", True), ("NOT SUCCEEDED", False), (None, False), ("FAILED", False)
    ]


@pytest.mark.parametrize("seconds,expected", [(0, "00:00:00"), (3661, "01:01:01"), (90061, "25:01:01"), (360000, "100:00:00")])
def test_elapsed_hms(spark, seconds, expected):
    assert one_col(spark, [seconds], "bigint").select(stamps.elapsed_hms("v")).first()[0] == expected


def test_hms_seconds(spark):
    vals = ["00:06:16", "100:00:00", "1:02:03", "00:60:00", "", None, "12:34"]
    got = [r[0] for r in one_col(spark, vals).select(stamps.hms_seconds("v")).collect()]
    assert got == [376, 360000, 3723, None, None, None, None]


def test_run_stamps_ignore_session_time_zone(spark):
    instant = datetime(2024, 3, 1, 2, 30, 0, 700000, tzinfo=timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    out = []
    try:
        for tz in ["UTC", "Asia/Tokyo", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            ts = stamps.instant_literal(instant)
            r = spark.range(1).select(
                stamps.local_date(ts).alias("d"), stamps.local_time_text(ts).alias("t"),
                stamps.run_id_text(ts).alias("x"), F.unix_micros(stamps.whole_second(ts)).alias("s"),
            ).first()
            out.append(tuple(r))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out[0] == (date(2024, 2, 29), "23:30:00", "20240229_233000", 1709260200 * 1_000_000)
    assert len(set(out)) == 1


def test_run_id_round_trip():
    instant = stamps.instant_for_run_id("20240229_233000")
    assert instant == datetime(2024, 3, 1, 2, 30, tzinfo=timezone.utc)
    assert stamps.run_id_for(instant) == "20240229_233000"


def test_failure_streaks_across_blocks(spark):
    from linkforge.operators.runlog import failure_streaks
    from linkforge.sources.tables import SCHEMAS

    # made up for the test: one job, a day per record, streaks crossing blocks
    statuses = ["SUCCESS", "FAILURE", "NO_DATA", "FAILURE", "SUCCESS", "FAILURE", "SUCCESS",
                "FAILURE", "FAILURE", "FAILURE", "FAILURE", "SUCCESS", "FAILURE", "failure "]
    rows = [("a", "JOB", s, "00:01:00", f"2024-01-{i + 1:02d}", "05:00:00", "u", f"log{i}", "t", "AUTO", "AUTO")
            for i, s in enumerate(statuses)]
    rows.append(("a", "OTHER", "SUCCESS", "00:01:00", "2024-01-01", "05:00:00", "u", "x", "t", "AUTO", "AUTO"))
    log = spark.createDataFrame(rows, SCHEMAS["run_log"])
    results = [sorted(tuple(r) for r in failure_streaks(log, block_days=b).collect()) for b in (1, 2, 3, 5, 10_000)]
    assert all(r == results[0] for r in results)
    job = [r for r in results[0] if r[0] == "JOB"][0]
    assert (job[1], job[2], job[5]) == (14, 4, 2)
    assert job[3].day == 8 and job[4].day == 11
    assert [r for r in results[0] if r[0] == "OTHER"][0][1:3] == (1, 0)
