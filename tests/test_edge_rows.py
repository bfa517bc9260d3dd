"""Hand-written rows for odd input: line ends in ids, clocks in other zones,
logs with outer white space, late campaigns and dates that stop resolving."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from linkforge.functions import stamps, text
from linkforge.sources import exports, results_store, snapshot


@pytest.mark.parametrize("end", ["\n", "\x85", " ", " ", "\r\n"])
def test_line_ends_in_validated_text(spark, end):
    row = spark.createDataFrame([(f"12{end}", f"2024-05-07{end}", f"00:01:00{end}")], "id string, day string, took string").select(
        text.campaign_id_value("id"), text.ymd_date_strict("day"), text.ymd_date("day"), stamps.hms_seconds("took")
    ).first()
    assert tuple(row) == (12, None, date(2024, 5, 7), None)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_clock_fields_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        instants = [datetime(2024, 11, 3, h, 30, 15, tzinfo=timezone.utc) for h in (5, 6, 7)]
        rows = spark.createDataFrame([(int(t.timestamp() * 1_000_000),) for t in instants], "t long").select(stamps.run_id_text(F.timestamp_micros("t")))
        assert [r[0] for r in rows.collect()] == ["20241103_023015", "20241103_033015", "20241103_043015"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_report_keeps_white_space_of_logs(spark, tmp_path):
    logs = ["  made up log\nsecond line \n", "\ttab ", "plain"]
    rows = spark.createDataFrame([(i, "FAILED", x) for i, x in enumerate(logs)], results_store.RESULT_SCHEMA)
    path = exports.write_report(rows, f"{tmp_path}/report")
    assert [r.log for r in exports.read_report(spark, path).orderBy("campaign_id").collect()] == logs


def test_only_campaigns_without_a_result_are_delivered(spark, tmp_path):
    delivered = []

    def deliver(todo):
        ids = sorted(r.campaign_id for r in todo.select("campaign_id").distinct().collect())
        delivered.append(ids)
        return spark.createDataFrame([(i, "SUCCEEDED", "") for i in ids], results_store.RESULT_SCHEMA)

    for campaigns in ([1, 2], [1, 2], [1, 2, 3]):
        cleaned = spark.createDataFrame([("a", c) for c in campaigns], "account_id string, campaign_id long")
        results = results_store.deliver_once(spark, str(tmp_path), "x", cleaned, deliver)
        assert sorted(r.campaign_id for r in results.collect()) == campaigns
    assert delivered == [[1, 2], [3]]


def test_a_date_that_stops_resolving_gets_an_empty_snapshot(spark, tmp_path):
    days = [date(2024, 1, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([(d, d, "a", 1) for d in days], snapshot.SNAPSHOT_SCHEMA)
    snapshot.write_snapshots(rows, str(tmp_path))
    snapshot.write_snapshots(rows.where(F.col("run_date") == days[0]), str(tmp_path), covered=days[:2])
    assert [snapshot.read_snapshot(spark, str(tmp_path), d).count() for d in days] == [1, 0, 1]
