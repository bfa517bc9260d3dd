"""Repairs of earlier runs, on small made-up tables with hand-written results."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from linkforge import jobs
from linkforge.operators import audience as aud
from linkforge.plans import upkeep
from linkforge.sources import tables as tb
from linkforge.sources.exports import export_campaigns, read_campaign_lists
from linkforge.sources.snapshot import write_snapshots

AT = datetime(2024, 5, 7, 12, tzinfo=timezone.utc)
RUN, DUE = date(2024, 5, 7), date(2024, 5, 17)


def ledger_row(campaign, account, status, run_id="20240507_090000"):
    return RUN, DUE, campaign, account, AT, status, run_id, "AUDIENCE"


def response(rows, total=None, fields=("account_id", "campaign_id")):
    body = {"jobComplete": True, "rows": [{"f": [{"v": v} for v in r]} for r in rows]}
    if total is not None:
        body |= {"totalRows": total, "schema": {"fields": [{"name": n, "type": "STRING"} for n in fields]}}
    return json.dumps(body)


@pytest.fixture
def folder(spark, tmp_path):
    data = {
        tb.CALENDAR: [(RUN, "2024-05-17"), (date(2024, 5, 8), "2024-05-17")],
        tb.AUDIENCE: [(a, c, DUE, AT) for a, c in [("a", "2"), ("a", "02"), ("b", "2"), ("a", "3"), ("c", "4"), (None, "2"), ("d", "N/A")]],
        tb.JOB_RESULTS: [(r, c, 1, s, None, AT) for r, c, s in [
            ("20240507_090000", 2, "succeeded "), ("20240507_090000", 3, "FAILED"), ("20240507_090000", 9, "SUCCEEDED"), ("20240509_090000", 1, "FAILED")]],
        tb.LEDGER_HISTORY: [ledger_row(2, "a", " unknown"), ledger_row(2, "a", " unknown"), ledger_row(3, "a", "UNKNOWN"), ledger_row(4, "c", "Succeeded\n"),
                            ledger_row(5, "x", "UNKNOWN"), ledger_row(2, "y", None), ledger_row(2, "z", "UNKNOWN", "20240506_090000")],
        tb.RUN_LOG: [("x", "AUDIENCE", s, None, d, t, None, None, None, None, None) for s, d, t in [
            ("success ", "2024-05-07", "09:00:00"), ("FAILURE", "2024-05-07", "09:00:00"), ("NO_DATA", "2024-05-10", "09:00:00"), ("SUCCESS", "2024-02-30", "09:00:00")]],
        tb.SOURCE_PAGES: [(i, q, n, AT, p) for i, q, n, p in [
            (1, "full", 1, response([["b", " 7"], ["c"]])), (2, "full", 0, response([["a", "101"], ["a", "0101"], ["a", "101", "x"]], "5")), (3, "full", 1, response([["b", " 7"], ["c"]])),
            (4, "short", 0, response([["a", "1"]], "2")), (5, "untold", 0, response([["a", "1"]], "many")), (6, "other", 0, response([["a", "1"]], "1", ("x", "y"))), (7, "broken", 0, "{")]],
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, tb.SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_missing_links_are_delivered_until_they_succeed(spark, folder):
    first = jobs.deliver_missing_links(spark, folder)
    assert first.columns == tb.LEDGER_COLUMNS
    assert sorted((r.run_date, r.campaign_id, r.account_id, r.job_status, r.run_id) for r in first.collect()) == [
        (RUN, 2, "a", "SUCCEEDED", "20240507_090001"), (RUN, 2, "b", "SUCCEEDED", "20240507_090001"), (RUN, 3, "a", "FAILED", "20240507_090001")]
    ledger = jobs._ledger_copy(spark, folder, f"{folder}/again")
    assert jobs.deliver_missing_links(spark, folder, ledger=ledger).count() == 3
    assert [r.campaign_id for r in jobs.deliver_missing_links(spark, folder, ledger=ledger).collect()] == [3]
    assert spark.table(ledger).count() == 7 + 3 + 1


def test_unknown_statuses_get_the_reported_outcome(spark, folder):
    ledger = jobs._ledger_copy(spark, folder, f"{folder}/mend")
    for _ in range(2):
        got = jobs.resolve_unknown_statuses(spark, folder, ledger)
        assert sorted((r.campaign_id, r.account_id, str(r.job_status)) for r in got.collect()) == [
            (2, "a", "SUCCEEDED"), (2, "a", "SUCCEEDED"), (2, "y", "None"), (2, "z", "UNKNOWN"), (3, "a", "FAILED"), (4, "c", "Succeeded\n"), (5, "x", "UNKNOWN")]


def test_runs_are_reconciled(spark, folder):
    assert sorted(tuple(r) for r in jobs.reconcile_runs(spark, folder).collect()) == [
        ("20240506_090000", [], 0, 1, 1, [], "UNREPORTED"), ("20240507_090000", ["FAILURE", "SUCCESS"], 3, 4, 5, [9], "PARTLY_RECORDED"),
        ("20240509_090000", [], 1, 0, 0, [1], "NOT_RECORDED"), ("20240510_090000", ["NO_DATA"], 0, 0, 0, [], "NOT_DELIVERED")]


def test_audience_comes_from_complete_responses(spark, folder):
    got = jobs.audience_from_responses(spark, folder, f"{folder}/out")
    assert sorted(tuple(r) for r in got.collect()) == [("full", "a", 101), ("full", "a", 101), ("full", "b", 7)]
    assert sorted((r.query_id, r.declared_rows, r.received_rows) for r in spark.read.parquet(f"{folder}/out/incomplete").collect()) == [("short", 2, 1), ("untold", None, 1)]
    assert [r.page_id for r in spark.read.parquet(f"{folder}/out/quarantine").collect()] == [7]


def test_unrecorded_links_are_added_once(spark, folder):
    ledger = jobs._ledger_copy(spark, folder, f"{folder}/complete")
    history = sorted(map(repr, spark.table(ledger).collect()))
    got = jobs.complete_ledger(spark, folder, AT, ledger)
    # the first run started at 12:00 UTC, when all audience rows were there
    assert sorted((r.run_date, r.due_date, r.campaign_id, r.account_id, r.job_status, r.run_id) for r in got.collect()) == [(RUN, DUE, 2, "b", "SUCCEEDED", "20240507_090000")]
    after = spark.table(ledger)
    assert after.count() == len(history) + 1 and set(history) <= set(map(repr, after.collect()))
    assert jobs.complete_ledger(spark, folder, AT, ledger).count() == 0


def test_refresh_adds_late_pairs_in_any_number_of_steps(spark, folder):
    later = [AT + timedelta(hours=h) for h in (1, 2)]
    rows = [("a", "2", DUE, later[0]), ("e", "2", DUE, later[0]), (None, "8", DUE, later[1]), ("e", " 2", DUE, later[1]), ("x", "2", date(2024, 6, 1), later[1])]
    spark.createDataFrame(rows, tb.SCHEMAS[tb.AUDIENCE]).write.mode("append").parquet(f"{folder}/{tb.AUDIENCE}.parquet")
    once, steps = f"{folder}/once", f"{folder}/steps"
    calendar, audience = (tb.read_table(spark, folder, t) for t in (tb.CALENDAR, tb.AUDIENCE))
    for root in (once, steps):
        write_snapshots(aud.snapshot_all_run_dates(calendar, audience.where(F.col("loaded_at") <= AT)), root)
    got = jobs.refresh_snapshots(spark, folder, AT, once).collect()
    assert sorted(map(tuple, got)) == [(RUN, DUE, 6, 9, [8]), (date(2024, 5, 8), DUE, 6, 9, [8])]
    seen = audience.where(F.col("loaded_at") <= later[0])
    assert upkeep.refresh_snapshots(calendar, seen, AT, steps, f"{folder}/w1").count() == 2
    assert jobs.refresh_snapshots(spark, folder, later[0], steps).count() == 2
    want = sorted(map(repr, aud.snapshot_all_run_dates(calendar, audience).collect()))
    for root in (once, steps):
        assert sorted(map(repr, upkeep.stored_snapshots(spark, root).select(*aud.SNAPSHOT_COLUMNS).collect())) == want
    assert jobs.refresh_snapshots(spark, folder, later[1], once).count() == 0


def test_accounts_are_erased_everywhere(spark, folder):
    rows = [(RUN, DUE, 1, a, AT, "SUCCEEDED", x, j) for a, x, j in [("007", "r1", "J"), (" 7", "r1", "K"), ("70", "r1", "J"), ("7", "r2", "J"), ("b", "r3", "J")]]
    spark.createDataFrame(rows, tb.LEDGER_SCHEMA).write.mode("overwrite").parquet(f"{folder}/{tb.LEDGER_HISTORY}.parquet")
    ledger = jobs._ledger_copy(spark, folder, f"{folder}/erase")
    snapshots, lists = f"{folder}/kept", f"{folder}/lists"
    audience = jobs.snapshot_all_run_dates(spark, folder, snapshots)
    before = sorted(map(repr, audience.where("account_id is null or account_id not in ('a', 'c')").collect()))
    export_campaigns(audience.where(F.col("run_date") == F.lit(RUN)), lists)
    asked = ["7", "07", "a", "c", "c", " b", " ", None, ""]
    got = {tuple(r) for r in jobs.erase_accounts(spark, folder, asked, ledger, snapshots, lists).collect()}
    assert got == {("7", 3, 0), ("07", 3, 0), ("a", 0, 6), ("c", 0, 2), (" b", 0, 0)}
    assert sorted((r.account_id, r.run_id) for r in spark.table(ledger).collect()) == [("70", "r1"), ("b", "r3")]
    assert sorted(map(repr, upkeep.stored_snapshots(spark, snapshots).select(*audience.columns).collect())) == before
    assert sorted(tuple(r) for r in read_campaign_lists(spark, lists).collect()) == [(2, ""), (2, "b")]
    assert {tuple(r)[1:] for r in jobs.erase_accounts(spark, folder, asked, ledger, snapshots, lists).collect()} == {(0, 0)}
