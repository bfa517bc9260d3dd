"""The whole job: summaries, side effects and the replay / resume laws."""

from __future__ import annotations

import glob
import sys
import uuid
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from compared_tables import data_dir
from linkforge import jobs
from linkforge.functions.stamps import instant_for_run_id
from linkforge.operators.delivery import RecordedRunner
from linkforge.plans import pipeline as pl
from linkforge.plans.backfill import backfill, backfill_each
from linkforge.plans.run import RunContext
from linkforge.sources import ledger_store, metrics_store
from linkforge.sources.tables import SCHEMAS

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def always_ok(campaign_id, accounts, run_id):
    return "SUCCEEDED", f"{len(accounts)} accounts"


def context(tmp_path, run_date, instant, seed=None, spark=None):
    ctx = RunContext(run_date=run_date, instant=instant, root=str(tmp_path / uuid.uuid4().hex),
                     ledger=f"audit_test.l_{uuid.uuid4().hex[:10]}")
    if seed is not None:
        name = ledger_store.ensure(spark, *ctx.ledger.split("."), ctx.ledger_path)
        ledger_store.import_rows(spark, name, seed)
    return ctx


@pytest.fixture(scope="module")
def tables(spark):
    d = data_dir("sf0.01")
    x = jobs.default_run_id(jobs._results(spark, d))
    return {
        "dir": d, "x": x, "r": jobs.run_date_of(x), "t": instant_for_run_id(x),
        "calendar": jobs._calendar(spark, d), "audience": jobs._audience(spark, d),
        "results": jobs._results(spark, d), "history": jobs._ledger_history(spark, d),
    }


def test_link_campaigns_end_to_end(spark, tables, tmp_path):
    ctx = context(tmp_path, tables["r"], tables["t"], tables["history"], spark)
    handler = RecordedRunner(tables["results"], tables["x"])
    s = pl.link_campaigns(spark, tables["calendar"], tables["audience"], tables["r"], handler, ctx).first()
    assert (s.status, s.code, s.destination) == ("SUCCESS", 0, ctx.ledger)
    assert s.campaigns_ok + s.campaigns_failed == s.campaigns_total > 0
    snap = jobs.cleaned_audience(spark, tables["dir"], tables["r"])
    assert s.audience_rows == snap.count()
    ledger = ledger_store.read(spark, ctx.ledger)
    assert s.rows_persisted == snap.where(F.col("account_id").isNotNull()).count()
    assert ledger.where(F.col("run_id") != tables["x"]).count() == tables["history"].where(
        F.col("run_id") != tables["x"]).count()
    assert metrics_store.read(spark, ctx.metrics_path).first().status == "SUCCESS"
    assert glob.glob(ctx.report_path() + "/*.csv")
    rejects = pl.read_by_run(spark, f"{ctx.root}/rejects", tables["x"])
    assert rejects.count() == snap.where(F.col("account_id").isNull()).count()


def test_replay_equals_full_run(spark, tables, tmp_path):
    ctx = context(tmp_path, tables["r"], tables["t"])
    handler = RecordedRunner(tables["results"], tables["x"])
    pl.link_campaigns(spark, tables["calendar"], tables["audience"], tables["r"], handler, ctx)
    full = sorted(map(tuple, ledger_store.read(spark, ctx.ledger).collect()), key=repr)
    replay_ctx = replace(ctx, ledger=f"audit_test.l_{uuid.uuid4().hex[:10]}")
    s = pl.replay_run(spark, None, tables["r"], handler, replay_ctx).first()
    assert s.code == 0
    replayed = sorted(map(tuple, ledger_store.read(spark, replay_ctx.ledger).collect()), key=repr)
    assert replayed == full


def test_replay_without_snapshot_is_no_data(spark, tables, tmp_path):
    ctx = context(tmp_path, tables["r"], tables["t"])
    s = pl.replay_run(spark, None, tables["r"], always_ok, ctx).first()
    assert (s.status, s.code) == ("NO_DATA", 2)
    assert not spark.catalog.tableExists(ctx.ledger)


def test_invalid_run_date_fails_before_writing(spark, tables, tmp_path):
    ctx = context(tmp_path, None, tables["t"])
    s = pl.link_campaigns(spark, tables["calendar"], tables["audience"], "2024-02-30", always_ok, ctx).first()
    assert (s.status, s.code) == ("FAILURE", 1)
    assert not glob.glob(ctx.snapshot_root + "/*")
    assert metrics_store.read(spark, ctx.metrics_path).first().status == "FAILURE"


def test_all_invalid_campaigns_is_no_data(spark, tmp_path):
    r = date(2024, 5, 7)
    # made up for the test: a calendar row and an audience whose ids are all invalid
    calendar = spark.createDataFrame([(r, "2024-05-17")], SCHEMAS["due_calendar"])
    loaded = datetime(2024, 5, 1, tzinfo=timezone.utc)
    audience = spark.createDataFrame([("1", "N/A", date(2024, 5, 17), loaded), ("2", "7.0", date(2024, 5, 17), loaded)],
                                     SCHEMAS["installment_audience"])
    ctx = context(tmp_path, r, datetime(2024, 5, 7, 8, tzinfo=timezone.utc))
    s = pl.link_campaigns(spark, calendar, audience, r, always_ok, ctx).first()
    assert (s.status, s.code, s.audience_rows, s.due_date) == ("NO_DATA", 2, 0, date(2024, 5, 17))
    assert not spark.catalog.tableExists(ctx.ledger)


def test_backfill_and_resume(spark, tables, tmp_path):
    last = tables["r"]
    first = last - timedelta(days=2)
    base = tables["t"] - timedelta(days=2)
    ctx = context(tmp_path, first, base, tables["history"], spark)
    out = backfill(spark, tables["calendar"], tables["audience"], tables["results"], first, last, base, ctx,
                   chunk_days=2)
    rows = {r.run_date: r for r in out.collect()}
    assert set(rows) == {first, first + timedelta(days=1), last}
    assert rows[last].run_id == tables["x"]
    assert len({r.run_id for r in rows.values()}) == 3
    ledger = ledger_store.read(spark, ctx.ledger)
    for r in rows.values():
        assert ledger.where(F.col("run_id") == r.run_id).count() == r.rows_persisted
    assert metrics_store.read(spark, ctx.metrics_path).count() == 3
    serial_ctx = context(tmp_path, first, base, tables["history"], spark)
    serial = backfill_each(spark, tables["calendar"], tables["audience"], tables["results"], first, last, base, serial_ctx)
    assert sorted(tuple(r)[:-3] + tuple(r)[-2:] for r in serial.collect()) == sorted(
        tuple(r)[:-3] + tuple(r)[-2:] for r in out.collect())
    assert sorted(map(tuple, ledger_store.read(spark, serial_ctx.ledger).collect()), key=repr) == sorted(
        map(tuple, ledger.collect()), key=repr)
    # a restart of the last run leaves the ledger as it is
    before = sorted(map(tuple, ledger.collect()), key=repr)
    run_ctx = replace(ctx, run_date=last, instant=tables["t"], run_id_override=None)
    pl.link_campaigns(spark, tables["calendar"], tables["audience"], last,
                      RecordedRunner(tables["results"], tables["x"]), run_ctx)
    assert sorted(map(tuple, ledger_store.read(spark, ctx.ledger).collect()), key=repr) == before


def test_invalid_run_date_and_missing_snapshot(spark, tmp_path):
    folder = data_dir("sf0.001")
    failed = jobs.link_campaigns(spark, folder, run_date="2024-02-30").first()
    assert (failed.status, failed.code) == ("FAILURE", 1)
    assert jobs.replay_run(spark, folder, snapshot_root=str(tmp_path / "none")).count() == 0
    assert jobs.replay_run(spark, folder, run_date="2024-02-30").count() == 0


def test_replay_of_an_invalid_run_date_fails(spark, tables, tmp_path):
    ctx = context(tmp_path, None, tables["t"])
    s = pl.replay_run(spark, None, "2024-02-30", always_ok, ctx).first()
    assert (s.status, s.code) == ("FAILURE", 1)
    assert metrics_store.read(spark, ctx.metrics_path).first().status == "FAILURE"


def test_rerun_ignores_results_of_campaigns_that_left(spark, tmp_path):
    r, due, at = date(2024, 5, 7), date(2024, 5, 17), datetime(2024, 5, 7, 8, tzinfo=timezone.utc)
    # made up for the test: campaign 2 is gone when the run is repeated
    calendar = spark.createDataFrame([(r, "2024-05-17")], SCHEMAS["due_calendar"])
    audience = spark.createDataFrame([("a", c, due, at) for c in "123"], SCHEMAS["installment_audience"])
    ctx = context(tmp_path, r, at)
    for rows, n in ((audience, 3), (audience.where("campaign_id_raw <> 2"), 2)):
        s = pl.link_campaigns(spark, calendar, rows, r, always_ok, ctx).first()
        assert (s.campaigns_total, s.campaigns_ok, s.campaigns_failed, s.rows_persisted) == (n, n, 0, n)
    s = backfill(spark, calendar, audience.where("campaign_id_raw = 3"), None, r, r, at, ctx, handler=always_ok).first()
    assert (s.campaigns_total, s.campaigns_ok, s.campaigns_failed) == (1, 1, 0)
