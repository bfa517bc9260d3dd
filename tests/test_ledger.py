"""Ledger rows: status lookup, validation, the table and its writes."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from linkforge.operators import ledger as led
from linkforge.sources import ledger_store
from linkforge.sources.snapshot import SNAPSHOT_SCHEMA
from linkforge.sources.tables import LEDGER_SCHEMA

R, D = date(2024, 5, 7), date(2024, 5, 17)
T = datetime(2024, 5, 7, 8, 0, 0, 900000, tzinfo=timezone.utc)


def cleaned(spark, rows):
    return spark.createDataFrame([(R, D, a, c) for a, c in rows], SNAPSHOT_SCHEMA)


def results(spark, rows):
    return spark.createDataFrame(rows, "campaign_id bigint, status string, log string")


def test_status_lookup_keeps_rows(spark):
    df = cleaned(spark, [("a", 1), ("a", 1), (None, 2), ("b", 3)])
    res = results(spark, [(1, "SUCCEEDED", ""), (2, "FAILED", "x")])
    got = sorted((r.campaign_id, r.job_status) for r in led.status_lookup(df, res).collect())
    assert got == [(1, "SUCCEEDED"), (1, "SUCCEEDED"), (2, "FAILED"), (3, "UNKNOWN")]


def test_status_lookup_rejects_repeated_campaign(spark):
    df = cleaned(spark, [("a", 1)])
    with pytest.raises(led.DuplicateResultError):
        led.status_lookup(df, results(spark, [(1, "SUCCEEDED", ""), (1, "FAILED", "")]))


def test_projection_and_validation(spark):
    df = cleaned(spark, [("a", 1), (None, 1), ("", 2)])
    res = results(spark, [(1, None, "")])
    v = led.ledger_validate(led.ledger_projection(df, res, "20240507_050000", T, "AUDIENCE"))
    rows = sorted(((r.account_id, r.job_status, r.reject_reason) for r in v.collect()), key=repr)
    assert rows == sorted([("a", None, None), (None, None, "account_id"), ("", "UNKNOWN", None)], key=repr)
    assert {r.collected_at for r in v.collect()} == {datetime(2024, 5, 7, 8, 0, 0, tzinfo=timezone.utc).astimezone().replace(tzinfo=None)}
    acc = led.write_accounting(v).first()
    assert tuple(acc) == (3, 2, 1)
    assert led.accepted(v).count() + led.rejected(v).count() == v.count()


def _rows(spark, run_id, n, job="AUDIENCE"):
    return spark.createDataFrame(
        [(R, D, 1, f"acc{i}", T.replace(microsecond=0), "SUCCEEDED", run_id, job) for i in range(n)], LEDGER_SCHEMA)


def test_ledger_ensure_and_append(spark, tmp_path):
    name = ledger_store.ensure(spark, "audit_t", "ledger_a", str(tmp_path / "l"))
    ledger_store.ensure(spark, "audit_t", "ledger_a", str(tmp_path / "l"))
    cols = [(r.position, r.column_name, r.data_type) for r in ledger_store.describe(spark, name).collect()]
    assert [c[1] for c in cols] == [f.name for f in LEDGER_SCHEMA.fields]
    ledger_store.import_rows(spark, name, _rows(spark, "old", 3).union(_rows(spark, "old", 1)).union(_rows(spark, "x", 2, "OTHER")))
    ledger_store.append_run(spark, name, _rows(spark, "x", 5), "x")
    ledger_store.append_run(spark, name, _rows(spark, "x", 5), "x")
    ledger = ledger_store.read(spark, name)
    assert ledger.where(F.col("run_id") == "x").count() == 5
    assert ledger.where(F.col("run_id") == "old").count() == 4
    ledger_store.append_run(spark, name, _rows(spark, "y", 2), "y")
    assert ledger_store.read(spark, name).count() == 11
