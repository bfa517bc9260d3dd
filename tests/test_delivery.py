"""Delivery through handlers: retries, failures, isolation and storing once."""

from __future__ import annotations

import os
import sys
from datetime import date

import pytest
from pyspark import cloudpickle

from compared_tables import data_dir, duck
from linkforge import jobs
from linkforge.operators import delivery as dlv
from linkforge.sources import results_store
from linkforge.sources.snapshot import SNAPSHOT_SCHEMA

# The handlers below run in Python workers, which cannot import test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Scripted:
    """Answers per campaign, one per call; an exception is raised as is."""

    def __init__(self, answers):
        self.answers = answers
        self.calls = {}

    def __call__(self, campaign_id, accounts, run_id):
        k = self.calls.get(campaign_id, 0)
        self.calls[campaign_id] = k + 1
        answer = self.answers[campaign_id][min(k, len(self.answers[campaign_id]) - 1)]
        if isinstance(answer, Exception):
            raise answer
        return answer


def cleaned(spark, rows):
    return spark.createDataFrame([(date(2024, 5, 7), date(2024, 5, 17), a, c) for a, c in rows], SNAPSHOT_SCHEMA)


def test_retry_rule(spark):
    handler = Scripted({
        1: [("FAILED", "try 1"), (" succeeded\n", "ok on 2")],
        2: [("FAILED", "a"), ("TIMEDOUT", "b"), ("FAILED", "c"), ("SUCCEEDED", "too late")],
        3: [RuntimeError("runner unreachable")],
        4: [("NOT SUCCEEDED", None)] * 3,
    })
    df = cleaned(spark, [("a", 1), ("b", 1), ("c", 2), (None, 3), ("d", 4)])
    got = {r.campaign_id: (r.status, r.log) for r in dlv.deliver(df, handler, "20240507_050000").collect()}
    assert got == {1: ("SUCCEEDED", "ok on 2"), 2: ("FAILED", "c"), 3: ("FAILED", ""), 4: ("FAILED", "")}


def test_handler_gets_whole_list(spark, tmp_path):
    seen = str(tmp_path)

    def record(campaign_id, accounts, run_id):
        with open(os.path.join(seen, f"{campaign_id}"), "a") as f:
            f.write(f"{len(accounts)}\n")
        return "SUCCEEDED", str(len(accounts))

    df = cleaned(spark, [(str(i), 1 + i % 3) for i in range(300)] + [(None, 1)])
    got = {r.campaign_id: r.log for r in dlv.deliver(df, record, "x", parallelism=2).collect()}
    assert got == {1: "101", 2: "100", 3: "100"}


def test_results_stored_once(spark, tmp_path):
    marker = str(tmp_path / "calls")

    def counting(campaign_id, accounts, run_id):
        with open(marker, "a") as f:
            f.write("x")
        return "SUCCEEDED", ""

    df = cleaned(spark, [("a", 1), ("b", 2)])
    root = str(tmp_path / "results")
    first = results_store.deliver_once(spark, root, "r1", df, lambda todo: dlv.deliver(todo, counting, "r1"))
    first.count(), first.collect()
    again = results_store.deliver_once(spark, root, "r1", df, lambda todo: dlv.deliver(todo, counting, "r1"))
    assert sorted(map(tuple, again.collect())) == [(1, "SUCCEEDED", ""), (2, "SUCCEEDED", "")]
    assert len(open(marker).read()) == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_equals_recorded_outcomes(spark, folder):
    d = data_dir(folder)
    got = sorted(map(tuple, jobs.campaign_deliver(spark, d).collect()))
    x = jobs.default_run_id(jobs._results(spark, d))
    outcomes = {(r.campaign_id): (r.status, r.log) for r in jobs.retry_outcomes(spark, d).collect() if r.run_id == x}
    campaigns = {r.campaign_id for r in jobs.cleaned_audience(spark, d, jobs.run_date_of(x)).collect()}
    assert got == sorted((c, *outcomes.get(c, ("FAILED", ""))) for c in campaigns)


def test_retry_outcomes_other_limits(spark):
    d = data_dir("sf0.01")
    one = {(r.run_id, r.campaign_id): r for r in jobs.retry_outcomes(spark, d, max_attempts=1).collect()}
    assert all(r.attempts_used == 1 for r in one.values())
    con = duck(d)
    n = con.execute("SELECT count(DISTINCT (run_id, campaign_id)) FROM job_results").fetchone()[0]
    assert len(one) == n


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_run_duration_quantiles_rank_bound(spark, folder):
    import math
    from datetime import timezone as tz
    from zoneinfo import ZoneInfo

    d = data_dir(folder)
    got = {(r.code, r.month): r for r in jobs.run_duration_quantiles(spark, d).collect()}
    parsed = jobs.rl.run_log_parse(jobs._run_log(spark, d).distinct()).where(
        "elapsed_seconds IS NOT NULL AND code IS NOT NULL AND started_at IS NOT NULL").collect()
    groups = {}
    for r in parsed:
        local = r.started_at.astimezone(tz.utc).astimezone(ZoneInfo("America/Sao_Paulo"))
        groups.setdefault((r.code, local.date().replace(day=1)), []).append(r.elapsed_seconds)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert (row.runs, row.max_seconds) == (n, values[-1])
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= slack
