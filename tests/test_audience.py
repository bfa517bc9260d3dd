"""Audience operators on small made-up tables and laws on the stored data."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from compared_tables import data_dir
from linkforge import jobs
from linkforge.operators import audience as aud
from linkforge.operators import calendar as cal
from linkforge.sources.tables import SCHEMAS

R = date(2024, 5, 7)
LOADED = datetime(2024, 5, 1, tzinfo=timezone.utc)


def calendar(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["due_calendar"])


def audience(spark, rows):
    return spark.createDataFrame([(a, c, d, LOADED) for a, c, d in rows], SCHEMAS["installment_audience"])


def test_earliest_valid_candidate_wins(spark):
    # made up for the test: two candidates, one padded, plus an invalid one
    c = calendar(spark, [(R, " 2024-05-20 "), (R, "2024-5-17"), (R, "2024-02-30"), (R, None)])
    assert cal.resolve_due_date(c, R) == (date(2024, 5, 17), 4)


def test_null_or_invalid_due_date_means_no_rows(spark):
    c = calendar(spark, [(R, None), (R, "TBD")])
    a = audience(spark, [("1", "7", date(2024, 5, 17))])
    assert aud.cleaned_audience(c, a, R).count() == 0
    assert aud.audience_for_run_date(c, a, date(1990, 1, 1)).count() == 0


def test_repeated_calendar_rows_never_multiply(spark):
    c = calendar(spark, [(R, "2024-05-17"), (R, "2024-05-17"), (R, "2024-05-17 ")])
    a = audience(spark, [("1", "7", date(2024, 5, 17)), ("1", "7", date(2024, 5, 17))])
    assert aud.audience_for_run_date(c, a, R).count() == 2


def test_two_spellings_give_two_equal_rows(spark):
    c = calendar(spark, [(R, "2024-05-17")])
    a = audience(spark, [("A", "7", date(2024, 5, 17)), ("A", "7", date(2024, 5, 17)), ("A", "007", date(2024, 5, 17)),
                         (None, "7", date(2024, 5, 17)), ("B", "N/A", date(2024, 5, 17))])
    rows = sorted(tuple(r) for r in aud.cleaned_audience(c, a, R).select("account_id", "campaign_id").collect()
                  if r[0] is not None)
    assert rows == [("A", 7), ("A", 7)]
    assert aud.cleaned_audience(c, a, R).where(F.col("account_id").isNull()).count() == 1
    canon = aud.cleaned_audience(c, a, R, canonical=True)
    assert canon.where(F.col("account_id") == "A").count() == 1
    assert aud.campaign_sizes(aud.cleaned_audience(c, a, R)).collect()[0]["n_rows"] == 3


def test_overlap_pairs_match_brute_force(spark):
    d = date(2024, 5, 17)
    c = calendar(spark, [(R, "2024-05-17"), (date(2024, 5, 8), "2024-05-17")])
    # made up for the test: accounts in overlapping campaigns, one null account
    a = audience(spark, [("a", "1", d), ("a", "2", d), ("a", "3", d), ("b", "1", d), ("b", "2", d),
                         ("c", "3", d), ("c", "03", d), (None, "1", d), (None, "2", d)])
    snap = aud.snapshot_all_run_dates(c, a)
    got = sorted(tuple(r) for r in aud.campaign_overlap_pairs(snap).collect())
    rows = [(r.run_date, r.account_id, r.campaign_id) for r in snap.distinct().collect() if r.account_id]
    brute = {}
    for r1, a1, c1 in rows:
        for r2, a2, c2 in rows:
            if r1 == r2 and a1 == a2 and c1 < c2:
                brute[(r1, c1, c2)] = brute.get((r1, c1, c2), 0) + 1
    assert got == sorted((k[0], k[1], k[2], v) for k, v in brute.items())


def test_approx_distinct_accounts_error_bound(spark):
    folder = data_dir("sf0.01")
    got = {r.campaign_id: (r.rows, r.accounts) for r in jobs.approx_distinct_accounts(spark, folder).collect()}
    valid = aud.campaign_id_clean(jobs._audience(spark, folder)).where(F.col("account_id").isNotNull())
    exact = {r.campaign_id: (r.rows, r.accounts) for r in valid.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("account_id").alias("accounts")).collect()}
    assert got.keys() == exact.keys()
    for k, (rows, n) in exact.items():
        assert got[k][0] == rows
        if n <= 1000:
            assert got[k][1] == n
        else:
            assert abs(got[k][1] - n) <= 0.05 * n


def test_heavy_campaigns_threshold(spark):
    folder = data_dir("sf0.01")
    got = {r.campaign_id: r.est_rows for r in jobs.approx_heavy_campaigns(spark, folder).collect()}
    valid = aud.campaign_id_clean(jobs._audience(spark, folder))
    counts = {r.campaign_id: r["count"] for r in valid.groupBy("campaign_id").count().collect()}
    n = sum(counts.values())
    for cid, c in counts.items():
        if c >= 0.01 * n:
            assert abs(got[cid] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert cid not in got


def test_sizes_for_all_dates_equal_single_date(spark):
    folder = data_dir("sf0.001")
    all_dates = jobs.campaign_sizes_all_run_dates(spark, folder)
    r = jobs.default_run_date(jobs._calendar(spark, folder))
    single = sorted(tuple(x) for x in jobs.campaign_sizes(spark, folder, r).collect())
    from_all = sorted((x.campaign_id, x.n_rows) for x in all_dates.where(F.col("run_date") == F.lit(r)).collect())
    assert single == from_all


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_as_of_laws(spark, folder):
    d = data_dir(folder)
    r = jobs.default_run_date(jobs._calendar(spark, d))
    full = sorted(map(tuple, jobs.cleaned_audience(spark, d, r).collect()), key=repr)
    late = sorted(map(tuple, jobs.audience_as_of(spark, d, r, datetime(2100, 1, 1, tzinfo=timezone.utc)).collect()), key=repr)
    early = jobs.audience_as_of(spark, d, r, datetime(2000, 1, 1, tzinfo=timezone.utc)).count()
    assert late == full
    assert early <= len(full)


def test_late_pairs_are_found_without_a_table_of_all_pairs(spark):
    run, due = date(2024, 5, 7), date(2024, 5, 17)
    early, late = (datetime(2024, 5, day, 12, tzinfo=timezone.utc) for day in (7, 9))
    rows = [("a", "1", due, early), ("a", "1", due, late), (None, "1", due, early), (None, "1", due, late), ("b", None, due, late), ("b", None, due, late), ("c", "1", due, late)]
    loaded = spark.createDataFrame(rows, SCHEMAS["installment_audience"])
    got = aud.late_rows_audit(calendar(spark, [(run, "2024-05-17"), (date(2024, 5, 10), "2024-05-17")]), loaded)
    assert sorted(tuple(r)[:5] for r in got.collect()) == [(run, due, 7, 5, 2), (date(2024, 5, 10), due, 7, 0, 0)]
    assert "LeftAnti" in got._jdf.queryExecution().optimizedPlan().toString()
