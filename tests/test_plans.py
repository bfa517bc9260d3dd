"""Physical plans: filters reach the scan, small sides are broadcast and no
Python runs outside delivery."""

from __future__ import annotations

from compared_tables import data_dir
from linkforge import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_due_date_filter_reaches_the_scan(spark):
    df = jobs.campaign_sizes(spark, data_dir("sf0.01"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(due_date), EqualTo(due_date," in text
    assert "loaded_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_calendar_map_is_broadcast(spark):
    df = jobs.campaign_sizes_all_run_dates(spark, data_dir("sf0.01"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_no_python_outside_delivery(spark):
    folder = data_dir("sf0.01")
    for name in ["campaign_sizes", "snapshot_all_run_dates_rows", "retry_outcomes", "ledger_latest_status",
                 "load_source_extract", "run_log_parse", "campaign_overlap_pairs"]:
        text = plan_text(getattr(jobs, name)(spark, folder))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_partitioned_audience_is_pruned(spark, tmp_path):
    """With the audience stored partitioned by due date, a single run date
    reads only its due date's folder."""
    from linkforge.sources import tables as tb

    folder = tmp_path / "data"
    src = data_dir("sf0.001")
    tb.read_table(spark, src, tb.CALENDAR).write.parquet(str(folder / "due_calendar.parquet"))
    tb.read_table(spark, src, tb.AUDIENCE).write.partitionBy("due_date").parquet(str(folder / "installment_audience.parquet"))
    df = jobs.campaign_sizes(spark, str(folder))
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(due_date" in text and "(due_date" in text.split("PartitionFilters")[1][:200]
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, jobs.campaign_sizes(spark, src).collect()))
