"""Streams reach the batch result whatever the file order, batching and
restarts."""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from compared_tables import data_dir, duck, rows_of, sql_rows
from linkforge.sources import tables as tb
from linkforge.sources.pages import decode_result_pages
from linkforge.streaming import queries as sq

SQL_DIR = __import__("linkforge").__file__.rsplit("/", 1)[0] + "/streaming"


def split_into_files(spark, df, folder, parts, seed=7):
    """Write ``df`` as ``parts`` parquet files in shuffled order (the
    stream's input for the test)."""
    chunks = df.withColumn("_p", F.floor(F.rand(seed) * parts)).cache()
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    for i, p in enumerate(order):
        chunks.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)
    chunks.unpersist()


def stream_of(spark, folder, name):
    return spark.readStream.schema(tb.SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def expected_sql(name):
    return open(f"{SQL_DIR}/{name}.sql").read()


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_audience_sizes_with_restart(spark, small, tmp_path):
    audience = tb.read_table(spark, small, tb.AUDIENCE)
    src, root = str(tmp_path / "src"), str(tmp_path / "state")
    first, rest = audience.randomSplit([0.5, 0.5], seed=3)
    split_into_files(spark, first, src, 3)
    sq.run_audience_stream_sizes(stream_of(spark, src, tb.AUDIENCE), root)
    split_into_files(spark, rest, src, 2, seed=9)
    split_into_files(spark, first.limit(50), src, 1, seed=11)
    got = rows_of(sq.run_audience_stream_sizes(stream_of(spark, src, tb.AUDIENCE), root))
    assert got == sql_rows(duck(small), expected_sql("audience_stream_sizes"))


def test_ledger_dedup_stream(spark, small, tmp_path):
    ledger = tb.read_table(spark, small, tb.LEDGER_HISTORY)
    src = str(tmp_path / "src")
    split_into_files(spark, ledger.union(ledger.limit(100)), src, 4)
    got = rows_of(sq.run_ledger_stream_dedup(stream_of(spark, src, tb.LEDGER_HISTORY), str(tmp_path / "s")))
    assert got == sql_rows(duck(small), expected_sql("ledger_stream_dedup"))


def test_outcome_files_follow_months_not_runs(spark, tmp_path):
    src, root, at = str(tmp_path / "src"), tmp_path / "s", datetime(2024, 5, 7, tzinfo=timezone.utc)
    runs = [f"2024{month:02d}{day:02d}_050000" for month in (5, 6) for day in range(1, 21)]
    for attempt, status in ((2, "SUCCEEDED"), (1, "FAILED")):
        reports = spark.createDataFrame([(r, 1, attempt, status, None, at) for r in runs], tb.SCHEMAS[tb.JOB_RESULTS])
        reports.coalesce(1).write.mode("append").parquet(src)
    got = sq.run_outcome_stream_upsert(stream_of(spark, src, tb.JOB_RESULTS), str(root))
    assert sorted(map(tuple, got.collect())) == [(r, 1, "SUCCEEDED", "", 2) for r in runs]
    assert len([p for p in (root / "outcomes").iterdir() if p.is_dir()]) == 2


def test_ontime_stream_and_late_output(spark, small, tmp_path):
    audience = tb.read_table(spark, small, tb.AUDIENCE)
    src, root = str(tmp_path / "src"), str(tmp_path / "s")
    split_into_files(spark, audience, src, 3)
    got = rows_of(sq.run_ontime_audience_stream(stream_of(spark, src, tb.AUDIENCE), root))
    assert got == sql_rows(duck(small), expected_sql("ontime_audience_stream"))
    late = spark.read.parquet(f"{root}/late")
    assert late.count() == sum(r[2] for r in got) + audience.where(F.col("due_date").isNull()).count()


def test_first_schema_arrives_last(spark, tmp_path):
    src, at = str(tmp_path / "src"), datetime(2024, 5, 7, tzinfo=timezone.utc)

    def body(names):
        schema = {"schema": {"fields": [{"name": n, "type": "STRING"} for n in names]}} if names else {}
        return json.dumps({"jobComplete": True, "rows": [{"f": [{"v": "a"}, {"v": "1"}]}]} | schema)

    audience, other = ("account_id", "campaign_id"), ("x", "y")
    # made up for the test: two queries whose pages disagree about the schema
    arriving = [(1, "p", 2, None), (2, "p", 1, other), (3, "q", 1, audience), (4, "q", 3, None), (5, "p", 0, audience), (6, "q", 0, other), (7, "p", 4, None)]
    for page_id, query, number, names in arriving:
        page = spark.createDataFrame([(page_id, query, number, at, body(names))], tb.SCHEMAS[tb.SOURCE_PAGES])
        page.coalesce(1).write.mode("append").parquet(src)
        got = sq.run_pages_stream_decode(stream_of(spark, src, tb.SOURCE_PAGES), str(tmp_path / "s"))
    assert rows_of(got) == rows_of(decode_result_pages(spark.read.schema(tb.SCHEMAS[tb.SOURCE_PAGES]).parquet(src)))
    assert sorted(r.page_id for r in got.collect()) == [1, 2, 5, 7]
