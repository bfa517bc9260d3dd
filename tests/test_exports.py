"""Snapshots and CSV files: exact bytes, round trips and reconciliation."""

from __future__ import annotations

import glob
import os
from datetime import date

from pyspark.sql import functions as F

from linkforge.sources import exports, snapshot

R = date(2024, 5, 7)
D = date(2024, 5, 17)


def snap(spark, rows):
    return spark.createDataFrame([(R, D, a, c) for a, c in rows], snapshot.SNAPSHOT_SCHEMA)


def test_account_list_bytes(spark, tmp_path):
    # made up for the test: accounts that need quoting, nulls and padding
    df = snap(spark, [("001", 7), (None, 7), ("", 7), ('x"y', 7), ("p,q", 7), (" sp ", 7), ("a\nb", 8)])
    exports.export_campaigns(df, str(tmp_path / "out"))
    lines = []
    for f in glob.glob(str(tmp_path / "out" / "campaign_id=7" / "*.csv")):
        lines += open(f, encoding="utf-8").read().splitlines()
    assert sorted(lines) == sorted(["001", '""', '""', '"x""y"', '"p,q"', " sp "])
    back = exports.read_campaign_lists(spark, str(tmp_path / "out"))
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted([(7, "001"), (7, ""), (7, ""), (7, 'x"y'), (7, "p,q"), (7, " sp "), (8, "a\nb")])


def _edit(path: str, text: str, mode: str) -> None:
    """Change a written file; its checksum sidecar (written by this test's
    own export) no longer matches, so it goes too."""
    with open(path, mode) as f:
        f.write(text)
    crc = os.path.join(os.path.dirname(path), "." + os.path.basename(path) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_reconcile_moved_row(spark, tmp_path):
    df = snap(spark, [("1", 7), ("2", 7), ("3", 8)])
    exports.export_campaigns(df, str(tmp_path / "out"))
    src = glob.glob(str(tmp_path / "out" / "campaign_id=7" / "*.csv"))[0]
    lines = open(src).read().splitlines()
    _edit(src, lines[0] + "\n", "w")
    dst = glob.glob(str(tmp_path / "out" / "campaign_id=8" / "*.csv"))[0]
    _edit(dst, lines[1] + "\n", "a")
    report = exports.reconcile(df, exports.read_campaign_lists(spark, str(tmp_path / "out")))
    rows = {r.campaign_id: (r.expected, r.exported, r.matches) for r in report.collect()}
    assert rows == {7: (2, 1, False), 8: (1, 2, False), None: (3, 3, True)}
    assert exports.warn_mismatches(report) == 2


def test_report_round_trip(spark, tmp_path):
    # made up for the test: a multi-line log with commas and quotes, and an empty one
    results = spark.createDataFrame(
        [(1, "SUCCEEDED", 'line 1, "quoted"\nline 2'), (2, "FAILED", "")], "campaign_id bigint, status string, log string")
    exports.write_report(results, str(tmp_path / "rep"))
    files = glob.glob(str(tmp_path / "rep" / "*.csv"))
    assert len(files) == 1 and open(files[0]).readline().strip() == "campaign_id,status,log"
    back = sorted(tuple(r) for r in exports.read_report(spark, str(tmp_path / "rep")).collect())
    assert back == [(1, "SUCCEEDED", 'line 1, "quoted"\nline 2'), (2, "FAILED", None)]


def test_snapshot_replaces_only_its_date(spark, tmp_path):
    root = str(tmp_path / "snap")
    other = date(2024, 5, 6)
    snapshot.write_snapshot(snap(spark, [("1", 7)]).withColumn("run_date", F.lit(other)), root, other)
    snapshot.write_snapshot(snap(spark, [("001", 7), (None, 8), ("", 8)]), root, R)
    snapshot.write_snapshot(snap(spark, [("001", 7), (None, 8), ("", 8)]), root, R)
    got = sorted(map(tuple, snapshot.read_snapshot(spark, root, R).collect()), key=repr)
    assert got == sorted([(R, D, "001", 7), (R, D, None, 8), (R, D, "", 8)], key=repr)
    assert snapshot.read_snapshot(spark, root, other).count() == 1
    missing = snapshot.read_snapshot(spark, root, date(1999, 1, 1))
    assert missing.count() == 0 and missing.schema.simpleString() == snapshot.SNAPSHOT_SCHEMA.simpleString()


def test_empty_snapshot_is_typed(spark, tmp_path):
    root = str(tmp_path / "snap")
    snapshot.write_snapshot(spark.createDataFrame([], snapshot.SNAPSHOT_SCHEMA), root, R)
    back = snapshot.read_snapshot(spark, root, R)
    assert back.count() == 0 and back.schema.simpleString() == snapshot.SNAPSHOT_SCHEMA.simpleString()
