"""Keeping stored audiences and ledgers up to date: late rows and erasure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkforge.functions.stamps import instant_literal
from linkforge.functions.text import strip_ws
from linkforge.operators.ledger import account_match_key
from linkforge.operators.repairs import new_pairs
from linkforge.operators.sizing import spread
from linkforge.sources import exports, ledger_store, snapshot
from linkforge.sources.tables import LEDGER_SCHEMA


def stored_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(snapshot.SNAPSHOT_SCHEMA).parquet(root)


def refresh_snapshots(calendar: DataFrame, audience: DataFrame, since: datetime, root: str, work: str) -> DataFrame:
    """Add the pairs first loaded after ``since`` to the snapshots under ``root``.

    Returns ``run_date, due_date, rows_before, rows_after, new_campaigns`` for the
    run dates that gained rows; only their snapshots are replaced. New rows and
    finished snapshots are kept in the new folder ``work``, from which a stopped
    refresh can be completed.
    """
    spark = calendar.sparkSession
    new_pairs(calendar, audience, instant_literal(since)).write.parquet(f"{work}/gained")
    gained = spark.read.schema(snapshot.SNAPSHOT_SCHEMA).parquet(f"{work}/gained")
    touched = gained.select("run_date").distinct()
    before = stored_snapshots(spark, root).join(touched, "run_date", "left_semi")
    before.unionByName(gained).write.parquet(f"{work}/refreshed")

    keys = ["run_date", "due_date", "campaign_id"]
    counts = before.withColumn("old", F.lit(1)).unionByName(gained.withColumn("old", F.lit(0))).groupBy(*keys).agg(
        F.sum("old").alias("before"), F.count(F.lit(1)).alias("after")
    )
    report = counts.groupBy("run_date", "due_date").agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"),
        F.array_sort(F.collect_list(F.when(F.col("before") == 0, F.col("campaign_id")))).alias("new_campaigns"),
    )
    report.write.parquet(f"{work}/report")
    refreshed = spark.read.schema(snapshot.SNAPSHOT_SCHEMA).parquet(f"{work}/refreshed")
    (
        spread(refreshed, ["run_date"], ["account_id", "campaign_id"]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(root)
    )
    return spark.read.schema(report.schema).parquet(f"{work}/report")


def _split(rows: DataFrame, keys: DataFrame, parts: list[str], work: str) -> tuple[DataFrame, DataFrame, list]:
    """Rows to erase, the rows that stay in their partitions, and partitions left without rows."""
    spark = rows.sparkSession
    keyed = rows.withColumn("match_key", account_match_key("account_id"))
    keyed.join(keys.select("match_key").distinct(), "match_key", "left_semi").write.parquet(f"{work}/erased")
    erased = spark.read.schema(keyed.schema).parquet(f"{work}/erased")
    touched = erased.select(*parts).distinct()
    kept = keyed.join(touched, parts, "left_semi").join(keys, "match_key", "left_anti")
    kept.select(*rows.columns).write.parquet(f"{work}/kept")
    kept = spark.read.schema(rows.schema).parquet(f"{work}/kept")
    return erased, kept, touched.join(kept.select(*parts).distinct(), parts, "left_anti").collect()


def erase_accounts(spark: SparkSession, requested: DataFrame, ledger: str, snapshots: str, work: str, lists: str | None = None) -> DataFrame:
    """Erase accounts from a ledger, the snapshots under a folder and exported account lists.

    ``requested(requested_id)`` are accounts as given; null and blank ones are
    ignored. Accounts match when both are digits, equal apart from white space
    around them and leading zeros, or when their texts are equal. Returns
    ``requested_id, ledger_rows, snapshot_rows`` with the rows erased for each.
    Only ledger partitions, run dates and lists with a match are rewritten,
    from copies in the new folder ``work``; these hold the erased accounts too, so
    ``work`` must be deleted once the report is accepted. ``lists`` is a folder that
    ``exports.export_campaigns`` has written.
    """
    wanted = requested.select("requested_id").distinct().withColumn("match_key", account_match_key("requested_id"))
    wanted = wanted.where(strip_ws("requested_id") != "")
    wanted.write.parquet(f"{work}/requested")
    wanted = spark.read.schema(wanted.schema).parquet(f"{work}/requested")

    gone, kept, emptied = _split(ledger_store.read(spark, ledger), wanted, ["run_id", "job_name"], f"{work}/ledger")
    ledger_store.overwrite_partitions(spark, ledger, kept.select(*[f.name for f in LEDGER_SCHEMA.fields]))
    for part in emptied:
        ledger_store.clear_partition(spark, ledger, part.run_id, part.job_name)

    gone_too, kept, emptied = _split(stored_snapshots(spark, snapshots), wanted, ["run_date"], f"{work}/snapshots")
    (
        spread(kept, ["run_date"], ["account_id", "campaign_id"]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(snapshots)
    )
    for part in emptied:
        snapshot.write_snapshot(spark.createDataFrame([], snapshot.SNAPSHOT_SCHEMA), snapshots, part.run_date)

    if lists:
        _, kept, emptied = _split(exports.read_campaign_lists(spark, lists), wanted, ["campaign_id"], f"{work}/lists")
        exports.export_campaigns(kept, lists, keep_others=True)
        for part in emptied:
            exports.clear_list(spark, lists, part.campaign_id)

    counts = [rows.groupBy("match_key").agg(F.count(F.lit(1)).alias(name)) for rows, name in ((gone, "ledger_rows"), (gone_too, "snapshot_rows"))]
    found = wanted.join(counts[0], "match_key", "left").join(counts[1], "match_key", "left")
    return found.select("requested_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ledger_rows", "snapshot_rows")])
