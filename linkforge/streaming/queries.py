"""The streaming queries.

Each ``start_*`` function starts a query over a streaming DataFrame and
returns it; ``run_*`` functions drive a query to the end of the available
input (``availableNow``) and return the result table read back in batch.
Restarting with the same ``root`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkforge.functions.stamps import DEFAULT_ZONE
from linkforge.functions.text import campaign_id_value
from linkforge.operators import delivery as dlv
from linkforge.operators.sizing import spread
from linkforge.sources import pages as pg
from linkforge.sources.tables import LEDGER_COLUMNS, LEDGER_SCHEMA, SCHEMAS, SOURCE_PAGES, JOB_RESULTS
from linkforge.streaming.sinks import VersionedTable, append_epoch, read_epochs
from linkforge.workspace import path_exists

PAIR = ["account_id", "campaign_id_raw"]


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- audience sizes

SIZES_SCHEMA = T.StructType(
    [T.StructField("due_date", T.DateType()), T.StructField("campaign_id", T.LongType()),
     T.StructField("n_pairs", T.LongType())]
)


def running_sizes(stream: DataFrame) -> DataFrame:
    """Distinct valid pairs per (due date, campaign), as a streaming aggregate.

    Deduplication state remembers every pair seen, so repeated and reloaded
    rows add nothing whatever their arrival order.
    """
    valid = stream.select(
        "due_date", *PAIR, campaign_id_value("campaign_id_raw").alias("campaign_id")
    ).where(F.col("due_date").isNotNull() & F.col("campaign_id").isNotNull())
    return (
        valid.dropDuplicates(["due_date", *PAIR])
        .groupBy("due_date", "campaign_id")
        .agg(F.count(F.lit(1)).alias("n_pairs"))
    )


def run_audience_stream_sizes(stream: DataFrame, root: str) -> DataFrame:
    table = VersionedTable(f"{root}/sizes", ["due_date", "campaign_id"], SIZES_SCHEMA)
    q = (
        running_sizes(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, epoch: table.replace(df, epoch))
        .trigger(availableNow=True)
        .start()
    )
    _await(q)
    return table.read(stream.sparkSession)


# ---------------------------------------------------------------- on-time audience

ONTIME_SCHEMA = T.StructType(
    [T.StructField("due_date", T.DateType()), T.StructField("ontime_rows", T.LongType()),
     T.StructField("late_rows", T.LongType())]
)
PAIRS_SCHEMA = T.StructType([T.StructField("due_date", T.DateType()), T.StructField("ontime_pairs", T.LongType())])


def ontime_flag(zone: str = DEFAULT_ZONE) -> F.Column:
    """On time: loaded before local midnight starting (due date - 9 days),
    the end of the run date (due date - 10 days)."""
    start = F.date_sub("due_date", 9)
    cutoff = F.make_timestamp(F.year(start), F.month(start), F.dayofmonth(start), F.lit(0), F.lit(0), F.lit(0), F.lit(zone))
    return F.coalesce(F.col("loaded_at") < cutoff, F.lit(False))


def run_ontime_audience_stream(stream: DataFrame, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Three queries over one source, each with its own checkpoint: row
    counts per due date, distinct on-time pairs per due date, and the late
    side output (null due dates included)."""
    spark = stream.sparkSession
    flagged = stream.withColumn("ontime", ontime_flag(zone))
    counts = VersionedTable(f"{root}/counts", ["due_date"], ONTIME_SCHEMA)
    pairs = VersionedTable(f"{root}/pairs", ["due_date"], PAIRS_SCHEMA)
    q1 = (
        flagged.where(F.col("due_date").isNotNull()).groupBy("due_date")
        .agg(F.sum(F.col("ontime").cast("long")).alias("ontime_rows"),
             F.sum((~F.col("ontime")).cast("long")).alias("late_rows"))
        .writeStream.outputMode("complete").option("checkpointLocation", f"{root}/cp_counts")
        .foreachBatch(lambda df, e: counts.replace(df, e)).trigger(availableNow=True).start()
    )
    q2 = (
        flagged.where(F.col("due_date").isNotNull() & F.col("ontime"))
        .dropDuplicates(["due_date", *PAIR]).groupBy("due_date").agg(F.count(F.lit(1)).alias("ontime_pairs"))
        .writeStream.outputMode("complete").option("checkpointLocation", f"{root}/cp_pairs")
        .foreachBatch(lambda df, e: pairs.replace(df, e)).trigger(availableNow=True).start()
    )
    q3 = (
        flagged.where(~F.col("ontime")).drop("ontime")
        .writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/cp_late")
        .option("path", f"{root}/late").trigger(availableNow=True).start()
    )
    for q in (q1, q2, q3):
        _await(q)
    c = counts.read(spark)
    p = pairs.read(spark)
    return c.join(p, "due_date", "left").select(
        "due_date", "ontime_rows", "late_rows", F.coalesce("ontime_pairs", F.lit(0)).cast("bigint").alias("ontime_pairs")
    )


# ---------------------------------------------------------------- outcome upsert

OUTCOME_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType()), T.StructField("campaign_id", T.LongType()),
     T.StructField("status", T.StringType()), T.StructField("log", T.StringType()),
     T.StructField("attempts_used", T.IntegerType())]
)


def run_outcome_stream_upsert(stream: DataFrame, root: str, max_attempts: int = 3) -> DataFrame:
    """Keep the final outcome per (run, campaign) up to date as reports
    stream in.

    Reports and outcomes are stored by the month their run id begins with, so
    the number of files follows the months, not the runs. For the months a batch
    touches, the outcomes are recomputed from their stored reports only
    (partition pruning) and their partitions are replaced in place (dynamic
    partition overwrite); other months are not read or rewritten. Replaying an
    epoch rewrites the same files with the same content.
    """
    spark = stream.sparkSession
    reports_path, table_path = f"{root}/reports", f"{root}/outcomes"
    schema = SCHEMAS[JOB_RESULTS]
    month = F.concat(F.lit("m"), F.substring("run_id", 1, 6)).alias("run_month")  # never empty, nor read as a number
    keys = ["run_id", "campaign_id"]

    def merge(batch: DataFrame, epoch: int) -> None:
        spread(batch.select("*", month), ["run_month"], keys).write.mode("overwrite").partitionBy("run_month").parquet(f"{reports_path}/epoch={epoch}")
        with_parts = T.StructType([*schema.fields, T.StructField("epoch", T.LongType()), T.StructField("run_month", T.StringType())])
        stored = spark.read.schema(with_parts).parquet(reports_path)
        touched = [r.run_month for r in stored.where(F.col("epoch") == epoch).select("run_month").distinct().collect()]
        reports = stored.where((F.col("epoch") <= epoch) & F.col("run_month").isin(touched)).select(*schema.fieldNames())
        outcomes = dlv.retry_outcomes(reports, max_attempts).select(*OUTCOME_SCHEMA.fieldNames(), month)
        (
            spread(outcomes, ["run_month"], keys)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_month").parquet(table_path)
        )

    q = (
        stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(merge).trigger(availableNow=True).start()
    )
    _await(q)
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(table_path).select(*[f.name for f in OUTCOME_SCHEMA.fields])


# ---------------------------------------------------------------- response decoding

DECODED_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("query_id", T.StringType()),
     T.StructField("page_no", T.IntegerType()), T.StructField("row_in_page", T.IntegerType()),
     T.StructField("account_id", T.StringType()), T.StructField("campaign_id_raw", T.StringType())]
)


CAPTURE_SCHEMA = T.StructType(
    [T.StructField("query_id", T.StringType()), T.StructField("page_no", T.IntegerType()),
     T.StructField("page_id", T.LongType()), T.StructField("fields", T.ArrayType(pg.FIELD))]
)


CHANGE_SCHEMA = T.StructType([T.StructField("query_id", T.StringType())])


def run_pages_stream_decode(stream: DataFrame, root: str) -> DataFrame:
    """Decode two-field audience responses as they arrive.

    State kept between micro-batches: the schema captures seen so far (one
    row per schema-bearing response, so a per-query catalog of field lists)
    and the responses still held because their query's schema has not
    arrived. Each batch decodes its own responses plus the held ones whose
    schema is now known, and keeps the rest held.

    The schema that counts is that of a query's first page. If it arrives after
    a later page's and differs, all responses of that query are decoded again,
    and rows decoded before that batch no longer count. Only such a batch reads
    earlier responses.
    """
    spark = stream.sparkSession
    captures_path, held_path, out_path = f"{root}/captures", f"{root}/held", f"{root}/decoded"
    pages_path, changes_path = f"{root}/pages", f"{root}/changes"
    page_schema = SCHEMAS[SOURCE_PAGES]
    held = VersionedTable(held_path, ["page_id"], page_schema)

    def step(batch: DataFrame, epoch: int) -> None:
        append_epoch(batch, pages_path, epoch)
        append_epoch(pg.schema_captures(pg.parse_pages(batch)), captures_path, epoch)
        known = pg.first_fields(read_epochs(spark, captures_path, CAPTURE_SCHEMA, before=epoch + 1))
        before = pg.first_fields(read_epochs(spark, captures_path, CAPTURE_SCHEMA, before=epoch))
        differs = ~F.col("fields").eqNullSafe(F.col("earlier"))
        append_epoch(known.join(before.withColumnRenamed("fields", "earlier"), "query_id").where(differs).select("query_id"), changes_path, epoch)
        changed = spark.read.schema(CHANGE_SCHEMA).parquet(f"{changes_path}/epoch={epoch}")
        earlier = held.latest(spark, before=epoch)
        pending = batch if earlier is None else batch.unionByName(earlier)
        if not changed.isEmpty():
            again = read_epochs(spark, pages_path, page_schema, before=epoch + 1).join(changed, "query_id", "left_semi")
            pending = pending.join(changed, "query_id", "left_anti").unionByName(again)
        parsed = pg.parse_pages(pending)
        append_epoch(pg.decode_with_fields(parsed, known), out_path, epoch)
        held.replace(pending.join(known.select("query_id"), "query_id", "left_anti"), epoch)

    q = (
        stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(step).trigger(availableNow=True).start()
    )
    _await(q)
    last_change = read_epochs(spark, changes_path, CHANGE_SCHEMA, with_number=True).groupBy("query_id").agg(F.max("epoch").alias("since"))
    decoded = read_epochs(spark, out_path, DECODED_SCHEMA, with_number=True).join(last_change, "query_id", "left")
    return decoded.where(F.col("since").isNull() | (F.col("epoch") >= F.col("since"))).select(*[f.name for f in DECODED_SCHEMA.fields])


# ---------------------------------------------------------------- ledger dedup


def run_ledger_stream_dedup(stream: DataFrame, root: str) -> DataFrame:
    """Emit each distinct ledger row once: streaming deduplication over all
    eight columns, written by the exactly-once file sink."""
    q = (
        stream.dropDuplicates(LEDGER_COLUMNS)
        .writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/rows")
        .trigger(availableNow=True).start()
    )
    _await(q)
    return stream.sparkSession.read.schema(LEDGER_SCHEMA).parquet(f"{root}/rows")
