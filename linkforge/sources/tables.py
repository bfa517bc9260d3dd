"""Typed access to the job's input tables stored under a data folder.

Each table is ``<data_dir>/<name>.parquet`` (a file or a directory of parquet
parts). Reads declare the schema, so nothing is inferred and every scan prunes
to the columns an operator asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CALENDAR = "due_calendar"
AUDIENCE = "installment_audience"
JOB_RESULTS = "job_results"
SOURCE_PAGES = "source_pages"
LEDGER_HISTORY = "ledger_history"
RUN_LOG = "run_log"
TRANSCRIPT = "runner_transcript"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("job_status", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("job_name", T.StringType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

RUN_METRICS_COLUMNS = [
    "automation", "job_name", "status", "elapsed", "exec_date", "exec_time",
    "user", "log_path", "tables", "note", "mode",
]

SCHEMAS: dict[str, T.StructType] = {
    CALENDAR: T.StructType(
        [T.StructField("run_date", T.DateType()), T.StructField("due_date_raw", T.StringType())]
    ),
    AUDIENCE: T.StructType(
        [
            T.StructField("account_id", T.StringType()),
            T.StructField("campaign_id_raw", T.StringType()),
            T.StructField("due_date", T.DateType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    JOB_RESULTS: T.StructType(
        [
            T.StructField("run_id", T.StringType()),
            T.StructField("campaign_id", T.LongType()),
            T.StructField("attempt", T.IntegerType()),
            T.StructField("status", T.StringType()),
            T.StructField("log", T.StringType()),
            T.StructField("finished_at", T.TimestampType()),
        ]
    ),
    SOURCE_PAGES: T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("query_id", T.StringType()),
            T.StructField("page_no", T.IntegerType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("payload", T.StringType()),
        ]
    ),
    LEDGER_HISTORY: LEDGER_SCHEMA,
    TRANSCRIPT: T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("run_id", T.StringType()),
            T.StructField("campaign_id", T.LongType()),
            T.StructField("upload_no", T.IntegerType()),
            T.StructField("event", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("log", T.StringType()),
            T.StructField("recorded_at", T.TimestampType()),
        ]
    ),
    RUN_LOG: T.StructType([T.StructField(c, T.StringType()) for c in RUN_METRICS_COLUMNS]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one input table: new parquet parts become new rows.

    A table stored as a single file is watched through its folder with a
    file-name filter, since a file stream needs a directory.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
