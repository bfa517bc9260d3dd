"""Micro-batch sinks written so that replaying an epoch changes nothing.

``VersionedTable`` keeps one full copy of a small keyed table per committed
epoch (``v=<epoch>``); readers take the newest committed version. Rewriting a
version for a replayed epoch is an overwrite, so ``foreachBatch`` retries are
harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


from linkforge.workspace import path_exists


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


class VersionedTable:
    def __init__(self, path: str, keys: list[str], schema):
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        versions = [v for v in _list_versions(spark, self.path) if before is None or v < before]
        if not versions:
            return None
        return spark.read.schema(self.schema).parquet(f"{self.path}/v={versions[-1]}")

    def replace(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v={epoch}")

    def read(self, spark: SparkSession) -> DataFrame:
        df = self.latest(spark)
        return df if df is not None else spark.createDataFrame([], self.schema)


def append_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Append a micro-batch's rows as the epoch's own folder (idempotent)."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/epoch={epoch}")


def read_epochs(spark: SparkSession, path: str, schema, before: int | None = None, with_number: bool = False) -> DataFrame:
    """Rows of all epochs written under ``path`` (only epochs below ``before``
    when given, so a replayed epoch sees what its first attempt saw), with
    their ``epoch`` if ``with_number``."""
    with_epoch = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], with_epoch if with_number else schema)
    df = spark.read.schema(with_epoch).parquet(path)
    if before is not None:
        df = df.where(F.col("epoch") < before)
    return df if with_number else df.select(*[f.name for f in schema.fields])


