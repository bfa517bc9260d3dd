"""Intermediate tables and binary files in the folder all executors share."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame

from linkforge.workspace import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps start from the written rows, so lost executors cost no more
    than the step that was running.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file address and the path within it."""
    local = re.fullmatch(r"file:/*(/.*)", uri)
    return fs.FileSystem.from_uri(local[1] if local else re.sub("^s3[an]://", "s3://", uri))
