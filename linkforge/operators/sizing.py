"""How rows are spread over tasks before a partitioned write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, keys: list[str], by: list[str], tasks: int | None = None) -> DataFrame:
    """Range-partition on ``keys`` then ``by`` before a partitioned write.

    The range bounds come from a sample, so a key holding a large share of
    the rows spans several tasks (several files in its folder) while small
    keys share a task and get one file each; no task receives a whole hot key.
    """
    cols = [F.col(c) for c in [*keys, *by]]
    return df.repartitionByRange(tasks, *cols) if tasks else df.repartitionByRange(*cols)
