"""The audience source query, with its due-date value bound, never pasted."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkforge.operators.delivery import _EDGE_WS_PY

_YMD = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")

AUDIENCE_SQL = "SELECT account_id, campaign_id_raw FROM {audience} WHERE due_date = :due_date"


def parse_due_date_text(text: str | None) -> date | None:
    """A due-date text as the calendar supplies it: trimmed of Unicode white
    space, ``Y-M-D`` naming a real date, else None."""
    if text is None:
        return None
    m = _YMD.fullmatch(_EDGE_WS_PY.sub("", str(text)))
    if not m:
        return None
    try:
        return date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def run_query(spark: SparkSession, sql: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run SQL over source tables with values bound as named parameters.

    ``{name}`` in the text refers to a DataFrame passed by keyword; ``:name``
    refers to a value in ``args``, which Spark binds as a typed literal, so
    values are never pasted into the text.
    """
    return spark.sql(sql, args=args or None, **tables)


def audience_query(spark: SparkSession, audience: DataFrame, due_date_text: str | None) -> DataFrame:
    """Rows of one due date. The text is validated and bound as a DATE
    parameter; invalid text (quotes, query syntax) matches no row."""
    due = parse_due_date_text(due_date_text)
    if due is None:
        return run_query(spark, AUDIENCE_SQL.replace(":due_date", "NULL AND FALSE"), audience=audience)
    return run_query(spark, AUDIENCE_SQL, {"due_date": due}, audience=audience)
