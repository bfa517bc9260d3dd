"""Saved responses and the bound source query, on small made-up payloads."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

from linkforge.sources import pages as pg
from linkforge.sources.query import audience_query
from linkforge.sources.tables import SCHEMAS

AT = datetime(2024, 5, 1, tzinfo=timezone.utc)


def page(page_id, query_id, page_no, body):
    return (page_id, query_id, page_no, AT, body if isinstance(body, str) else json.dumps(body))


def cells(*values):
    return {"f": [{"v": v} for v in values]}


def pages_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["source_pages"])


# made up for the test: one query with a schema page, ragged rows, a later
# page, a poll response, a duplicate capture and one unparsable payload
FIELDS = {"fields": [{"name": "account_id", "type": "STRING"}, {"name": "campaign_id", "type": "INT64"}]}
ROWS = [
    page(1, "q1", 0, {"jobComplete": False}),
    page(2, "q1", 1, {"jobComplete": True, "schema": FIELDS, "rows": [cells("a", "7"), cells("b"), {"f": []}, cells("c", "8", "x")]}),
    page(3, "q1", 2, {"rows": [cells(None, "9")]}),
    page(4, "q1", 2, {"rows": [cells(None, "9")]}),
    page(5, "q2", 0, "{not json"),
]


def test_decode_pads_and_ignores(spark):
    got = sorted(tuple(r) for r in pg.decode_result_pages(pages_df(spark, ROWS)).collect())
    assert got == [
        (2, "q1", 1, 0, "a", "7"), (2, "q1", 1, 1, "b", None), (2, "q1", 1, 2, None, None),
        (2, "q1", 1, 3, "c", "8"), (3, "q1", 2, 0, None, "9"), (4, "q1", 2, 0, None, "9"),
    ]


def test_page_union_counts(spark):
    got = pg.page_union(pages_df(spark, ROWS))
    assert got.count() == 6
    assert sorted(r.n_cells for r in got.collect()) == [0, 1, 2, 2, 2, 3]


def test_unparsable_is_quarantined(spark):
    assert [r.page_id for r in pg.unparsable(pages_df(spark, ROWS)).collect()] == [5]


def test_extract_numbers_rows_once_per_page(spark):
    cells_df = pg.load_source_extract(pages_df(spark, ROWS))
    rows = sorted({(r.row_no, r.field_no, r.value, r.value_long) for r in cells_df.collect()})
    assert [r[0] for r in rows if r[1] == 0] == [0, 1, 2, 3, 4]
    assert (0, 1, "7", 7) in rows and (4, 1, "9", 9) in rows


def test_typed_casts(spark):
    df = spark.createDataFrame([(" 12 ", "1e3", " yes", "1,234.50"), ("x", "NaN", "F", "-Infinity")], "a string, b string, c string, d string")
    got = [tuple(r) for r in df.select(pg.to_long("a"), pg.to_double("b"), pg.to_bool("c"), pg.to_double("d")).collect()]
    assert got[0] == (12, 1000.0, True, None)
    assert got[1][0] is None and got[1][2] is False and got[1][3] == float("-inf")


def test_source_query_binds_the_value(spark):
    # made up for the test: two due dates and hostile parameter texts
    audience = spark.createDataFrame([("1", "7", date(2024, 5, 17), AT), ("2", "8", date(2024, 5, 18), AT)],
                                     SCHEMAS["installment_audience"])
    assert [r.account_id for r in audience_query(spark, audience, "\t2024-5-17 ").collect()] == ["1"]
    for text in ["2024-05-17' OR '1'='1", "2024-02-30", "", None, "x; DROP TABLE t"]:
        assert audience_query(spark, audience, text).count() == 0


def test_cast_fields_by_declared_type(spark):
    # made up for the test: text columns with good and bad values
    df = spark.createDataFrame([("12", "1.5", "yes", "2024-02-30", "x"), ("abc", "1,234.50", "maybe", "2024-01-05", None)],
                               "a string, b string, c string, d string, e string")
    fields = [("a", "INT64"), ("b", "NUMERIC"), ("c", "BOOL"), ("d", "DATE"), ("e", None)]
    got = [tuple(r) for r in pg.cast_fields(df, fields).collect()]
    assert got == [(12, 1.5, True, "2024-02-30", "x"), (None, None, None, "2024-01-05", None)]
