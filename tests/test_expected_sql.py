"""Each query against its expected-result SQL, run by DuckDB over the same tables.

The SQL files sit beside the code they describe; both engines must return
the same multiset of rows, column by column, on the regular and the odd
(nulls, repeats, repeated keys) data folders.
"""

from __future__ import annotations

from pathlib import Path

import pytest

import linkforge
from linkforge import jobs
from compared_tables import data_dir, duck, rows_of, sql_rows

SQL_FILES = {p.stem: p for p in Path(linkforge.__file__).parent.rglob("*.sql")}
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_matches_expected_sql(spark, folder, name):
    got = rows_of(getattr(jobs, name)(spark, folder))
    want = sql_rows(duck(folder), SQL_FILES[name].read_text())
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    assert got == want
