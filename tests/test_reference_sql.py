"""Each analysis with a DuckDB reference statement returns the same rows as that statement.

Checked on sf0.01 and on the small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tavola.plans.report import ANALYSES
from tests.compare import canonical, duckdb_rows, normalize
from tests.conftest import data_dir

SQL_FILES = {p.stem: p for p in sorted((Path(__file__).resolve().parents[1] / "tavola" / "plans").glob("*/*.sql"))}
# The ingredient-cost ranking is checked for one fixed month.
PARAMS = {"delivery_top_ingredient_costs": {"as_of": "2021-06-15"}}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_matches_reference_sql(spark, name, folder):
    where = data_dir(folder)
    frame = ANALYSES[name](spark, where, **PARAMS.get(name, {}))
    got = frame.collect()
    sql = SQL_FILES[name].read_text()
    columns, expected = duckdb_rows(where, sql)
    assert frame.columns == columns
    assert len(got) == len(expected)
    assert canonical(got) == canonical(expected)
    if re.search("^order by", sql, re.IGNORECASE | re.MULTILINE):
        assert [[normalize(v) for v in row] for row in got] == [[normalize(v) for v in row] for row in expected]
