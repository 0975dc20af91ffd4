"""Every analysis with a SQL statement returns the same rows as DuckDB running it.

Rows are compared as bags (order-insensitive, repeats counted), on the small
and medium extracts and on the extract with nulls, repeated rows and keys.
"""

from __future__ import annotations

import os

import pytest

from crashlens.plans import sql as sql_statements
from tests.conftest import as_bag, data_root, duckdb_rows, spark_rows
from tests.jobs import JOBS

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sql_statements.available())
def test_matches_sql(spark, name, scale):
    data_dir = f"{data_root()}/{scale}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"{scale} not present")
    expected = duckdb_rows(data_dir, sql_statements.statement(name))
    df = JOBS[name](spark, data_dir)
    got = spark_rows(df)
    assert as_bag(got) == as_bag(expected), f"{name} at {scale}: {len(got)} rows vs {len(expected)}"
