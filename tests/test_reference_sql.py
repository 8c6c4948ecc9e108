"""Each query with reference SQL returns exactly what DuckDB returns over the same tables."""

from __future__ import annotations

import pytest
from compare import diff, duck, duck_rows, spark_rows

from tallyline.plans import advertising, dispatch, queries, reference_sql

NAMES = sorted(reference_sql.all_sql())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, folder, name):
    module = next(m for m in (queries, advertising, dispatch) if hasattr(m, name))
    df = getattr(module, name)(spark, folder)
    got = spark_rows(df)
    want = duck_rows(duck(folder), reference_sql.query_sql(name), df.columns)
    assert got == want, diff(got, want)
