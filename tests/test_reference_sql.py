"""Each job that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from acctflow.plans import batch, publishing, streams
from acctflow.plans.reference import reference_sql
from tests.compare import assert_same, duckdb_rows, spark_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job = next(getattr(m, name) for m in (batch, publishing, streams) if hasattr(m, name))
    df = job(spark, data_dir)
    expected = duckdb_rows(SQL[name], data_dir, df.columns)
    assert_same(spark_rows(df), expected)
