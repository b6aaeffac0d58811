"""Every job that has reference SQL returns the same multiset of rows as the SQL."""

import os

import pytest

from capstan.plans import from_tables
from capstan.plans.reference_sql import reference_sql
from compare import duckdb_rows, normalised

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    tables = os.path.join(data_dir, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables under {data_dir}")
    job = getattr(from_tables, name)
    got = normalised(job(spark, tables).collect())
    want = normalised(duckdb_rows(tables, SQL[name]))
    assert got == want
