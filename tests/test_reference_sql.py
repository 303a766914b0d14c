"""Spark jobs against their DuckDB reference SQL over whole project tables."""

import pytest

from hostlake import jobs
from hostlake.reference import reference_sql
from tests.oracle import duckdb_rows, spark_rows
from tests.folders import available

SQL = reference_sql()


@pytest.mark.parametrize("sub", available("sf0.01", "odd"))
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, sub, name):
    folder = f"{data_dir}/{sub}"
    cols, expected = duckdb_rows(folder, SQL[name])
    got = spark_rows(getattr(jobs, name)(spark, folder), cols)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (name, list(missing.items())[:3], list(extra.items())[:3])
