"""Every job with a DuckDB statement returns the same rows as it."""

from __future__ import annotations

import pytest

from aerolake import jobs
from aerolake.operators import duckdb_sql
from tests.conftest import duck_for
from tests.frames import diff_rows, duck_rows, rounded_positions, spark_rows

NAMES = sorted(duckdb_sql.QUERIES)


@pytest.fixture(scope="module")
def duck_sf(sf_dir):
    return duck_for(sf_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_dir, duck_sf, name):
    df = getattr(jobs, name)(spark, sf_dir)
    cols, want = duck_rows(duck_sf, duckdb_sql.QUERIES[name])
    assert df.columns == cols
    assert diff_rows(spark_rows(df), want, rounded=rounded_positions(cols)) == []


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    df = getattr(jobs, name)(spark, odd_dir)
    cols, want = duck_rows(duck_odd, duckdb_sql.QUERIES[name])
    assert df.columns == cols
    assert diff_rows(spark_rows(df), want, rounded=rounded_positions(cols)) == []
