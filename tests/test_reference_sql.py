"""Every job with reference SQL returns the same rows as the SQL, on the small tables."""

from __future__ import annotations

import pytest

from roost import jobs
from roost.reference_sql import QUERY_SQL, full_sql
from tests.compare import assert_same, duck_connection, duck_rows, spark_rows

NAMES = sorted(n for n in QUERY_SQL if hasattr(jobs, n))


@pytest.fixture(scope="module")
def duck(small_dir):
    return duck_connection(small_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, small_dir, duck, name):
    result = spark_rows(getattr(jobs, name)(spark, small_dir))
    expected = duck_rows(duck, full_sql(QUERY_SQL[name]))
    assert_same(result, expected, name)
