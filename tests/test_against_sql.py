"""Each job with a SQL statement of its result must return exactly those rows."""

import pytest

from jobsift import jobs, sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, folder):
    import os
    from tests.conftest import data_root
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root().rstrip("/")), folder)
    got = spark_rows(getattr(jobs, name)(spark, base))
    want = duckdb_rows(base, sql.load(name))
    assert_same_rows(got, want)
