"""Every job with a DuckDB restatement returns the same rows as the SQL."""

import pytest

from platewise.plans import jobs
from platewise.plans.duckdb_sql import ORACLE_SQL
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_dir

ORDERED = {"sales_trends_monthly", "location_performance"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, folder, name):
    source = data_dir(folder)
    result = getattr(jobs, name)(spark, source)
    assert_same_rows(
        spark_rows(result), duckdb_rows(source, ORACLE_SQL[name]), ordered=name in ORDERED
    )
