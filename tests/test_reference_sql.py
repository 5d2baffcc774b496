"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from recall_lake.plans import jobs, oracle

from .compare import diff, duckdb_rows, spark_rows
from .conftest import data_dir

JOB_NAMES = {"conform_records": "conform_records_job"}
QUERIES = sorted(oracle.oracle_queries())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference(spark, name, scale):
    base = data_dir(scale)
    job = getattr(jobs, JOB_NAMES.get(name, name))
    assert diff(spark_rows(job(spark, base)), duckdb_rows(base, oracle.reference_sql(name))) == ""
