"""The job runner stores a job's result at a new path and never writes over data."""

import os

import pytest

from recall_lake import run

from .conftest import data_dir


def test_lists_jobs(capsys):
    assert run.main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in lines}
    assert "recalls_by_hazard" in names and "conform_records" in names
    assert all(len(line.split()) > 1 for line in lines)


def test_writes_result_and_refuses_existing_output(spark, scratch):
    out = os.path.join(scratch, "by_hazard")
    assert run.main(["recalls_by_hazard", data_dir("sf0.001"), out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        run.main(["recalls_by_hazard", data_dir("sf0.001"), out], spark=spark)


def test_unknown_job(spark):
    with pytest.raises(SystemExit):
        run.main(["no_such_job", "x", "y"], spark=spark)
