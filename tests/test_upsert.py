"""Merge into the stored current state."""

import pytest

from recall_lake.operators.upsert import change_summary, upsert

SCHEMA = "recall_number string, status string, termination_date string"


def test_kept_inserted_replaced_and_idempotent(spark):
    target = spark.createDataFrame([("A", "old", "x"), ("B", "old", "y")], SCHEMA)
    source = spark.createDataFrame([("B", "new", None), ("C", "new", "z")], SCHEMA)
    once = upsert(target, source)
    assert sorted(tuple(r) for r in once.collect()) == [("A", "old", "x"), ("B", "new", None), ("C", "new", "z")]
    twice = upsert(once, source)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
    summary = change_summary(target, source).collect()[0]
    assert tuple(summary) == (1, 1, 1, 1)


def test_repeated_source_key_fails(spark):
    target = spark.createDataFrame([("A", "old", "x")], SCHEMA)
    source = spark.createDataFrame([("B", "n1", None), ("B", "n2", None)], SCHEMA)
    with pytest.raises(Exception, match="repeats key"):
        upsert(target, source).collect()
