"""Newest copy per key: key order, position order, whole-row replacement."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recall_lake.operators.latest import latest_per_key
from recall_lake.plans import silver

# Object keys and recall numbers are made up for the test.
FULL = "s3://zone/bronze/food/2026/09/22/recalls_2026_full.json"
DAILY = "s3://zone/bronze/food/2026/09/22/recalls_daily_20260908_20260921.json"
LATER = "s3://zone/bronze/food/2026/09/23/recalls_daily_20260909_20260922.json"
SCHEMA = "source_key string, source_pos bigint, recall_number string, status string, termination_date string"


def test_greatest_key_then_position(spark):
    rows = [
        (FULL, 3, "F-1", "Ongoing", "20260101"),
        (FULL, 9, "F-1", "Completed", "20260102"),  # later position in the same object
        (FULL, 1, "F-2", "Ongoing", "20260101"),
        (DAILY, 0, "F-2", "Completed", None),  # daily_ sorts after <year>_full on the same day
        (LATER, 5, "F-3", "Ongoing", "20260105"),
        (FULL, 7, "F-3", "Terminated", "20260101"),
    ]
    got = {r["recall_number"]: r for r in latest_per_key(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["F-1"]["status"] == "Completed"
    assert got["F-2"]["source_key"] == DAILY and got["F-2"]["termination_date"] is None  # nulls erase
    assert got["F-3"]["source_key"] == LATER


def test_placeholder_keys_collapse(spark):
    rows = [(FULL, 0, "N/A", "Ongoing", None), (FULL, 1, "N/A", "Completed", None), (FULL, 2, "n/a", "x", None)]
    got = latest_per_key(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["recall_number"] for r in got) == ["N/A", "n/a"]


def test_non_batch_objects_are_ignored(spark):
    rows = [(FULL + ".bak", 0, "F-9", "Backup", None), (FULL, 0, "F-9", "Real", None)]
    versions = spark.createDataFrame(rows, SCHEMA)
    got = silver.latest_copies(versions).collect()
    assert [r["status"] for r in got] == ["Real"]


def test_null_key_fails_the_job(spark):
    rows = [(FULL, 0, None, "Ongoing", None)]
    versions = spark.createDataFrame(rows, SCHEMA)
    with pytest.raises(Exception, match="record without recall_number"):
        silver.silver_build(versions).collect()


copies = st.lists(
    st.tuples(st.sampled_from([FULL, DAILY, LATER]), st.integers(0, 6), st.sampled_from(["F-1", "F-2", "N/A"])),
    min_size=1,
    max_size=25,
    unique_by=lambda t: (t[0], t[1]),
)


@settings(max_examples=15, deadline=None)
@given(copies, st.integers(1, 5), st.randoms())
def test_order_and_partitioning_do_not_matter(spark, rows, parts, rnd):
    data = [(k, p, n, f"{k}#{p}", None) for k, p, n in rows]
    expected = {}
    for k, p, n, s, _ in sorted(data):
        expected[n] = s
    shuffled = list(data)
    rnd.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, SCHEMA).repartition(parts)
    got = {r["recall_number"]: r["status"] for r in latest_per_key(df).collect()}
    assert got == expected


def test_plan_keeps_partial_winners_before_the_shuffle(spark):
    df = spark.createDataFrame([(FULL, 0, "F-1", "a", None)], SCHEMA)
    plan = latest_per_key(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
