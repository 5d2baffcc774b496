"""Named tables, and the daily cycle that keeps them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from recall_lake.operators.upsert import upsert
from recall_lake.plans import gold, loads
from recall_lake.schemas import RECORD_FIELDS, SILVER_COLUMNS, SILVER_SCHEMA
from recall_lake.sources.lake import CURRENT_STATE, LOAD_REPORT, scratch_lake

RUN_DAY = dt.date(2026, 10, 8)
SUMMARIES = ["disclosure_lag", "latest_class_one", "recalls_by_firm", "recalls_by_hazard", "recalls_by_state", "recalls_by_year_class"]


def feed(spark, rows):
    """Made-up feed records: number, status, report date."""
    full = [{**dict.fromkeys(RECORD_FIELDS), "recall_number": n, "status": s, "report_date": d, "classification": "Class I"} for n, s, d in rows]
    return spark.createDataFrame([tuple(r[f] for f in RECORD_FIELDS) for r in full], ", ".join(f"{f} string" for f in RECORD_FIELDS))


def states(table):
    return sorted((r.recall_number, r.status) for r in table.collect())


def contents(lake):
    return {name: sorted(map(repr, lake.read(name).collect())) for name in [CURRENT_STATE, LOAD_REPORT, *SUMMARIES]}


def test_a_table_can_be_replaced_by_what_reads_it_and_survives_a_failure(spark):
    lake = scratch_lake(spark)
    before = lake.replace("numbers", spark.range(5), key="id")
    lake.replace("numbers", lake.read("numbers").where("id > 2"))
    assert lake.buckets("numbers") == int(spark.conf.get("spark.sql.shuffle.partitions"))
    failing = lake.read("numbers").select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        lake.replace("numbers", failing)
    assert sorted(r.id for r in lake.read("numbers").collect()) == [3, 4]
    assert before.count() == 5  # a reader keeps the files it started with


def test_a_merge_leaves_the_stored_side_in_place(spark):
    lake = scratch_lake(spark)
    state = spark.createDataFrame([(f"F-{k}", *[None] * 10, "other") for k in range(50)], SILVER_SCHEMA)
    stored = lake.replace(CURRENT_STATE, state, key="recall_number")
    plan = upsert(stored, state)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_daily_run_twice_changes_nothing(spark, scratch):
    lake = scratch_lake(spark)
    records = feed(spark, [("F-1", "Completed", "20260930"), ("F-1", "Ongoing", "20260930"), ("F-2", "Ongoing", "20260101"), ("N/A", None, "20261007")])
    earlier = feed(spark, [("F-1", "Ancient", "20260930"), ("F-2", "Terminated", "20260101")]).select(
        F.lit("s3://landing-01/bronze/food/2026/10/08/recalls_2026_full.json").alias("source_key"),
        F.monotonically_increasing_id().alias("source_pos"),
        "*",
    )
    table, report = loads.daily_run(lake, records, scratch, RUN_DAY, "s3://landing", earlier)
    assert states(table) == [("F-1", "Ongoing"), ("F-2", "Terminated"), ("N/A", None)]
    assert (report["copies_read"], report["distinct_recalls"], report["table_rows"], report["passed"]) == (5, 3, 3, True)
    assert table.columns == list(SILVER_COLUMNS)
    first = contents(lake)
    loads.daily_run(lake, records, scratch, RUN_DAY, "s3://landing", earlier)
    assert contents(lake) == first
    assert {r.state: r.recall_count for r in gold.recalls_by_state(lake.read(CURRENT_STATE)).collect()} == {}


def test_an_empty_window_still_loads(spark, scratch):
    earlier = feed(spark, [("F-1", "Ongoing", "20260101")]).select(
        F.lit("s3://a/bronze/food/2026/01/01/recalls_0900.json").alias("source_key"), F.lit(0).cast("long").alias("source_pos"), "*"
    )
    table, report = loads.daily_run(scratch_lake(spark), feed(spark, []), scratch, RUN_DAY, earlier=earlier)
    assert states(table) == [("F-1", "Ongoing")] and report["copies_read"] == 1


def test_a_repeated_recall_number_fails_the_run(spark, scratch):
    lake = scratch_lake(spark)
    twice = spark.createDataFrame([("F-9", *[None] * 10, "other")] * 2, SILVER_SCHEMA)
    lake.replace(CURRENT_STATE, twice, key="recall_number")
    records = feed(spark, [("F-1", "Ongoing", "20260930")])
    _, report = loads.daily_run(lake, records, scratch, RUN_DAY)
    assert (report["passed"], report["duplicate_keys"]) == (False, 1)
    with pytest.raises(loads.FailedChecks, match="1 recall numbers"):
        loads.daily_run(lake, records, scratch, RUN_DAY, must_pass=True)
    assert not lake.read(LOAD_REPORT).first().passed
