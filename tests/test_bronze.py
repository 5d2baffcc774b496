"""Bronze envelopes: write and read back, failures on bad batches, replacement, shards."""

import datetime as dt
import json
import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recall_lake.schemas import RECORD_FIELDS
from recall_lake.sources import bronze

# Landing zone, keys and records in this module are made up for the test.
ZONE = "s3://landing-a"


def record_rows(spark, batches):
    """batches: list of (ingest_date, label, [(pos, recall_number, status)])."""
    rows = []
    for day, label, recs in batches:
        for pos, key, status in recs:
            values = {f: None for f in RECORD_FIELDS}
            values.update(recall_number=key, status=status, report_date="20260923")
            rows.append((ZONE, day, label, pos, "2026-09-30", *[values[f] for f in RECORD_FIELDS]))
    schema = "landing string, ingest_date date, batch_label string, source_pos bigint, meta_last_updated string, " + ", ".join(
        f"{f} string" for f in RECORD_FIELDS
    )
    return spark.createDataFrame(rows, schema)


def land(spark, root, batches, shard_records=bronze.SHARD_RECORDS):
    env = bronze.build_envelopes(record_rows(spark, batches), shard_records=shard_records, landing_col="landing")
    bronze.write_envelopes(env, root, landing_col="landing")


def test_round_trip_keeps_logical_keys_and_dense_positions(spark, scratch):
    day = dt.date(2026, 9, 30)
    land(spark, scratch, [(day, "daily_20260916_20260929", [(4, "F-1", "Ongoing"), (9, "F-2", "Ongoing"), (20, "F-1", "Completed")])])
    got = bronze.scan(spark, scratch).orderBy("source_pos").collect()
    key = f"{ZONE}/bronze/food/2026/09/30/recalls_daily_20260916_20260929.json"
    assert [(r.source_key, r.source_pos, r.recall_number, r.status) for r in got] == [
        (key, 0, "F-1", "Ongoing"), (key, 1, "F-2", "Ongoing"), (key, 2, "F-1", "Completed"),
    ]
    meta = bronze.read_envelopes(spark, scratch).select("meta.results.total", "meta.last_updated").collect()
    assert [tuple(m) for m in meta] == [(3, "2026-09-30")]


def test_same_day_and_label_replaces_only_that_batch(spark, scratch):
    day = dt.date(2026, 9, 30)
    land(spark, scratch, [(day, "0900", [(0, "F-1", "first")]), (day, "1000", [(0, "F-2", "other")])])
    land(spark, scratch, [(day, "0900", [(0, "F-3", "second"), (1, "F-4", "second")])])
    got = sorted((r.source_key.rsplit("_", 1)[-1], r.recall_number) for r in bronze.scan(spark, scratch).collect())
    assert got == [("0900.json", "F-3"), ("0900.json", "F-4"), ("1000.json", "F-2")]


def test_large_batches_are_cut_into_ordered_shards(spark, scratch):
    day = dt.date(2026, 9, 30)
    recs = [(p * 3, f"F-{p}", "s") for p in range(23)]
    land(spark, scratch, [(day, "2026_full", recs)], shard_records=5)
    env = bronze.read_envelopes(spark, scratch)
    sizes = sorted(tuple(r) for r in env.select("meta.results.skip", F.size("results")).collect())
    assert sizes == [(0, 5), (5, 5), (10, 5), (15, 5), (20, 3)]
    got = sorted((r.source_pos, r.recall_number) for r in bronze.scan(spark, scratch).collect())
    assert got == [(p, f"F-{p}") for p in range(23)]


def write_raw(root, rel, text):
    path = os.path.join(root, "bronze", "food", rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def envelope(records, meta=None):
    body = {"meta": meta or {"last_updated": "2026-09-30", "results": {"total": len(records)}}, "results": records}
    return json.dumps(body)


def test_store_layout_extra_and_absent_fields(spark, scratch):
    write_raw(scratch, "2026/09/30/recalls_0937.json", envelope([{"recall_number": "F-1", "extra": 1}, {"recall_number": "F-2", "status": "Ongoing"}]))
    write_raw(scratch, "2026/09/30/recalls_1000.json", envelope([]))
    write_raw(scratch, "notes/readme.txt", "not a batch")
    write_raw(scratch, "2026/09/30/recalls_1000.json.bak", "{broken")  # deliberately corrupt, made up for the test
    rows = sorted(bronze.scan(spark, scratch).collect(), key=lambda r: r.source_pos)
    assert [(r.recall_number, r.status) for r in rows] == [("F-1", None), ("F-2", "Ongoing")]
    assert rows[0].source_key.endswith("/bronze/food/2026/09/30/recalls_0937.json")


@pytest.mark.parametrize(
    "text, message",
    [
        ('{"meta": {}, "results": [{"recall_number": "F-1"}', "Malformed"),  # truncated JSON, made up for the test
        ('{"meta": {"results": {"total": 1}}}', "without results"),
        ("", "zero-byte"),
    ],
)
def test_bad_batches_fail(spark, scratch, text, message):
    write_raw(scratch, "2026/09/30/recalls_0937.json", text)
    with pytest.raises(Exception, match=message):
        bronze.scan(spark, scratch).collect()


def test_missing_root_lists_empty(spark, scratch):
    assert bronze.list_objects(spark, os.path.join(scratch, "absent")).count() == 0
    assert bronze.scan(spark, os.path.join(scratch, "absent")).count() == 0


def test_pretty_printed_batches_read_in_multi_line_mode(spark, scratch):
    body = json.dumps({"meta": {"results": {"total": 2}}, "results": [{"recall_number": "F-1"}, {"recall_number": "F-2"}]}, indent=2)
    write_raw(scratch, "2026/09/30/recalls_0937.json", body)
    got = sorted((r.source_pos, r.recall_number) for r in bronze.scan(spark, scratch, multi_line=True).collect())
    assert got == [(0, "F-1"), (1, "F-2")]
    with pytest.raises(Exception):
        bronze.scan(spark, scratch).collect()


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.integers(0, 400), min_size=1, max_size=60, unique=True),
    st.integers(1, 7),
)
def test_any_positions_round_trip_as_dense_ranks(spark, positions, shard):
    root = tempfile.mkdtemp(prefix="recall-lake-prop-", dir="/tmp")
    day = dt.date(2026, 9, 30)
    land(spark, root, [(day, "1200", [(p, f"F-{p}", "s") for p in positions])], shard_records=shard)
    got = sorted((r.source_pos, r.recall_number) for r in bronze.scan(spark, root).collect())
    assert got == [(i, f"F-{p}") for i, p in enumerate(sorted(positions))]
    sizes = [r[0] for r in bronze.read_envelopes(spark, root).select(F.size("results")).collect()]
    assert max(sizes) <= shard and sum(sizes) == len(positions)


def test_both_layouts_share_one_version_order(spark, scratch):
    from recall_lake.plans import silver

    day = dt.date(2026, 9, 22)
    rows = record_rows(spark, [(day, "2026_full", [(0, "F-1", "from full")])]).drop("landing")
    bronze.write_envelopes(bronze.build_envelopes(rows), scratch)  # landing = the root itself
    # The same day's daily batch, as a plain object of the store layout under the same root.
    write_raw(scratch, "2026/09/22/recalls_daily_20260908_20260921.json", envelope([{"recall_number": "F-1", "status": "from daily"}]))
    copies = bronze.scan(spark, scratch)
    assert copies.count() == 2
    current = silver.silver_build(copies).collect()
    assert [r.status for r in current] == ["from daily"]  # daily_ sorts after <year>_full on the same day
