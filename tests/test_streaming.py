"""Streaming ingest equals a full rebuild, whatever the arrival order, across restarts."""

import datetime as dt
import os
import tempfile
import time

from recall_lake.plans import gold, loads, silver
from recall_lake.sources import bronze
from recall_lake.sources.lake import scratch_lake
from recall_lake.streaming import ingest

from .test_bronze import envelope, land, record_rows, write_raw


def batches():
    """Three made-up batches: a correction, a late older copy, and an in-file repeat."""
    day1, day2, day3 = dt.date(2026, 9, 1), dt.date(2026, 9, 2), dt.date(2026, 9, 3)
    return [
        (day2, "daily_20260818_20260831", [(0, "F-1", "Completed"), (1, "F-2", "Ongoing")]),
        (day1, "2026_full", [(0, "F-1", "Ongoing"), (1, "F-3", "Ongoing")]),  # arrives late, older key
        (day3, "0937", [(0, "F-2", "Terminated"), (1, "F-2", "Completed")]),  # in-file repeat: position wins
    ]


def rebuild(spark, root):
    return sorted((r.recall_number, r.status) for r in silver.silver_build(bronze.scan(spark, root)).collect())


def test_incremental_ingest_matches_rebuild_after_restarts(spark, scratch):
    root, table = os.path.join(scratch, "lake"), os.path.join(scratch, "current")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-", dir=scratch)
    counts = os.path.join(scratch, "counts")
    ckpt_counts = tempfile.mkdtemp(prefix="ckpt-", dir=scratch)
    for batch in batches():  # one arrival per run: stop and restart in between
        land(spark, root, [batch])
        ingest.start_incremental_ingest(spark, root, table, checkpoint).awaitTermination()
        ingest.start_hazard_counts(spark, root, counts, ckpt_counts).awaitTermination()
    got = sorted((r.recall_number, r.status) for r in spark.read.parquet(table).collect())
    assert got == rebuild(spark, root) == [("F-1", "Completed"), ("F-2", "Completed"), ("F-3", "Ongoing")]
    expected = gold.recalls_by_hazard(silver.silver_build(bronze.scan(spark, root)))
    assert sorted(map(tuple, spark.read.parquet(counts).collect())) == sorted(map(tuple, expected.collect()))


def test_batch_audit_counts_each_object_once(spark, scratch):
    root, table = os.path.join(scratch, "lake"), os.path.join(scratch, "audit")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-", dir=scratch)
    for batch in batches():
        land(spark, root, [batch])
        ingest.start_batch_audit(spark, root, table, checkpoint).awaitTermination()
    # A restart without new objects audits nothing again.
    ingest.start_batch_audit(spark, root, table, checkpoint).awaitTermination()
    got = ingest.read_audit(spark, table).select("source_key", "records", "declared_total", "is_complete").collect()
    assert len(got) == 3 and all(r.records == 2 and r.declared_total == 2 and r.is_complete for r in got)


def test_batch_audit_folds_shards_of_one_object(spark, scratch):
    root, table = os.path.join(scratch, "lake"), os.path.join(scratch, "audit")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-", dir=scratch)
    recs = [(p, f"F-{p}", "Ongoing") for p in range(12)]
    land(spark, root, [(dt.date(2026, 9, 4), "2026_full", recs)], shard_records=5)
    ingest.start_batch_audit(spark, root, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = ingest.read_audit(spark, table).collect()
    assert [(r.records, r.declared_total, r.is_complete) for r in got] == [(12, 12, True)]


def test_one_stream_publishes_state_and_counts(spark, scratch):
    root, table, counts = (os.path.join(scratch, n) for n in ("lake", "current", "counts"))
    checkpoint = tempfile.mkdtemp(prefix="ckpt-", dir=scratch)
    for batch in batches():
        land(spark, root, [batch])
        ingest.start_incremental_ingest(spark, root, table, checkpoint, counts_path=counts).awaitTermination()
    expected = gold.recalls_by_hazard(silver.silver_build(bronze.scan(spark, root)))
    assert sorted(map(tuple, spark.read.parquet(counts).collect())) == sorted(map(tuple, expected.collect()))
    assert spark.read.parquet(table).count() == 3


def test_incremental_refresh_matches_rebuild(spark, scratch):
    root, lake = os.path.join(scratch, "lake"), scratch_lake(spark)
    for batch in batches():  # arrivals out of key order, one run each
        land(spark, root, [batch])
        current = loads.incremental_refresh(lake, root)
    again = loads.incremental_refresh(lake, root)  # nothing new: same table
    expected = sorted(map(tuple, silver.silver_build(bronze.scan(spark, root)).collect()))
    assert sorted(map(tuple, current.collect())) == expected == sorted(map(tuple, again.collect()))
    assert lake.read(loads.LOADED_WRITES).count() == 3


def test_rewritten_batches_in_either_layout_equal_a_rebuild(spark, scratch):
    """Made-up batches; the second and third writes replace content of the first, under one key."""
    day = dt.date(2026, 9, 5)
    lake, audit, checkpoint = scratch_lake(spark), os.path.join(scratch, "audit"), tempfile.mkdtemp(prefix="ckpt-", dir=scratch)
    plain = lambda label, *records: write_raw(
        scratch, f"2026/09/05/recalls_{label}.json", envelope([{"recall_number": n, "status": s} for n, s in records])
    )
    spark_layout = lambda label, *records: bronze.write_envelopes(
        bronze.build_envelopes(record_rows(spark, [(day, label, [(k, *record) for k, record in enumerate(records)])]).drop("landing")), scratch
    )
    steps = [
        lambda: (plain("0900", ("A", "old"), ("B", "old")), plain("0800", ("B", "older"), ("C", "1"))),
        lambda: spark_layout("0900", ("A", "new"), ("C", "2")),  # replaces a plain object; B is older again
        lambda: spark_layout("0900", ("D", "3"), ("A", "newest"), ("C", "4")),
    ]
    seen = []
    for step in steps:
        step()
        ingest.start_batch_audit(spark, scratch, audit, checkpoint).awaitTermination()
        current = loads.incremental_refresh(lake, scratch)
        seen.append(sorted((r.recall_number, r.status) for r in current.collect()))
        assert seen[-1] == rebuild(spark, scratch)
        for name, summarise in gold.COUNTS.items():  # kept up to date from the changed recalls
            assert lake.built_from(name) == lake.state(loads.NEWEST_COPIES)
            assert sorted(map(repr, lake.read(name).collect())) == sorted(map(repr, summarise(current).collect()))
        time.sleep(0.05)
    assert seen == [
        [("A", "old"), ("B", "old"), ("C", "1")],
        [("A", "new"), ("B", "older"), ("C", "2")],
        [("A", "newest"), ("B", "older"), ("C", "4"), ("D", "3")],
    ]
    audited = {r.source_key[-9:-5]: (r.records, r.is_complete) for r in ingest.read_audit(spark, audit).collect()}
    assert audited == {"0800": (2, True), "0900": (3, True)}
