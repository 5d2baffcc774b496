"""Landing jobs: rows match the feed, positions are dense, reruns replace the same batch."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recall_lake.operators import outdated
from recall_lake.plans import jobs, loads
from recall_lake.schemas import RECORD_FIELDS
from recall_lake.sources import bronze

from .compare import duckdb_rows
from .conftest import data_dir

DAILY_SQL = """
SELECT 'bronze/food/2026/10/08/recalls_daily_20260924_20261007.json' AS object_key, recall_number, report_date, status,
       count(*) OVER () AS meta_total
FROM feed_records
WHERE regexp_full_match(report_date, '[0-9]{8}')
  AND CAST(try_strptime(report_date, '%Y%m%d') AS DATE) BETWEEN DATE '2026-09-24' AND DATE '2026-10-07'
"""

BACKFILL_SQL = """
WITH pending AS (
    SELECT CAST(y AS INTEGER) AS year FROM range(2004, 2027) t(y)
    WHERE NOT EXISTS (SELECT 1 FROM bronze_batches b WHERE ends_with(b.source_key, '/recalls_' || CAST(y AS VARCHAR) || '_full.json'))
)
SELECT 'bronze/food/2026/10/08/recalls_' || CAST(p.year AS VARCHAR) || '_full.json' AS object_key, recall_number, report_date
FROM feed_records f JOIN pending p
  ON regexp_full_match(f.report_date, '[0-9]{8}') AND substr(f.report_date, 1, 4) <> '0000'
 AND year(CAST(try_strptime(f.report_date, '%Y%m%d') AS DATE)) = p.year
"""


def dense(rows):
    by_object = {}
    for r in rows:
        by_object.setdefault(r.object_key, []).append(r.source_pos)
    return all(sorted(p) == list(range(len(p))) for p in by_object.values())


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_daily_ingest(spark, scale):
    base = data_dir(scale)
    rows = jobs.daily_ingest(spark, base).collect()
    _, expected = duckdb_rows(base, DAILY_SQL)
    assert Counter((r.object_key, r.recall_number, r.report_date, r.status, r.meta_total) for r in rows) == Counter(expected)
    assert dense(rows)


def test_daily_ingest_rejects_a_bad_day_before_reading(spark):
    with pytest.raises(ValueError):
        jobs.daily_ingest(spark, "/nonexistent-folder", day="2026-09-23")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_load(spark, scale):
    base = data_dir(scale)
    rows = jobs.backfill_load(spark, base).collect()
    _, expected = duckdb_rows(base, BACKFILL_SQL)
    assert Counter((r.object_key, r.recall_number, r.report_date) for r in rows) == Counter(expected)
    assert dense(rows)


def test_a_shuffled_feed_lands_whole_and_an_empty_window_returns_nothing(spark, scratch):
    """The feed's 30,000 rows are made up for the test."""
    feed = spark.range(30_000).select(
        F.format_string("F-%05d-2026", "id").alias("recall_number"),
        F.lit("20261001").alias("report_date"),
        *[F.lit("x").alias(name) for name in RECORD_FIELDS if name not in ("recall_number", "report_date")],
    )
    feed = feed.unionByName(feed).dropDuplicates(["recall_number"])
    landed = loads.daily_ingest(spark, feed, scratch, jobs.RUN_DAY)
    assert sorted(row.source_pos for row in landed.collect()) == list(range(30_000))
    assert landed.select("recall_number").distinct().count() == 30_000
    nothing = feed.where("report_date = '20200101'")
    assert loads.daily_ingest(spark, nothing, scratch, jobs.RUN_DAY).count() == 0


def made_up_feed(spark, rows):
    """Feed records made up for the test: number, status and firm."""
    full = [{**dict.fromkeys(RECORD_FIELDS), "recall_number": n, "status": s, "recalling_firm": f} for n, s, f in rows]
    return spark.createDataFrame([tuple(r[f] for f in RECORD_FIELDS) for r in full], ", ".join(f"{f} string" for f in RECORD_FIELDS))


@pytest.mark.parametrize("broadcast_keys", [100_000, 0])
def test_catch_up_lands_what_differs_once(spark, scratch, monkeypatch, broadcast_keys):
    monkeypatch.setattr(outdated, "BROADCAST_KEYS", broadcast_keys)
    held = made_up_feed(spark, [("F-1", "Ongoing", ""), ("F-2", "Ongoing", "x"), ("F-3", "b", None), ("F-5", "lake only", None)]).select(
        F.lit("s3://a/bronze/food/2026/01/01/recalls_0900.json").alias("source_key"), F.monotonically_increasing_id().alias("source_pos"), "*"
    )
    feed = made_up_feed(spark, [
        ("F-1", "Ongoing", None), ("F-2", "Ongoing", "x"), ("F-3", "a", "z"), ("F-3", "b", None), ("F-4", "new", "y"), ("N/A", "new", "y"),
    ])
    now = dt.datetime(2026, 10, 9, 14, 5)
    landed = loads.feed_catch_up(feed, scratch, now, landing="s3://z", earlier=held).collect()
    assert sorted((r.recall_number, r.status, r.recalling_firm) for r in landed) == [("F-1", "Ongoing", None), ("F-4", "new", "y")]
    assert {r.object_key for r in landed} == {"s3://z/bronze/food/2026/10/09/recalls_1405.json"}
    later = now + dt.timedelta(minutes=1)
    assert loads.feed_catch_up(feed, scratch, later, landing="s3://z", earlier=held).count() == 0


def test_a_stopped_backfill_keeps_finished_years(spark, scratch, monkeypatch):
    feed = made_up_feed(spark, [(f"F-{year}", "x", None) for year in range(2004, 2010)])
    feed = feed.withColumn("report_date", F.concat(F.substring("recall_number", 3, 4), F.lit("0107")))
    write, written = bronze.write_envelopes, []

    def stop_after_two(envelopes, root):
        if len(written) == 2:
            raise RuntimeError("stopped")
        write(envelopes, root)
        written.append(1)

    monkeypatch.setattr(loads, "BATCHES_AT_ONCE", 1)
    monkeypatch.setattr(bronze, "write_envelopes", stop_after_two)
    with pytest.raises(RuntimeError, match="stopped"):
        loads.backfill_years(spark, feed, scratch, jobs.RUN_DAY, 2004, 2009)
    monkeypatch.setattr(bronze, "write_envelopes", write)
    rest = loads.backfill_years(spark, feed, scratch, jobs.RUN_DAY, 2004, 2009).collect()
    assert sorted(row.year for row in rest) == [2006, 2007, 2008, 2009]
    assert bronze.scan(spark, scratch).count() == 6
