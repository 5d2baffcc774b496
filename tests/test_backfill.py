"""Resumable full-year backfills."""

import datetime as dt
import os

from recall_lake.operators import backfill
from recall_lake.plans import loads

RUN_DAY = dt.date(2026, 10, 8)
FEED_SCHEMA = ", ".join(
    f"{c} string" for c in ["recall_number", "status", "state", "classification", "recalling_firm", "product_description",
                            "reason_for_recall", "recall_initiation_date", "report_date", "center_classification_date",
                            "termination_date"]
)


def listing(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "source_key string")


def test_loaded_years_and_force(spark):
    keys = [
        "s3://z/bronze/food/2025/01/06/recalls_2024_full.json",
        "s3://z/bronze/food/2025/01/06/recalls_daily_20250101_20250114.json",
        "s3://z/bronze/food/2025/01/06/recalls_2025_full.json.bak",
    ]
    pending = backfill.pending_years(spark, listing(spark, keys), 2024, 2025)
    assert [r.year for r in pending.collect()] == [2025]
    forced = backfill.pending_years(spark, listing(spark, keys), 2024, 2025, force=True)
    assert sorted(r.year for r in forced.collect()) == [2024, 2025]
    assert [r.year for r in backfill.pending_years(spark, listing(spark, keys[1:]), 2024, 2024).collect()] == [2024]


def feed(spark, dates):
    rows = [(f"F-{i}", None, None, None, None, None, None, None, d, None, None) for i, d in enumerate(dates)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_resume_writes_only_missing_years(spark, scratch):
    df = feed(spark, ["20120105", "20120312", "20130101", "20150505", "bad"])
    first = loads.backfill_years(spark, df, scratch, RUN_DAY, first_year=2012, last_year=2013)
    assert sorted({r.year for r in first.collect()}) == [2012, 2013]
    second = loads.backfill_years(spark, df, scratch, RUN_DAY, first_year=2012, last_year=2015)
    assert sorted({r.year for r in second.collect()}) == [2015]  # 2014 has no records and stays pending
    pending = backfill.pending_years(spark, loads.listed_objects(spark, scratch), 2012, 2015)
    assert [r.year for r in pending.collect()] == [2014]
    assert os.path.isdir(os.path.join(scratch, "bronze", "food"))
