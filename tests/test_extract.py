"""Dated extracts from the feed."""

import datetime as dt

import pytest

from recall_lake.operators import extract

AS_OF = dt.date(2026, 10, 8)


def feed(spark, dates):
    return spark.createDataFrame([(f"F-{i}", "Ongoing", d, "r") for i, d in enumerate(dates)],
                                 "recall_number string, status string, report_date string, reason_for_recall string")


def test_lookback_bounds(spark):
    df = feed(spark, ["20260923", "20260924", "20261007", "20261008", "2026-09-30", None, "20260930", "20260930"])
    got = extract.lookback_extract(df, AS_OF).collect()
    assert sorted(r.report_date for r in got) == ["20260924", "20260930", "20260930", "20261007"]
    assert {r.batch_label for r in got} == {"daily_20260924_20261007"}


def test_single_day_and_bad_day(spark):
    df = feed(spark, ["20260923", "20260924"])
    got = extract.single_day_extract(df, "20260923").collect()
    assert [(r.batch_label, r.report_date) for r in got] == [("daily_20260923_20260923", "20260923")]
    with pytest.raises(ValueError):
        extract.single_day_extract(df, "2026-09-23")


def test_window_inclusive_and_empty(spark):
    df = feed(spark, ["20151231", "20160101", "20161231", "20170101"])
    got = extract.window_extract(df, dt.date(2016, 1, 1), dt.date(2016, 12, 31)).collect()
    assert sorted(r.report_date for r in got) == ["20160101", "20161231"]
    assert extract.window_extract(df, dt.date(2030, 1, 1), dt.date(2030, 1, 2)).count() == 0
