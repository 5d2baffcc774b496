"""Dated extracts from the source feed.

The feed is filtered on the parsed report date, the way a dated source query
returns records: an inclusive range, a trailing lookback window that ends the
day before the run, or a single replayed day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recall_lake.functions.dates import check_day_argument, parse_yyyymmdd

LOOKBACK_DAYS = 14
EXTRACT_COLUMNS = ("recall_number", "status", "report_date", "reason_for_recall")


def window_extract(feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every feed row whose report date parses into [start, end]; repeats kept."""
    report = parse_yyyymmdd("report_date")
    return feed.where(report.between(F.lit(start), F.lit(end)))


def lookback_window(as_of: dt.date, lookback_days: int = LOOKBACK_DAYS, day: str | None = None):
    """(start, end) of the extract: [as_of - lookback, as_of - 1], or one day when given."""
    if day:
        d = check_day_argument(day)
        return d, d
    return as_of - dt.timedelta(days=lookback_days), as_of - dt.timedelta(days=1)


def daily_label(start: dt.date, end: dt.date) -> str:
    return f"daily_{start:%Y%m%d}_{end:%Y%m%d}"


def clock_label(now: dt.datetime) -> str:
    """The label of a batch that was given none: hour and minute of its landing, in UTC."""
    return f"{now:%H%M}"


def labelled_extract(feed: DataFrame, start: dt.date, end: dt.date, columns=EXTRACT_COLUMNS) -> DataFrame:
    rows = window_extract(feed, start, end)
    return rows.select(F.lit(daily_label(start, end)).alias("batch_label"), *columns)


def lookback_extract(feed: DataFrame, as_of: dt.date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    start, end = lookback_window(as_of, lookback_days)
    return labelled_extract(feed, start, end)


def single_day_extract(feed: DataFrame, day: str) -> DataFrame:
    """Replay one report date; a malformed day fails before the feed is touched."""
    d = check_day_argument(day)
    return labelled_extract(feed, d, d)
