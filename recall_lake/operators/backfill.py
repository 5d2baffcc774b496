"""Resumable full-year backfills.

A year counts as loaded when any listed object, in any landing zone and on
any ingestion day, is a ``recalls_<year>_full.json`` batch; daily, clock
labelled and backup objects never count, and a part-year file does.  Years
without records write nothing and stay pending, so a stopped backfill resumes
with exactly the years still missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recall_lake.functions import keys
from recall_lake.functions.dates import parse_yyyymmdd

FIRST_YEAR = 2004


def loaded_years(listing: DataFrame) -> DataFrame:
    return (
        listing.select(keys.full_year("source_key").alias("year"))
        .where(F.col("year").isNotNull())
        .distinct()
    )


def pending_years(
    spark: SparkSession, listing: DataFrame | None, first: int, last: int, force: bool = False
) -> DataFrame:
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    if force or listing is None:
        return years
    return years.join(loaded_years(listing), "year", "left_anti")


def backfill_records(feed: DataFrame, pending: DataFrame, run_day: dt.date) -> DataFrame:
    """Feed rows of the pending years, labelled ``<year>_full`` for the run day.

    The pending list has at most one row per calendar year, so it is
    broadcast; the feed is never shuffled for the membership test.
    """
    year = F.year(parse_yyyymmdd("report_date"))
    rows = feed.withColumn("year", year.cast("int")).join(F.broadcast(pending), "year", "left_semi")
    return rows.withColumns(
        {
            "ingest_date": F.lit(run_day),
            "batch_label": F.concat(F.col("year").cast("string"), F.lit("_full")),
        }
    )
