"""The current-state (silver) table: one typed, hazard-labelled row per recall."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recall_lake.functions import dates, hazard, keys
from recall_lake.operators.conform import conform_records
from recall_lake.operators.latest import distinct_copies, latest_per_key
from recall_lake.schemas import SILVER_COLUMNS


def batch_copies(versions: DataFrame) -> DataFrame:
    """Copies of batch objects only (keys ending with '.json'); others are ignored."""
    return versions.where(keys.is_batch_key("source_key"))


def distinct_batch_copies(versions: DataFrame) -> DataFrame:
    """One row per (source_key, source_pos) copy of a batch object."""
    return distinct_copies(batch_copies(versions))


def latest_copies(versions: DataFrame) -> DataFrame:
    """Newest copy per recall among batch objects, fields as text."""
    return latest_per_key(conform_records(batch_copies(versions)))


def type_and_label(latest: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Parse the four dates and add the hazard category."""
    typed = dates.parse_dates(latest, strict=strict_dates)
    return typed.withColumn("hazard_category", hazard.classify("reason_for_recall")).select(
        *SILVER_COLUMNS
    )


def silver_build(versions: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Reduce all bronze copies to the current state of every recall."""
    return type_and_label(latest_copies(versions), strict_dates=strict_dates)


def silver_as_of(versions: DataFrame, cutoff: dt.date) -> DataFrame:
    """The current state as it stood after ingestion day ``cutoff``."""
    seen = batch_copies(versions).where(keys.ingest_date("source_key") <= F.lit(cutoff))
    return type_and_label(latest_per_key(conform_records(seen)))
