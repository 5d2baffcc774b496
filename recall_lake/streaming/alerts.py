"""Raise one alert per recall when it first appears in the most serious class.

The table of alerts itself tells which recalls were alerted, so later copies,
downgrades and repeated upgrades stay silent, across restarts too.  A trigger
reduces its serious copies to one per recall before it looks them up there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recall_lake.functions import keys
from recall_lake.plans.gold import SERIOUS_CLASS
from recall_lake.plans.quality import PLACEHOLDER_KEY
from recall_lake.schemas import KEY
from recall_lake.sources.bronze import explode_envelopes
from recall_lake.streaming.ingest import append_once, bronze_stream

ARRIVAL = ["written_at", "source_key", "source_pos"]
SHOWN = ["recalling_firm", "product_description", "reason_for_recall"]
ARRIVAL_COLUMNS = [KEY, "classification", *ARRIVAL, *SHOWN]
ALERTS = f"{KEY} string, alerted_at timestamp, source_key string, {', '.join(f'{name} string' for name in SHOWN)}"


def arriving_copies(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Record copies of the batches that arrive under a bronze root."""
    return explode_envelopes(bronze_stream(spark, bronze_root), keep=("written_at",)).select(*ARRIVAL_COLUMNS)


def first_alerts(copies: DataFrame) -> DataFrame:
    """One row per recall, from the first serious copy among those that arrive together.

    The one written first counts, then the smallest object key and position.
    Records without a number are left out.
    """
    serious = copies.where(
        keys.is_batch_key("source_key") & (F.col("classification") == SERIOUS_CLASS) & (F.col(KEY) != PLACEHOLDER_KEY)
    )
    # What is unknown comes last.
    order = [part for name in ARRIVAL for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    firsts = serious.groupBy(KEY).agg(F.min(F.struct(*order, *SHOWN)).alias("first"))
    return firsts.select(KEY, F.col("first.written_at").alias("alerted_at"), "first.source_key", *(f"first.{name}" for name in SHOWN))


def start_class_one_alerts(copies: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append alerts to the table at ``table_path`` as copies arrive."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        alerts = first_alerts(batch)
        if batch_id > 0:
            # A replayed trigger is compared with the triggers before it only, so it raises its alerts again.
            raised = batch.sparkSession.read.schema(f"{ALERTS}, batch_id long").parquet(table_path)
            alerts = alerts.join(raised.where(F.col("batch_id") < batch_id).select(KEY), KEY, "left_anti")
        append_once(alerts, batch_id, table_path)

    writer = copies.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERTS).parquet(table_path).drop("batch_id")
