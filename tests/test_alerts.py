"""Alerts for the most serious recalls: one per recall, however its copies arrive."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from recall_lake.streaming import alerts

SCHEMA = "recall_number string, classification string, minute int, source_key string, source_pos long, recalling_firm string"
# Made-up copies: an upgrade, a downgrade and second upgrade, a tie, a placeholder, a backup object.
COPIES = [
    ("F-1", "Class II", 1, "a.json", 0, "first"), ("F-1", "Class I", 2, "b.json", 3, "alert"), ("F-1", "Class I", 2, "b.json", 5, "later place"),
    ("F-1", "Class II", 3, "c.json", 0, "down"), ("F-1", "Class I", 4, "d.json", 0, "up again"),
    ("F-2", "Class I", 2, "b.json", 1, "alert"), ("F-2", "Class I", 2, "c.json", 0, "greater key"),
    ("F-3", "class i", 1, "a.json", 1, "other spelling"), ("N/A", "Class I", 1, "a.json", 2, "no number"),
    ("F-4", "Class I", 1, "a.json.bak", 0, "backup"), ("F-4", "Class I", 4, "d.json", 1, "alert"),
]


def test_alerts_are_chosen_without_python_workers(spark):
    copies = spark.createDataFrame([], ", ".join(f"{name} {'timestamp' if name == 'written_at' else 'string'}" for name in alerts.ARRIVAL_COLUMNS))
    assert "Pandas" not in alerts.first_alerts(copies)._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("groups", [[[1, 2, 3, 4]], [[1], [2, 3], [4]]])
def test_one_alert_per_recall(spark, scratch, groups):
    arrivals, table = os.path.join(scratch, "arrivals"), os.path.join(scratch, "alerts")
    checkpoint = tempfile.mkdtemp(prefix="ckpt-", dir=scratch)
    copies = spark.createDataFrame(COPIES, SCHEMA).select(
        "*", F.timestamp_micros(F.col("minute") * 60_000_000).alias("written_at"),
        F.lit(None).cast("string").alias("product_description"), F.lit("x").alias("reason_for_recall"),
    )
    for minutes in groups:  # the stream stops and starts again between arrivals
        copies.where(F.col("minute").isin(minutes)).select(*alerts.ARRIVAL_COLUMNS).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(spark.read.parquet(arrivals).schema).parquet(arrivals)
        alerts.start_class_one_alerts(stream, table, checkpoint).awaitTermination()
    found = sorted((r.recall_number, r.alerted_at, r.source_key, r.recalling_firm) for r in alerts.read_alerts(spark, table).collect())
    at = [dt.datetime.fromtimestamp(60 * minute) for minute in (2, 2, 4)]
    assert found == [("F-1", at[0], "b.json", "alert"), ("F-2", at[1], "b.json", "alert"), ("F-4", at[2], "d.json", "alert")]
