"""Read the lake's Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("recall_versions", "bronze_batches", "feed_records", "stored_recalls", "reviewed_hazards")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def record_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record copies: source_key, source_pos, the record fields and source extras."""
    return read_table(spark, base_dir, "recall_versions")


def bronze_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object listing of the bronze prefixes: source_key, byte_length, written_at, meta."""
    return read_table(spark, base_dir, "bronze_batches")


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The source feed as it answers a query: one row per published recall."""
    return read_table(spark, base_dir, "feed_records")


def stored_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stored_recalls")


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reviewed_hazards")

