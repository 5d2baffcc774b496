"""Stream arriving bronze batches into the current state, hazard counts and audits.

New objects are picked up by the file stream source in write-time order; the
source's log and the query checkpoint make every object count exactly once,
also across a stop and restart.  Versions are resolved in the state store:
per recall it keeps the greatest (object key, array position) copy seen so
far, so a late object with a smaller key never overrides a newer copy and the
result equals a full rebuild whatever the arrival order.  No watermark is
used, because a correction may arrive at any time.

Each trigger publishes the whole resolved state (complete output mode) by
overwriting the published table; the written frame comes from the state
store, never from the table it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recall_lake.functions import keys
from recall_lake.operators.conform import conform_records
from recall_lake.plans import gold
from recall_lake.plans.quality import batch_audit_rows
from recall_lake.plans.silver import type_and_label
from recall_lake.schemas import ENVELOPE_SCHEMA, KEY, VALUE_FIELDS
from recall_lake.sources.bronze import explode_envelopes, source_columns

# Objects are never too old to be read: restored batches keep their old write times.
MAX_FILE_AGE = "36500d"


def bronze_stream(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, max_file_age: str = MAX_FILE_AGE
) -> DataFrame:
    """Streaming envelopes of the ``.json`` objects arriving under ``<root>/bronze/food``."""
    reader = (
        spark.readStream.schema(ENVELOPE_SCHEMA)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.json(f"{root.rstrip('/')}/bronze/food")
    return raw.select(*source_columns(), "meta", "results")


def resolved_versions(envelopes: DataFrame) -> DataFrame:
    """Per recall, the newest copy seen so far, held in the state store."""
    copies = conform_records(explode_envelopes(envelopes).where(keys.is_batch_key("source_key")))
    newest = F.max(F.struct("source_key", "source_pos", *VALUE_FIELDS)).alias("v")
    return copies.groupBy(KEY).agg(newest)


def _current_state(resolved: DataFrame) -> DataFrame:
    return type_and_label(resolved.select(KEY, *[F.col(f"v.{f}").alias(f) for f in VALUE_FIELDS]))


def _start(df: DataFrame, publish, checkpoint: str, available_now: bool, name: str | None):
    writer = df.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_incremental_ingest(
    spark: SparkSession,
    bronze_root: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
    counts_path: str | None = None,
):
    """Keep the current-state table at ``table_path`` up to date with arriving batches.

    With ``counts_path`` the same trigger also publishes the yearly hazard
    counts, from the same resolved state.
    """
    resolved = resolved_versions(bronze_stream(spark, bronze_root, max_files_per_trigger, max_file_age))

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = _current_state(batch)
        if counts_path is None:
            current.write.mode("overwrite").parquet(table_path)
            return
        current.persist()
        try:
            current.write.mode("overwrite").parquet(table_path)
            gold.recalls_by_hazard(current).write.mode("overwrite").parquet(counts_path)
        finally:
            current.unpersist()

    return _start(resolved, publish, checkpoint, available_now, None)


def start_hazard_counts(
    spark: SparkSession,
    bronze_root: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
):
    """Keep the yearly hazard counts at ``table_path`` current as batches arrive.

    A recall counts once, in the cell of its newest copy, even when an older
    copy arrives later: counts are taken over the resolved state.
    """
    resolved = resolved_versions(bronze_stream(spark, bronze_root, max_files_per_trigger, max_file_age))

    def publish(batch: DataFrame, batch_id: int) -> None:
        gold.recalls_by_hazard(_current_state(batch)).write.mode("overwrite").parquet(table_path)

    return _start(resolved, publish, checkpoint, available_now, None)


def append_once(rows: DataFrame, batch_id: int, table_path: str) -> None:
    """Add the rows of one trigger to a table, in a partition that a replay of the trigger replaces."""
    writer = rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_path)


def start_batch_audit(
    spark: SparkSession,
    bronze_root: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
):
    """Append audit rows of arriving batch objects to the table at ``table_path``.

    Rows of a micro-batch are written to that micro-batch's own partition,
    replaced on a replay, so every file is counted exactly once across
    restarts.  A large batch may span several files and micro-batches;
    ``read_audit`` folds its rows into one per object.
    """
    envelopes = bronze_stream(spark, bronze_root, max_files_per_trigger, max_file_age).where(
        keys.is_batch_key("source_key")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        per_object = batch.groupBy("source_key", "write").agg(
            F.max("written_at").alias("written_at"),
            F.sum(F.when(F.col("results").isNotNull(), F.size("results")).otherwise(0)).alias("records"),
            F.max("meta.results.total").alias("declared_total"),
        )
        append_once(batch_audit_rows(per_object), batch_id, table_path)

    writer = (
        envelopes.writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_audit(spark: SparkSession, table_path: str) -> DataFrame:
    """One audit row per batch object: the files of its newest write together."""
    writes = spark.read.parquet(table_path).groupBy("source_key", "write").agg(
        F.max("written_at").alias("written_at"),
        F.sum("records").alias("records"),
        F.max("declared_total").alias("declared_total"),
    )
    newest = Window.partitionBy("source_key").orderBy(F.col("written_at").desc(), F.col("write").desc())
    writes = writes.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank", "write")
    return batch_audit_rows(writes)
