"""Version history of record copies.

Copies of one recall are ordered by object key, then array position.  The
previous copy of every copy is found in two bounded steps instead of one
window over all copies of a key: inside an object by position, and across
objects from a table with one row per (recall, object).  No window or group
ever spans more than one object's copies of a key, or more than the list of
objects that hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recall_lake.functions import keys
from recall_lake.schemas import KEY, VALUE_FIELDS


def with_previous(copies: DataFrame, key: str = KEY, fields=VALUE_FIELDS) -> DataFrame:
    """Add ``prev``: the previous copy of the same key (struct of fields and source), or null."""
    value = F.struct(
        F.col("source_key").alias("source_key"),
        F.col("source_pos").alias("source_pos"),
        *[F.col(f).alias(f) for f in fields],
    )
    base = copies.select(key, "source_key", "source_pos", *fields).withColumn("_v", value)
    in_object = Window.partitionBy(key, "source_key").orderBy("source_pos")
    base = base.withColumn("_prev_in_object", F.lag("_v").over(in_object))
    ends = base.groupBy(key, "source_key").agg(F.max_by("_v", F.col("source_pos")).alias("_last"))
    over_objects = Window.partitionBy(key).orderBy("source_key")
    ends = ends.select(key, "source_key", F.lag("_last").over(over_objects).alias("_prev_object_last"))
    joined = base.join(ends, [key, "source_key"], "left")
    return joined.select(
        key,
        "source_key",
        "source_pos",
        *fields,
        F.coalesce(F.col("_prev_in_object"), F.col("_prev_object_last")).alias("prev"),
    )


def field_changes(copies: DataFrame, key: str = KEY, fields=VALUE_FIELDS) -> DataFrame:
    """One row per field that differs between consecutive copies of a key."""
    paired = with_previous(copies, key, fields).where(F.col("prev").isNotNull())
    changes = F.array(
        *[
            F.when(
                ~F.col(f).eqNullSafe(F.col(f"prev.{f}")),
                F.struct(F.lit(f).alias("field"), F.col(f"prev.{f}").alias("old_value"), F.col(f).alias("new_value")),
            )
            for f in fields
        ]
    )
    return (
        paired.select(key, "source_key", "source_pos", F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c"))
        .select(
            key,
            F.col("c.field").alias("field"),
            "source_key",
            "source_pos",
            F.col("c.old_value").alias("old_value"),
            F.col("c.new_value").alias("new_value"),
        )
    )


def successive_states(copies: DataFrame, key: str = KEY, fields=VALUE_FIELDS) -> DataFrame:
    """One row per run of equal consecutive copies of a key (a slowly-changing history).

    A return to an earlier state starts a new version.  Versions are numbered
    in the same two bounded steps as ``with_previous``: inside an object by
    position, plus an offset per (recall, object) from a window over the
    objects that hold version starts.  All starts inside one object share its
    ingestion day, so a version ends on the day of the next start.
    """
    paired = with_previous(copies, key, fields)
    fresh = F.col("prev").isNull()
    for f in fields:
        fresh = fresh | ~F.col(f).eqNullSafe(F.col(f"prev.{f}"))
    starts = paired.where(fresh).withColumn("valid_from", keys.ingest_date("source_key"))
    in_object = Window.partitionBy(key, "source_key").orderBy("source_pos")
    starts = starts.withColumn("_n_in_object", F.row_number().over(in_object)).withColumn(
        "_last_in_object", F.lead("source_pos").over(in_object).isNull()
    )
    per_object = starts.groupBy(key, "source_key").agg(
        F.count(F.lit(1)).alias("_starts"), F.first("valid_from").alias("_day")
    )
    over_objects = Window.partitionBy(key).orderBy("source_key")
    per_object = per_object.select(
        key,
        "source_key",
        F.coalesce(
            F.sum("_starts").over(over_objects.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lead("_day").over(over_objects).alias("_next_day"),
        F.lead("source_key").over(over_objects).isNull().alias("_last_object"),
    )
    joined = starts.join(per_object, [key, "source_key"])
    last = F.col("_last_in_object")
    return joined.select(
        "*",
        (F.col("_offset") + F.col("_n_in_object")).cast("int").alias("version"),
        F.when(last, F.col("_next_day")).otherwise(F.col("valid_from")).alias("valid_to"),
        (last & F.col("_last_object")).alias("is_current"),
    )
