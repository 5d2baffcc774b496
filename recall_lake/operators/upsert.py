"""Merge freshly built current-state rows into a stored current-state table.

A key in the source replaces the stored row whole (nulls included, no
recency test), a new key is inserted and stored rows of other keys stay.
Nothing is deleted, so merging the same source twice changes nothing.  The
source must hold each key once; a repeated key fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recall_lake.functions.compare import any_differs
from recall_lake.schemas import KEY


def upsert(target: DataFrame, source: DataFrame, key: str = KEY) -> DataFrame:
    """The merged table, from one pass over each side: the source's row where there is one.

    The check for repeated keys counts over a key window, which needs the same
    partitioning as the join, so it adds no shuffle of its own.
    """
    cols = source.columns
    counted = source.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(key)))
    error = F.raise_error(F.concat(F.lit("merge source repeats key "), F.col(key)))
    fresh = counted.select(F.col(key).alias("_key"), F.when(F.col("_copies") > 1, error).otherwise(F.struct(*cols)).alias("_new"))
    stored = target.select(F.col(key).alias("_stored_key"), F.struct(*cols).alias("_old"))
    merged = stored.join(fresh, F.col("_stored_key") == F.col("_key"), "full_outer")
    return merged.select(F.coalesce("_new", "_old").alias("_row")).select("_row.*")


def change_summary(target: DataFrame, source: DataFrame, key: str = KEY) -> DataFrame:
    """Counts of matched, inserted, untouched and changed keys of a merge, in one pass."""
    cols = [c for c in source.columns if c != key]
    t, s = target.alias("t"), source.alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    in_t, in_s = F.col(f"t.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()
    return joined.agg(
        F.count_if(in_t & in_s).cast("bigint").alias("matched"),
        F.count_if(in_s & ~in_t).cast("bigint").alias("inserted"),
        F.count_if(in_t & ~in_s).cast("bigint").alias("untouched"),
        F.count_if(in_t & in_s & any_differs("t", "s", cols)).cast("bigint").alias("changed"),
    )
