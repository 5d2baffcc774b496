"""Keep the newest copy of each key.

"Newest" is the greatest object key under plain string order, then the
greatest array position; write times and report dates never decide.  The
winner's values are taken whole, nulls included.

Planned as ``row_number() == 1`` over a key window: Spark turns that into a
WindowGroupLimit that keeps only the local winner of every key on the map side
before the shuffle, so a placeholder key holding a large share of all rows
sends one row per map task, not all of its copies, to a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recall_lake.schemas import KEY

VERSION_ORDER = ("source_key", "source_pos")


def latest_per_key(df: DataFrame, key: str = KEY, order=VERSION_ORDER) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def distinct_copies(df: DataFrame, cols=VERSION_ORDER) -> DataFrame:
    """One row per copy: rows equal in source_key and source_pos are the same copy."""
    return df.dropDuplicates(list(cols))
