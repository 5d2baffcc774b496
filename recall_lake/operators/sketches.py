"""Bounded-memory estimates: distinct counts, quantiles and frequent terms.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``):
every task keeps a fixed-size sketch per group, partial sketches are merged
after the shuffle, and small sets stay exact in the sketch's list mode.
Quantiles use ``percentile_approx``, whose per-group summary is bounded by its
accuracy parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the number of HLL buckets; 2^14 buckets give about 0.8% standard error.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, group_cols, value_col: str, alias: str, lg_k: int = HLL_LG_K) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value_col), lg_k)).cast("bigint").alias(alias)
    )


def quantiles(
    df: DataFrame, group_cols, value_col: str, probabilities, names, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    q = F.percentile_approx(F.col(value_col), list(probabilities), accuracy)
    agg = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"), q.alias("_q"))
    return agg.select(
        *group_cols,
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)],
        F.col("_rows"),
    )
