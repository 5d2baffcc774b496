"""Frequent terms with bounded memory.

Each task folds its terms into a frequent-items sketch of fixed size
(``approx_top_k``); sketches are merged after the shuffle.  The sketch's
error is a share of all counted (recall, term) pairs, about 3.5 divided by
its map size: with 100,000 tracked items (a 131,072-slot map) a count is off
by at most about 0.003% of the pairs, well inside 0.1% of the recalls for
texts of up to some thirty distinct terms.  Vocabularies smaller than the
map are counted exactly.  A term is counted once per recall, however often
the text repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recall_lake.functions import text

TRACKED_ITEMS = 100_000


def top_terms(silver: DataFrame, column: str, k: int, tracked: int = TRACKED_ITEMS) -> DataFrame:
    per_recall = silver.where(F.col(column).isNotNull()).select(
        F.explode(F.array_distinct(text.terms(column))).alias("term")
    )
    top = per_recall.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("term"), F.col("count").cast("bigint").alias("est_recalls")
    )
