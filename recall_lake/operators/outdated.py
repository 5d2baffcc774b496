"""Find the records of the source that a lake lacks or holds in another revision.

Both sides are first reduced to a key and a digest per record, so whole records
are read a second time only for the keys whose digests differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recall_lake.operators.latest import latest_per_key
from recall_lake.plans.quality import PLACEHOLDER_KEY
from recall_lake.schemas import KEY, RECORD_FIELDS, VALUE_FIELDS

# Recall numbers of so many differing records (some 5 MB) fit into every task.
BROADCAST_KEYS = 100_000


def record_digest() -> Column:
    """Digest of a record's fields as text; a null differs from an empty text."""
    return F.sha2(F.to_json(F.struct(*[F.col(name).cast("string").alias(name) for name in VALUE_FIELDS])), 256)


def records_to_land(feed: DataFrame, copies: DataFrame) -> DataFrame:
    """One record per recall that differs from its newest copy, or has none.

    Of several records of one recall the greatest counts, comparing its fields in
    order, null lowest.  Records without a number of their own are left out.
    """
    numbered = feed.where(F.col(KEY) != PLACEHOLDER_KEY).select(*RECORD_FIELDS)
    published = numbered.groupBy(KEY).agg(F.min(record_digest()).alias("least"), F.max(record_digest()).alias("most"))
    newest = latest_per_key(copies.select(KEY, "source_key", "source_pos", record_digest().alias("held"))).select(KEY, "held")
    same = (F.col("least") == F.col("held")) & (F.col("most") == F.col("held"))
    differing = published.join(newest, KEY, "left").where(~F.coalesce(same, F.lit(False))).select(KEY, "held").checkpoint()
    few = differing.count() <= BROADCAST_KEYS
    records = numbered.join(F.broadcast(differing) if few else differing, KEY)
    greatest = records.groupBy(KEY, "held").agg(F.max(F.struct(*VALUE_FIELDS)).alias("record")).select(KEY, "held", "record.*")
    return greatest.where(~record_digest().eqNullSafe(F.col("held"))).select(*RECORD_FIELDS)
