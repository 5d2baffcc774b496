"""Spread documents over shards of near equal size through fixed virtual slots.

A document's slot follows from its id alone.  There are a few thousand slots,
whatever the size of the table, and a small versioned map says which shard
holds each slot.  To rebalance, only the map is edited: slots stay where they
are while their shard is not above its share, and only the surplus moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
SHARDS = 24
# Bytes that a stored document needs besides its text.
DOCUMENT_BYTES = 8


def virtual_slot(id_col: str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int")


def measure_slots(documents: DataFrame) -> DataFrame:
    """Bytes and rows of each occupied slot, from columns ``virtual_slot`` and ``size``."""
    return documents.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def edit_slot_map(measured: DataFrame, current: DataFrame | None = None, shards: int = SHARDS) -> DataFrame:
    """A slot-to-shard map with near equal bytes per shard that moves only the surplus.

    ``measured`` has ``virtual_slot`` and ``bytes``; ``current`` is the map in
    force (``virtual_slot, shard``), or None at first.  In every shard the
    largest slots stay as long as they fit an equal share.  The others, largest
    first, each go to the shard with the fewest bytes so far.  Both tables hold
    at most one row per virtual slot, so this is small at any table size.
    """
    placed = measured.select("virtual_slot", "bytes")
    if current is None:
        placed = placed.withColumn("old", F.lit(None).cast("int"))
    else:
        placed = placed.join(current.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot", "left")
        placed = placed.withColumn("old", F.when(F.col("old") < shards, F.col("old")))
    share = F.sum("bytes").over(Window.partitionBy(F.lit(0))) / shards
    filled = F.sum("bytes").over(
        Window.partitionBy("old").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = placed.withColumns({"filled": filled, "share": share})
    placed = placed.withColumn("stays", F.col("old").isNotNull() & (F.col("filled") <= F.col("share")))

    loads = [
        F.coalesce(F.sum(F.when(F.col("stays") & (F.col("old") == k), F.col("bytes"))), F.lit(0)) for k in range(shards)
    ]
    slots = placed.agg(
        F.array(*loads).alias("loads"),
        F.reverse(
            F.array_sort(F.collect_list(F.when(~F.col("stays"), F.struct("bytes", "virtual_slot"))))
        ).alias("moving"),
        F.collect_list(F.when(F.col("stays"), F.struct("virtual_slot", F.col("old").alias("shard")))).alias("staying"),
    )

    def place(state: Column, slot: Column) -> Column:
        emptiest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(
                state["loads"], lambda load, k: load + F.when(k == emptiest, slot["bytes"]).otherwise(0)
            ).alias("loads"),
            F.concat(
                state["moved"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), emptiest.alias("shard")))
            ).alias("moved"),
        )

    nothing = F.array().cast("array<struct<virtual_slot:int,shard:int>>")
    dealt = F.aggregate("moving", F.struct(F.col("loads"), nothing.alias("moved")), place, lambda state: state["moved"])
    return slots.select(F.explode(F.concat("staying", dealt)).alias("place")).select("place.*")


def store_slot_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Store one version of the map; a version that exists is never changed."""
    slot_map.repartition(1).write.parquet(f"{path}/version={version}")
    return read_slot_map(slot_map.sparkSession, path, version)


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def shard_documents(
    docs: DataFrame,
    map_path: str,
    shards: int = SHARDS,
    slots: int = SLOTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Shard and position of every document, by a map measured and stored at ``map_path``.

    Version 0 deals the slots out in turn; version 1 is edited by the bytes
    measured.  Returns ``doc_id, size, text_crc32, shard, slot, virtual_slot``,
    where ``slot`` counts the rows of a shard from 0 without gaps.  A null text
    has no bytes besides the fixed ones.  Null ids share one virtual slot, and
    repeated ids keep their own positions.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    documents = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(DOCUMENT_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(id_col, slots).alias("virtual_slot"),
    )
    spark = docs.sparkSession
    measured = store_measured(measure_slots(documents), map_path)
    dealt = spark.range(slots).select(
        F.col("id").cast("int").alias("virtual_slot"), F.pmod("id", F.lit(shards)).cast("int").alias("shard")
    )
    first = store_slot_map(dealt, map_path, 0)
    slot_map = store_slot_map(edit_slot_map(measured, first, shards), map_path, 1)

    # Rows are numbered within their virtual slot, after all rows of the shard's earlier slots.
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    places = measured.join(slot_map, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row")
    )
    row = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return (
        documents.withColumn("row", row)
        .join(F.broadcast(places), "virtual_slot")
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("first_row") + F.col("row")).alias("slot"), "virtual_slot"
        )
    )


def store_measured(measured: DataFrame, path: str) -> DataFrame:
    """Keep the measured sizes beside the map versions that were made from them."""
    measured.repartition(1).write.parquet(f"{path}/measured")
    return measured.sparkSession.read.schema(measured.schema).parquet(f"{path}/measured")
