"""Resolve spellings of one firm: by normalised name, and through shared events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recall_lake.functions import text
from recall_lake.operators.components import connected_components


def firm_name_variants(silver: DataFrame) -> DataFrame:
    named = silver.where(F.col("recalling_firm").isNotNull()).withColumn(
        "norm_key", text.name_key("recalling_firm")
    )
    return (
        named.where(F.col("norm_key") != "")
        .groupBy("norm_key")
        .agg(
            F.array_sort(F.collect_set("recalling_firm")).alias("variants"),
            F.count(F.lit(1)).alias("recalls"),
        )
        .where(F.size("variants") >= 2)
    )


def firm_variant_components(versions: DataFrame) -> DataFrame:
    named = versions.where(F.col("recalling_firm").isNotNull())
    nodes = named.select(F.col("recalling_firm").alias("node")).distinct()
    edges = named.where(F.col("event_id").isNotNull()).select(
        F.col("recalling_firm").alias("node"), F.col("event_id").alias("hub")
    )
    labels = connected_components(nodes, edges)
    # Component sizes are counted per component, then joined back by component.
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("recalling_firm"), "component", "component_size"
    )



def firm_state_spread(silver: DataFrame, components: DataFrame) -> DataFrame:
    """Per resolved firm (component of linked spellings): spellings, recalls, states and report years.

    ``components`` maps every ``recalling_firm`` to its ``component``; it has
    one row per spelling, so the join keeps one row per current recall.
    """
    named = silver.where(F.col("recalling_firm").isNotNull()).join(
        components.select("recalling_firm", "component"), "recalling_firm"
    )
    return named.groupBy("component").agg(
        F.count_distinct("recalling_firm").alias("spellings"),
        F.count(F.lit(1)).alias("recalls"),
        F.array_sort(F.collect_set("state")).alias("states"),
        F.min(F.year("report_date")).alias("first_year"),
        F.max(F.year("report_date")).alias("last_year"),
    )
