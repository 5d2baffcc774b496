"""Connected components in a logarithmic number of rounds.

Each round rewires the graph twice.  First every larger neighbour of a node is
pointed at the smallest node that node can see, then every smaller neighbour
is.  Paths shrink geometrically, so a chain of n nodes needs on the order of
log n rounds, and the loop ends when a round changes nothing.  A round is two
map-side combined minimum aggregations and two key joins.  Each round's links
are written to the shared work folder, which keeps plans short and survives
lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recall_lake.session import stored


def link_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of one type, the ends of each link, in any order
    and with repeats.  Links to null and from a node to itself are ignored.
    Returns ``node, component`` for every node above its component's smallest.
    """
    first, second = links.columns
    pairs = links.select(
        F.greatest(first, second).alias("node"), F.least(first, second).alias("component")
    ).where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col(first) != F.col(second)))
    pairs, state = _write_round(pairs.distinct())
    while True:
        pairs, updated = _write_round(_small_star(_large_star(pairs)))
        if updated == state:
            return pairs
        state = updated


def _write_round(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """Store the links, with a checksum of them that does not depend on their order."""
    written = stored(pairs, "components")
    checksum = F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))
    return written, tuple(written.agg(F.count(F.lit(1)), checksum).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("node").alias("near"), F.col("component").alias("far")).unionByName(
        pairs.select(F.col("component").alias("near"), F.col("node").alias("far"))
    )
    smallest = both.groupBy("near").agg(F.min("far").alias("least_far")).select(
        "near", F.least("near", "least_far").alias("component")
    )
    return (
        both.join(smallest, "near")
        .where(F.col("far") > F.col("near"))
        .select(F.col("far").alias("node"), "component")
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy("node").agg(F.min("component").alias("smallest"))
    moved = pairs.join(smallest, "node").where(F.col("component") != F.col("smallest"))
    return (
        smallest.select("node", F.col("smallest").alias("component"))
        .unionByName(moved.select(F.col("component").alias("node"), F.col("smallest").alias("component")))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node it shares hubs with, transitively.

    ``nodes`` has one column ``node``; ``edges`` has ``node`` and ``hub``
    (the shared item, e.g. an event id).  A hub links its nodes to the
    smallest of them, one link per node, never all pairs.  Returns
    ``node, component``.
    """
    members = edges.where(F.col("hub").isNotNull()).select("node", "hub").distinct()
    centre = members.groupBy("hub").agg(F.min("node").alias("centre"))
    found = link_components(members.join(centre, "hub").select("node", "centre"))
    return (
        nodes.select("node")
        .distinct()
        .join(found, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
