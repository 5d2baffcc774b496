"""Near-duplicate vectors by range search over a flat, robustly pruned graph.

Vectors are dealt to overlapping clusters and every cluster, in blocks of
bounded size, gets a graph whose edges lead to near neighbours in different
directions.  A vector's adjacency lists from all its clusters are united.  Each
vector then searches the cluster it lies deepest in: greedily from the medoid to
its own surroundings, then outwards for as long as neighbours stay in range.
Similarities are computed in double precision, so no link is false.  A brute
force comparison of a few vectors with all others measures the recall, and if it
is too low the clusters are made to overlap more.  Should that not be enough either, each
vector is compared with all of its cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recall_lake.operators.components import link_components
from recall_lake.session import stored

SIMILARITY = 0.98
# Vectors in a cluster on average, and in a block of one at most (roughly); cluster centres at most.
CLUSTER_VECTORS = 4096
BLOCK_VECTORS = 2048
MOST_CENTRES = 1024
SAMPLE_VECTORS = 8192
# A vector also joins each cluster whose centre is less similar than its best one by no more than this.
OVERLAP = 0.12
NEIGHBOURS = 32
NEAREST = 48
PRUNING = 1.2
BEAM = 24
# How far below the similarity asked for the search still follows edges.
SEARCH_SLACK = 0.03
# Vectors compared with all others to measure the recall: at first, and at most where few of them have links.
AUDIT_VECTORS = 200
MOST_AUDIT_VECTORS = 3200
AUDIT_LINKED = 20
RECALL = 0.98


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision, from a list column."""
    matrix = np.array(column.to_pylist(), np.float64).reshape(len(column), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def comparable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Vectors that can have links: ``vec_id, label, size, vector``, one row to an id.

    Null ids and labels, and vectors that are null, zero or hold a null or
    non-finite component are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), vector.alias("vector"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
        & ~odd & F.exists("vector", lambda x: x != 0)
    ).withColumn("size", F.size("vector"))


def choose_centres(vectors: DataFrame, total: int) -> dict[int, np.ndarray]:
    """Cluster centres for each vector size: sampled vectors that are not close to each other."""
    wanted = min(MOST_CENTRES, -(-total // CLUSTER_VECTORS) or 1)
    sample = vectors.select("size", "vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).toPandas()
    centres = {}
    for size, rows in sample.groupby("size"):
        points = np.array(rows["vector"].tolist(), float)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        chosen = points[:1]
        for point in points[1:]:
            if len(chosen) < wanted and (chosen @ point).max() < 0.7:
                chosen = np.vstack([chosen, point])
        centres[size] = chosen
    return centres


def assign(vectors: DataFrame, centres: dict[int, np.ndarray], overlap: float) -> DataFrame:
    """One row per vector and cluster: ``vec_id, label, size, vector, cluster, home``.

    A size that the sample did not meet is one cluster.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                points = unit_vectors(part.column("vector"))
                near = points @ shared.value.get(int(size), points[:1] * 0).T
                best = near.argmax(axis=1)
                row, cluster = np.nonzero(near >= near.max(axis=1, keepdims=True) - overlap)
                dealt = part.take(pa.array(row))
                yield dealt.append_column("cluster", pa.array(cluster, pa.int32())).append_column(
                    "home", pa.array(cluster == best[row])
                )

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in vectors.schema)
    return vectors.mapInArrow(deal, f"{kinds}, cluster int, home boolean")


def prune(point: np.ndarray, others: np.ndarray, points: np.ndarray) -> list[int]:
    """Robust pruning: keep the nearest, drop what lies clearly nearer to it than to the point, repeat."""
    away = np.linalg.norm(points[others] - point, axis=1)
    order = np.argsort(away, kind="stable")
    others, away = others[order], away[order]
    kept = []
    while len(others) and len(kept) < NEIGHBOURS:
        kept.append(int(others[0]))
        stays = PRUNING * np.linalg.norm(points[others] - points[others[0]], axis=1) > away
        stays[0] = False
        others, away = others[stays], away[stays]
    return kept


def build_graph(points: np.ndarray) -> list[set[int]]:
    """Pruned neighbours of each point, with every edge usable both ways."""
    count = len(points)
    near = points @ points.T
    np.fill_diagonal(near, -2)
    # Some points from anywhere keep the graph navigable.
    anywhere = np.random.default_rng(7).integers(0, count, (count, NEAREST // 2))
    edges: list[set[int]] = [set() for _ in range(count)]
    for k in range(count):
        nearest = np.argpartition(-near[k], min(NEAREST, count - 1))[:NEAREST]
        others = np.unique(np.concatenate([nearest, anywhere[k]]))
        for other in prune(points[k], others[others != k], points):
            edges[k].add(other)
            edges[other].add(k)
    return edges


class GraphSearch:
    """Range search over one block's points and their united adjacency lists."""

    def __init__(self, points: np.ndarray, edges: list[list[int]]):
        self.points = points
        # Short lists are filled up with the point itself.
        self.edges = np.repeat(np.arange(len(points))[:, None], max(map(len, edges), default=0) + 1, axis=1)
        for k, each in enumerate(edges):
            self.edges[k, : len(each)] = each
        self.medoid = int(np.argmax(points @ points.mean(axis=0)))

    def within(self, query: np.ndarray, similarity: float) -> np.ndarray:
        """Points at least so similar to the query."""
        seen = np.zeros(len(self.points), bool)
        seen[self.medoid] = True
        best, near = np.array([self.medoid]), self.points[[self.medoid]] @ query
        frontier = best
        while len(frontier):
            new, found = self._step(frontier, seen, query)
            pool, scores = np.concatenate([best, new]), np.concatenate([near, found])
            top = np.argsort(-scores, kind="stable")[:BEAM]
            best, near = pool[top], scores[top]
            frontier = best[np.isin(best, new)]
        inside = near >= similarity - SEARCH_SLACK
        frontier, results = best[inside], [best[near >= similarity]]
        # What the greedy search saw and left behind may be in range too.
        seen[:] = False
        seen[frontier] = True
        while len(frontier):
            new, found = self._step(frontier, seen, query)
            results.append(new[found >= similarity])
            frontier = new[found >= similarity - SEARCH_SLACK]
        return np.concatenate(results)

    def _step(self, frontier: np.ndarray, seen: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        around = self.edges[frontier].ravel()
        new = np.unique(around[~seen[around]])
        seen[new] = True
        return new, self.points[new] @ query


BLOCK = ["label", "size", "cluster", "block"]


def find_links(vectors: DataFrame, centres: dict[int, np.ndarray], overlap: float, similarity: float, exact: bool = False) -> DataFrame:
    """Links of every vector: ``vec_id, n_links, joined``, a row for each block it searched.

    If ``exact``, it is compared with the whole block instead of searching the graph.

    ``joined`` is a vector that the links found in that block lead to, directly
    or not; together they hold each component together.
    """
    dealt = stored(assign(vectors, centres, overlap), "vector_clusters")
    blocks = dealt.groupBy("label", "size", "cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("blocks"))
    dealt = dealt.join(blocks, ["label", "size", "cluster"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    id_kind, label_kind = (vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label"))

    def connect(block: pa.Table) -> pa.Table:
        ids = block["vec_id"].combine_chunks()
        edges = build_graph(unit_vectors(block["vector"]))
        near = [ids.take(pa.array(sorted(each), pa.int64())).to_pylist() for each in edges]
        return pa.table({"vec_id": ids, "near": pa.array(near, pa.list_(ids.type))})

    graph = dealt.groupBy(*BLOCK).applyInArrow(connect, f"vec_id {id_kind}, near array<{id_kind}>")
    # At most one list for each cluster that the vector is in.
    united = graph.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    indexed = dealt.join(united, "vec_id")
    # Every part of a cluster's own vectors meets every block of it.
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    nodes = indexed.withColumn("part", every).select(*BLOCK, "part", "vec_id", "vector", "near")
    queries = dealt.where("home").withColumnRenamed("block", "part").withColumn("block", every)
    queries = queries.select(*BLOCK, "part", "vec_id", "vector", F.lit(None).cast(f"array<{id_kind}>").alias("near"))

    def search(group: pa.Table) -> pa.Table:
        is_node = group["near"].is_valid().combine_chunks()
        nodes, asking = group.filter(is_node), group.filter(pc.invert(is_node))
        node_ids, ask_ids = nodes["vec_id"].to_pylist(), asking["vec_id"].to_pylist()
        place = {each: k for k, each in enumerate(node_ids)}
        counts, joined = [0] * len(ask_ids), ask_ids
        if node_ids and ask_ids:
            edges = [[place[other] for other in near if other in place] for near in nodes["near"].to_pylist()]
            graph = GraphSearch(unit_vectors(nodes["vector"]), edges)
            all_ids = node_ids + [each for each in ask_ids if each not in place]
            place = {each: k for k, each in enumerate(all_ids)}
            groups = np.arange(len(all_ids))
            for k, query in enumerate(unit_vectors(asking["vector"])):
                own = place[ask_ids[k]]
                found = np.flatnonzero(graph.points @ query >= similarity) if exact else graph.within(query, similarity)
                found = found[found != own]
                counts[k] = len(found)
                together = np.unique(groups[np.append(found, own)])
                if len(together) > 1:
                    groups[np.isin(groups, together)] = together[0]
            joined = [all_ids[groups[place[each]]] for each in ask_ids]
            # A vector of another part may be joined through nodes that do not search here.
            extra = [(all_ids[k], all_ids[group]) for k, group in enumerate(groups[: len(node_ids)]) if group != k]
            ask_ids = ask_ids + [each for each, _ in extra]
            counts = counts + [0] * len(extra)
            joined = joined + [each for _, each in extra]
        return pa.table(
            {"vec_id": ask_ids, "n_links": counts, "joined": joined},
            schema=pa.schema([("vec_id", group["vec_id"].type), ("n_links", pa.int64()), ("joined", group["vec_id"].type)]),
        )

    grouped = nodes.unionByName(queries).groupBy(*BLOCK, "part")
    return stored(grouped.applyInArrow(search, f"vec_id {id_kind}, n_links long, joined {id_kind}"), "vector_links")


def audit_recall(vectors: DataFrame, links: DataFrame, similarity: float) -> float:
    """Share of a vector's true links that were found, on average over audited vectors that have any.

    A large group of copies so weighs no more than its vectors do.  More vectors are
    audited where fewer than ``AUDIT_LINKED`` have links.
    """
    audited = AUDIT_VECTORS
    while True:
        true = stored(count_links(vectors, audited, similarity).where("true_links > 0"), "true_links")
        found = links.join(F.broadcast(true), "vec_id").groupBy("vec_id", "true_links").agg(F.sum("n_links").alias("found"))
        shares = found.agg(F.sum(F.least(F.col("found") / F.col("true_links"), F.lit(1.0)))).first()[0] or 0.0
        linked = true.count()
        if linked >= AUDIT_LINKED or audited >= MOST_AUDIT_VECTORS:
            return shares / linked if linked else 1.0
        audited *= 4


def count_links(vectors: DataFrame, audited: int, similarity: float) -> DataFrame:
    """``vec_id, true_links`` of so many vectors, by comparing them with all others."""
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit("audit"))).limit(audited).toPandas()
    by_kind = {key: rows for key, rows in sample.groupby(["label", "size"])}
    shared = vectors.sparkSession.sparkContext.broadcast(
        {key: (rows["vec_id"].tolist(), unit_vectors(pa.array(rows["vector"].tolist()))) for key, rows in by_kind.items()}
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, sizes = batch.column("label").to_numpy(zero_copy_only=False), batch.column("size").to_numpy()
            for (label, size), (ids, points) in shared.value.items():
                part = batch.filter(pa.array((labels == label) & (sizes == size)))
                if len(part):
                    near = unit_vectors(part.column("vector")) @ points.T >= similarity
                    near &= np.array(part.column("vec_id").to_pylist())[:, None] != np.array(ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, batch.column("vec_id").type), pa.array(near.sum(axis=0), pa.int64())],
                        names=["vec_id", "true_links"],
                    )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    compared = vectors.mapInArrow(compare, f"vec_id {kind}, true_links long")
    return compared.groupBy("vec_id").agg(F.sum("true_links").alias("true_links"))


def near_duplicates(
    vectors: DataFrame,
    similarity: float = SIMILARITY,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector id.

    Vectors of one label link when their cosine is at least ``similarity``.
    ``component_id`` is the smallest id reachable by links.  Vectors that
    ``comparable`` leaves out have no links.  Vectors of different lengths do
    not link.  Of rows with one id, the one with the smallest label and vector
    counts.  Other columns are ignored.
    """
    usable = stored(comparable(vectors, id_col, vector_col, label_col), "vectors")
    centres = choose_centres(usable, usable.count())
    # From this overlap on, no link can be missed for want of a common cluster.
    full = 2 * (2 - 2 * similarity) ** 0.5 + 1e-9
    overlap = min(OVERLAP, full)
    links = find_links(usable, centres, overlap, similarity)
    while audit_recall(usable, links, similarity) < RECALL:
        exact = overlap == full
        overlap = min(2 * overlap, full)
        links = find_links(usable, centres, overlap, similarity, exact)
        if exact:
            break
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = link_components(links.select("vec_id", "joined")).withColumnRenamed("node", "vec_id")
    return (
        vectors.select(F.col(id_col).alias("vec_id"))
        .distinct()
        .join(counts, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )
