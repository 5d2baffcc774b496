"""Connected components against a union-find over the same edges."""

import random

from recall_lake.operators.components import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for node, hub in edges:
        by_hub.setdefault(hub, []).append(node)
    for members in by_hub.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_matches_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(60)]
    # a long chain, so labels need many rounds to travel, plus random links
    edges = [(nodes[i], 1000 + i) for i in range(20)] + [(nodes[i + 1], 1000 + i) for i in range(20)]
    edges += [(rnd.choice(nodes[25:]), rnd.randint(0, 15)) for _ in range(40)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "node string, hub long")
    got = {r.node: r.component for r in connected_components(ndf, edf).collect()}
    assert got == union_find(nodes, edges)


def test_a_long_chain_resolves_to_its_smallest_name(spark):
    edges = spark.range(500).selectExpr("explode(array(id, id + 1)) AS node", "id AS hub")
    nodes = spark.range(503).withColumnRenamed("id", "node")
    found = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert found == {**{n: 0 for n in range(501)}, 501: 501, 502: 502}
