"""Connected components against a brute-force union-find on made-up graphs."""

import random

from tessera.operators.components import connected_components


def _brute(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        if n in parent:
            by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_chain_star_and_isolated(spark):
    nodes = list(range(1, 13))
    # A long chain 1-2-...-8 through keys, a star on key "hub", and isolated 12.
    edges = [(i, f"c{i}") for i in range(1, 8)] + [(i + 1, f"c{i}") for i in range(1, 8)]
    edges += [(9, "hub"), (10, "hub"), (11, "hub"), (99, "hub"), (None, "c1"), (3, None)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(edges, "node long, key string"))
    assert {r.node: r.component for r in got.collect()} == _brute(nodes, [e for e in edges if None not in e])


def test_random_graphs(spark):
    rng = random.Random(4)
    for _ in range(2):
        nodes = list(range(60))
        edges = [(rng.randrange(60), f"k{rng.randrange(45)}") for _ in range(50)]
        got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                                   spark.createDataFrame(edges, "node long, key string"))
        assert {r.node: r.component for r in got.collect()} == _brute(nodes, edges)
