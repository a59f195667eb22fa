"""Graph operators against a plain union-find and a breadth-first walk on made-up links."""

import random

from aidlake.operators.graph import component_roots, connected_components, upstream_closure


def _expected(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chain_star_and_random_links(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + [(400, 400)]
    nodes = sorted({n for link in links for n in link} | {500})
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    e = spark.createDataFrame([*links, (None, 3)], "src long, dst long")
    got = {r["node"]: r["group_id"] for r in connected_components(n, e).collect()}
    assert got == _expected(nodes, links)


def test_no_links(spark):
    assert component_roots(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_upstream_closure_has_least_distances_and_ends_on_cycles(spark):
    e = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("c", "d")], "src string, dst string")
    got = {(r["node"], r["upstream"]): r["distance"] for r in upstream_closure(e).collect()}
    assert got == {("a", "b"): 1, ("a", "c"): 1, ("a", "d"): 2, ("b", "c"): 1, ("b", "a"): 2, ("b", "d"): 2,
                   ("c", "a"): 1, ("c", "d"): 1, ("c", "b"): 2}
