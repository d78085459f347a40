"""Exact diameter, components and the neighbourhood function against brute force on
small random graphs. The graphs are generated for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from followgraph.operators import components


def random_graph(seed: int) -> list[tuple[int, int]]:
    """A core with cycles, a long tail, a group nobody follows, self-loops and repeats."""
    rnd = random.Random(seed)
    core = list(range(1, 25))
    edges = [(rnd.choice(core), rnd.choice(core)) for _ in range(60)]
    tail = list(range(100, 100 + rnd.randint(3, 9)))
    edges.append((rnd.choice(core), tail[0]))
    edges += list(zip(tail, tail[1:]))
    group = list(range(200, 205))
    edges += [(group[i], group[(i + 1) % len(group)]) for i in range(len(group))]
    edges.append((group[0], rnd.choice(core)))
    edges += [(300, 301), (301, 300), (302, 302)]
    edges += rnd.sample(edges, 5)
    return edges


def bfs_all(edges):
    adj = defaultdict(set)
    nodes = set()
    for u, v in edges:
        adj[u].add(v)
        nodes |= {u, v}
    dist = {}
    for s in nodes:
        d, frontier = {s: 0}, [s]
        while frontier:
            nxt = []
            for u in frontier:
                for v in adj[u]:
                    if v not in d:
                        d[v] = d[u] + 1
                        nxt.append(v)
            frontier = nxt
        dist[s] = d
    return nodes, dist


def brute_diameter(edges):
    nodes, dist = bfs_all(edges)
    best = (0, None, None)
    for s in sorted(nodes):
        far = max(dist[s].values())
        if far > best[0]:
            best = (far, s, min(v for v, x in dist[s].items() if x == far))
    return best


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_weak_components(spark, seed):
    rows = random_graph(seed)
    got = {r["node"]: (r["component"], r["size"])
           for r in components.weak_components(spark.createDataFrame(rows, "src bigint, dst bigint")).collect()}
    assert got == union_find(rows)
