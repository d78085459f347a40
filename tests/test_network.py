"""Structure of made-up small graphs with a hub, against brute force, and of the tables against SQL."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from followgraph.operators import  strong_components
from tests.oracle import assert_same_rows


def graph(seed: int) -> list[tuple[int, int]]:
    """A hub that most nodes follow, rings of several sizes, a long chain and a few random edges."""
    rng = random.Random(seed)
    edges = [(i, 1) for i in range(2, 120)] + [(1, i) for i in range(60, 90)] + [(1, 1), (500, 500), (2, 1)]
    for first, size in ((200, 2), (210, 5), (220, 9)):
        edges += [(first + i, first + (i + 1) % size) for i in range(size)]
    edges += [(300 + i, 301 + i) for i in range(12)] + [(204 + seed, 210), (215, 220), (300, 1)]
    return edges + [(rng.randrange(1, 130), rng.randrange(1, 130)) for _ in range(150)]


@pytest.fixture(scope="module", params=[1, 2])
def small(request, spark):
    edges = graph(request.param)
    nodes = sorted({node for edge in edges for node in edge})
    return edges, nodes, spark.createDataFrame(edges, "src bigint, dst bigint")


def test_strong_components(small):
    edges, nodes, table = small
    place = {node: i for i, node in enumerate(nodes)}
    reach = np.eye(len(nodes), dtype=bool)
    for src, dst in edges:
        reach[place[src], place[dst]] = True
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    together = reach & reach.T
    want = [(node, nodes[int(np.argmax(together[i]))], int(together[i].sum())) for node, i in place.items()]
    assert_same_rows(strong_components.strong_components(table).collect(), want)


def neighbours(edges: list[tuple[int, int]], nodes: list[int]) -> dict[int, set[int]]:
    near = {node: set() for node in nodes}
    for src, dst in edges:
        if src != dst:
            near[src].add(dst)
            near[dst].add(src)
    return near
