"""How much the searches do on graphs with long chains, and that it doesn't change what they find."""

from __future__ import annotations

import pytest

from followgraph.operators import  traversal


def counted(monkeypatch, owner, name: str, size) -> list[int]:
    """Sizes of what a function is called with, as ``size(*arguments)``."""
    calls, original = [], getattr(owner, name)

    def call(*args, **kwargs):
        calls.append(size(*args))
        return original(*args, **kwargs)

    monkeypatch.setattr(owner, name, call)
    return calls


def prepared(spark, edges):
    return traversal.prepare_edges(spark.createDataFrame(edges, "src bigint, dst bigint"))


def test_levels_of_few_nodes_are_checkpointed_together(spark, monkeypatch):
    edges = prepared(spark, [(i, i + 1) for i in range(1, 15)])
    checkpoints = counted(monkeypatch, type(edges), "checkpoint", lambda *_: 1)
    found = {tuple(row) for row in traversal.single_source(edges, 1).collect()}
    assert found == {(i, i - 1) for i in range(1, 16)}
    assert len(checkpoints) <= 4


@pytest.mark.parametrize("few", [0, 3])
def test_looked_up_and_joined_levels_agree(spark, monkeypatch, few):
    # From 1 a chain, a node with six successors, and a chain again that leads back.
    monkeypatch.setattr(traversal, "FEW", few)
    edges = prepared(spark, [(1, 2), (2, 3), *((3, i) for i in range(10, 16)), (15, 20), (20, 21), (21, 1)])
    sources = spark.createDataFrame([(1,), (20,)], "source bigint")
    from_one = {1: 0, 2: 1, 3: 2, **dict.fromkeys(range(10, 16), 3), 20: 4, 21: 5}
    from_twenty = {20: 0, 21: 1, 1: 2, 2: 3, 3: 4, **dict.fromkeys(range(10, 16), 5)}
    found = {tuple(row) for row in traversal.multi_source(edges, sources).collect()}
    assert found == {(s, node, d) for s, to in ((1, from_one), (20, from_twenty)) for node, d in to.items()}


def test_only_offers_that_lower_a_distance_are_searched(spark, monkeypatch):
    edges = prepared(spark, [(1, 2), (2, 3), (3, 4), (1, 3), (4, 2)])
    saved = spark.createDataFrame([(1, 0), (2, 1), (3, 2), (4, 3), (5, None)], "node bigint, distance bigint")
    offers = spark.createDataFrame([(3, 1), (3, 2), (2, 4), (1, 0)], "node bigint, distance bigint")
    starts = counted(monkeypatch, traversal, "leveled_search", lambda edges, starts, *_: starts.count())
    assert {tuple(row) for row in traversal.improve(edges, saved, offers).collect()} == {(3, 1), (4, 2)}
    assert starts == [1]


def test_starts_that_were_reached_earlier_make_no_levels(spark, monkeypatch):
    edges = prepared(spark, [(1, i) for i in range(2, 40)])
    starts = spark.createDataFrame([(1, 0), *((i, i) for i in range(2, 40))], "node bigint, distance bigint")
    levels = counted(monkeypatch, traversal, "unsettled", lambda *_: 1)
    assert {tuple(row) for row in traversal.leveled_search(edges, starts).collect()} == {(1, 0), *((i, 1) for i in range(2, 40))}
    assert len(levels) == 3
