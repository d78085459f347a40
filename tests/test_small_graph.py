"""Operators on a small hand-made graph with a cycle, two equal routes, a duplicate
edge, a self-loop, destination-only nodes (8, 10), never-followed nodes (6, 7) and
a separate component (7, 8). The graph is made up for these tests."""

from __future__ import annotations

import pytest

from followgraph.operators import degrees, traversal

EDGES = [(1, 2), (1, 3), (2, 4), (3, 4), (3, 4), (4, 1), (4, 5), (5, 5), (5, 10), (6, 4), (7, 8)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(EDGES, "src bigint, dst bigint")


@pytest.fixture(scope="module")
def edges(rows):
    return traversal.prepare_edges(rows)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_degrees(rows):
    counts = degrees.follower_counts(rows)
    assert as_dict(counts, "user_id", "followers") == {1: 1, 2: 1, 3: 1, 4: 4, 5: 2, 8: 1, 10: 1}
    assert degrees.max_followers(counts).first()["max_followers"] == 4
    assert as_dict(degrees.follower_histogram(counts), "followers", "users") == {1: 5, 2: 1, 4: 1}
    assert sum(r["followers"] * r["users"]
               for r in degrees.follower_histogram(counts).collect()) == len(EDGES)


def test_max_of_nothing_and_negative(spark):
    empty = spark.createDataFrame([], "user_id bigint, followers bigint")
    assert degrees.max_followers(empty).collect() == []
    negative = spark.createDataFrame([(1, -5), (2, -1)], "user_id bigint, followers bigint")
    assert degrees.max_followers(negative).first()["max_followers"] == 0


def test_shortest_paths(edges):
    got = as_dict(traversal.with_all_nodes(traversal.graph_nodes(edges),
                                           traversal.single_source(edges, 1)), "node", "distance")
    assert got == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3, 10: 4, 6: None, 7: None, 8: None}


def test_missing_source_reaches_nothing(edges):
    assert traversal.single_source(edges, 99).count() == 0


def test_hop_cap(edges):
    got = as_dict(traversal.single_source(edges, 1, max_hops=2), "node", "distance")
    assert got == {1: 0, 2: 1, 3: 1, 4: 2}


def test_resume_from_saved_distances(spark, edges):
    saved = spark.createDataFrame(
        [(1, 0), (2, 1), (3, 1), (4, 2), (5, 3), (10, 4), (6, 0), (7, None), (8, None)],
        "node bigint, distance bigint")
    got = as_dict(traversal.resume(edges, saved), "node", "distance")
    assert got == {1: 0, 2: 1, 3: 1, 4: 1, 5: 2, 10: 3, 6: 0}


def test_improve_touches_only_falling_nodes(spark):
    old = traversal.prepare_edges(spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "src bigint, dst bigint"))
    saved = traversal.with_all_nodes(traversal.graph_nodes(old), traversal.single_source(old, 1))
    new_rows = spark.createDataFrame([(1, 3), (5, 6)], "src bigint, dst bigint")
    full = traversal.prepare_edges(old.select("src", "dst").unionByName(new_rows))
    offers = traversal.new_edge_offers(new_rows, saved)
    improved = as_dict(traversal.improve(full, saved, offers), "node", "distance")
    assert improved == {3: 1, 4: 2}
    final = as_dict(traversal.apply_improvements(saved, traversal.improve(full, saved, offers),
                                                 traversal.graph_nodes(full)), "node", "distance")
    assert final == {1: 0, 2: 1, 3: 1, 4: 2, 5: None, 6: None}


def test_reach_by_round(edges):
    got = [tuple(r) for r in traversal.reach_by_round(traversal.single_source(edges, 1))
           .orderBy("hops").collect()]
    assert got == [(0, 1, 1), (1, 2, 3), (2, 1, 4), (3, 1, 5), (4, 1, 6)]


def test_single_edge_reaches_its_target(spark):
    one = traversal.prepare_edges(spark.createDataFrame([(1, 2)], "src bigint, dst bigint"))
    assert as_dict(traversal.single_source(one, 1), "node", "distance") == {1: 0, 2: 1}


def test_distance_laws(edges):
    dist = as_dict(traversal.single_source(edges, 1), "node", "distance")
    for u, v in EDGES:
        if u in dist:
            assert dist[v] <= dist[u] + 1
    for v, d in dist.items():
        if d > 0:
            assert any(dist.get(u) == d - 1 for u, w in EDGES if w == v)


def test_repartitioning_changes_nothing(spark, rows):
    base = as_dict(traversal.single_source(traversal.prepare_edges(rows), 1), "node", "distance")
    other = traversal.prepare_edges(rows.repartition(3), partitions=5)
    assert as_dict(traversal.single_source(other, 1), "node", "distance") == base


def test_hot_source_is_salted_and_spread(spark):
    # Made-up star: account 0 follows 400 accounts, then a short chain hangs off one of them.
    rows = [(0, i) for i in range(1, 401)] + [(400, 500), (500, 501), (7, 0)]
    edges = traversal.prepare_edges(spark.createDataFrame(rows, "src bigint, dst bigint"), partitions=4)
    salts = {r["src"]: r["salts"] for r in edges.select("src", "salts").distinct().collect()}
    assert salts[0] > 1 and all(v == 1 for k, v in salts.items() if k != 0)
    per_partition = edges.rdd.glom().map(len).collect()
    assert max(per_partition) < len(rows) / 2
    got = as_dict(traversal.single_source(edges, 7), "node", "distance")
    assert got == {**{i: 2 for i in range(1, 401)}, 7: 0, 0: 1, 500: 3, 501: 4}
    from followgraph.operators import components
    comp = {r["node"]: (r["component"], r["size"]) for r in
            components.weak_components(spark.createDataFrame(rows, "src bigint, dst bigint")).collect()}
    assert set(comp.values()) == {(0, 403)}
