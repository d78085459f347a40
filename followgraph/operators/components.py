"""Connected components of an undirected graph by contracting it to stars.

Each round links every node's larger neighbours to the smallest node it knows, then
every node's smaller neighbours to the smallest of them. Both steps keep the components
and shorten paths, so a chain of n nodes needs about log(n) rounds rather than n. When
a round changes no link, each node is linked to the smallest node of its component.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.session import saved

log = logging.getLogger(__name__)


def connected_components(links: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``(node, component)`` of every linked node, with the component's smallest node.

    Links have no direction; NULL ends and links of a node to itself are ignored.
    """
    edges = saved(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(),
                  "components")
    before, rounds = None, 0
    while (now := _signature(edges)) != before:
        before, rounds = now, rounds + 1
        log.info("round %d: %d links", rounds, now[0])
        edges = saved(_small_stars(_large_stars(edges)), "components")
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).union(roots)


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, low))"),
                           F.expr("sum(cast(hash(low, node) as bigint))")).first())


def _large_stars(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest of it and its neighbours."""
    both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.min("low").alias("m"))
    return (both.where("low > node").join(smallest, "node")
            .select(F.col("low").alias("node"), F.least("m", "node").alias("low")).distinct())


def _small_stars(edges: DataFrame) -> DataFrame:
    """Link the smaller neighbours of every node, and the node, to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("low").alias("m"))
    moved = (edges.join(smallest, "node").where("low != m")
             .select(F.col("low").alias("node"), F.col("m").alias("low")))
    return moved.union(smallest.select("node", F.col("m").alias("low"))).distinct()


def weak_components(edges: DataFrame) -> DataFrame:
    """``(node, component, size)``: the smallest node id in each node's group and the group size.

    Sizes come from an aggregation joined back on the component id, so a giant
    component is counted with partial aggregation rather than in one task.
    """
    pairs = edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint"))
    # A node that only links to itself has no link to another one and is its own group.
    alone = pairs.where("src = dst").select(F.col("src").alias("node"), F.col("src").alias("component"))
    labels = saved(connected_components(pairs).union(alone)
                   .groupBy("node").agg(F.min("component").alias("component")), "component-labels")
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
