"""Strongly connected components: groups of nodes that can reach each other.

A search forwards and one backwards from a well-connected node find the largest component at
once. What is left is split by what those searches reached, since no component crosses that
border. Then, until no edge is left: nodes without an incoming or outgoing edge are cut off; every
node takes the smallest node that reaches it as its colour; and a search backwards within each
colour from the node that gave it finds one component per colour.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.operators.traversal import (
    expand, graph_nodes, hot_sources, leveled_search, prepare_edges, reverse_edges, single_source, static_plans,
)
from followgraph.session import saved, shuffle_partitions


def spread_minimum(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``(node, label)`` with the smallest label of the node and all nodes that reach it.

    ``edges`` must be prepared; ``labels`` has every node once. In each round only nodes whose
    label fell pass it on, and neither edges nor labels are moved.
    """
    hot = hot_sources(edges)
    spark = edges.sparkSession
    with static_plans(spark):
        state = (labels.select("node", "label", F.lit(True).alias("fell"))
                 .repartition(shuffle_partitions(spark), "node").checkpoint())
        while not state.where("fell").isEmpty():
            offers = (expand(state.where("fell").select("label", "node"), edges, ["label"], hot)
                      .groupBy("node").agg(F.min("label").alias("offer")))
            fell = F.coalesce(F.col("offer") < F.col("label"), F.lit(False))
            state = state.join(offers, "node", "left").select(
                "node", F.when(fell, F.col("offer")).otherwise(F.col("label")).alias("label"),
                fell.alias("fell")).checkpoint()
    return state.select("node", "label")


def _within(edges: DataFrame, classes: DataFrame) -> DataFrame:
    """Edges whose two ends are in the same class; nodes without a class lose their edges."""
    ends = [classes.select(F.col("node").alias(end), F.col("class").alias(f"{end}_class")) for end in ("src", "dst")]
    return saved(edges.join(ends[0], "src").join(ends[1], "dst").where("src_class = dst_class").select("src", "dst"),
                 "edges-within")


def _trimmed(edges: DataFrame) -> DataFrame:
    """Edges without those of nodes that lie on no cycle, as long as that removes a tenth of them."""
    size = edges.count()
    while size:
        entered = edges.select(F.col("dst").alias("src")).distinct()
        left = edges.select(F.col("src").alias("dst")).distinct()
        edges = saved(edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi"), "trimmed-edges")
        before, size = size, edges.count()
        if size > 0.9 * before:
            break
    return edges


def _around_hub(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The component of the node with most edges both ways, and the edges that others can lie on."""
    ins = edges.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("ins"))
    outs = edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("outs"))
    hub = ins.join(outs, "node").orderBy(F.desc(F.least("ins", "outs")), "node").first()
    if hub is None:
        return edges.select(F.col("src").alias("node"), F.col("src").alias("component")).limit(0), edges.limit(0)
    reached = []
    for ways in (edges, reverse_edges(edges)):
        graph = prepare_edges(ways)
        reached.append(single_source(graph, hub["node"]).select("node"))
        graph.unpersist()
    forwards, backwards = (nodes.withColumn(name, F.lit(True)) for nodes, name in zip(reached, ("after", "before")))
    classes = saved(graph_nodes(edges).join(forwards, "node", "left").join(backwards, "node", "left").select(
        "node", F.when(F.col("after") & F.col("before"), 0).when(F.col("after"), 1).when(F.col("before"), 2)
        .otherwise(3).alias("class")), "hub-classes")
    members = classes.where("class = 0").select("node")
    smallest = members.agg(F.min("node")).first()[0]
    return (members.withColumn("component", F.lit(smallest).cast("bigint")),
            _within(edges, classes.where("class > 0")))


def strong_components(edges: DataFrame) -> DataFrame:
    """``(node, component, size)``: the smallest node of each node's component and its size.

    ``edges`` are directed ``(src, dst)``; repeats and edges of a node to itself make no difference.
    """
    pairs = edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint"))
    rest = saved(pairs.where("src != dst").distinct(), "strong-edges")
    found, rest = _around_hub(rest)
    parts = [found]
    while not (rest := _trimmed(rest)).isEmpty():
        graph = prepare_edges(rest)
        colours = spread_minimum(graph, graph_nodes(rest).withColumn("label", F.col("node")))
        graph.unpersist()
        rest = _within(rest, colours.withColumnRenamed("label", "class"))
        back = prepare_edges(reverse_edges(rest))
        roots = colours.where("node = label").select("node", F.lit(0).alias("distance"))
        members = saved(leveled_search(back, roots).select("node").join(colours, "node")
                        .withColumnRenamed("label", "component"), "strong-members")
        back.unpersist()
        parts.append(members)
        rest = rest.join(members.select(F.col("node").alias("src")), "src", "left_anti").join(
            members.select(F.col("node").alias("dst")), "dst", "left_anti")
    labels = saved(graph_nodes(pairs).join(reduce(DataFrame.union, parts), "node", "left")
                   .select("node", F.coalesce("component", "node").alias("component")), "strong-labels")
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
