"""Numbers for text account ids, so that graph jobs can run on integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.operators.traversal import graph_nodes
from followgraph.session import saved


def numbered_ids(edges: DataFrame) -> DataFrame:
    """``(id, node)``: a different 64-bit number for every text id at either end of an edge.

    Every task numbers its own ids within a range of its own, so no two can clash and
    no task sees them all. The table is written once and is from then on the only source
    of the numbers.
    """
    ids = graph_nodes(edges).select(F.col("node").alias("id"))
    return saved(ids.withColumn("node", F.monotonically_increasing_id()), "account-numbers")


def with_numbers(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Edges between text ids as distinct edges between their numbers.

    The table of numbers has a row per id, so Spark can split the joins for popular accounts.
    """
    for end in ("src", "dst"):
        edges = edges.join(ids.select(F.col("id").alias(end), F.col("node").alias(f"{end}_node")), end).drop(end)
    return edges.select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"))
