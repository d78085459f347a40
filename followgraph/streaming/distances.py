"""Hop distances from one account kept current as follows stream in.

Each micro-batch appends its edges to an edge store (a partition per batch
id) and continues the previous distance version: the new edges offer
``d(u) + 1`` to their targets, and only nodes whose distance falls are
visited, level by level, over all edges received so far. The result is
written as a new version named by batch id and then committed, so a replayed
batch recomputes the same version from the same previous one. Distances only
ever fall from one commit to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from followgraph.operators import traversal
from followgraph.streaming.common import (
    commit, last_commit, last_commit_before, run_available, start_batches, write_batch_partition,
)

SOURCE = 1
EDGE_SCHEMA = "src bigint, dst bigint, batch_id bigint"
DISTANCE_SCHEMA = "node bigint, distance bigint"


def start(follows: DataFrame, table_dir: str, checkpoint: str, source: int = SOURCE,
          available_now: bool = True) -> StreamingQuery:
    """Start maintaining distances from ``source`` under ``table_dir``."""

    def advance(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_edges = batch.select(F.col("follower_id").alias("src"),
                                 F.col("followed_id").alias("dst")).distinct()
        write_batch_partition(new_edges, f"{table_dir}/edges", batch_id)
        received = (spark.read.schema(EDGE_SCHEMA).parquet(f"{table_dir}/edges")
                    .where(F.col("batch_id") <= batch_id).select("src", "dst"))
        edges = traversal.prepare_edges(received)
        previous = last_commit_before(spark, f"{table_dir}/log", batch_id)
        saved = (spark.createDataFrame([], DISTANCE_SCHEMA) if previous is None else
                 spark.read.schema(DISTANCE_SCHEMA).parquet(f"{table_dir}/v={previous}"))
        nodes = traversal.graph_nodes(edges)
        offers = traversal.new_edge_offers(new_edges, saved).unionByName(
            nodes.where(F.col("node") == F.lit(source))
            .select("node", F.lit(0).cast("bigint").alias("distance")))
        improved = traversal.improve(edges, saved, offers)
        table = traversal.apply_improvements(saved, improved, nodes)
        table.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")
        commit(spark, f"{table_dir}/log", batch_id)
        edges.unpersist()

    return start_batches(follows, advance, checkpoint, "distances_from_source", available_now)


def read_distances(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current ``(node, distance)`` table."""
    v = last_commit(spark, f"{table_dir}/log")
    if v is None:
        return spark.createDataFrame([], DISTANCE_SCHEMA)
    return spark.read.schema(DISTANCE_SCHEMA).parquet(f"{table_dir}/v={v}")


def run(follows: DataFrame, table_dir: str, checkpoint: str, source: int = SOURCE) -> DataFrame:
    run_available(start(follows, table_dir, checkpoint, source))
    return read_distances(follows.sparkSession, table_dir)
