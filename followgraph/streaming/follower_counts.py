"""Follower counts kept current while follows stream in.

The counts live in Spark's state store: a streaming ``groupBy(followed_id)
.count()`` in update mode emits, per micro-batch, the new count of every
account that changed. Each batch merges them into the previous version of the
count table and writes the next one, named by batch id, with one row per
account. A replayed batch rewrites the same version, so no row is lost or
counted twice across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from followgraph.streaming.common import (
    commit, last_commit, last_commit_before, run_available, start_batches,
)

COUNTS_SCHEMA = "user_id bigint, followers bigint"


def start(follows: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True,
          on_version: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start maintaining ``table_dir`` from a follows stream.

    ``on_version(counts, batch_id)`` is called with every new version before it is committed.
    """
    counts = follows.groupBy(F.col("followed_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("followers"))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        rows = changed.select("user_id", "followers")
        previous = last_commit_before(spark, f"{table_dir}/log", batch_id)
        if previous is not None:
            # Counts only grow, so an account's larger count is its current one.
            rows = rows.unionByName(spark.read.schema(COUNTS_SCHEMA).parquet(f"{table_dir}/v={previous}"))
        version = f"{table_dir}/v={batch_id}"
        rows.groupBy("user_id").agg(F.max("followers").alias("followers")).write.mode("overwrite").parquet(version)
        if on_version is not None:
            on_version(spark.read.schema(COUNTS_SCHEMA).parquet(version), batch_id)
        commit(spark, f"{table_dir}/log", batch_id)

    return start_batches(counts, upsert, checkpoint, "follower_counts", available_now, "update")


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current ``(user_id, followers)``, one row per followed account."""
    version = last_commit(spark, f"{table_dir}/log")
    if version is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{table_dir}/v={version}")


def run(follows: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Process everything available now, then return the maintained table."""
    run_available(start(follows, table_dir, checkpoint))
    return read_counts(follows.sparkSession, table_dir)
