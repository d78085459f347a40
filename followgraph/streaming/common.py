"""Shared pieces of the streaming jobs: the follows stream and batch-keyed tables.

Exactly-once output comes from two rules. Structured Streaming replays an
unfinished micro-batch with the same batch id after a restart, and every
``foreachBatch`` writer here writes under that batch id with overwrite
semantics (a partition or version folder per batch), so a replay replaces
what the failed attempt left instead of adding to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from followgraph.sources.writers import path_exists

FOLLOWS_SCHEMA = ("follower_id bigint, followed_id bigint, "
                  "followed_at timestamp, ingested_at timestamp")
COMMIT_SCHEMA = "batch_id bigint, committed_at timestamp"


def follows_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Follows rows arriving as Parquet files under ``path``, a few files per micro-batch."""
    reader = spark.readStream.schema(FOLLOWS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_batches(stream: DataFrame, handler, checkpoint: str, name: str,
                  available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Start ``handler(batch_df, batch_id)`` over a stream with its own checkpoint."""
    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_batch_partition(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write rows tagged with ``batch_id``, replacing only this batch's partitions."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, "batch_id").parquet(path))


def commit(spark: SparkSession, path: str, batch_id: int) -> None:
    """Record that a batch's versioned output is complete."""
    (spark.createDataFrame([(batch_id, dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA)
     .write.mode("append").parquet(path))


def last_commit_before(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """The latest committed batch id below ``batch_id`` (None when there is none)."""
    if not path_exists(spark, path):
        return None
    top = (spark.read.schema(COMMIT_SCHEMA).parquet(path)
           .where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0])
    return None if top is None else int(top)


def last_commit(spark: SparkSession, path: str) -> int | None:
    return last_commit_before(spark, path, 2 ** 62)
