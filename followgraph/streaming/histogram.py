"""The degree histogram (accounts per follower count) kept current while follows stream in.

It follows the table of streamed follower counts: whenever a micro-batch has written a new
version of the counts, the histogram of that version is written under the same batch id.
All of it is hash aggregation with map-side counting, so no account is too popular.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from followgraph.operators.degrees import follower_histogram
from followgraph.streaming import follower_counts
from followgraph.streaming.common import last_commit, run_available

HIST_SCHEMA = "followers bigint, users bigint"


def start(follows: DataFrame, table_dir: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Start maintaining the histogram, and the counts it is made of, under ``table_dir``."""

    def write(counts: DataFrame, batch_id: int) -> None:
        follower_histogram(counts).write.mode("overwrite").parquet(f"{table_dir}/histogram/v={batch_id}")

    return follower_counts.start(follows, f"{table_dir}/counts", checkpoint, available_now, write)


def read_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current histogram ``(followers, users)``."""
    version = last_commit(spark, f"{table_dir}/counts/log")
    if version is None:
        return spark.createDataFrame([], HIST_SCHEMA)
    return spark.read.schema(HIST_SCHEMA).parquet(f"{table_dir}/histogram/v={version}")


def run(follows: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    run_available(start(follows, table_dir, checkpoint))
    return read_histogram(follows.sparkSession, table_dir)
