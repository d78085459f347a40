"""Drop re-delivered copies from the follows stream, writing each distinct row once.

Copies agree on all four columns (a NULL follow time equals NULL), so they
share an ingest day. Each micro-batch is deduplicated within itself and then
anti-joined against the rows already written for the same ingest days only,
which partition pruning turns into a small read. The result does not depend
on how rows are cut into batches, and no state grows without bound.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from followgraph.sources.writers import path_exists
from followgraph.streaming.common import run_available, start_batches, write_batch_partition

COLUMNS = ["follower_id", "followed_id", "followed_at", "ingested_at"]
TABLE_SCHEMA = ("follower_id bigint, followed_id bigint, followed_at timestamp, "
                "ingested_at timestamp, ingest_day date, batch_id bigint")


def start(follows: DataFrame, table_dir: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    """Start appending each distinct follows row to ``table_dir`` once."""

    def append_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.select(*COLUMNS).dropDuplicates()
                .withColumn("ingest_day", F.to_date("ingested_at")))
        rows = rows.persist()
        fresh = rows
        if path_exists(spark, table_dir):
            days = [r[0] for r in rows.select("ingest_day").distinct().collect()]
            written = (spark.read.schema(TABLE_SCHEMA).parquet(table_dir)
                       .where(F.col("ingest_day").isin(days) & (F.col("batch_id") < batch_id))
                       .select(*COLUMNS))
            same = reduce(lambda a, b: a & b,
                          [rows[c].eqNullSafe(written[c]) for c in COLUMNS])
            fresh = rows.join(written, same, "left_anti")
        write_batch_partition(fresh, table_dir, batch_id, "ingest_day")
        rows.unpersist()

    return start_batches(follows, append_new, checkpoint, "dedup_follows", available_now)


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The written distinct follows rows."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], ", ".join(TABLE_SCHEMA.split(", ")[:4]))
    return spark.read.schema(TABLE_SCHEMA).parquet(table_dir).select(*COLUMNS)


def run(follows: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    run_available(start(follows, table_dir, checkpoint))
    return read_table(follows.sparkSession, table_dir)
