"""Follows per hour of follow time, each hour emitted once, late rows set aside.

A row is late when it was ingested more than ``late_after`` after its follow
time; late rows go unchanged to a side table and are not counted. Every
counted row therefore has ``followed_at >= ingested_at - late_after``.

The stream only collects. Per micro-batch (all writes keyed by batch id, so a
replay is harmless) late rows are appended to ``late/``, and counted rows are
pre-aggregated to ``(hour, followed_id, n)`` and appended to ``pending/`` by day.

How far the input is complete cannot be seen from the rows, as files may land days
late and out of order. Whoever lands the files says so: once everything ingested
before T has landed and been processed, ``emit(..., complete_until=T)`` writes the
hours that end at or before ``T - late_after``, which no counted row can reach any
more. Without a T the whole input is complete and all remaining hours are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from followgraph.sources.writers import path_exists
from followgraph.streaming.common import (
    COMMIT_SCHEMA, commit, last_commit, last_commit_before, run_available, start_batches, write_batch_partition,
)

LATE_AFTER = dt.timedelta(hours=48)
# Hours are written under the microsecond up to which they are final; this one stands for all.
EVERYTHING = 2 ** 61

PENDING_SCHEMA = "hour_start timestamp, followed_id bigint, n bigint, day date, batch_id bigint"
HOURS_SCHEMA = "hour_start timestamp, follows bigint, followed_accounts bigint, day date, batch_id bigint"
LATE_SCHEMA = ("follower_id bigint, followed_id bigint, followed_at timestamp, "
               "ingested_at timestamp, batch_id bigint")


def _hour(ts) -> F.Column:
    """Start of the UTC hour holding ``ts`` (independent of the session time zone)."""
    return F.window(ts, "1 hour")["start"]


def start(follows: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
          late_after: dt.timedelta = LATE_AFTER) -> StreamingQuery:
    """Start collecting follows per hour into ``out_dir``."""
    late_us = int(late_after.total_seconds() * 1_000_000)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("followed_at").isNotNull()).persist()
        is_late = (F.unix_micros("ingested_at") - F.unix_micros("followed_at")) > F.lit(late_us)
        write_batch_partition(rows.where(is_late), f"{out_dir}/late", batch_id)
        counted = (rows.where(~is_late)
                   .groupBy(_hour(F.col("followed_at")).alias("hour_start"), "followed_id")
                   .agg(F.count(F.lit(1)).alias("n"))
                   .withColumn("day", F.to_date("hour_start")))
        write_batch_partition(counted, f"{out_dir}/pending", batch_id, "day")
        rows.unpersist()

    return start_batches(follows, handle, checkpoint, "hourly_follows", available_now)


def emit(spark: SparkSession, out_dir: str, complete_until: dt.datetime | None = None,
         late_after: dt.timedelta = LATE_AFTER) -> None:
    """Write the hours that became final since the last call, reading only their days.

    ``complete_until`` is a time before which every ingested row has been processed; it must
    carry its time zone. A call that was interrupted is made good by the next one.
    """
    if not path_exists(spark, f"{out_dir}/pending"):
        return
    final_us = EVERYTHING
    if complete_until is not None:
        since = complete_until - late_after - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        final_us = since // dt.timedelta(microseconds=1)
    log = f"{out_dir}/emitted"
    last = last_commit(spark, log)
    if last == EVERYTHING:  # rows that came after all was said to be complete are counted in again
        final_us = EVERYTHING
    elif last is not None and last >= final_us:
        return
    pending = spark.read.schema(PENDING_SCHEMA).parquet(f"{out_dir}/pending")
    hour_end = F.unix_micros("hour_start") + F.lit(3_600_000_000)
    if final_us != EVERYTHING:
        pending = pending.where((hour_end <= final_us)
                                & (F.col("day") <= F.to_date(F.timestamp_micros(F.lit(final_us)))))
    before = last_commit_before(spark, log, final_us)
    if before is not None:
        pending = pending.where((hour_end > before)
                                & (F.col("day") >= F.date_sub(F.to_date(F.timestamp_micros(F.lit(before))), 1)))
    hours = (pending.groupBy("hour_start").agg(
        F.sum("n").cast("bigint").alias("follows"),
        F.count_distinct("followed_id").cast("bigint").alias("followed_accounts"))
        .withColumn("day", F.to_date("hour_start")))
    write_batch_partition(hours, f"{out_dir}/hours", final_us, "day")
    commit(spark, log, final_us)


def read_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """Emitted hours: ``hour_start, follows, followed_accounts``."""
    if not path_exists(spark, f"{out_dir}/emitted"):
        return spark.createDataFrame([], HOURS_SCHEMA).drop("day", "batch_id")
    finished = spark.read.schema(COMMIT_SCHEMA).parquet(f"{out_dir}/emitted").select("batch_id")
    return (spark.read.schema(HOURS_SCHEMA).parquet(f"{out_dir}/hours")
            .join(finished, "batch_id", "left_semi").select("hour_start", "follows", "followed_accounts"))


def read_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows set aside as late, unchanged."""
    return spark.read.schema(LATE_SCHEMA).parquet(f"{out_dir}/late").drop("batch_id")


def run(follows: DataFrame, out_dir: str, checkpoint: str,
        complete_until: dt.datetime | None = None) -> DataFrame:
    """Process what has landed, emit the hours that are final and return the hourly table."""
    run_available(start(follows, out_dir, checkpoint))
    emit(follows.sparkSession, out_dir, complete_until)
    return read_hours(follows.sparkSession, out_dir)
