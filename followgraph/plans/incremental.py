"""Incremental maintenance: merge new follows into stored results instead of recomputing.

Stored tables are versioned folders ``<store>/v=<n>`` plus a commit log
``<store>/log``: a version becomes current only once its log row is written,
so a crash between the two leaves the previous version current and a rerun
simply writes the version again. The log also records which ingest range each
version merged, so no row is merged twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators import degrees, traversal
from followgraph.session import new_work_dir
from followgraph.sources.tables import follow_edges, follow_rows, read_follows
from followgraph.sources.writers import path_exists

CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SOURCE = 1

LOG_SCHEMA = "version bigint, range_start timestamp, range_end timestamp, committed_at timestamp"


def _log(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/log"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def current_version(spark: SparkSession, store: str) -> int | None:
    top = _log(spark, store).agg(F.max("version")).first()[0]
    return None if top is None else int(top)


def read_version(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The current version of a stored table."""
    v = current_version(spark, store)
    if v is None:
        raise FileNotFoundError(f"no committed version under {store}")
    return spark.read.schema(schema).parquet(f"{store}/v={v}")


def _commit(spark: SparkSession, store: str, table: DataFrame, start, end) -> None:
    v = (current_version(spark, store) or 0) + 1
    table.write.mode("overwrite").parquet(f"{store}/v={v}")
    spark.createDataFrame([(v, start, end, dt.datetime.now(dt.timezone.utc))], LOG_SCHEMA) \
        .write.mode("append").parquet(f"{store}/log")


def _within(start, end) -> Column:
    """Whether a row was ingested in ``[start, end)``; None leaves that side open."""
    time = F.col("ingested_at")
    after = F.lit(True) if start is None else time >= F.lit(start)
    return after if end is None else after & (time < F.lit(end))


def _merged(spark: SparkSession, store: str) -> Column:
    """Whether a row lies in a range that the store already holds; versions without rows have no end."""
    ranges = _log(spark, store).where("range_end IS NOT NULL").select("range_start", "range_end").collect()
    return reduce(lambda found, row: found | _within(row.range_start, row.range_end), ranges, F.lit(False))


def _closed_end(follows: DataFrame, start, end):
    """``end``, or just after the latest row of an open range; None if that has no row.

    Only what has been seen is recorded as merged, so rows that arrive later are still new.
    """
    if end is not None:
        return end
    latest = follows.where(_within(start, None)).agg(
        (F.max("ingested_at") + F.expr("INTERVAL 0.000001 SECOND")).alias("end")).first()
    return latest["end"]


# -- follower counts -------------------------------------------------------------

COUNT_SCHEMA = "user_id bigint, followers bigint"


def merge_follower_counts(follows: DataFrame, store: str, start=None, end=None) -> bool:
    """Upsert the counts of follows ingested in ``[start, end)`` into the stored count table.

    Existing accounts get their count raised, new accounts are inserted and
    the rest keep their row. Merged ranges are logged, and only rows outside them
    are merged, so ranges may repeat or overlap; returns whether there were any. A new
    store gets an empty table if there were none.
    """
    spark = follows.sparkSession
    end = _closed_end(follows, start, end)
    new = follows.where(_within(start, end) & ~_merged(spark, store))
    if end is None or new.isEmpty():
        if current_version(spark, store) is None:
            _commit(spark, store, spark.createDataFrame([], COUNT_SCHEMA), None, None)
        return False
    delta = degrees.follower_counts(follow_rows(new))
    if current_version(spark, store) is None:
        table = delta
    else:
        stored = read_version(spark, store, COUNT_SCHEMA)
        table = (stored.join(delta.withColumnRenamed("followers", "added"), "user_id", "full")
                 .select("user_id", (F.coalesce("followers", F.lit(0))
                                     + F.coalesce("added", F.lit(0))).cast("bigint").alias("followers")))
    _commit(spark, store, table, start, end)
    return True


def follower_counts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts stored from rows ingested before the cutoff, then the later rows merged in."""
    store = new_work_dir(spark, "follower-count-store")
    follows = read_follows(spark, tables_dir)
    merge_follower_counts(follows, store, None, CUTOFF)
    merge_follower_counts(follows, store, CUTOFF, None)
    return read_version(spark, store, COUNT_SCHEMA)


# -- hop distances -----------------------------------------------------------------

DISTANCE_SCHEMA = "node bigint, distance bigint"


def save_distances(follows: DataFrame, store: str, source: int = SOURCE, end=None) -> None:
    """Compute and store distances from ``source`` over follows ingested before ``end``."""
    spark = follows.sparkSession
    edges = traversal.prepare_edges(follow_edges(follows.where(_within(None, end))))
    table = traversal.with_all_nodes(traversal.graph_nodes(edges),
                                     traversal.single_source(edges, source))
    _commit(spark, store, table, None, _closed_end(follows, None, end))
    edges.unpersist()


def update_distances(follows: DataFrame, store: str, start, end=None, source: int = SOURCE) -> bool:
    """Continue stored distances after the follows ingested in ``[start, end)`` arrive.

    Only nodes whose distance falls are visited: new edges offer ``d(u) + 1``
    to their targets, and improvements spread level by level over the full
    edge set with the stored distances as the ceiling.
    """
    spark = follows.sparkSession
    end = _closed_end(follows, start, end)
    merged = _merged(spark, store)
    new = follows.where(_within(start, end) & ~merged)
    if end is None or new.isEmpty():
        return False
    saved = read_version(spark, store, DISTANCE_SCHEMA)
    new_rows = follow_edges(new)
    edges = traversal.prepare_edges(follow_edges(follows.where(merged | _within(start, end))))
    nodes = traversal.graph_nodes(edges).unionByName(saved.select("node")).distinct()
    offers = traversal.new_edge_offers(new_rows, saved)
    # A source that was not a node before starts at 0 once it appears.
    offers = offers.unionByName(nodes.where(F.col("node") == F.lit(source))
                                .select("node", F.lit(0).cast("bigint").alias("distance")))
    improved = traversal.improve(edges, saved, offers)
    _commit(spark, store, traversal.apply_improvements(saved, improved, nodes), start, end)
    edges.unpersist()
    return True


def shortest_paths_incremental(spark: SparkSession, tables_dir: str, source: int = SOURCE) -> DataFrame:
    """Distances saved before the cutoff, then continued after the later follows arrive."""
    store = new_work_dir(spark, "distance-store")
    follows = read_follows(spark, tables_dir)
    save_distances(follows, store, source, CUTOFF)
    update_distances(follows, store, CUTOFF, None, source)
    return read_version(spark, store, DISTANCE_SCHEMA)
