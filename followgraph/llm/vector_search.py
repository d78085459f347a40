"""Approximate nearest neighbours: a small-world graph per shard, and the shards' results merged.

Vectors are dealt to shards of about ``shard_rows`` by their hash. Each shard becomes one row of
the index: its vectors and the flat link arrays of its graph (see `neighbour_graph`). A search
sends the queries, in blocks of bounded size, to every shard and merges what the shards find.

Equal vectors are indexed once, with their smallest ids, so any number of copies neither fills a
shard nor crowds the links of their neighbours.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followgraph.llm import neighbour_graph
from followgraph.session import saved

SHARD_ROWS = 8192
BLOCK_ROWS = 50_000  # queries that one task takes to one shard
INDEX = "dimensions int, shard int, ids array<array<bigint>>, vectors binary, levels array<binary>"


def _usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of rows whose vector has a direction: finite numbers that aren't all zero."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (rows.select(F.col(id_column).cast("bigint").alias("id"),
                        F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def _parts(rows: int, most: int) -> int:
    return max(1, -(-rows // most))


def build_index(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                nearest: int = 10, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index of all vectors, a row per shard, for searches of up to ``nearest`` neighbours.

    Rows without an id and vectors that are NULL, empty, all zero or hold a NULL, NaN or infinite
    number are left out. Vectors of different lengths lie in different shards. Rows that repeat an
    id and its vector count once. Other columns are ignored.
    """
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    distinct = saved(_usable(vectors, id_column, vector_column).withColumn("rank", rank)
                     .where(F.col("rank") <= nearest + 1)
                     .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")), "distinct-vectors")
    shards = _parts(distinct.count(), shard_rows)
    dealt = distinct.select(F.size("vector").alias("dimensions"),
                            F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "ids", "vector")
    return saved(dealt.groupBy("dimensions", "shard").applyInArrow(_index_shard, INDEX), "vector-index")


def _matrix(lists: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _index_shard(shard: pa.Table) -> pa.Table:
    """One row with the graph over a shard's vectors."""
    dimensions = shard["dimensions"][0].as_py()
    first = np.array([ids[0] for ids in shard["ids"].to_pylist()])
    order = np.random.default_rng(42).permutation(np.argsort(first, kind="stable"))
    vectors = _matrix(shard["vector"], dimensions)[order]
    levels = neighbour_graph.build((vectors / np.abs(vectors).max()).astype(np.float32))
    return pa.table({
        "dimensions": pa.array([dimensions], pa.int32()), "shard": shard["shard"][:1],
        "ids": pa.array([shard["ids"].take(pa.array(order)).to_pylist()], pa.list_(pa.list_(pa.int64()))),
        "vectors": pa.array([vectors.tobytes()], pa.binary()),
        "levels": pa.array([[links.astype(np.int32).tobytes() for links in levels]], pa.list_(pa.binary()))})


def nearest_neighbours(index: DataFrame, queries: DataFrame, id_column: str = "vec_id",
                       vector_column: str = "embedding", nearest: int = 10, beam: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score) of the nearest vectors found for every query, nearest first.

    ``score`` is the Euclidean distance in double precision; of equal ones the smaller id comes
    first. A query never finds its own id. An id that repeats with other vectors is as near as the
    nearest of them. Queries that `build_index` would leave out have no rows. ``nearest`` may be
    at most that of the index. A wider ``beam`` finds more of the true neighbours and takes longer.
    """
    asked = saved(_usable(queries, id_column, vector_column).distinct(), "vector-queries")
    blocks = _parts(asked.count(), BLOCK_ROWS)
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    keys = ["dimensions", "shard", "block"]
    sent = asked.select(F.size("vector").alias("dimensions"), each(shards).alias("shard"),
                        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "vector")
    found = (index.withColumn("block", each(blocks)).groupBy(*keys).cogroup(sent.groupBy(*keys))
             .applyInArrow(_search_shard(nearest, beam), "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def _search_shard(nearest: int, beam: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(queries):
            dimensions = shard["dimensions"][0].as_py()
            vectors = np.frombuffer(shard["vectors"][0].as_py()).reshape(-1, dimensions)
            scale = np.abs(vectors).max()
            small = (vectors / scale).astype(np.float32)
            levels = [np.frombuffer(links.as_py(), np.int32).reshape(-1, neighbour_graph.LINKS)
                      for links in shard["levels"][0]]
            lists = shard["ids"].combine_chunks().flatten()
            ids, bounds = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths())))
            asked, points = queries["id"].to_numpy(), _matrix(queries["vector"], dimensions)
            for first in range(0, len(asked), neighbour_graph.BATCH):
                part = slice(first, first + neighbour_graph.BATCH)
                near = neighbour_graph.search(small, levels, (points[part] / scale).astype(np.float32), beam)
                found.append(_nearest_ids(asked[part], points[part], near, vectors, ids, bounds, nearest))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
    return search


def _nearest_ids(asked: np.ndarray, points: np.ndarray, near: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 bounds: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest ids of each query among the vectors ``near`` it, by exact distance."""
    apart = np.sqrt(((vectors[near] - points[:, None, :]) ** 2).sum(axis=2))
    apart[near < 0] = np.inf
    # One place more than asked for, as the query's own id doesn't count; ties all stay.
    last = np.sort(apart, axis=1)[:, min(nearest, near.shape[1] - 1)]
    row, place = np.nonzero((apart <= last[:, None]) & (near >= 0))
    at = near[row, place]
    copies = bounds[at + 1] - bounds[at]
    start = np.repeat(bounds[at] - np.concatenate(([0], np.cumsum(copies)[:-1])), copies)
    vec_ids = ids[start + np.arange(copies.sum())]
    row, score = np.repeat(row, copies), np.repeat(apart[row, place], copies)
    other = vec_ids != asked[row]
    row, vec_ids, score = row[other], vec_ids[other], score[other]
    order = np.lexsort((vec_ids, score, row))
    row, vec_ids, score = row[order], vec_ids[order], score[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return asked[row[rank < nearest]], vec_ids[rank < nearest], score[rank < nearest]
