"""Hop-distance traversals over a directed edge table.

One level-synchronous breadth-first search serves every traversal in the
package. Level L settles exactly the (key, node) pairs whose distance is L:

    candidates(L) = successors of the level L-1 frontier
                    plus start rows injected at distance L
    frontier(L)   = candidates(L) - already settled pairs
                    - pairs whose ceiling is at or below L

Plain single-source search injects ``(source, 0)``; the multi-source search
adds a ``source`` key so all sources share one traversal; resuming from saved
distances injects every saved distance at its own level; an incremental update
injects the offers of new edges and uses the old distances as the ceiling, so
only nodes whose distance falls are touched.

Scale notes. Distinct edges are hash-partitioned by ``src``, sorted and
persisted once. Every frontier is checkpointed to the shared checkpoint folder
as soon as it is settled and keeps its partitioning by node there, so neither
the edges nor the settled pairs ever move: a level shuffles only the new
candidates (and, with keys, the frontier on its way to the edges). Earlier
levels are plain leaves of a level's plan (no nested plans, no growing
lineage), and an executor lost mid-search loses nothing already settled. Every
few levels the settled frontiers are compacted into one checkpoint. A search
takes as many levels as the largest distance, never a fixed round cap. Long
chains make many levels of a few nodes each; such levels are looked up in the
edges without any shuffle or checkpoint, and checkpointed together.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followgraph.session import checkpoint_root, shuffle_partitions

log = logging.getLogger(__name__)

# Settled frontiers kept as separate checkpoints before they are compacted into one.
COMPACT_AT = 8
# A source with more out-edges than this many average partitions is salted,
# into slices of 1/SLICES of an average partition so hashing spreads them evenly.
HOT_FACTOR = 2
SLICES = 4
# A level whose frontier and successors are at most this many is looked up instead of joined.
FEW = 1000


def prepare_edges(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct ``(src, dst)`` edges, hash-partitioned by ``(src, salt)`` and persisted.

    A source whose out-edges exceed ``HOT_FACTOR`` times an average partition
    (say, one account that follows a third of the graph) is spread over
    several ``salt`` values, each carrying a slice of its edges; every other
    source has salt 0. ``salts`` on each row is its source's number of salts.
    Searches replicate only hot frontier rows across their salts (`expand`),
    so no task ever holds a hot adjacency whole.

    A persisted plan keeps its hash partitioning and exact size statistics, so
    each level's join shuffles (or broadcasts) only the frontier and never
    moves the edge table. Lost cached blocks are rebuilt from the short
    lineage (scan, distinct, degree count, repartition).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    n = partitions or shuffle_partitions(spark)
    distinct = (edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint"))
                .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
                .distinct().persist(StorageLevel.MEMORY_AND_DISK))
    # Average edges per partition; a source above HOT_FACTOR times that is hot.
    # At most n * HOT_FACTOR sources can be hot, so their table has a proven
    # size bound and is broadcast.
    share = max(1.0, distinct.count() / n)
    hot = (distinct.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
           .where(F.col("degree") > F.lit(share * HOT_FACTOR))
           .select("src", F.ceil(F.col("degree") * SLICES / F.lit(share)).cast("int").alias("salts"))).collect()
    if hot:
        salts = F.broadcast(spark.createDataFrame(hot, "src bigint, salts int"))
        salted = (distinct.join(salts, "src", "left").withColumn("salts", F.coalesce("salts", F.lit(1)))
                  .withColumn("salt", F.pmod(F.xxhash64("dst"), F.col("salts")).cast("int")))
    else:
        salted = distinct.withColumns({"salts": F.lit(1), "salt": F.lit(0)})
    # Without hot sources the salt is a constant, which no join could match on.
    keys = ["src", "salt"] if hot else ["src"]
    prepared = (salted.select("src", "dst", "salt", "salts").repartition(n, *keys)
                .sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK))
    prepared.count()
    distinct.unpersist()
    return prepared


def hot_sources(edges: DataFrame) -> DataFrame | None:
    """``(node, salts)`` for sources spread over more than one salt, or None when there are none.

    The table is small by construction (see `prepare_edges`) and is persisted
    for the searches that broadcast it.
    """
    hot = (edges.where(F.col("salts") > 1)
           .select(F.col("src").alias("node"), "salts").distinct().persist())
    if hot.isEmpty():
        hot.unpersist()
        return None
    return hot


def expand(frontier: DataFrame, edges: DataFrame, keys: list[str],
           hot: DataFrame | None) -> DataFrame:
    """Successors of every frontier row: ``(*keys, node)`` with ``node`` the edge target.

    Frontier rows of hot sources are replicated once per salt and meet each
    slice of the source's edges in a different task.
    """
    if hot is None:
        out_edges = edges.select(F.col("src").alias("node"), F.col("dst").alias("next"))
        return (frontier.select(*keys, "node").join(out_edges, "node")
                .select(*keys, F.col("next").alias("node")))
    fanned = (frontier.join(F.broadcast(hot), "node", "left")
              .select(*keys, "node", F.explode(F.sequence(
                  F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)).alias("salt")))
    out_edges = edges.select(F.col("src").alias("node"), "salt", F.col("dst").alias("next"))
    return fanned.join(out_edges, ["node", "salt"]).select(*keys, F.col("next").alias("node"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every node that occurs at either end of an edge, once."""
    return (edges.select(F.col("src").alias("node"))
            .union(edges.select(F.col("dst").alias("node"))).distinct())


@contextmanager
def static_plans(spark: SparkSession) -> Iterator[None]:
    """Plan without adaptive execution, so that checkpoints know how they are partitioned."""
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def unsettled(candidates: DataFrame, settled: list[DataFrame], pair: list[str],
              ceiling: DataFrame | None, level: int) -> DataFrame:
    """Distinct candidate pairs that aren't settled and lie below their ceiling."""
    # Spark sees that the settled levels are partitioned alike only if all are known to have no NULL.
    new = candidates.where(" AND ".join(f"{name} IS NOT NULL" for name in pair)).distinct()
    if settled:
        new = new.join(reduce(DataFrame.union, [df.select(*pair) for df in settled]), pair, "left_anti")
    if ceiling is not None:
        new = (new.join(ceiling, pair, "left")
               .where(F.col("ceiling").isNull() | (F.col("ceiling") > level)).drop("ceiling"))
    return new


def leveled_search(edges: DataFrame, starts: DataFrame, keys: list[str] | None = None,
                   ceiling: DataFrame | None = None, max_hops: int | None = None) -> DataFrame:
    """Settle distances level by level; returns ``(*keys, node, distance)``.

    ``edges``: prepared distinct edges (see `prepare_edges`).
    ``starts``: ``(*keys, node, distance)`` start rows; a node may have several.
    ``ceiling``: optional ``(*keys, node, distance)``; a pair is only settled
    at a level strictly below its ceiling distance (NULL means no ceiling).
    ``max_hops``: stop after settling this level.

    The result holds each settled pair once, at the smallest value of
    ``start distance + hops`` over its starts (and below its ceiling).
    """
    keys = list(keys or [])
    pair = keys + ["node"]
    starts = starts.select(*keys, "node", F.col("distance").cast("bigint")).where(
        F.col("node").isNotNull() & F.col("distance").isNotNull())
    bounds = starts.agg(F.min("distance").alias("lo"), F.max("distance").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return _empty(starts, keys)
    level, last_start = int(bounds["lo"]), int(bounds["hi"])
    multi_level = last_start > level
    if multi_level:
        starts = starts.repartition(shuffle_partitions(starts.sparkSession), "distance").checkpoint()
    hot = hot_sources(edges)
    with static_plans(edges.sparkSession):
        if ceiling is not None:
            ceiling = (ceiling.select(*keys, "node", F.col("distance").alias("ceiling"))
                       .repartition(shuffle_partitions(edges.sparkSession), *pair).checkpoint())
        settled = _settle(edges, starts, keys, hot, ceiling, max_hops, level, last_start)
    return reduce(DataFrame.union, settled) if settled else _empty(starts, keys)


def _settle(edges: DataFrame, starts: DataFrame, keys: list[str], hot: DataFrame | None,
            ceiling: DataFrame | None, max_hops: int | None, level: int, last_start: int) -> list[DataFrame]:
    """The levels of a search from ``level`` on, as checkpoints partitioned by pair."""
    pair = keys + ["node"]
    multi_level = last_start > level
    settled: list[DataFrame] = []    # checkpointed frontiers: plan leaves, never nested plans
    frontier: DataFrame | None = None
    size = 0
    while max_hops is None or level <= max_hops:
        if frontier is not None and size <= FEW and level > last_start:
            found, ended = _settle_few(edges, frontier, keys, settled, ceiling, max_hops, level)
            if found:
                level = found[-1][-1] + 1
                late = (edges.sparkSession.createDataFrame(found, settled[-1].schema)
                        .repartition(shuffle_partitions(edges.sparkSession), *pair).checkpoint(eager=True))
                settled.append(late)
                frontier = late.where(F.col("distance") == level - 1).select(*pair)
            if ended:
                break
        parts = []
        if frontier is not None:
            parts.append(expand(frontier, edges, keys, hot))
        if level <= last_start:
            parts.append(starts.where(F.col("distance") == level).select(*pair)
                         .repartition(shuffle_partitions(edges.sparkSession), *pair))
        new = unsettled(reduce(DataFrame.union, parts), settled, pair, ceiling, level).select(
            *pair, F.lit(level).cast("bigint").alias("distance"))
        started = time.monotonic()
        # Write the frontier to the shared checkpoint folder: it becomes a plan
        # leaf, so the next level's plan does not embed this one, and a lost
        # executor costs nothing that has to be recomputed.
        new = new.checkpoint(eager=True)
        size = new.count()
        log.info("level %d settled %d pairs in %.2fs", level, size, time.monotonic() - started)
        if size == 0:
            if not multi_level or level >= last_start:
                break
            # Nothing at this level: jump to the next level that has start rows still to settle.
            later = starts.where(F.col("distance") > level)
            if settled:
                later = later.join(reduce(DataFrame.union, [df.select(*pair) for df in settled]), pair, "left_anti")
            nxt = later.agg(F.min("distance")).first()[0]
            if nxt is None:
                break
            frontier, level = None, int(nxt)
            continue
        settled.append(new)
        frontier = new.select(*keys, "node")
        level += 1
        if len(settled) >= COMPACT_AT:
            # Fewer, larger leaves for the anti-join of later levels.
            settled = [reduce(DataFrame.union, settled).checkpoint(eager=True)]
    return settled


def _settle_few(edges: DataFrame, frontier: DataFrame, keys: list[str], settled: list[DataFrame],
                ceiling: DataFrame | None, max_hops: int | None, level: int) -> tuple[list[tuple], bool]:
    """Levels from ``level`` on while each has few successors.

    Returns their ``(*keys, node, distance)`` rows and whether the search has ended.
    """
    pair = keys + ["node"]
    tasks = edges.sparkSession.sparkContext.defaultParallelism
    out_edges = edges.select("src", "dst").coalesce(tasks)
    known = reduce(DataFrame.union, [df.select(*pair) for df in settled]).coalesce(tasks).persist()
    rows = {tuple(row) for row in frontier.collect()}
    found: list[tuple] = []
    late: set[tuple] = set()
    try:
        while rows and (max_hops is None or level <= max_hops):
            at: dict[int, list[tuple]] = {}
            for *key, node in rows:
                at.setdefault(node, []).append(tuple(key))
            # The limit holds in every task, so a node with very many successors costs no memory.
            near = (out_edges.where(_is_one_of(["src"], [(node,) for node in at])).limit(FEW + 1)
                    .agg(F.collect_list(F.struct("src", "dst"))).first()[0])
            if sum(len(at[src]) for src, _ in near) > FEW:
                return found, False
            rows = {(*key, dst) for src, dst in near for key in at[src]} - late
            if rows:
                rows -= {tuple(row) for row in known.where(_is_one_of(pair, rows)).collect()}
            if rows and ceiling is not None:
                low = ceiling.where(F.col("ceiling") <= level).select(*pair).coalesce(tasks)
                rows -= {tuple(row) for row in low.where(_is_one_of(pair, rows)).collect()}
            late |= rows
            found += [(*row, level) for row in rows]
            log.info("level %d settled %d pairs", level, len(rows))
            level += 1
        return found, True
    finally:
        known.unpersist()


def _is_one_of(columns: list[str], rows: Iterable[tuple]) -> Column:
    """Whether the bigint columns hold one of the rows."""
    values = ", ".join("(" + ", ".join(f"{value}L" for value in row) + ")" for row in rows)
    return F.expr(f"({', '.join(columns)}) IN ({values})")


def _empty(starts: DataFrame, keys: list[str]) -> DataFrame:
    return starts.select(*keys, "node", "distance").limit(0)


def single_source(edges: DataFrame, source: int, max_hops: int | None = None) -> DataFrame:
    """Reached nodes ``(node, distance)`` from one source, the source at 0.

    A source that is not a node of the graph reaches nothing.
    """
    start = (graph_nodes(edges).where(F.col("node") == F.lit(source))
             .select("node", F.lit(0).cast("bigint").alias("distance")))
    return leveled_search(edges, start, max_hops=max_hops)


def with_all_nodes(nodes: DataFrame, reached: DataFrame) -> DataFrame:
    """Every node with its distance, NULL where it was not reached."""
    return nodes.join(reached.select("node", "distance"), "node", "left").select(
        "node", F.col("distance").cast("bigint"))


def multi_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Distances from every source in one shared traversal: ``(source, node, distance)``.

    ``sources`` has one column ``source``; each source is at distance 0 from itself.
    """
    starts = sources.select("source", F.col("source").alias("node"),
                            F.lit(0).cast("bigint").alias("distance")).distinct()
    return leveled_search(edges, starts, keys=["source"])


def resume(edges: DataFrame, initial: DataFrame) -> DataFrame:
    """Distances continued from saved ones: ``min over u of initial(u) + hops(u, v)``.

    ``initial`` is ``(node, distance)`` with NULL for unknown; returns the
    reached ``(node, distance)`` rows.
    """
    return leveled_search(edges, initial.where(F.col("distance").isNotNull()))


def improve(edges: DataFrame, saved: DataFrame, offers: DataFrame) -> DataFrame:
    """Nodes whose saved distance falls, after ``offers`` of new candidate distances.

    ``saved`` is ``(node, distance)`` exact for an earlier, smaller edge set;
    ``edges`` is the full edge set; ``offers`` is ``(node, distance)`` from new
    edges (and from a source that was missing). Only nodes that improve are
    visited; returns their ``(node, distance)``.
    """
    known = saved.where(F.col("distance").isNotNull())
    # Most new edges offer their target nothing better, and need no level of their own.
    better = (offers.groupBy("node").agg(F.min("distance").alias("distance"))
              .join(known.select("node", F.col("distance").alias("old")), "node", "left")
              .where(F.col("old").isNull() | (F.col("distance") < F.col("old")))
              .select("node", "distance").checkpoint())
    return leveled_search(edges, better, ceiling=known)


def new_edge_offers(new_edges: DataFrame, saved: DataFrame) -> DataFrame:
    """Candidate distances ``d(u) + 1`` that new edges ``u -> v`` offer their targets."""
    reached = saved.where(F.col("distance").isNotNull()).select(
        F.col("node").alias("src"), F.col("distance").alias("du"))
    return (new_edges.select("src", "dst").distinct().join(reached, "src")
            .select(F.col("dst").alias("node"), (F.col("du") + 1).alias("distance")))


def apply_improvements(saved: DataFrame, improved: DataFrame, nodes: DataFrame) -> DataFrame:
    """Saved distances overridden by improvements, over the full node set."""
    merged = (nodes.join(saved.select("node", F.col("distance").alias("old")), "node", "left")
              .join(improved.select("node", F.col("distance").alias("new")), "node", "left"))
    return merged.select("node", F.coalesce("new", "old").cast("bigint").alias("distance"))


def reach_by_round(distances: DataFrame) -> DataFrame:
    """``(hops, newly_reached, total_reached)`` for every hop from 0 to the deepest.

    The per-hop counts are one small row per level, so the running total is a
    window over at most (depth + 1) rows.
    """
    per_hop = (distances.where(F.col("distance").isNotNull())
               .groupBy(F.col("distance").alias("hops")).agg(F.count(F.lit(1)).alias("newly_reached")))
    order = Window.orderBy("hops").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_hop.select(
        F.col("hops").cast("bigint"), F.col("newly_reached").cast("bigint"),
        F.sum("newly_reached").over(order).cast("bigint").alias("total_reached"))
