"""Jobs that read raw text lines and write headerless text results.

Each job has a core function taking the input lines and an output folder, and
a ``(spark, tables_dir)`` entry point that runs it into a fresh folder under
the session's shared checkpoint root. Entry points return the written result
read back and parsed again, so every run checks its own round trip; only the
resumed traversal returns typed rows, as its text form cannot tell very large
distances from "not reached".

Malformed lines are never dropped silently: they are kept unchanged, with
their file name and line number, in a ``quarantine`` folder next to the result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators import clustering as km
from followgraph.operators import degrees, state as st, traversal
from followgraph.sources.lines import (
    parse_count_lines, parse_edge_lines, parse_state_lines, read_text_lines, seeds_of_file,
)
from followgraph.sources.tables import read_lines
from followgraph.sources.writers import (
    path_exists, write_pairs, write_quarantine, write_state,
)
from followgraph.plans import sql_parts
from followgraph.plans.clustering import kmeans_from_seed_file_sql as km_sql
from followgraph.session import new_work_dir

SOURCE = 1
SEED_FILE = "seeds/k4"
LOADED_SCHEMA = "file_name string, line_no bigint, follower_id bigint, followed_id bigint, file_key string"


def _split(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine the rejected lines; return the valid ones."""
    write_quarantine(parsed.where(F.col("problem").isNotNull()), f"{out_dir}/quarantine")
    return parsed.where(F.col("problem").isNull())


def read_pairs(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read ``key,value`` text lines written by `write_pairs`."""
    parsed = parse_count_lines(read_text_lines(spark, path, numbered=False))
    return parsed.select(F.col("user_id").alias(key), F.col("followers").alias(value))


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """Read saved state lines written by `write_state`."""
    return st.valid_state(parse_state_lines(read_text_lines(spark, path, numbered=False)))


# -- follower counts, maximum, histogram ---------------------------------------

def count_followers_from_lines(edge_lines: DataFrame, out_dir: str) -> DataFrame:
    """Count followers per followed account from raw edge lines; write ``user_id,followers``."""
    valid = _split(parse_edge_lines(edge_lines), out_dir)
    counts = degrees.follower_counts(valid.select(F.col("follower").alias("src"),
                                                  F.col("followed").alias("dst")))
    write_pairs(counts, "user_id", "followers", f"{out_dir}/counts")
    return read_pairs(edge_lines.sparkSession, f"{out_dir}/counts", "user_id", "followers")


def follower_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw edge files to follower counts written as ``user_id,followers`` text."""
    return count_followers_from_lines(read_lines(spark, tables_dir, "edge_lines"),
                                      new_work_dir(spark, "follower-counts"))


def max_from_count_lines(count_lines: DataFrame, out_dir: str) -> DataFrame:
    """The largest saved count (floored at 0), written as the single line ``1,max``."""
    valid = _split(parse_count_lines(count_lines), out_dir)
    top = degrees.max_followers(valid).select(F.lit(1).alias("key"), "max_followers")
    write_pairs(top.coalesce(1), "key", "max_followers", f"{out_dir}/max")
    return read_pairs(count_lines.sparkSession, f"{out_dir}/max", "key", "max_followers").select(
        "max_followers")


def max_followers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved follower counts to their maximum, written as ``1,max``."""
    return max_from_count_lines(read_lines(spark, tables_dir, "count_lines"),
                                new_work_dir(spark, "max-followers"))


def histogram_from_count_lines(count_lines: DataFrame, out_dir: str) -> DataFrame:
    """Lines per exact count, written as ``followers,users`` in ascending numeric order."""
    valid = _split(parse_count_lines(count_lines), out_dir)
    hist = degrees.follower_histogram(valid)
    write_pairs(hist, "followers", "users", f"{out_dir}/histogram", ordered=True)
    return read_pairs(count_lines.sparkSession, f"{out_dir}/histogram", "followers", "users")


def follower_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved follower counts to the points of a degree plot."""
    return histogram_from_count_lines(read_lines(spark, tables_dir, "count_lines"),
                                      new_work_dir(spark, "follower-histogram"))


# -- traversal state ---------------------------------------------------------------

def build_adjacency(edge_lines: DataFrame, out_dir: str) -> DataFrame:
    """Initial traversal state from raw edge lines, written as state text."""
    valid = _split(parse_edge_lines(edge_lines), out_dir)
    state = st.adjacency_lists(valid.select(F.col("follower").alias("src"),
                                            F.col("followed").alias("dst")))
    write_state(state, f"{out_dir}/state")
    return read_state(edge_lines.sparkSession, f"{out_dir}/state")


def adjacency_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw edge files to the initial state of a hop-distance traversal."""
    return build_adjacency(read_lines(spark, tables_dir, "edge_lines"),
                           new_work_dir(spark, "adjacency"))


def _state_quarantine(state_lines: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine invalid state lines except marker-node lines, which are dropped."""
    parsed = parse_state_lines(state_lines).where(
        F.col("problem").isNull() | (F.col("problem") != "marker_node"))
    return _split(parsed, out_dir)


def normalize_state(state_lines: DataFrame, out_dir: str) -> DataFrame:
    """Rewrite every valid state line in the canonical text form."""
    valid = _state_quarantine(state_lines, out_dir)
    write_state(valid.select(*st.STATE_COLUMNS), f"{out_dir}/state")
    return read_state(state_lines.sparkSession, f"{out_dir}/state")


def state_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved state in one canonical text form, malformed lines quarantined."""
    return normalize_state(read_lines(spark, tables_dir, "state_lines"),
                           new_work_dir(spark, "normalized-state"))


def resume_traversal(state_lines: DataFrame, out_dir: str, source: int = SOURCE) -> DataFrame:
    """Continue a saved traversal until no distance can fall, and write the final state.

    Start distances are the saved ones with ``source`` at 0; the result for a
    node is the least ``start(u) + hops(u, node)``. Lists and flags are kept.
    The state is written as typed rows to ``typed`` and as text to ``state``.
    """
    spark = state_lines.sparkSession
    saved = st.consolidate(_state_quarantine(state_lines, out_dir).select(*st.STATE_COLUMNS))
    saved = saved.persist(StorageLevel.MEMORY_AND_DISK)
    edges = traversal.prepare_edges(st.adjacency_to_edges(saved))
    nodes = (saved.select("node").union(edges.select(F.col("dst").alias("node")))).distinct()
    starts = saved.select("node", "distance").unionByName(
        nodes.where(F.col("node") == F.lit(source)).select(
            "node", F.lit(0).cast("bigint").alias("distance")))
    reached = traversal.resume(edges, starts)
    final = (nodes.join(saved, "node", "left")
             .join(reached.select("node", F.col("distance").alias("settled")), "node", "left")
             .select("node", F.col("settled").alias("distance"),
                     F.coalesce("active", F.lit(False)).alias("active"),
                     F.coalesce("neighbors", st.empty_list()).alias("neighbors")))
    final.write.parquet(f"{out_dir}/typed")
    saved.unpersist()
    typed = spark.read.schema(final.schema).parquet(f"{out_dir}/typed")
    write_state(typed, f"{out_dir}/state")
    return typed


def shortest_path_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved state resumed to final distances from account 1, written back as state lines."""
    return resume_traversal(read_lines(spark, tables_dir, "state_lines"),
                            new_work_dir(spark, "resumed-state"))


# -- k-means from a saved seed file ------------------------------------------------

def _round_path(output_path: str, iteration: int) -> str:
    return output_path if iteration == 1 else f"{output_path}_{iteration - 1}"


def kmeans_from_files(count_lines: DataFrame, seed_lines: DataFrame, seed_file: str,
                      output_path: str, quarantine_dir: str, max_iter: int = km.MAX_ITER) -> DataFrame:
    """K-means over saved counts from a seed file, writing every round; resumable.

    Round r's centroids go to ``output_path`` (r = 1), then ``output_path_1``
    and so on, one integer per line ascending; each round's rows also go to
    ``output_path_rounds/iteration=r``. A round is complete once its centroid
    folder has its success marker. Running again with the same paths restarts
    from the last complete round, so an interrupted run loses at most the
    round in progress and never repeats a finished one.
    """
    spark = count_lines.sparkSession
    seeds = seeds_of_file(seed_lines, seed_file)
    parsed = parse_count_lines(count_lines)
    if not path_exists(spark, f"{quarantine_dir}/_SUCCESS"):  # a crash may have left half of it
        write_quarantine(parsed.where(F.col("problem").isNotNull()), quarantine_dir, mode="overwrite")
    points = parsed.where(F.col("problem").isNull())
    stats_path = f"{output_path}_rounds"
    run = _completed_rounds(spark, output_path, stats_path, seeds)

    def save(_key, r: km.KMeansRun) -> None:
        it = r.iterations
        rows = [(it, c, m, Decimal(e)) for c, m, e in r.rounds[-1]]
        (spark.createDataFrame(rows, "iteration bigint, centroid bigint, members bigint, "
                                     "sse decimal(38,0)")
         .coalesce(1).write.mode("overwrite").parquet(f"{stats_path}/iteration={it}"))
        lines = spark.createDataFrame([(str(c),) for c, _, _ in r.rounds[-1]], "value string")
        lines.coalesce(1).write.mode("overwrite").text(_round_path(output_path, it))

    km.run_kmeans(km.value_histogram(points, "followers"), {0: seeds}, max_iter,
                  runs={0: run}, on_round=save)
    return spark.read.parquet(stats_path).select(F.col("iteration").cast("bigint"), "centroid", "members", "sse")


def _completed_rounds(spark: SparkSession, output_path: str, stats_path: str,
                      seeds: list[int]) -> km.KMeansRun:
    """Rounds already written by an earlier run, up to the first incomplete one."""
    run = km.KMeansRun(seeds=seeds)
    it = 1
    while (path_exists(spark, f"{_round_path(output_path, it)}/_SUCCESS")
           and path_exists(spark, f"{stats_path}/iteration={it}")):
        rows = spark.read.parquet(f"{stats_path}/iteration={it}").collect()
        rnd = sorted((int(r["centroid"]), int(r["members"]), int(r["sse"])) for r in rows)
        run.rounds.append(rnd)
        run.totals.append(sum(e for _, _, e in rnd))
        it += 1
    if len(run.totals) >= 2 and run.totals[-1] == run.totals[-2]:
        run.done = True
    return run


def kmeans_resume_job(spark: SparkSession, tables_dir: str, seed_file: str = SEED_FILE) -> DataFrame:
    """Saved counts clustered from a saved seed file, every round written as text."""
    base = new_work_dir(spark, "kmeans")
    return kmeans_from_files(read_lines(spark, tables_dir, "count_lines"),
                             read_lines(spark, tables_dir, "centroid_files"), seed_file,
                             f"{base}/out", f"{base}/quarantine")


# -- exactly-once loading of edge files ---------------------------------------------

def load_edge_files(edge_lines: DataFrame, table_dir: str,
                    only_files: list[str] | None = None) -> DataFrame:
    """Load raw edge files into a typed edge table, each file exactly once.

    Layout under ``table_dir``: ``edges`` and ``quarantine`` are partitioned by
    a key derived from the file name, and ``loaded_files`` lists the files
    whose load finished. Files already listed are skipped; the others are
    written with dynamic partition overwrite, which replaces whatever an
    interrupted attempt left for exactly those files, and are listed only after
    their data is in place. ``only_files`` limits a run to some files.
    """
    spark = edge_lines.sparkSession
    manifest = f"{table_dir}/loaded_files"
    todo = edge_lines
    if path_exists(spark, manifest):
        todo = todo.join(spark.read.parquet(manifest).select("file_name"), "file_name", "left_anti")
    if only_files is not None:
        todo = todo.where(F.col("file_name").isin(list(only_files)))
    parsed = (parse_edge_lines(todo)
              .withColumn("file_key", F.substring(F.sha2("file_name", 256), 1, 16))
              .persist(StorageLevel.MEMORY_AND_DISK))
    pending = parsed.groupBy("file_name", "file_key").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("problem").isNotNull()).alias("rejected"))
    if not pending.isEmpty():
        dynamic = {"partitionOverwriteMode": "dynamic"}
        (parsed.where(F.col("problem").isNull())
         .select("file_name", "line_no", F.col("follower").alias("follower_id"),
                 F.col("followed").alias("followed_id"), "file_key")
         .write.mode("overwrite").options(**dynamic).partitionBy("file_key")
         .parquet(f"{table_dir}/edges"))
        (parsed.where(F.col("problem").isNotNull())
         .select("file_name", "line_no", "line", "file_key")
         .write.mode("overwrite").options(**dynamic).partitionBy("file_key")
         .parquet(f"{table_dir}/quarantine"))
        (pending.withColumn("loaded_at", F.current_timestamp())
         .write.mode("append").parquet(manifest))
    parsed.unpersist()
    return read_loaded_edges(spark, table_dir)


def read_loaded_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed edge table written by `load_edge_files`: rows of files whose load finished."""
    if not path_exists(spark, f"{table_dir}/loaded_files"):
        return spark.createDataFrame([], LOADED_SCHEMA).drop("file_key")
    loaded = spark.read.parquet(f"{table_dir}/loaded_files").select("file_name")
    return (spark.read.schema(LOADED_SCHEMA).parquet(f"{table_dir}/edges")
            .join(loaded, "file_name", "left_semi")
            .select("file_name", "line_no", "follower_id", "followed_id"))


def edge_files_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw edge files loaded once each into a typed edge table."""
    return load_edge_files(read_lines(spark, tables_dir, "edge_lines"),
                           new_work_dir(spark, "edge-table"))


# Reference SQL (DuckDB, tables registered as views under their names).

FOLLOWER_COUNT_JOB_SQL = f"""
WITH {sql_parts.EDGE_LINES}
SELECT followed AS user_id, count(*) AS followers FROM edge_lines_parsed
WHERE problem IS NULL GROUP BY followed
"""

MAX_FOLLOWERS_JOB_SQL = f"""
WITH {sql_parts.COUNT_LINES}
SELECT greatest(max(followers), 0) AS max_followers FROM count_lines_parsed
WHERE problem IS NULL HAVING count(*) > 0
"""

FOLLOWER_HISTOGRAM_JOB_SQL = f"""
WITH {sql_parts.COUNT_LINES}
SELECT followers, count(*) AS users FROM count_lines_parsed WHERE problem IS NULL GROUP BY followers
"""

ADJACENCY_BUILD_JOB_SQL = f"""
WITH {sql_parts.EDGE_LINES}
SELECT follower AS node, NULL::BIGINT AS distance, false AS active,
       list_sort(list(followed)) AS neighbors
FROM edge_lines_parsed WHERE problem IS NULL GROUP BY follower
"""

STATE_NORMALIZE_JOB_SQL = f"""
WITH {sql_parts.STATE_LINES}
SELECT node, distance, active, neighbors FROM state_lines_parsed WHERE problem IS NULL
"""

SHORTEST_PATH_RESUME_JOB_SQL = f"""
WITH RECURSIVE {sql_parts.SAVED_STATE},
edges AS (SELECT src, dst FROM listed),
nodes AS (SELECT node FROM saved UNION SELECT dst FROM listed),
starts AS (SELECT node, distance FROM saved WHERE distance IS NOT NULL
           UNION ALL SELECT node, 0 FROM nodes WHERE node = 1),
walk(node, d, hops) AS (
  SELECT node, distance, 0 FROM starts
  UNION
  SELECT e.dst, w.d + 1, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.node
  WHERE w.hops < {sql_parts.WALK_BOUND}),
best AS (SELECT node, min(d) AS distance FROM walk GROUP BY node)
SELECT n.node, b.distance, coalesce(s.active, false) AS active,
       coalesce(s.neighbors, []::BIGINT[]) AS neighbors
FROM nodes n LEFT JOIN best b USING (node) LEFT JOIN saved s USING (node)
"""

_RESUME_POINTS = f"""SELECT row_number() OVER () AS pid, user_id, followers AS x
  FROM count_lines_parsed WHERE problem IS NULL"""

KMEANS_RESUME_JOB_SQL = f"""
WITH {sql_parts.COUNT_LINES},
{km_sql(_RESUME_POINTS, SEED_FILE)}
SELECT iteration, centroid, members, sse FROM h WHERE iteration <= (SELECT last FROM stop)
"""

EDGE_FILES_LOAD_JOB_SQL = f"""
WITH {sql_parts.EDGE_LINES}
SELECT file_name, line_no, follower AS follower_id, followed AS followed_id
FROM edge_lines_parsed WHERE problem IS NULL
"""
