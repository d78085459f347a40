"""Popularity clustering jobs: integer k-means over follower counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators import clustering as km
from followgraph.plans import sql_parts
from followgraph.plans.popularity import follower_counts
from followgraph.sources.lines import parse_count_lines, seeds_of_file
from followgraph.sources.tables import read_lines

POPULARITY_K = 4
SEED_FILE = "seeds/k8"


def saved_count_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid saved count line as a point ``(user_id, followers)``; repeats kept."""
    parsed = parse_count_lines(read_lines(spark, tables_dir, "count_lines"))
    return parsed.where(F.col("problem").isNull()).select("user_id", "followers")


def seed_file(spark: SparkSession, tables_dir: str, name: str = SEED_FILE) -> list[int]:
    return seeds_of_file(read_lines(spark, tables_dir, "centroid_files"), name)


def seed_centroids(spark: SparkSession, tables_dir: str, k: int = POPULARITY_K) -> DataFrame:
    """Evenly spaced starting centroids from the largest follower count."""
    return km.seed_centroids(follower_counts(spark, tables_dir), k)


def assign_clusters(spark: SparkSession, tables_dir: str, seeds: str = SEED_FILE) -> DataFrame:
    """Nearest seed of every saved count: ``user_id, followers, centroid``."""
    cs = seed_file(spark, tables_dir, seeds)
    points = saved_count_points(spark, tables_dir)
    return points.select("user_id", "followers",
                         km.nearest_centroid(F.col("followers"), cs).alias("centroid"))


def _one_update(spark: SparkSession, tables_dir: str, seeds: str) -> DataFrame:
    assigned = assign_clusters(spark, tables_dir, seeds)
    # Distances from the old centroid stay far smaller than the counts themselves.
    x = F.col("followers").cast(km.EXACT) - F.col("centroid").cast(km.EXACT)
    return assigned.groupBy(F.col("centroid").alias("old_centroid")).agg(
        F.expr(f"sum(cast(followers as {km.EXACT})) div count(1)").cast("bigint").alias("centroid"),
        F.count(F.lit(1)).cast("bigint").alias("members"),
        F.sum(x).alias("s"), F.sum(x * x).alias("q"))


def centroid_update_round(spark: SparkSession, tables_dir: str, seeds: str = SEED_FILE) -> DataFrame:
    """One update: each non-empty seed's new truncated-mean centroid and size."""
    return _one_update(spark, tables_dir, seeds).select("old_centroid", "centroid", "members")


def cluster_sse_round(spark: SparkSession, tables_dir: str, seeds: str = SEED_FILE) -> DataFrame:
    """SSE of each cluster after one update, about its updated centroid.

    With x and c measured from the old centroid, ``sum((x - c)^2) = q - 2cs + nc^2``
    on the per-cluster sums, so the points are read once; clusters with equal new centroids are combined.
    """
    u = _one_update(spark, tables_dir, seeds)
    c = F.col("centroid").cast(km.EXACT) - F.col("old_centroid").cast(km.EXACT)
    n = F.col("members").cast(km.EXACT)
    sse = F.col("q") - F.lit(2).cast(km.EXACT) * c * F.col("s") + c * c * n
    return u.groupBy("centroid").agg(F.sum(sse).cast(km.EXACT).alias("sse"))


def _popularity_run(spark: SparkSession, tables_dir: str, k: int = POPULARITY_K):
    counts = follower_counts(spark, tables_dir)
    seeds = km.seed_list(counts, k)
    hist = km.value_histogram(counts, "followers")
    return counts, km.run_kmeans(hist, {k: seeds})[k]


def popularity_clustering_job(spark: SparkSession, tables_dir: str,
                              k: int = POPULARITY_K) -> DataFrame:
    """Every round of popularity k-means: ``iteration, centroid, members, sse``."""
    _, run = _popularity_run(spark, tables_dir, k)
    return km.rounds_frame(spark, run)


def user_cluster_labels(spark: SparkSession, tables_dir: str, k: int = POPULARITY_K) -> DataFrame:
    """Final popularity cluster of every followed account."""
    counts, run = _popularity_run(spark, tables_dir, k)
    return km.label_points(counts, "followers", run).select("user_id", "followers", "centroid")


def cluster_summary(spark: SparkSession, tables_dir: str, k: int = POPULARITY_K) -> DataFrame:
    """Size, follower range and total followers of each final cluster."""
    labels = user_cluster_labels(spark, tables_dir, k)
    return labels.groupBy("centroid").agg(
        F.count(F.lit(1)).cast("bigint").alias("members"),
        F.min("followers").cast("bigint").alias("min_followers"),
        F.max("followers").cast("bigint").alias("max_followers"),
        F.sum("followers").cast("bigint").alias("total_followers"))


def kmeans_k_sweep(spark: SparkSession, tables_dir: str, ks: range = range(2, 9)) -> DataFrame:
    """Rounds, final cluster count and final SSE for each k, all runs sharing their passes."""
    counts = follower_counts(spark, tables_dir)
    top = km.max_followers(counts).first()
    if top is None:
        return spark.createDataFrame([], "k bigint, rounds bigint, clusters bigint, sse decimal(38,0)")
    m = int(top["max_followers"])
    seeds = {k: sorted({max(1, i * (m // k)) for i in range(k)}) for k in ks}
    runs = km.run_kmeans(km.value_histogram(counts, "followers"), seeds)
    rows = [(k, r.iterations, len(r.rounds[-1]), Decimal(r.totals[-1])) for k, r in sorted(runs.items())]
    return spark.createDataFrame(rows, "k bigint, rounds bigint, clusters bigint, sse decimal(38,0)")


# Reference SQL (DuckDB, tables registered as views under their names). K-means
# is unrolled into MAX_ITER rounds of CTEs; the stopping rule picks the last one.

def _kmeans_ctes(points: str, seeds: str, tag: str = "") -> str:
    """CTEs ``a{r}`` (assignments), ``u{r}`` (updates), ``h{r}`` (round rows) and ``stop``.

    ``points`` yields ``(pid, user_id, x)``; ``seeds`` yields ``(centroid, pos)``,
    where ``pos`` orders ties (file line in round 1, the value afterwards).
    """
    parts = [f"pts{tag} AS ({points})", f"c{tag}0 AS ({seeds})"]
    for r in range(1, km.MAX_ITER + 1):
        p = r - 1
        parts.append(f"""a{tag}{r} AS (
  SELECT pid, user_id, x, centroid AS prev FROM pts{tag}, c{tag}{p}
  QUALIFY row_number() OVER (PARTITION BY pid
    ORDER BY abs(x::HUGEINT - centroid::HUGEINT), pos) = 1)""")
        parts.append(f"""u{tag}{r} AS (
  SELECT prev, (sum(x::HUGEINT) // count(*))::BIGINT AS centroid, count(*) AS members
  FROM a{tag}{r} GROUP BY prev)""")
        parts.append(f"c{tag}{r} AS (SELECT DISTINCT centroid, centroid AS pos FROM u{tag}{r})")
        parts.append(f"""h{tag}{r} AS (
  SELECT {r}::BIGINT AS iteration, u.centroid, count(*) AS members,
         sum((a.x::HUGEINT - u.centroid::HUGEINT) * (a.x::HUGEINT - u.centroid::HUGEINT))
           ::DECIMAL(38,0) AS sse
  FROM a{tag}{r} a JOIN u{tag}{r} u USING (prev) GROUP BY u.centroid)""")
    rounds = " UNION ALL ".join(f"SELECT * FROM h{tag}{r}" for r in range(1, km.MAX_ITER + 1))
    labels = " UNION ALL ".join(
        f"SELECT {r} AS iteration, a.user_id, a.x, u.centroid FROM a{tag}{r} a JOIN u{tag}{r} u USING (prev)"
        for r in range(1, km.MAX_ITER + 1))
    parts.append(f"h{tag} AS ({rounds})")
    parts.append(f"labels{tag} AS ({labels})")
    parts.append(f"""stop{tag} AS (
  SELECT coalesce(min(iteration), {km.MAX_ITER}) AS last FROM (
    SELECT iteration, total = lag(total) OVER (ORDER BY iteration) AS same
    FROM (SELECT iteration, sum(sse) AS total FROM h{tag} GROUP BY iteration)) WHERE same)""")
    return ",\n".join(parts)


_FOLLOW_POINTS = """SELECT followed_id AS pid, followed_id AS user_id, count(*) AS x
  FROM follows GROUP BY followed_id"""


def _spread_seeds(k: int) -> str:
    return f"""SELECT DISTINCT greatest(1, i * ((SELECT max(x) FROM (
    SELECT count(*) AS x FROM follows GROUP BY followed_id)) // {k}))::BIGINT AS centroid,
    greatest(1, i * ((SELECT max(x) FROM (
    SELECT count(*) AS x FROM follows GROUP BY followed_id)) // {k}))::BIGINT AS pos
  FROM range({k}) t(i)"""


_POPULARITY = _kmeans_ctes(_FOLLOW_POINTS, _spread_seeds(POPULARITY_K))

SEED_CENTROIDS_SQL = f"""
WITH s AS ({_spread_seeds(POPULARITY_K)}) SELECT centroid FROM s
"""

POPULARITY_CLUSTERING_SQL = f"""
WITH {_POPULARITY}
SELECT iteration, centroid, members, sse FROM h WHERE iteration <= (SELECT last FROM stop)
"""

USER_CLUSTER_LABELS_SQL = f"""
WITH {_POPULARITY}
SELECT user_id, x AS followers, centroid FROM labels WHERE iteration = (SELECT last FROM stop)
"""

CLUSTER_SUMMARY_SQL = f"""
WITH {_POPULARITY}
SELECT centroid, count(*) AS members, min(x) AS min_followers, max(x) AS max_followers,
       sum(x)::BIGINT AS total_followers
FROM labels WHERE iteration = (SELECT last FROM stop) GROUP BY centroid
"""

KMEANS_K_SWEEP_SQL = "WITH " + ",\n".join(
    _kmeans_ctes(_FOLLOW_POINTS, _spread_seeds(k), f"k{k}_") for k in range(2, 9)) + "\n" + \
    " UNION ALL ".join(
        f"""SELECT {k}::BIGINT AS k, (SELECT last FROM stopk{k}_)::BIGINT AS rounds,
       count(*) AS clusters, sum(sse)::DECIMAL(38,0) AS sse
FROM hk{k}_ WHERE iteration = (SELECT last FROM stopk{k}_)""" for k in range(2, 9))

_SAVED_POINTS = f"""SELECT row_number() OVER () AS pid, user_id, followers AS x
  FROM count_lines_parsed WHERE problem IS NULL"""


def _file_seeds(name: str) -> str:
    return f"""SELECT {sql_parts.trimmed_integer('line')} AS centroid, line_no AS pos
  FROM centroid_files WHERE file_name = '{name}'"""


def kmeans_from_seed_file_sql(points: str, seed_file: str) -> str:
    """K-means CTEs over ``points`` started from the seeds of one seed file."""
    return _kmeans_ctes(points, _file_seeds(seed_file))


ASSIGN_CLUSTERS_SQL = f"""
WITH {sql_parts.COUNT_LINES},
{_kmeans_ctes(_SAVED_POINTS, _file_seeds(SEED_FILE))}
SELECT user_id, x AS followers, prev AS centroid FROM a1
"""

CENTROID_UPDATE_ROUND_SQL = f"""
WITH {sql_parts.COUNT_LINES},
{_kmeans_ctes(_SAVED_POINTS, _file_seeds(SEED_FILE))}
SELECT prev AS old_centroid, centroid, members FROM u1
"""

CLUSTER_SSE_ROUND_SQL = f"""
WITH {sql_parts.COUNT_LINES},
{_kmeans_ctes(_SAVED_POINTS, _file_seeds(SEED_FILE))}
SELECT centroid, sse FROM h1
"""
