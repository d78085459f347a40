"""Popularity reports over the follows table.

Each function takes a session and a folder of Parquet tables and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators import degrees, sketches
from followgraph.plans import sql_parts
from followgraph.sources.lines import parse_count_lines
from followgraph.sources.tables import (
    follow_rows, orders_edges, read_follows, read_lines, read_table,
)


def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followers of each followed account: ``user_id, followers``."""
    return degrees.follower_counts(follow_rows(read_follows(spark, tables_dir)))


def degree_plot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per follower count, the data of the degree plot: ``followers, users``."""
    return degrees.follower_histogram(follower_counts(spark, tables_dir))


def orders_graph_degree_plot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree plot of the stand-in graph derived from the shared ``orders`` table."""
    edges = orders_edges(read_table(spark, tables_dir, "orders"))
    return degrees.follower_histogram(degrees.follower_counts(edges))


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followers, following and distinct followers of every account, zeros included."""
    return degrees.node_degrees(follow_rows(read_follows(spark, tables_dir)))


def top_followed_users(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most-followed accounts with gap-free ranks."""
    return degrees.top_followed(follower_counts(spark, tables_dir), n)


def edge_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row data-quality profile of the follows table."""
    return degrees.edge_quality(read_follows(spark, tables_dir))


def follower_count_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved follower counts (latest valid line per account) against fresh counts."""
    saved = degrees.latest_saved_counts(parse_count_lines(read_lines(spark, tables_dir, "count_lines")))
    return degrees.count_drift(saved, follower_counts(spark, tables_dir))


def approx_follower_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50/90/99/99.9th percentiles of follower counts, plus the exact maximum."""
    return sketches.approx_percentiles(follower_counts(spark, tables_dir), [0.5, 0.9, 0.99, 0.999])


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct following, followed and all accounts."""
    return sketches.approx_distinct_ids(read_follows(spark, tables_dir))


def heavy_hitter_accounts(spark: SparkSession, tables_dir: str, percent: int = 1) -> DataFrame:
    """Accounts followed in at least ``percent``% of all follows rows."""
    follows = read_follows(spark, tables_dir)
    total = follows.agg(F.count(F.lit(1)).alias("n"))
    return sketches.heavy_hitters(degrees.follower_counts(follow_rows(follows)), total, percent)


# Reference SQL (DuckDB, tables registered as views under their names).

FOLLOWER_COUNTS_SQL = """
SELECT followed_id AS user_id, count(*) AS followers FROM follows GROUP BY followed_id
"""

DEGREE_PLOT_SQL = """
SELECT followers, count(*) AS users
FROM (SELECT followed_id, count(*) AS followers FROM follows GROUP BY followed_id)
GROUP BY followers
"""

ORDERS_GRAPH_DEGREE_PLOT_SQL = """
WITH edges AS (
  SELECT o_custkey AS src, o_orderkey // (1 + o_orderkey % 7 + o_custkey % 97) AS dst
  FROM orders
  WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL
    AND 1 + o_orderkey % 7 + o_custkey % 97 <> 0)
SELECT followers, count(*) AS users
FROM (SELECT dst, count(*) AS followers FROM edges GROUP BY dst)
GROUP BY followers
"""

NODE_DEGREES_SQL = """
WITH ids AS (SELECT follower_id AS node FROM follows UNION SELECT followed_id FROM follows),
inc AS (SELECT followed_id AS node, count(*) AS followers,
               count(DISTINCT follower_id) AS distinct_followers
        FROM follows GROUP BY followed_id),
out AS (SELECT follower_id AS node, count(*) AS following FROM follows GROUP BY follower_id)
SELECT ids.node, coalesce(followers, 0) AS followers, coalesce(following, 0) AS following,
       coalesce(distinct_followers, 0) AS distinct_followers
FROM ids LEFT JOIN inc USING (node) LEFT JOIN out USING (node)
"""

TOP_FOLLOWED_USERS_SQL = """
SELECT row_number() OVER (ORDER BY followers DESC, user_id) AS rank, user_id, followers
FROM (SELECT followed_id AS user_id, count(*) AS followers FROM follows GROUP BY followed_id)
ORDER BY followers DESC, user_id LIMIT 100
"""

EDGE_QUALITY_SUMMARY_SQL = """
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT follower_id, followed_id FROM follows)) AS distinct_edges,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM follows)) AS duplicate_rows,
       count(*) FILTER (WHERE follower_id = followed_id) AS self_follows,
       (SELECT count(*) FROM (SELECT follower_id FROM follows UNION SELECT followed_id FROM follows))
         AS nodes,
       (SELECT count(*) FROM (SELECT followed_id FROM follows EXCEPT SELECT follower_id FROM follows))
         AS followed_only,
       count(*) FILTER (WHERE followed_at IS NULL) AS missing_time,
       count(*) FILTER (WHERE ingested_at > followed_at + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (WHERE ingested_at < followed_at) AS skewed_rows
FROM follows
"""

FOLLOWER_COUNT_DRIFT_SQL = f"""
WITH {sql_parts.COUNT_LINES},
saved AS (
  SELECT user_id, arg_max(followers, (file_name, line_no)) AS saved_followers
  FROM count_lines_parsed WHERE problem IS NULL GROUP BY user_id),
fresh AS (SELECT followed_id AS user_id, count(*) AS fresh_followers FROM follows GROUP BY 1)
SELECT user_id, saved_followers, coalesce(fresh_followers, 0) AS fresh_followers,
       coalesce(fresh_followers, 0) - saved_followers AS change
FROM saved FULL JOIN fresh USING (user_id)
"""

HEAVY_HITTER_ACCOUNTS_SQL = """
SELECT followed_id AS user_id, count(*) AS followers_est FROM follows GROUP BY followed_id
HAVING count(*) * 100 >= (SELECT count(*) FROM follows)
"""
