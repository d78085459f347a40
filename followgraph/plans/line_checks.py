"""Validation reports for the raw text-line tables: one verdict per line or file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.plans import sql_parts
from followgraph.sources.lines import (
    parse_count_lines, parse_edge_lines, parse_state_lines, seed_file_check,
)
from followgraph.sources.tables import read_lines


def edge_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edge line with its parsed follower and followed ids, or its problem."""
    parsed = parse_edge_lines(read_lines(spark, tables_dir, "edge_lines"))
    return parsed.select("file_name", "line_no", "follower", "followed", "problem")


def count_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every count line parsed, with how many valid lines share its account.

    The per-account line count is an aggregation joined back on the account,
    not a window, so an account saved on very many lines is still spread over
    many tasks.
    """
    parsed = parse_count_lines(read_lines(spark, tables_dir, "count_lines"))
    per_user = (parsed.where(F.col("problem").isNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("user_lines")))
    return parsed.join(per_user, "user_id", "left").select(
        "file_name", "line_no", "user_id", "followers", "problem",
        F.col("user_lines").cast("bigint"))


def state_line_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state line parsed into node, distance, flag and list, or its problem."""
    parsed = parse_state_lines(read_lines(spark, tables_dir, "state_lines"))
    return parsed.select("file_name", "line_no", "node", "distance", "active", "neighbors", "problem")


def centroid_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seed file with its seeds in order and distinct count, or why it cannot start a run."""
    return seed_file_check(read_lines(spark, tables_dir, "centroid_files"))


# Reference SQL (DuckDB, tables registered as views under their names).

EDGE_LINE_CHECK_SQL = f"""
WITH {sql_parts.EDGE_LINES}
SELECT file_name, line_no, follower, followed, problem FROM edge_lines_parsed
"""

COUNT_LINE_CHECK_SQL = f"""
WITH {sql_parts.COUNT_LINES},
per_user AS (SELECT user_id, count(*) AS user_lines FROM count_lines_parsed
             WHERE problem IS NULL GROUP BY user_id)
SELECT file_name, line_no, p.user_id, followers, problem, user_lines
FROM count_lines_parsed p LEFT JOIN per_user u ON p.user_id = u.user_id
"""

STATE_LINE_CHECK_SQL = f"""
WITH {sql_parts.STATE_LINES}
SELECT file_name, line_no, node, distance, active, neighbors, problem FROM state_lines_parsed
"""

CENTROID_FILE_CHECK_SQL = f"""
WITH seeds AS (
  SELECT file_name, line_no, {sql_parts.trimmed_integer('line')} AS seed FROM centroid_files)
SELECT file_name,
       CASE WHEN count(*) FILTER (WHERE seed IS NULL) = 0
            THEN list(seed ORDER BY line_no) END AS seeds,
       CASE WHEN count(*) FILTER (WHERE seed IS NULL) = 0 THEN count(DISTINCT seed) END AS k,
       CASE WHEN count(*) FILTER (WHERE seed IS NULL) > 0 THEN 'bad_line' END AS problem
FROM seeds GROUP BY file_name
"""
