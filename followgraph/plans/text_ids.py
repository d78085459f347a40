"""Jobs over raw edge files whose account ids are text rather than numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.operators import degrees, diameter, text_ids, traversal
from followgraph.plans.distances import SAMPLE_K, SAMPLE_SEED
from followgraph.session import new_work_dir
from followgraph.sources.lines import parse_count_lines, parse_edge_lines, read_text_lines
from followgraph.sources.tables import read_lines
from followgraph.sources.writers import write_pairs, write_quarantine


def count_text_followers(edge_lines: DataFrame, out_dir: str) -> DataFrame:
    """Followers per followed text id, written as ``user_id,followers`` and read back.

    Rejected lines are kept unchanged in a ``quarantine`` folder beside the counts.
    """
    parsed = parse_edge_lines(edge_lines, id_type="string")
    write_quarantine(parsed.where("problem IS NOT NULL"), f"{out_dir}/quarantine")
    edges = parsed.where("problem IS NULL").select(F.col("follower").alias("src"), F.col("followed").alias("dst"))
    write_pairs(degrees.follower_counts(edges), "user_id", "followers", f"{out_dir}/counts")
    lines = read_text_lines(edge_lines.sparkSession, f"{out_dir}/counts", numbered=False)
    return parse_count_lines(lines, id_type="string").select("user_id", "followers")


def text_id_follower_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw edge files with text ids to follower counts."""
    return count_text_followers(read_lines(spark, tables_dir, "edge_lines"), new_work_dir(spark, "text-counts"))


def text_eccentricities(edges: DataFrame, k: int, seed: int) -> DataFrame:
    """Eccentricity and reach of k sampled text ids, found in one search.

    ``edges`` is ``(src, dst)`` with text ids; the search runs on numbers that stand for them.
    """
    ids = text_ids.numbered_ids(edges)
    sources = (diameter.sample_sources(ids.select(F.col("id").alias("node")), k, seed)
               .join(ids, F.col("source") == F.col("id")).select("source", "node"))
    graph = traversal.prepare_edges(text_ids.with_numbers(edges, ids))
    found = diameter.eccentricities(traversal.multi_source(graph, sources.select(F.col("node").alias("source"))))
    graph.unpersist()
    return (sources.join(found.withColumnRenamed("source", "node"), "node")
            .select("source", "eccentricity", "reached"))


def text_id_diameter_job(spark: SparkSession, tables_dir: str, k: int = SAMPLE_K,
                         seed: int = SAMPLE_SEED) -> DataFrame:
    """How far the accounts that k sampled ones reach lie apart, from raw edge files with text ids."""
    parsed = parse_edge_lines(read_lines(spark, tables_dir, "edge_lines"), id_type="string")
    edges = parsed.where("problem IS NULL").select(F.col("follower").alias("src"), F.col("followed").alias("dst"))
    return text_eccentricities(edges.distinct(), k, seed)


# Reference SQL (DuckDB). The recursive walk stops far above the depth of the tested graphs.

_TEXT_EDGES = r"""
fields AS (SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM edge_lines),
valid AS (SELECT f[1] AS src, f[2] AS dst FROM fields
          WHERE len(f) >= 2 AND trim(f[1], E' \t\r\n') <> '' AND trim(f[2], E' \t\r\n') <> '')
"""

TEXT_ID_FOLLOWER_COUNT_SQL = f"""
WITH {_TEXT_EDGES}
SELECT dst AS user_id, count(*) AS followers FROM valid GROUP BY dst
"""

TEXT_ID_DIAMETER_SQL = f"""
WITH RECURSIVE {_TEXT_EDGES},
edges AS (SELECT DISTINCT src, dst FROM valid),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
sources AS (SELECT node AS source FROM nodes ORDER BY md5('42:' || node), node LIMIT 5),
walk AS (
  SELECT source, source AS node, 0::BIGINT AS d FROM sources
  UNION
  SELECT w.source, e.dst, w.d + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.d < 64),
paths AS (SELECT source, node, min(d) AS d FROM walk GROUP BY source, node)
SELECT source, max(d) AS eccentricity, count(*) AS reached FROM paths GROUP BY source
"""
