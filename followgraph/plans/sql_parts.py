"""Pieces of DuckDB SQL shared by the reference SQL of several jobs.

The reference SQL states what a job returns in plain relational terms over the
same tables (registered as views under their names); tests compare each job
with it. These helpers spell the text formats' parsing rules once.
"""

from __future__ import annotations

# Space, tab, CR and LF: the white space that text fields may carry.
ASCII_SPACE = "' ' || chr(9) || chr(13) || chr(10)"


def integer(text: str) -> str:
    """A strict integer: sign and ASCII digits only, in signed 64-bit range, else NULL."""
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END)"


def trimmed_integer(text: str) -> str:
    return integer(f"trim({text}, {ASCII_SPACE})")


def two_field_lines(table: str, first: str, second: str, bad_first: str, bad_second: str) -> str:
    """``<table>_parsed``: every line with its two integer fields and its problem."""
    a = trimmed_integer("f[1]")
    b = trimmed_integer("f[2]")
    return f"""{table}_split AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS f FROM {table}),
{table}_parsed AS (
  SELECT file_name, line_no, line, problem,
         CASE WHEN problem IS NULL THEN {a} END AS {first},
         CASE WHEN problem IS NULL THEN {b} END AS {second}
  FROM (SELECT *, CASE
          WHEN trim(line, {ASCII_SPACE}) = '' THEN 'blank'
          WHEN len(f) < 2 THEN 'too_few_fields'
          WHEN {a} IS NULL THEN '{bad_first}'
          WHEN {b} IS NULL THEN '{bad_second}' END AS problem
        FROM {table}_split))"""


EDGE_LINES = two_field_lines("edge_lines", "follower", "followed", "bad_follower", "bad_followed")
COUNT_LINES = two_field_lines("count_lines", "user_id", "followers", "bad_user", "bad_count")

_PIECES = "list_filter(string_split(f[4], ':'), lambda x: x <> '')"

# ``state_lines_parsed``: every state line with its fields and its problem.
STATE_LINES = f"""state_lines_split AS (
  SELECT file_name, line_no, line, string_split(line, ' ') AS f FROM state_lines),
state_lines_parsed AS (
  SELECT file_name, line_no, line, problem,
         CASE WHEN problem IS NULL THEN {integer('f[1]')} END AS node,
         CASE WHEN problem IS NULL AND {integer('f[2]')} < 99999999 THEN {integer('f[2]')} END AS distance,
         CASE WHEN problem IS NULL THEN coalesce(f[3] = 'true', false) END AS active,
         CASE WHEN problem IS NULL THEN
           CASE WHEN f[4] = 'NOTMODIFIED' THEN []::BIGINT[]
                ELSE list_transform({_PIECES}, lambda x: x::BIGINT) END END AS neighbors
  FROM (SELECT *, CASE
          WHEN len(f) < 4 THEN 'too_few_fields'
          WHEN f[1] = 'NOTMODIFIED' THEN 'marker_node'
          WHEN {integer('f[1]')} IS NULL THEN 'bad_node'
          WHEN {integer('f[2]')} IS NULL THEN 'bad_distance'
          WHEN f[4] <> 'NOTMODIFIED'
               AND len(list_filter({_PIECES}, lambda x: {integer('x')} IS NULL)) > 0 THEN 'bad_neighbor'
          END AS problem
        FROM state_lines_split))"""

# ``saved``: valid state lines combined per node (lists joined, least distance, any true flag).
SAVED_STATE = f"""{STATE_LINES},
saved AS (
  SELECT node, min(distance) AS distance, bool_or(active) AS active,
         list_sort(flatten(list(neighbors))) AS neighbors
  FROM state_lines_parsed WHERE problem IS NULL GROUP BY node),
listed AS (SELECT node AS src, distance, active, unnest(neighbors) AS dst FROM saved)"""

# ``graph``: distinct follow edges and every node of the follow graph.
FOLLOW_GRAPH = """edges AS (SELECT DISTINCT follower_id AS src, followed_id AS dst FROM follows),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)"""

# Hop bound of the recursive walks below; it exceeds the deepest hop of the graphs tested.
WALK_BOUND = 64


def walk_from(starts: str, bound: int = WALK_BOUND) -> str:
    """``walk(source, node, d)``: every walk of length below ``bound`` from the start rows."""
    return f"""walk(source, node, d) AS (
  SELECT source, node, d FROM ({starts})
  UNION
  SELECT w.source, e.dst, w.d + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.d < {bound}),
paths AS (SELECT source, node, min(d) AS distance FROM walk GROUP BY source, node)"""


SAMPLE = """sources AS (
  SELECT node AS source FROM nodes ORDER BY md5('42:' || node::VARCHAR), node LIMIT 5)"""
