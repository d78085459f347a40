"""Parsers for the headerless text formats, applied to tables of raw lines.

Every parser takes a DataFrame of ``(file_name, line_no, line)`` rows -- the
form a crawl landing table keeps, or what `read_text_lines` produces from real
files -- and adds typed columns plus a ``problem`` column that names the first
check a rejected line fails (NULL for a valid line).

Formats:

* edge lines   ``follower,followed[,ignored...]``
* count lines  ``user,count[,ignored...]``
* state lines  ``node distance active n1:n2:...:[ ignored...]``
* seed files   one integer per line, order matters
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.functions.parsing import (
    NOT_MODIFIED, is_blank, neighbor_list_ok, neighbor_longs, split_all, strict_long,
    trimmed_long, unreached_to_null,
)

LINE_COLUMNS = ["file_name", "line_no", "line"]


def read_text_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read text files into ``(file_name, line_no, line)`` with 1-based line numbers.

    Line numbers need a file's lines in order, so each file is read whole by one
    task. With ``numbered=False`` a file of any size is read in splits by many
    tasks, and ``line_no`` is NULL.
    """
    if not numbered:
        return spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    # A final line terminator ends the last line instead of starting an empty one.
    body = F.regexp_replace("value", r"\n\z", "")
    exploded = files.select(
        "file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
    return exploded.select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def _first_problem(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, name in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def _two_integer_fields(lines: DataFrame, first: str, second: str,
                        bad_first: str, bad_second: str) -> DataFrame:
    fields = split_all("line", ",")
    a = trimmed_long(fields.getItem(0))
    b = trimmed_long(fields.getItem(1))
    problem = _first_problem([
        (is_blank("line"), "blank"),
        (F.size(fields) < 2, "too_few_fields"),
        (a.isNull(), bad_first),
        (b.isNull(), bad_second),
    ])
    parsed = lines.withColumn("problem", problem)
    valid = F.col("problem").isNull()
    # Fields are only indexed once the line has two of them (ANSI indexing is strict).
    safe = F.when(F.size(fields) >= 2, fields)
    return parsed.select(
        *lines.columns,
        F.when(valid, trimmed_long(safe.getItem(0))).alias(first),
        F.when(valid, trimmed_long(safe.getItem(1))).alias(second),
        "problem",
    )


def _fields_with_text_id(lines: DataFrame) -> tuple[Column, Column, Column]:
    """Number of fields, first and second field, unchanged but for a carriage return that ends the line."""
    fields = split_all(F.regexp_replace("line", r"\r\z", ""), ",")
    return F.size(fields), F.get(fields, F.lit(0)), F.get(fields, F.lit(1))


def parse_edge_lines(lines: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Edge lines to ``follower``, ``followed`` and ``problem``.

    Problems, first failing check wins: ``blank``, ``too_few_fields``,
    ``bad_follower``, ``bad_followed``. Fields after the second are ignored.

    With ``id_type="string"`` ids are any text but white space, kept exactly as
    written: ``7``, ``07`` and `` 7`` are three accounts.
    """
    if id_type == "string":
        size, follower, followed = _fields_with_text_id(lines)
        problem = _first_problem([
            (is_blank("line"), "blank"), (size < 2, "too_few_fields"),
            (is_blank(follower), "bad_follower"), (is_blank(followed), "bad_followed")])
        valid = problem.isNull()
        return lines.select("*", F.when(valid, follower).alias("follower"),
                            F.when(valid, followed).alias("followed"), problem.alias("problem"))
    return _two_integer_fields(lines, "follower", "followed", "bad_follower", "bad_followed")


def parse_count_lines(lines: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Count lines to ``user_id``, ``followers`` and ``problem``.

    Problems: ``blank``, ``too_few_fields``, ``bad_user``, ``bad_count``.
    Negative counts are valid values. ``id_type`` is that of `parse_edge_lines`.
    """
    if id_type == "string":
        size, user, count = _fields_with_text_id(lines)
        problem = _first_problem([
            (is_blank("line"), "blank"), (size < 2, "too_few_fields"),
            (is_blank(user), "bad_user"), (trimmed_long(count).isNull(), "bad_count")])
        valid = problem.isNull()
        return lines.select("*", F.when(valid, user).alias("user_id"),
                            F.when(valid, trimmed_long(count)).alias("followers"), problem.alias("problem"))
    return _two_integer_fields(lines, "user_id", "followers", "bad_user", "bad_count")


def parse_state_lines(lines: DataFrame) -> DataFrame:
    """State lines to ``node, distance, active, neighbors`` and ``problem``.

    Fields are separated by single spaces (two spaces make an empty field) and
    are not trimmed. Problems: ``too_few_fields``, ``marker_node``,
    ``bad_node``, ``bad_distance``, ``bad_neighbor``. A distance at or above
    the "not reached" number becomes NULL; ``active`` is true only for the
    exact text ``true``; the list ``NOTMODIFIED`` or ``:`` is empty.
    """
    fields = split_all("line", " ")
    safe = F.when(F.size(fields) >= 4, fields)
    node_text, dist_text = safe.getItem(0), safe.getItem(1)
    flag_text, list_text = safe.getItem(2), safe.getItem(3)
    problem = _first_problem([
        (F.size(fields) < 4, "too_few_fields"),
        (node_text == F.lit(NOT_MODIFIED), "marker_node"),
        (strict_long(node_text).isNull(), "bad_node"),
        (strict_long(dist_text).isNull(), "bad_distance"),
        (~neighbor_list_ok(list_text), "bad_neighbor"),
    ])
    parsed = lines.withColumn("problem", problem)
    valid = F.col("problem").isNull()
    return parsed.select(
        *lines.columns,
        F.when(valid, strict_long(node_text)).alias("node"),
        F.when(valid, unreached_to_null(strict_long(dist_text))).alias("distance"),
        F.when(valid, flag_text == F.lit("true")).alias("active"),
        F.when(valid, neighbor_longs(list_text)).alias("neighbors"),
        "problem",
    )


def parse_seed_lines(lines: DataFrame) -> DataFrame:
    """Seed-file lines to ``seed``; NULL for a line that is not an integer."""
    return lines.withColumn("seed", trimmed_long("line"))


def seed_file_check(lines: DataFrame) -> DataFrame:
    """One row per seed file: its seeds in line order, their distinct count, or why it is rejected.

    A file is rejected with ``bad_line`` when any line (blank ones included) is
    not an integer. Seed files hold a handful of centroids, so a file's seeds
    are gathered into one array.
    """
    parsed = parse_seed_lines(lines)
    per_file = parsed.groupBy("file_name").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "seed"))).alias("ordered"),
        F.count_if(F.col("seed").isNull()).alias("bad"),
        F.count_distinct("seed").alias("distinct_seeds"),
    )
    ok = F.col("bad") == 0
    return per_file.select(
        "file_name",
        F.when(ok, F.transform("ordered", lambda s: s["seed"])).alias("seeds"),
        F.when(ok, F.col("distinct_seeds")).cast("bigint").alias("k"),
        F.when(~ok, F.lit("bad_line")).alias("problem"),
    )


def seeds_of_file(lines: DataFrame, file_name: str) -> list[int]:
    """The seeds of one file in line order, for starting a k-means run.

    Raises ``ValueError`` when the file is missing, empty or has a line that is
    not an integer. Only the k seeds of that file reach the driver.
    """
    rows = (parse_seed_lines(lines.where(F.col("file_name") == file_name))
            .select("line_no", "line", "seed").orderBy("line_no").collect())
    if not rows:
        raise ValueError(f"seed file {file_name!r} is empty or missing")
    bad = [r for r in rows if r["seed"] is None]
    if bad:
        raise ValueError(
            f"seed file {file_name!r} line {bad[0]['line_no']} is not an integer: {bad[0]['line']!r}")
    return [int(r["seed"]) for r in rows]
