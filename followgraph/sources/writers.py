"""Writers for the headerless text formats and small helpers for job folders.

Every writer refuses to write into an existing folder unless told otherwise, so a
finished result is never overwritten by accident.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.functions.parsing import UNREACHED


def pair_lines(key: Column | str, value: Column | str) -> Column:
    """``key,value`` in plain decimal."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat_ws(",", k.cast("string"), v.cast("string"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame of text lines; fails if ``path`` exists."""
    lines.write.mode("errorifexists").text(path)


def write_pairs(df: DataFrame, key: str, value: str, path: str, ordered: bool = False) -> None:
    """``key,value`` text lines; with ``ordered`` the part files are in ascending key order.

    Ordering uses a range-partitioned sort, so it spreads over many tasks.
    """
    if ordered:
        df = df.orderBy(F.col(key).asc())
    write_lines(df.select(pair_lines(key, value).alias("value")), path)


def neighbor_text(neighbors: Column) -> Column:
    """A list as ``n1:n2:...:`` with every neighbour followed by a colon; empty is ``:``."""
    joined = F.array_join(F.transform(neighbors, lambda n: n.cast("string")), ":")
    return F.when(F.size(neighbors) == 0, F.lit(":")).otherwise(F.concat(joined, F.lit(":")))


def state_line(df: DataFrame) -> Column:
    """``node distance active list`` with NULL written as the "not reached" number."""
    return F.concat_ws(
        " ",
        F.col("node").cast("string"),
        F.coalesce(F.col("distance"), F.lit(UNREACHED).cast("bigint")).cast("string"),
        F.when(F.col("active"), F.lit("true")).otherwise(F.lit("false")),
        neighbor_text(F.coalesce(F.col("neighbors"), F.array().cast("array<bigint>"))))


def write_state(state: DataFrame, path: str) -> None:
    """Saved traversal state, one text line per node; fails if ``path`` exists."""
    write_lines(state.select(state_line(state).alias("value")), path)


def write_quarantine(rejected: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Rejected raw lines kept unchanged with where they came from."""
    rejected.select("file_name", "line_no", "line").write.mode(mode).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a file or folder at a path, in whatever store it lies."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        return error.getCondition() != "PATH_NOT_FOUND"
    return True
