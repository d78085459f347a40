"""Readers for the typed tables in a folder of Parquet files.

Each table lives at ``<tables_dir>/<name>.parquet``. Readers select only the
columns a job uses, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.sources.lines import LINE_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follows landing table: follower_id, followed_id, followed_at, ingested_at."""
    return read_table(spark, tables_dir, "follows")


def read_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw-lines table (edge_lines, count_lines, state_lines, centroid_files)."""
    return read_table(spark, tables_dir, name).select(*LINE_COLUMNS)


def follow_rows(follows: DataFrame) -> DataFrame:
    """Every follows row as a directed edge ``(src, dst)``, repeats kept."""
    return follows.select(F.col("follower_id").alias("src"), F.col("followed_id").alias("dst"))


def follow_edges(follows: DataFrame) -> DataFrame:
    """Distinct directed edges ``(src, dst)``: what hop distances depend on."""
    return follow_rows(follows).distinct()


def orders_edges(orders: DataFrame) -> DataFrame:
    """A stand-in follow graph derived from the shared ``orders`` table.

    ``src = o_custkey`` and ``dst = o_orderkey div (1 + o_orderkey mod 7 +
    o_custkey mod 97)`` with Java remainder and truncating division; rows with
    a NULL key or a zero divisor give no edge. The formula has no business
    meaning; it yields skewed in-degrees for exercising the degree jobs.
    """
    o, c = F.col("o_orderkey"), F.col("o_custkey")
    divisor = F.lit(1) + o % 7 + c % 97
    dst = F.when(divisor != 0, F.expr("o_orderkey div (1 + o_orderkey % 7 + o_custkey % 97)"))
    return (orders.select("o_orderkey", "o_custkey")
            .where(o.isNotNull() & c.isNotNull())
            .select(c.cast("bigint").alias("src"), dst.cast("bigint").alias("dst"))
            .where(F.col("dst").isNotNull()))
