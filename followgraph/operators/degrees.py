"""Degree aggregations: follower counts, their maximum, histogram and profiles.

All of them are hash aggregations with a map-side partial step, so a hot
account (one followed in a third of all rows) collapses to one partial row per
input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def follower_counts(edges: DataFrame) -> DataFrame:
    """In-degree ``(user_id, followers)`` over edge rows ``(src, dst)``.

    Repeated rows and self-loops count; accounts nobody follows get no row.
    """
    return edges.groupBy(F.col("dst").alias("user_id")).agg(F.count(F.lit(1)).alias("followers"))


def max_followers(counts: DataFrame, value: str = "followers") -> DataFrame:
    """One row ``max_followers``: the largest count, floored at 0; no row for empty input."""
    top = counts.agg(F.max(value).alias("m")).where(F.col("m").isNotNull())
    return top.select(F.greatest(F.col("m"), F.lit(0)).cast("bigint").alias("max_followers"))


def follower_histogram(counts: DataFrame, value: str = "followers") -> DataFrame:
    """``(followers, users)``: how many rows carry each exact count (no zero bin)."""
    return counts.groupBy(F.col(value).alias("followers")).agg(F.count(F.lit(1)).alias("users"))


def node_degrees(edges: DataFrame) -> DataFrame:
    """Per node: followers, following and distinct followers, zeros included.

    Out-degree and in-degree are aggregated separately and outer-joined on the
    node, so no row of the edge table is duplicated before aggregation.
    """
    following = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("following"))
    # Distinct followers: deduplicate pairs first (partial aggregation), then count.
    pairs = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    incoming = pairs.groupBy(F.col("dst").alias("node")).agg(
        F.sum("n").alias("followers"), F.count(F.lit(1)).alias("distinct_followers"))
    joined = incoming.join(following, "node", "full")
    return joined.select(
        "node",
        F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
        F.coalesce("following", F.lit(0)).cast("bigint").alias("following"),
        F.coalesce("distinct_followers", F.lit(0)).cast("bigint").alias("distinct_followers"),
    )


def top_followed(counts: DataFrame, n: int = 100) -> DataFrame:
    """The n most-followed accounts: ``rank, user_id, followers``.

    Ordered by followers descending then user_id; ranks have no gaps or ties.
    The limit runs as a per-partition top-n followed by a final merge of at
    most n rows per partition, so no partition is shuffled whole.
    """
    top = counts.orderBy(F.col("followers").desc(), F.col("user_id").asc()).limit(n)
    order = Window.orderBy(F.col("followers").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(order).cast("bigint").alias("rank"), "user_id", "followers")


def edge_quality(follows: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """One-row profile of a follows table.

    rows, distinct_edges, duplicate_rows (rows minus distinct whole rows),
    self_follows, nodes, followed_only (followed but never following),
    missing_time, late_rows (ingested more than ``late_after_hours`` after the
    follow) and skewed_rows (ingested before the follow).
    """
    f = follows.select("follower_id", "followed_id", "followed_at", "ingested_at")
    late = F.col("ingested_at") > F.col("followed_at") + F.make_interval(hours=F.lit(late_after_hours))
    simple = f.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("follower_id") == F.col("followed_id")).alias("self_follows"),
        F.count_if(F.col("followed_at").isNull()).alias("missing_time"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("ingested_at") < F.col("followed_at")).alias("skewed_rows"),
    )
    # distinct() treats NULL as equal to NULL, as whole-row duplicates require.
    distinct_rows = f.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    distinct_edges = f.select("follower_id", "followed_id").distinct().agg(
        F.count(F.lit(1)).alias("distinct_edges"))
    # Per node: does it ever follow, is it ever followed.
    roles = (f.select(F.col("follower_id").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("inc"))
             .unionByName(f.select(F.col("followed_id").alias("node"), F.lit(0).alias("out"),
                                   F.lit(1).alias("inc")))
             .groupBy("node").agg(F.max("out").alias("out"), F.max("inc").alias("inc")))
    node_stats = roles.agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count_if((F.col("inc") == 1) & (F.col("out") == 0)).alias("followed_only"))
    # Four one-row aggregates, lined up on a constant key.
    one = _key(simple)
    for part in (distinct_rows, distinct_edges, node_stats):
        one = one.join(_key(part), "one_row")
    return one.select(
        F.col("rows").cast("bigint"),
        F.col("distinct_edges").cast("bigint"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        F.col("self_follows").cast("bigint"),
        F.col("nodes").cast("bigint"),
        F.col("followed_only").cast("bigint"),
        F.col("missing_time").cast("bigint"),
        F.col("late_rows").cast("bigint"),
        F.col("skewed_rows").cast("bigint"),
    )


def _key(one_row: DataFrame) -> DataFrame:
    return one_row.withColumn("one_row", F.lit(0))


def count_drift(saved: DataFrame, fresh: DataFrame) -> DataFrame:
    """Compare saved counts ``(user_id, followers)`` with fresh ones, per account.

    ``saved`` must hold one row per account. Output: user_id, saved_followers,
    fresh_followers (0 when never followed) and change (NULL when not saved).
    """
    s = saved.select("user_id", F.col("followers").alias("saved_followers"))
    f = fresh.select("user_id", F.col("followers").alias("fresh_followers"))
    joined = s.join(f, "user_id", "full")
    fresh_col = F.coalesce("fresh_followers", F.lit(0)).cast("bigint")
    return joined.select(
        "user_id",
        F.col("saved_followers").cast("bigint"),
        fresh_col.alias("fresh_followers"),
        (fresh_col - F.col("saved_followers")).cast("bigint").alias("change"),
    )


def latest_saved_counts(parsed_counts: DataFrame) -> DataFrame:
    """One saved count per account: the valid line with the greatest file name, then line number."""
    valid = parsed_counts.where(F.col("problem").isNull())
    latest = valid.groupBy("user_id").agg(
        F.max_by("followers", F.struct("file_name", "line_no")).alias("followers"))
    return latest
