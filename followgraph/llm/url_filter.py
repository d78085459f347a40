"""URL verdicts from rules on hosts and paths, looked up by hash.

Each URL is expanded into the expressions a rule could be written as: every suffix of
its host that starts at a label, with every beginning of its path that is as long as
some rule's path. Expressions meet rules in an equi-join on the first bytes of their
digests; the full digests then confirm the match, and the longest matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (with A-Z in lower case) and path; both empty for NULL or a URL without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id",
               url_column: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: the id, host, path, the winning rule and the verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains, if the
    page's path starts with the rule's. The longest rule (host and path together) wins;
    of equally long ones the one with the longer host, then ``block`` before ``allow``.
    Pages that no rule fits get ``default`` and a NULL rule. Rules with a NULL are
    ignored. Repeated pages are judged each; other columns are ignored.
    """
    host, path = host_and_path(F.col(url_column))
    parsed = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    rules = rules.select("host", "path", "verdict").dropna().select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length"),
        F.length("path").alias("path_length"), F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"))
    # Paths have few different lengths, however many rules there are.
    lengths = [row.path_length for row in rules.select("path_length").distinct().collect()]

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    beginnings = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths])
    expressions = (parsed.select("host", "path").distinct()
                   .withColumn("suffix", F.explode(suffixes))
                   .withColumn("start", F.explode(beginnings)).where("start IS NOT NULL")
                   .withColumn("full", F.sha2(F.concat_ws("\n", "suffix", "start"), 256)))
    short = rules.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    order = F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule")
    winners = (expressions.withColumn("prefix", F.substring("full", 1, PREFIX_DIGITS))
               .join(short, "prefix").where("full = digest")
               .groupBy("host", "path").agg(F.max(order).alias("best")))
    return (parsed.join(winners, ["host", "path"], "left")
            .select(id_column, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
