"""What a level of a search moves between machines, with broadcasting switched off."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from followgraph.operators import traversal


@pytest.mark.parametrize("keys, exchanges", [([], 1), (["source"], 2)])
def test_neither_edges_nor_settled_pairs_move(spark, keys, exchanges):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pair = keys + ["node"]
    edges = traversal.prepare_edges(spark.range(5000).select(
        (F.col("id") % 500).alias("src"), ((F.col("id") * 7 + 1) % 500).alias("dst")))
    try:
        with traversal.static_plans(spark):
            rows = spark.createDataFrame([(i, i % 3) for i in range(40)], "node bigint, source bigint")
            levels = [traversal.unsettled(rows.where(F.col("node") % 2 == i).select(*pair), [], pair, None, 0)
                      .checkpoint() for i in range(2)]
            candidates = traversal.expand(levels[-1], edges, keys, None)
            plan = traversal.unsettled(candidates, levels, pair, None, 2)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        edges.unpersist()
    # The plan that made the cached edges is printed too, without a mark that it runs compiled.
    joins, cached = plan.split("InMemoryRelation", 1)
    settled = cached[cached.rindex("\n+- "):]
    assert "Union" in settled and "Exchange" not in settled
    # Candidates move to the settled pairs; with keys the frontier moves to the edges, too.
    assert len(re.findall("Exchange hashpartitioning", joins)) == exchanges
    assert "Broadcast" not in plan
