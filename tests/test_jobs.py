"""File jobs, resumable loads, idempotent merges, approximate queries and plan shapes."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from followgraph.plans import file_jobs, incremental, popularity
from followgraph.sources.lines import read_text_lines
from followgraph.sources.tables import read_follows, read_lines


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_written_lines_are_exact(spark, small, tmp_path):
    out = str(tmp_path / "job")
    file_jobs.histogram_from_count_lines(read_lines(spark, small, "count_lines"), out)
    lines = [r["line"] for r in read_text_lines(spark, f"{out}/histogram")
             .orderBy("file_name", "line_no").collect()]
    values = [tuple(int(x) for x in line.split(",")) for line in lines]
    assert values == sorted(values)                       # ascending by count as a number
    assert all(line == f"{a},{b}" for line, (a, b) in zip(lines, values))
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    total = read_lines(spark, small, "count_lines").count()
    assert quarantined + sum(b for _, b in values) == total


def test_max_line(spark, small, tmp_path):
    out = str(tmp_path / "job")
    top = file_jobs.max_from_count_lines(read_lines(spark, small, "count_lines"), out).first()[0]
    lines = [r["line"] for r in read_text_lines(spark, f"{out}/max").collect()]
    assert lines == [f"1,{top}"]


def test_jobs_refuse_to_overwrite(spark, small, tmp_path):
    out = str(tmp_path / "job")
    file_jobs.count_followers_from_lines(read_lines(spark, small, "edge_lines"), out)
    with pytest.raises(AnalysisException):
        file_jobs.count_followers_from_lines(read_lines(spark, small, "edge_lines"), out)


def test_state_text_round_trip(spark, small, tmp_path):
    first = file_jobs.normalize_state(read_lines(spark, small, "state_lines"), str(tmp_path / "a"))
    again = file_jobs.normalize_state(read_text_lines(spark, str(tmp_path / "a" / "state")),
                                      str(tmp_path / "b"))
    key = ["node", "distance", "active", "neighbors"]
    assert sorted(map(tuple, first.select(*key).collect())) == \
        sorted(map(tuple, again.select(*key).collect()))


def test_edge_load_resumes_without_duplicates(spark, small, tmp_path):
    lines = read_lines(spark, small, "edge_lines")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    table = str(tmp_path / "edges")
    partial = file_jobs.load_edge_files(lines, table, only_files=files[:1])
    assert {r[0] for r in partial.select("file_name").distinct().collect()} == set(files[:1])
    full = file_jobs.load_edge_files(lines, table)
    once = file_jobs.load_edge_files(lines, str(tmp_path / "once"))
    rows = sorted(map(tuple, full.collect()))
    assert rows == sorted(map(tuple, once.collect()))
    assert sorted(map(tuple, file_jobs.load_edge_files(lines, table).collect())) == rows


def test_kmeans_restarts_from_last_round(spark, small, tmp_path):
    counts = read_lines(spark, small, "count_lines")
    seeds = read_lines(spark, small, "centroid_files")
    base = str(tmp_path / "km")
    stopped = file_jobs.kmeans_from_files(counts, seeds, "seeds/k4", f"{base}/out",
                                          f"{base}/q", max_iter=1)
    assert {r[0] for r in stopped.collect()} == {1}
    resumed = file_jobs.kmeans_from_files(counts, seeds, "seeds/k4", f"{base}/out", f"{base}/q")
    straight = file_jobs.kmeans_from_files(counts, seeds, "seeds/k4", f"{base}/plain/out",
                                           f"{base}/plain/q")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, straight.collect()))
    assert os.path.exists(f"{base}/out/_SUCCESS") and os.path.exists(f"{base}/out_1/_SUCCESS")


def test_kmeans_rejects_bad_seed_files(spark, small, tmp_path):
    counts = read_lines(spark, small, "count_lines")
    seeds = read_lines(spark, small, "centroid_files")
    for name in ("seeds/bad", "seeds/missing"):
        with pytest.raises(ValueError):
            file_jobs.kmeans_from_files(counts, seeds, name, str(tmp_path / "o"), str(tmp_path / "q"))


def test_count_merge_is_idempotent(spark, small, tmp_path):
    follows = read_follows(spark, small)
    store = str(tmp_path / "store")
    assert incremental.merge_follower_counts(follows, store, None, incremental.CUTOFF)
    assert incremental.merge_follower_counts(follows, store, incremental.CUTOFF, None)
    assert not incremental.merge_follower_counts(follows, store, incremental.CUTOFF, None)
    got = {r[0]: r[1] for r in incremental.read_version(spark, store, incremental.COUNT_SCHEMA).collect()}
    assert got == {r[0]: r[1] for r in popularity.follower_counts(spark, small).collect()}


def test_approximate_queries_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    path = os.path.join(tables, "follows.parquet")
    exact = duckdb.sql(f"""SELECT count(DISTINCT follower_id), count(DISTINCT followed_id),
        (SELECT count(*) FROM (SELECT follower_id FROM '{path}' UNION SELECT followed_id FROM '{path}'))
        FROM '{path}'""").fetchall()[0]
    est = popularity.approx_distinct_users(spark, tables).first()
    for e, x in zip(est, exact):
        assert abs(e - x) <= 0.02 * x
    counts = sorted(r[0] for r in duckdb.sql(
        f"SELECT count(*) FROM '{path}' GROUP BY followed_id").fetchall())
    n = len(counts)
    rows = {r["percentile"]: r["followers"]
            for r in popularity.approx_follower_percentiles(spark, tables).collect()}
    assert rows[1.0] == counts[-1]
    for p in (0.5, 0.9, 0.99, 0.999):
        v = rows[p]
        lo = sum(1 for c in counts if c < v)
        hi = sum(1 for c in counts if c <= v)
        assert lo - 0.001 * n <= p * n <= hi + 0.001 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    popularity.follower_counts, popularity.node_degrees, popularity.edge_quality_summary,
    popularity.heavy_hitter_accounts, popularity.follower_count_drift,
])
def test_plans_stay_in_the_jvm(spark, small, job):
    plan = _plan(job(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert bad not in plan


def test_scans_prune_columns_and_push_filters(spark, small):
    plan = _plan(read_follows(spark, small).where(F.col("followed_id") == 1).select("follower_id"))
    assert "PushedFilters: [IsNotNull(followed_id), EqualTo(followed_id,1)]" in plan
    assert "ReadSchema: struct<follower_id:bigint,followed_id:bigint>" in plan


def test_degree_plot_laws(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    path = os.path.join(tables, "follows.parquet")
    rows, followed = duckdb.sql(
        f"SELECT count(*), count(DISTINCT followed_id) FROM '{path}'").fetchall()[0]
    plot = popularity.degree_plot_job(spark, tables).collect()
    assert sum(r["users"] for r in plot) == followed
    assert sum(r["followers"] * r["users"] for r in plot) == rows
    orders = popularity.orders_graph_degree_plot(spark, tables).collect()
    edges = spark.read.parquet(os.path.join(tables, "orders.parquet")).count()
    assert sum(r["followers"] * r["users"] for r in orders) == edges


def test_resumed_distances_beyond_the_not_reached_number(spark, tmp_path):
    rows = [("f", 1, "5 99999998 false 6:"), ("f", 2, "6 99999999 false :")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    found = file_jobs.resume_traversal(lines, str(tmp_path / "out")).collect()
    assert {r["node"]: r["distance"] for r in found} == {5: 99999998, 6: 99999999}
