"""Streaming jobs over made-up follow rows delivered as several files, with a restart.

Each job is drained, more files land, and the job is started again from the same
checkpoint; the final tables must equal batch answers over all rows, with no row
lost or counted twice.
"""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter

import pytest

from followgraph.streaming import dedup, distances, follower_counts, histogram, hourly
from followgraph.streaming.common import follows_stream

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def h(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# Four arrival files in ingest order. Rows: follower, followed, followed_at, ingested_at.
FILES = [
    [(1, 2, h(0.1), h(0.2)), (2, 3, h(0.5), h(0.6)), (1, 2, h(0.1), h(0.2)),   # exact copy
     (3, 1, None, h(0.7)), (4, 4, h(1.2), h(1.1))],                          # no time; clock skew
    [(1, 2, h(0.1), h(0.2)),                                                  # copy in a later file
     (3, 4, h(2.5), h(2.6)), (1, 2, h(3.0), h(3.1)), (5, 6, h(1.0), h(60.0))],  # re-follow; late
    [(4, 5, h(70.0), h(70.5)), (2, 6, h(71.0), h(71.5)), (6, 1, h(72.0), h(72.1))],
    [(5, 7, h(150.0), h(150.2)), (7, 8, h(151.0), h(151.1)), (3, 4, h(2.5), h(2.6))],
]
ALL = [r for f in FILES for r in f]


def land(spark, folder, files):
    for i, rows in files:
        (spark.createDataFrame(rows, "follower_id bigint, followed_id bigint, "
                                     "followed_at timestamp, ingested_at timestamp")
         .coalesce(1).write.parquet(f"{folder}/arrival={i:04d}"))
        time.sleep(0.05)   # distinct modification times keep the files in order


def drain_twice(spark, tmp_path, job):
    """Run ``job`` over the first two files, then again after the other two land."""
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(spark, landing, list(enumerate(FILES))[:2])
    job(follows_stream(spark, f"{landing}/*"), f"{work}/out", f"{work}/checkpoint")
    land(spark, landing, list(enumerate(FILES))[2:])
    return job(follows_stream(spark, f"{landing}/*"), f"{work}/out", f"{work}/checkpoint")


def test_follower_counts(spark, tmp_path):
    got = {r["user_id"]: r["followers"] for r in drain_twice(spark, tmp_path, follower_counts.run).collect()}
    assert got == dict(Counter(r[1] for r in ALL))


def test_histogram(spark, tmp_path):
    got = {r["followers"]: r["users"] for r in drain_twice(spark, tmp_path, histogram.run).collect()}
    assert got == dict(Counter(Counter(r[1] for r in ALL).values()))


def test_dedup(spark, tmp_path):
    got = sorted(tuple(r) for r in drain_twice(spark, tmp_path, dedup.run).collect())
    assert got == sorted(set(ALL), key=lambda r: (r[0], r[1], r[2] or T0, r[3]))
    assert len(got) == len(set(ALL))


def test_hourly(spark, tmp_path):
    got = {r["hour_start"]: (r["follows"], r["followed_accounts"])
           for r in drain_twice(spark, tmp_path, hourly.run).collect()}
    counted = [r for r in ALL if r[2] is not None and r[3] - r[2] <= dt.timedelta(hours=48)]
    expected = {}
    for hour in {r[2].replace(minute=0, second=0, microsecond=0) for r in counted}:
        rows = [r for r in counted if r[2].replace(minute=0, second=0, microsecond=0) == hour]
        expected[hour] = (len(rows), len({r[1] for r in rows}))
    assert got == expected
    late = [tuple(r) for r in hourly.read_late(spark, str(tmp_path / "work" / "out")).collect()]
    assert late == [(5, 6, h(1.0), h(60.0))]


def test_hours_are_emitted_once(spark, tmp_path):
    drain_twice(spark, tmp_path, hourly.run)
    rows = spark.read.parquet(str(tmp_path / "work" / "out" / "hours")).collect()
    assert len(rows) == len({r["hour_start"] for r in rows})


def test_hours_wait_for_rows_that_land_days_late(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    utc = dt.timezone.utc
    land(spark, landing, [(0, FILES[3]), (1, FILES[0])])  # the newest rows land first
    stream = follows_stream(spark, f"{landing}/*")
    first = hourly.run(stream, out, checkpoint, h(49.0).replace(tzinfo=utc)).collect()
    assert [(r["hour_start"], r["follows"]) for r in first] == [(h(0), 3)]
    land(spark, landing, [(2, [(8, 9, h(1.5), h(49.1)), *FILES[2]])])
    hourly.run(stream, out, checkpoint, h(49.0).replace(tzinfo=utc))
    got = {r["hour_start"]: r["follows"] for r in hourly.run(stream, out, checkpoint).collect()}
    assert got == {h(0): 3, h(1): 2, h(2): 1, h(70): 1, h(71): 1, h(72): 1, h(150): 1, h(151): 1}
    again = hourly.run(stream, out, checkpoint).collect()
    assert len(again) == len(got)


def bfs(edges, source):
    dist, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for u in frontier:
            for a, b in edges:
                if a == u and b not in dist:
                    dist[b] = dist[u] + 1
                    nxt.append(b)
        frontier = nxt
    return dist


def test_distances(spark, tmp_path):
    got = {r["node"]: r["distance"] for r in drain_twice(spark, tmp_path, distances.run).collect()}
    edges = {(r[0], r[1]) for r in ALL}
    reached = bfs(edges, 1)
    nodes = {n for e in edges for n in e}
    assert got == {n: reached.get(n) for n in nodes}


@pytest.mark.parametrize("files", [1, 4])
def test_counts_do_not_depend_on_batching(spark, tmp_path, files):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    land(spark, landing, list(enumerate(FILES)))
    stream = follows_stream(spark, f"{landing}/*", files_per_batch=files)
    got = {r["user_id"]: r["followers"]
           for r in follower_counts.run(stream, f"{work}/out", f"{work}/ckpt").collect()}
    assert got == dict(Counter(r[1] for r in ALL))
