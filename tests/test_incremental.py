"""Merging follows in ranges that repeat, overlap or stay open, and extreme saved counts."""

from __future__ import annotations

import datetime as dt

from followgraph.operators import clustering
from followgraph.plans import incremental
from followgraph.session import new_work_dir

DAYS = [dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc) for day in range(1, 10)]


def follows(spark, rows):
    """Made-up follows: (follower, followed, day of arrival)."""
    return spark.createDataFrame([(a, b, None, DAYS[day]) for a, b, day in rows],
                                 "follower_id bigint, followed_id bigint, followed_at timestamp, ingested_at timestamp")


def counts(spark, store):
    return {r.user_id: r.followers for r in incremental.read_version(spark, store, incremental.COUNT_SCHEMA).collect()}


def test_counts_merge_every_row_once(spark):
    store = new_work_dir(spark, "counts")
    early = [(1, 9, 0), (2, 9, 2)]
    assert incremental.merge_follower_counts(follows(spark, early), store)
    assert not incremental.merge_follower_counts(follows(spark, early), store)
    late = follows(spark, [*early, (3, 9, 4), (3, 8, 5)])
    assert incremental.merge_follower_counts(late, store)  # open again, after new rows came
    assert counts(spark, store) == {9: 3, 8: 1}
    more = follows(spark, [*early, (3, 9, 4), (3, 8, 5), (4, 8, 6)])
    assert incremental.merge_follower_counts(more, store, DAYS[1], DAYS[7])  # overlaps what is merged
    assert counts(spark, store) == {9: 3, 8: 2}


def test_distances_follow_later_rows(spark):
    store = new_work_dir(spark, "distances")
    rows = [(1, 2, 0), (2, 3, 1)]
    incremental.save_distances(follows(spark, rows), store)
    for new in [(3, 4, 3), (1, 4, 5)]:
        rows.append(new)
        assert incremental.update_distances(follows(spark, rows), store, DAYS[2])
    found = incremental.read_version(spark, store, incremental.DISTANCE_SCHEMA).collect()
    assert {r.node: r.distance for r in found} == {1: 0, 2: 1, 3: 2, 4: 1}


def test_stores_that_begin_without_rows(spark):
    none, some = follows(spark, [(1, 2, 0)]).limit(0), follows(spark, [(1, 2, 3)])
    store = new_work_dir(spark, "counts")
    assert not incremental.merge_follower_counts(none, store, None, DAYS[1])
    assert counts(spark, store) == {}
    assert incremental.merge_follower_counts(some, store)
    assert counts(spark, store) == {2: 1}
    store = new_work_dir(spark, "distances")
    incremental.save_distances(none, store)
    assert incremental.update_distances(some, store, None)
    found = incremental.read_version(spark, store, incremental.DISTANCE_SCHEMA).collect()
    assert {r.node: r.distance for r in found} == {1: 0, 2: 1}


def test_errors_of_the_largest_counts_are_exact(spark):
    top = (1 << 63) - 1
    hist = spark.createDataFrame([(top, 2), (top - 3, 1), (5, 1)], "value bigint, weight bigint")
    run = clustering.run_kmeans(hist, {0: [0, top]}, 1)[0]
    assert run.rounds[0] == [(5, 1, 0), (top - 1, 3, 6)]
