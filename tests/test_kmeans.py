"""Integer k-means on small made-up point sets: ties, truncation, empty and merged clusters."""

from __future__ import annotations

import pytest

from followgraph.operators import clustering as km


def run(spark, points, seeds, max_iter=km.MAX_ITER):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "user_id bigint, followers bigint")
    result = km.run_kmeans(km.value_histogram(df, "followers"), {0: seeds}, max_iter)[0]
    return result.rounds[-1], result.totals


@pytest.mark.parametrize("points,seeds,final,totals", [
    ([1, 2, 3, 10, 11, 12], [1, 2], [(2, 3, 2), (11, 3, 2)], [91, 4, 4]),
    ([1, 2, 3, 10, 11, 12, 50], [1, 25], [(6, 6, 127), (50, 1, 0)], [127, 127]),
    ([0, 5, 10], [0, 10], [(2, 2, 13), (10, 1, 0)], [13, 13]),
    ([0, 5, 10], [10, 0], [(0, 1, 0), (7, 2, 13)], [13, 13]),
    ([1, 2, 4], [1, 100], [(2, 3, 5)], [5, 5]),
    ([1, 2, 9], [1, 1, 9], [(1, 2, 1), (9, 1, 0)], [1, 1]),
    ([1, 1, 2, 3, 70564, 70565, 141128, 564512], [1, 141128, 282256, 423384],
     [(1, 4, 5), (94085, 3, 3319471690), (564512, 1, 0)], [6472793388, 3319471695, 3319471695]),
])
def test_rounds(spark, points, seeds, final, totals):
    got_final, got_totals = run(spark, points, seeds)
    assert got_final == final
    assert got_totals == totals


def test_round_cap(spark):
    final, totals = run(spark, [1, 2, 3, 10, 11, 12], [1, 2], max_iter=1)
    assert final == [(1, 1, 0), (7, 5, 91)]
    assert totals == [91]


def test_negative_mean_truncates_toward_zero(spark):
    final, _ = run(spark, [-1, -2], [0], max_iter=1)
    assert final == [(-1, 2, 1)]


def test_nearest_handles_extreme_values(spark):
    df = spark.createDataFrame([(-9223372036854775807,), (5,)], "x bigint")
    got = [r[0] for r in df.select(km.nearest_centroid(df["x"], [9223372036854775807, 0])).collect()]
    assert got == [0, 0]


def test_empty_seeds_are_rejected(spark):
    df = spark.createDataFrame([(1, 1)], "user_id bigint, followers bigint")
    with pytest.raises(ValueError):
        km.run_kmeans(km.value_histogram(df, "followers"), {0: []})


def test_seed_centroids(spark):
    counts = spark.createDataFrame([(1, 564513)], "user_id bigint, followers bigint")
    assert km.seed_list(counts, 4) == [1, 141128, 282256, 423384]


def test_labels_follow_last_round(spark):
    points = [1, 2, 3, 10, 11, 12]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(points)], "user_id bigint, followers bigint")
    result = km.run_kmeans(km.value_histogram(df, "followers"), {0: [1, 2]})[0]
    labels = {r["followers"]: r["centroid"] for r in km.label_points(df, "followers", result).collect()}
    assert labels == {1: 2, 2: 2, 3: 2, 10: 11, 11: 11, 12: 11}
