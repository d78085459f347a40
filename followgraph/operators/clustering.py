"""One-dimensional integer k-means over follower counts.

Points are integers (follower counts). Rules, all exact:

* assignment: nearest centroid by absolute difference, computed in decimal so
  it cannot overflow; a tie goes to the centroid listed first (the seed file's
  order in round 1, ascending order afterwards, so later ties go to the smaller);
* update: each non-empty cluster's new centroid is the sum of its points
  divided by their number, truncated toward zero; empty clusters vanish and
  equal new centroids merge;
* error: a cluster's SSE is the sum of (point - new centroid)^2;
* stop after the first round whose total SSE equals the previous round's, or
  after ``max_iter`` rounds.

Scale: points are first reduced to a histogram ``(value, weight)`` -- one row
per distinct count, which stays small however many accounts there are -- and
cached. Each round is one aggregation over that histogram for all runs at
once (a k sweep shares its passes), and at most k rows per run reach the
driver: ``sum(w)``, ``sum(w*x)`` and ``sum(w*x^2)`` per cluster, from which the
new centroid and the exact SSE follow with Python integers.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.operators.degrees import max_followers

WIDE = "decimal(20,0)"     # holds any bigint and its negation
EXACT = "decimal(38,0)"    # sums of weighted values and squares

MAX_ITER = 10


def nearest_centroid(value: Column, centroids: Column | list[int]) -> Column:
    """The centroid nearest to ``value``; ties go to the earliest listed one."""
    if not isinstance(centroids, Column):
        centroids = F.array(*[F.lit(int(c)).cast("bigint") for c in centroids])
    x = value.cast(WIDE)
    scored = F.transform(centroids, lambda c, i: F.struct(
        F.abs(x - c.cast(WIDE)).alias("gap"), i.alias("pos"), c.alias("centroid")))
    return F.array_min(scored)["centroid"]


def seed_centroids(counts: DataFrame, k: int, value: str = "followers") -> DataFrame:
    """Distinct ``max(1, i * (M div k))`` for i in 0..k-1, M the largest count: ``centroid``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    top = max_followers(counts, value)
    seeds = top.select(F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("i"), "max_followers")
    return seeds.select(F.greatest(F.lit(1), F.col("i") * F.expr(f"max_followers div {k}"))
                        .cast("bigint").alias("centroid")).distinct()


def seed_list(counts: DataFrame, k: int, value: str = "followers") -> list[int]:
    """`seed_centroids` as an ascending list (at most k values reach the driver)."""
    return sorted(int(r["centroid"]) for r in seed_centroids(counts, k, value).collect())


def value_histogram(points: DataFrame, value: str) -> DataFrame:
    """``(value, weight)``: how many points carry each distinct value."""
    return points.groupBy(F.col(value).cast("bigint").alias("value")).agg(
        F.count(F.lit(1)).alias("weight"))


def _trunc_div(total: int, n: int) -> int:
    q = abs(total) // n
    return q if total >= 0 else -q


@dataclass
class KMeansRun:
    """The rounds of one k-means run; the last round is the model."""

    seeds: list[int]
    rounds: list[list[tuple[int, int, int]]] = field(default_factory=list)  # (centroid, members, sse)
    inputs: list[list[int]] = field(default_factory=list)   # centroids each round assigned to
    mappings: list[dict[int, int]] = field(default_factory=list)  # old -> new centroid per round
    updates: list[list[tuple[int, int, int]]] = field(default_factory=list)  # (old, new, members)
    totals: list[int] = field(default_factory=list)
    done: bool = False

    @property
    def iterations(self) -> int:
        return len(self.rounds)

    def next_centroids(self) -> list[int]:
        return self.seeds if not self.rounds else sorted({c for c, _, _ in self.rounds[-1]})


def run_kmeans(hist: DataFrame, seeds_by_run: dict, max_iter: int = MAX_ITER,
               runs: dict | None = None, on_round=None) -> dict:
    """Run k-means for every run key in ``seeds_by_run`` over one weighted histogram.

    ``hist`` is ``(value, weight)``. ``runs`` may carry runs already in progress
    (to resume); they continue from their last round. ``on_round(key, run)`` is
    called after every round, for example to save it. Returns key -> KMeansRun.
    """
    for key, seeds in seeds_by_run.items():
        if not seeds:
            raise ValueError(f"run {key!r} has no seeds")
    runs = dict(runs or {})
    for key, seeds in seeds_by_run.items():
        runs.setdefault(key, KMeansRun(seeds=[int(s) for s in seeds]))
    hist = hist.select(F.col("value").cast("bigint"), F.col("weight").cast("bigint")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        while True:
            active = {k: r for k, r in runs.items()
                      if not r.done and r.iterations < max_iter}
            if not active:
                break
            _one_round(hist, active)
            for key, r in active.items():
                t = r.totals
                if len(t) >= 2 and t[-1] == t[-2]:
                    r.done = True
                if on_round is not None:
                    on_round(key, r)
    finally:
        hist.unpersist()
    return runs


def _one_round(hist: DataFrame, active: dict) -> None:
    keys = list(active)
    centroids = {i: active[k].next_centroids() for i, k in enumerate(keys)}
    run_ids = F.array(*[F.lit(i) for i in centroids])
    table = F.create_map(*[x for i, cs in centroids.items()
                           for x in (F.lit(i), F.array(*[F.lit(c).cast("bigint") for c in cs]))])
    # Measured from the old centroid, so that squares of large counts don't overflow.
    x = F.col("value").cast(EXACT) - F.col("cluster").cast(EXACT)
    w = F.col("weight").cast(EXACT)
    assigned = hist.select("value", "weight", F.explode(run_ids).alias("run")).select(
        "run", "value", "weight",
        nearest_centroid(F.col("value"), F.element_at(table, F.col("run"))).alias("cluster"))
    sums = assigned.groupBy("run", "cluster").agg(
        F.sum(w).alias("n"), F.sum(w * x).alias("s"), F.sum(w * x * x).alias("q")).collect()
    per_run: dict[int, list] = {i: [] for i in centroids}
    for row in sums:
        per_run[row["run"]].append(row)
    for i, key in enumerate(keys):
        run = active[key]
        mapping, merged, updates = {}, {}, []
        for row in sorted(per_run[i], key=lambda r: r["cluster"]):
            n, s, q = int(row["n"]), int(row["s"]), int(row["q"])
            old = int(row["cluster"])
            c = _trunc_div(s + n * old, n)
            mapping[old] = c
            updates.append((int(row["cluster"]), c, n))
            members, sse = merged.get(c, (0, 0))
            merged[c] = (members + n, sse + q - 2 * (c - old) * s + (c - old) ** 2 * n)
        run.inputs.append(centroids[i])
        run.mappings.append(mapping)
        run.updates.append(updates)
        run.rounds.append([(c, m, e) for c, (m, e) in sorted(merged.items())])
        run.totals.append(sum(e for _, e in merged.values()))


def rounds_frame(spark, run: KMeansRun, first_iteration: int = 1) -> DataFrame:
    """``(iteration, centroid, members, sse)`` rows of one run (k rows per round)."""
    rows = [(first_iteration + i, c, m, Decimal(e))
            for i, rnd in enumerate(run.rounds) for c, m, e in rnd]
    return spark.createDataFrame(
        rows, "iteration bigint, centroid bigint, members bigint, sse decimal(38,0)")


def label_points(points: DataFrame, value: str, run: KMeansRun) -> DataFrame:
    """Each point's centroid in the last round: nearest input centroid, mapped to its update."""
    old = run.inputs[-1]
    mapping = run.mappings[-1]
    lookup = F.create_map(*[x for o, n in mapping.items()
                            for x in (F.lit(o).cast("bigint"), F.lit(n).cast("bigint"))])
    return points.withColumn("centroid", F.element_at(lookup, nearest_centroid(F.col(value), old)))
