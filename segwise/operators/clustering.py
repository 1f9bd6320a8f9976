"""K-means segmentation in standardised score space.

Scores are integers 1..5, so three scores take at most 5**3 = 125 distinct
values whatever the number of customers.  Every fitting step therefore runs
on the table of distinct score triples with a customer count ``w`` (one
map-side-combined aggregation), which leaves the objective unchanged:

* each Lloyd iteration is one Spark aggregation of integer sums per
  (restart, cluster); centroids are exact rational means in score space,
  mapped to z-space, so reruns and re-partitioning give identical centroids;
* k-means++ seeding draws with probability proportional to ``w * D^2`` by an
  exponential race, ``min_by(point, -ln(u) / (w * D^2))``, with ``u`` from a
  hash of (seed, restart, step, point), so it is deterministic;
* all restarts advance together in the same jobs (points x restarts rows);
* assignments of customers apply the final centroids as literals, so the
  customer table is scanned once and never joined.

Only bounded summaries reach the driver: one moments row, at most
``restarts * k`` centroid sums per iteration, at most 125 distinct points.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.functions.constants import json_constant
from segwise.functions.rules import CLUSTER_LABELS
from segwise.operators.scoring import materialize

SCORE_COLS = ("r_score", "f_score", "m_score")
Z_COLS = ("r_z", "f_z", "m_z")
TIE_TOLERANCE = 1e-9
MAX_DISTINCT_POINTS = 125  # 5 score values in each of 3 dimensions


class TooFewPointsError(ValueError):
    """Fewer distinct points than clusters."""


@dataclass(frozen=True)
class Standardizer:
    """Mean and population deviation of each score column.

    Moments come from exact integer sums, so the same inputs always give
    the same doubles: ``mean = s1 / n``, ``sd = sqrt((n*s2 - s1^2) / n^2)``.
    """

    columns: tuple
    means: tuple
    sds: tuple
    n: int

    @classmethod
    def fit(cls, scores: DataFrame, columns=SCORE_COLS) -> "Standardizer":
        """Moments of the score columns over all customers."""
        return cls.from_points(score_points(scores, columns), columns)

    @classmethod
    def from_points(cls, points: DataFrame, columns=SCORE_COLS) -> "Standardizer":
        """Moments from distinct points weighted by their customer count ``w``."""
        w = F.col("w").cast("bigint")
        aggs = [F.sum(w).alias("n")]
        for i, c in enumerate(columns):
            x = F.col(c).cast("bigint")
            aggs += [F.sum(w * x).alias(f"s1_{i}"), F.sum(w * x * x).alias(f"s2_{i}")]
        row = points.agg(*aggs).collect()[0]  # one row of moments
        n = row["n"] or 0
        means, sds = [], []
        for i in range(len(columns)):
            s1, s2 = row[f"s1_{i}"] or 0, row[f"s2_{i}"] or 0
            means.append(float(s1) / float(n) if n else 0.0)
            var_num = n * s2 - s1 * s1
            sds.append(math.sqrt(float(var_num) / (float(n) * float(n))) if n else 0.0)
        return cls(tuple(columns), tuple(means), tuple(sds), n)

    def z(self, i: int, col: Column) -> Column:
        if self.sds[i] == 0.0:
            return F.lit(0.0)
        return (col.cast("double") - F.lit(self.means[i])) / F.lit(self.sds[i])

    def z_columns(self, names=Z_COLS) -> list:
        return [self.z(i, F.col(c)).alias(names[i]) for i, c in enumerate(self.columns)]

    def image(self, values) -> tuple:
        """z-space image of a point given in score space."""
        return tuple(0.0 if sd == 0.0 else (float(v) - m) / sd
                     for v, m, sd in zip(values, self.means, self.sds))


def standardized(scores: DataFrame, std: Standardizer) -> DataFrame:
    return scores.select("customer_id", *std.z_columns())


def reference_centroids(std: Standardizer, k: int = 5) -> list:
    """Images of the score triples (c, c, c) for c = 1..k."""
    return [std.image((c,) * len(std.columns)) for c in range(1, k + 1)]


def _sq_distances(zs: list, centroids: Column) -> Column:
    """Array of squared Euclidean distances from the point ``zs`` to each centroid."""
    def sq(c):
        total = None
        for i, z in enumerate(zs):
            d = z - c[i]
            total = d * d if total is None else total + d * d
        return total
    return F.transform(centroids, sq)


def _distances(zs: list, centroids: Column) -> Column:
    return F.transform(_sq_distances(zs, centroids), F.sqrt)


def centroid_constant(centroids: list) -> Column:
    return json_constant([[float(x) for x in c] for c in centroids], "array<array<double>>")


def _centroid_tables(tables: list) -> Column:
    return json_constant([[[float(x) for x in c] for c in t] for t in tables], "array<array<array<double>>>")


def nearest(zs: list, centroids: Column, tol: float = TIE_TOLERANCE):
    """(0-based index, distance) of the nearest centroid; near-ties go to the lower index."""
    d = _distances(zs, centroids)
    dmin = F.array_min(d)
    index = F.array_position(F.transform(d, lambda x: x <= dmin + F.lit(tol)), True) - 1
    return index.cast("int"), dmin


def assign(df: DataFrame, centroids: list, zs: list | None = None, base: int = 0,
           tol: float = TIE_TOLERANCE) -> DataFrame:
    """Add ``cluster`` (``base``-based), ``distance`` and ``sq_distance`` for fixed centroids."""
    zs = zs or [F.col(c) for c in Z_COLS]
    table = centroid_constant(centroids)
    index, dmin = nearest(zs, table, tol)
    return (df.withColumn("_idx", index)
            .withColumn("cluster", (F.col("_idx") + F.lit(base)).cast("int"))
            .withColumn("distance", dmin)
            .withColumn("sq_distance", F.element_at(_sq_distances(zs, table), F.col("_idx") + 1))
            .drop("_idx"))


def score_points(scores: DataFrame, columns=SCORE_COLS) -> DataFrame:
    """Distinct score triples with their customer count ``w``, materialised.

    Scores are 1..5, so there are at most 125 rows whatever the input size;
    they are kept in one partition, so the many small jobs that iterate over
    them (seeding, Lloyd steps, silhouette) run as single tasks without a
    shuffle.
    """
    points = scores.groupBy(*columns).agg(F.count(F.lit(1)).alias("w"))
    return materialize(points.coalesce(1))


def weighted_points(points: DataFrame, std: Standardizer) -> DataFrame:
    """Distinct points with their z-coordinates added."""
    zs = [std.z(i, F.col(c)).alias(Z_COLS[i]) for i, c in enumerate(std.columns)]
    return points.select(*std.columns, "w", *zs)


@dataclass
class Fit:
    """Result of one k-means run (or the best of several)."""

    centroids: list                 # z-space, index = cluster id
    sums: list                      # (customers, sum r, sum f, sum m) per cluster
    cost: float
    iterations: int
    restart: int = 0
    seed: int | None = None
    restarts: list = field(default_factory=list)  # per restart: dict(restart, seed, cost, iterations, centroids)
    points: DataFrame | None = None  # weighted distinct points the fit ran on


def _score_mean_centroid(std: Standardizer, sums) -> tuple:
    w = sums[0]
    return std.image(tuple(float(s) / float(w) for s in sums[1:]))


def _refilled(centroids: list, sums: list, farthest: list, tol: float) -> list:
    """Move each centroid without customers to one of the points farthest from their own centroid."""
    points = iter(tuple(point) for distance, *point in sorted(farthest, reverse=True) if distance > tol)
    return [centroid if total[0] > 0 else next(points, centroid) for centroid, total in zip(centroids, sums)]


def _lloyd(points: DataFrame, std: Standardizer, initial: dict, refill: bool,
           tol: float = TIE_TOLERANCE):
    """Lloyd iterations for several restarts at once.

    ``initial`` maps restart -> list of k z-space centroids.  Returns
    restart -> (centroids, sums, cost, iterations).  Each iteration is one
    aggregation job; a restart stops once its cluster sums repeat, which they
    must, as the cost never rises.  A centroid that lost all its customers stays
    where it is, or with ``refill`` moves to a point far from its own centroid.
    """
    restarts = sorted(initial)
    if restarts != list(range(len(restarts))):
        raise ValueError("restarts must be numbered 0..n-1")
    k = len(initial[restarts[0]])
    zs = [F.col(c) for c in Z_COLS]
    # One partition (at most 125 points x restarts rows), so the per-step
    # aggregations below need no shuffle.
    expanded = points.coalesce(1).select("*", F.explode(F.sequence(F.lit(0), F.lit(len(restarts) - 1)))
                                         .alias("restart"))
    current = {r: list(initial[r]) for r in restarts}
    seen: dict = {r: set() for r in restarts}
    done: dict = {}
    iteration = 0
    while len(done) < len(restarts):
        iteration += 1
        mine = F.element_at(_centroid_tables([current[r] for r in restarts]), F.col("restart") + 1)
        index, dmin = nearest(zs, mine, tol)
        active = [r for r in restarts if r not in done]
        rows = (expanded.where(F.col("restart").isin(active))
                .select("restart", "w", *std.columns, *Z_COLS, index.alias("cluster"), dmin.alias("d"))
                .groupBy("restart", "cluster")
                .agg(F.sum("w").alias("sw"),
                     *[F.sum(F.col("w") * F.col(c)).alias(f"s{i}") for i, c in enumerate(std.columns)],
                     F.sum(F.col("w") * F.col("d") * F.col("d")).alias("cost"),
                     F.max(F.struct("d", *Z_COLS)).alias("farthest"))
                .collect())  # at most restarts * k rows
        by_restart: dict = {r: {} for r in active}
        for row in rows:
            by_restart[row["restart"]][row["cluster"]] = row
        for r in active:
            clusters = by_restart[r]
            sums = [tuple(int(clusters[c][x]) for x in ("sw", "s0", "s1", "s2")) if c in clusters
                    else (0, 0, 0, 0) for c in range(k)]
            cost = float(sum(row["cost"] for row in clusters.values()))
            if refill:
                moved = _refilled(current[r], sums, [row["farthest"] for row in clusters.values()], tol)
                if moved != current[r]:
                    current[r] = moved
                    continue
            if tuple(sums) in seen[r]:
                done[r] = (current[r], sums, cost, iteration)
                continue
            seen[r].add(tuple(sums))
            current[r] = [_score_mean_centroid(std, s) if s[0] > 0 else current[r][c]
                          for c, s in enumerate(sums)]
    return done


def _uniform(seed: int, restart: Column, step: int, cols: list) -> Column:
    """Deterministic uniform draw in (0, 1) from a 64-bit hash."""
    h = F.xxhash64(F.lit(seed), restart, F.lit(step), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def kmeans_plus_plus(points: DataFrame, std: Standardizer, k: int, seeds: list) -> dict:
    """k-means++ starting centroids for each seed, all seeds in the same jobs."""
    restarts = list(range(len(seeds)))
    zs = [F.col(c) for c in Z_COLS]
    # One partition (at most 125 points x restarts rows), so the per-step
    # aggregations below need no shuffle.
    expanded = points.coalesce(1).select("*", F.explode(F.sequence(F.lit(0), F.lit(len(restarts) - 1)))
                                         .alias("restart"))
    seed_of = F.element_at(F.array(*[F.lit(s) for s in seeds]), F.col("restart") + 1)
    chosen = {r: [] for r in restarts}
    for step in range(k):
        if step == 0:
            weight = F.col("w").cast("double")
        else:
            d = _distances(zs, F.element_at(_centroid_tables([chosen[r] for r in restarts]),
                                            F.col("restart") + 1))
            dmin = F.array_min(d)
            weight = F.col("w").cast("double") * dmin * dmin
        u = _uniform(0, F.col("restart"), step, [seed_of, *[F.col(c) for c in std.columns]])
        key = F.when(weight > 0, -F.log(u) / weight)
        picks = (expanded.select("restart", *Z_COLS, key.alias("key"))
                 .where(F.col("key").isNotNull())
                 .groupBy("restart")
                 .agg(F.min_by(F.array(*[F.col(c) for c in Z_COLS]), "key").alias("p"))
                 .collect())  # one row per restart
        for row in picks:
            chosen[row["restart"]].append(tuple(row["p"]))
        for r in restarts:
            if len(chosen[r]) != step + 1:
                raise TooFewPointsError(f"fewer than {k} distinct points to seed {k} clusters")
    return chosen


def count_distinct_points(points: DataFrame) -> int:
    return points.count()  # at most MAX_DISTINCT_POINTS rows


def fit_kmeans(scores: DataFrame, k: int = 5, restarts: int = 20, seed: int = 42,
               std: Standardizer | None = None) -> tuple:
    """Euclidean k-means on standardised scores: k-means++ seeding, ``restarts``
    runs from seeds ``seed, seed+1, ...``, each to convergence; keeps the run
    with the least total squared distance (ties to the earlier restart).

    Returns ``(Fit, Standardizer)``.
    """
    raw = score_points(scores)
    std = std or Standardizer.from_points(raw)
    return fit_points(raw, std, k, restarts, seed), std


def fit_points(points: DataFrame, std: Standardizer, k: int, restarts: int, seed: int) -> Fit:
    """:func:`fit_kmeans` over :func:`score_points` output."""
    points = weighted_points(points, std)
    if count_distinct_points(points) < k:
        raise TooFewPointsError(f"fewer than {k} distinct score triples")
    seeds = [seed + i for i in range(restarts)]
    starts = kmeans_plus_plus(points, std, k, seeds)
    runs = _lloyd(points, std, starts, refill=True)
    summary = [dict(restart=r, seed=seeds[r], cost=runs[r][2], iterations=runs[r][3], centroids=runs[r][0]) for r in sorted(runs)]
    best = min(sorted(runs), key=lambda r: (runs[r][2], r))
    cents, sums, cost, iterations = runs[best]
    fit = Fit(cents, sums, cost, iterations, best, seeds[best], summary)
    fit.points = points
    return fit


def lloyd_from(points: DataFrame, initial: list, std: Standardizer, refill: bool = False) -> Fit:
    """Deterministic Lloyd iterations from given z-space centroids over
    :func:`score_points` output.  ``refill`` moves centroids without customers."""
    points = weighted_points(points, std)
    runs = _lloyd(points, std, {0: list(initial)}, refill)
    cents, sums, cost, iterations = runs[0]
    fit = Fit(cents, sums, cost, iterations)
    fit.points = points
    return fit


def rank_labels(centroids: list, present: list, labels=CLUSTER_LABELS,
                tol: float = TIE_TOLERANCE) -> dict:
    """cluster index -> (rank, label) by coordinate sum, largest first.

    Sums within ``tol`` count as equal and go to the lower index first.
    """
    totals = {c: sum(centroids[c]) for c in present}
    ranks = {}
    for c in present:
        ahead = sum(1 for o in present if totals[o] > totals[c] + tol
                    or (abs(totals[o] - totals[c]) <= tol and o < c))
        ranks[c] = ahead + 1
    return {c: (r, labels[r - 1] if r <= len(labels) else None) for c, r in ranks.items()}


def label_map(labels: dict, base: int = 0) -> Column:
    pairs = []
    for c, (_, name) in sorted(labels.items()):
        pairs += [F.lit(c + base), F.lit(name)]
    return F.create_map(*pairs)


def silhouette(points: DataFrame, centroids: list, k: int, base: int = 0) -> DataFrame:
    """Mean silhouette over customers with plain Euclidean distance.

    Works on the weighted distinct points: the point list (at most 125 rows)
    is shipped as a literal array and every point sums weighted distances to
    each cluster with higher-order functions; no pairwise join is formed.
    Identical points count separately; a customer alone in its cluster scores 0.
    """
    zs = [F.col(c) for c in Z_COLS]
    index, _ = nearest(zs, centroid_constant(centroids))
    assigned = points.coalesce(1).select("w", *Z_COLS, index.alias("cluster"))
    rows = assigned.collect()  # distinct score triples: at most MAX_DISTINCT_POINTS
    sizes = [0] * k
    for row in rows:
        sizes[row["cluster"]] += row["w"]
    present = [c for c in range(k) if sizes[c] > 0]
    if len(present) < 2:
        raise ValueError("silhouette needs at least two non-empty clusters")
    table = json_constant([{"x": float(r["r_z"]), "y": float(r["f_z"]), "z": float(r["m_z"]),
                           "w": int(r["w"]), "c": int(r["cluster"])} for r in rows],
                         "array<struct<x:double,y:double,z:double,w:bigint,c:int>>")

    def total_to(c):
        members = F.filter(table, lambda q: q["c"] == F.lit(c))
        return F.aggregate(members, F.lit(0.0), lambda acc, q: acc + q["w"].cast("double") * F.sqrt(
            (F.col("r_z") - q["x"]) * (F.col("r_z") - q["x"]) + (F.col("f_z") - q["y"]) * (F.col("f_z") - q["y"])
            + (F.col("m_z") - q["z"]) * (F.col("m_z") - q["z"])))

    own_size = F.element_at(F.array(*[F.lit(s) for s in sizes]), F.col("cluster") + 1)
    per_cluster = F.array(*[total_to(c) for c in range(k)])
    a = F.try_divide(F.element_at(per_cluster, F.col("cluster") + 1), (own_size - 1).cast("double"))
    others = [F.when((F.col("cluster") != c), F.element_at(per_cluster, c + 1) / F.lit(float(sizes[c])))
              for c in present]
    b = F.least(*others) if len(others) > 1 else others[0]
    s = F.when(own_size <= 1, F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    scored = assigned.select("w", s.alias("s"))
    return scored.agg(
        (F.sum(F.col("w") * F.col("s")) / F.sum("w").cast("double")).alias("silhouette"),
        F.sum("w").cast("bigint").alias("customers"),
    ).select("silhouette", "customers", F.lit(len(present)).cast("int").alias("clusters"))
