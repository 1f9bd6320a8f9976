"""K-means and silhouettes on any numeric features, for tables of any size.

Points stay where they are.  Each step is one pass in which every task sums up its
own points for all restarts together, so only (restarts x clusters) sums and no
points reach the driver.  Batches are computed with NumPy.

Unlike the clustering of scores, which has at most 125 distinct points, silhouettes
compare each point with a fixed number of members of each cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, StructField, StructType

from segwise.operators.clustering import TooFewPointsError
from segwise.operators.scoring import materialize

MEMBERS = 4000  # members of each cluster that silhouettes compare with; all members of smaller clusters
ROUGH = 1e-4  # relative gain below which a restart is no longer refined
STILL = 1e-5  # largest move of a centroid, in standard deviations, at which the best restart ends
BLOCK = 1000  # points compared with all members at once


@dataclass(frozen=True)
class Clusters:
    centroids: np.ndarray  # (clusters, features)
    cost: float            # summed squared distance of all points to their centroid
    costs: list            # of each restart


def feature_points(df: DataFrame, key: str, features: list[Column]) -> DataFrame:
    """``df`` with ``features`` standardised to mean 0 and population deviation 1, stored for many passes.

    A constant feature becomes 0.  ``draw`` is a random number that depends on ``key`` alone.
    """
    rows = df.select("*", F.array(*[column.cast("double") for column in features]).alias("features"))
    at = lambda i: F.get("features", F.lit(i))
    count = range(len(features))
    moments = rows.agg(*[F.avg(at(i)) for i in count], *[F.stddev_pop(at(i)) for i in count]).first()
    scaled = [(at(i) - moments[i]) / moments[i + len(features)] if moments[i + len(features)] else F.lit(0.0) for i in count]
    return materialize(rows.withColumn("features", F.array(*scaled)).withColumn("draw", F.xxhash64(F.lit("draw"), key)))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all others."""
    return np.maximum((points ** 2).sum(1)[:, None] + (others ** 2).sum(1) - 2 * points @ others.T, 0)


def _uniform(draws: np.ndarray, seed: int, step: int) -> np.ndarray:
    """Numbers in (0, 1) that change with the seed and step, the same on every run."""
    with np.errstate(over="ignore"):
        mixed = draws.view(np.uint64) ^ (np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step) * np.uint64(0xC2B2AE3D27D4EB4F))
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(factor)
    return ((mixed >> np.uint64(11)).astype(np.float64) + 0.5) / 2 ** 53


def _pass(points: DataFrame, summarise: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]], size: int) -> DataFrame:
    """One pass over the points: rows (restart, cluster, key, numbers) of each task."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(summarise(batches))
        columns = list(zip(*found)) or [()] * (3 + size)
        kinds = [pa.int32(), pa.int32(), *[pa.float64()] * (1 + size)]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["restart", "cluster", "key", *[f"v{i}" for i in range(size)]])

    return points.select("features", "draw").mapInArrow(rows, ", ".join(["restart int, cluster int, key double", *[f"v{i} double" for i in range(size)]]))


def _seeds(points: DataFrame, clusters: int, seeds: list[int], size: int) -> np.ndarray:
    """k-means++: each next centroid is a point drawn with its squared distance to the earlier ones as weight."""
    chosen = np.zeros((len(seeds), 0, size))
    for step in range(clusters):

        def draw(batches: Iterable[pa.RecordBatch], chosen=chosen, step=step) -> Iterator[tuple]:
            best: dict[int, tuple] = {}
            for batch in batches:
                x, draws = _matrix(batch), batch["draw"].to_numpy()
                for restart, seed in enumerate(seeds if len(x) else []):
                    weight = _squares(x, chosen[restart]).min(1) if step else np.ones(len(x))
                    weight[weight < 1e-12] = 0  # copies of a chosen point
                    with np.errstate(divide="ignore"):
                        race = -np.log(_uniform(draws, seed, step)) / weight
                    first = int(race.argmin())
                    if np.isfinite(race[first]) and (restart not in best or race[first] < best[restart][0]):
                        best[restart] = (float(race[first]), *x[first].tolist())
            return ((restart, step, *row) for restart, row in best.items())

        winners = _pass(points, draw, size).groupBy("restart").agg(F.min(F.struct("key", *[f"v{i}" for i in range(size)])).alias("first")).collect()
        if len(winners) < len(seeds):
            raise TooFewPointsError(f"fewer than {clusters} distinct points to seed {clusters} clusters")
        step_points = np.array([row["first"][1:] for row in sorted(winners, key=lambda row: row["restart"])])
        chosen = np.concatenate([chosen, step_points[:, None, :]], axis=1)
    return chosen


def _moved(points: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The means of the points nearest to each centroid, and the cost of each restart before the move.

    A centroid without points moves to the point farthest from its own one.
    """
    restarts, clusters, size = centroids.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        total, far = np.zeros((restarts, clusters, 2 + size)), [(-1.0, None)] * restarts
        for batch in batches:
            x = _matrix(batch)
            for restart in range(restarts if len(x) else 0):
                squares = _squares(x, centroids[restart])
                near = squares.argmin(1)
                least = squares[np.arange(len(x)), near]
                values = np.column_stack([np.ones(len(x)), least, x])
                total[restart] += np.column_stack([np.bincount(near, column, clusters) for column in values.T])
                if least.max() > far[restart][0]:
                    far[restart] = (float(least.max()), x[least.argmax()].tolist())
        for restart in range(restarts):
            yield from ((restart, cluster, 0.0, *total[restart, cluster].tolist()) for cluster in range(clusters))
            if far[restart][1]:
                yield restart, -1, far[restart][0], 0.0, 0.0, *far[restart][1]

    names = [f"v{i}" for i in range(2 + size)]
    found = _pass(points, sums, 2 + size).groupBy("restart", "cluster").agg(*[F.sum(name).alias(name) for name in names], F.max(F.struct("key", *names)).alias("far")).collect()
    moved, costs = centroids.copy(), np.zeros(restarts)
    for row in found:
        if row["cluster"] >= 0 and row["v0"]:
            moved[row["restart"], row["cluster"]] = np.array(row[4:4 + size]) / row["v0"]
            costs[row["restart"]] += row["v1"]
    farthest = {row["restart"]: row["far"][3:] for row in found if row["cluster"] < 0}
    refilled = set()
    for row in found:
        if row["cluster"] >= 0 and not row["v0"] and row["restart"] not in refilled:
            moved[row["restart"], row["cluster"]] = farthest[row["restart"]]
            refilled.add(row["restart"])
            costs[row["restart"]] = np.inf  # not settled yet
    return moved, costs


def fit_clusters(points: DataFrame, clusters: int = 5, restarts: int = 20, seed: int = 42) -> Clusters:
    """The best of several k-means fits over :func:`feature_points`.

    All restarts are refined until a step gains little, then the cheapest until its
    centroids stand still.
    """
    size = len(points.select("features").first()[0]) if not points.isEmpty() else 0
    current = _seeds(points, clusters, [seed + i for i in range(restarts)], size)
    costs, active = np.full(restarts, np.inf), np.arange(restarts)
    while len(active):
        moved, found = _moved(points, current[active])
        with np.errstate(invalid="ignore"):
            settled = np.isfinite(found) & (costs[active] - found <= ROUGH * found)
        current[active], costs[active] = moved, found
        active = active[~settled]
    best = current[[int(costs.argmin())]]
    while True:
        moved, cost = _moved(points, best)
        if np.abs(moved - best).max() <= STILL:
            return Clusters(best[0], float(cost[0]), costs.tolist())
        best = moved


def _with_column(points: DataFrame, name: str, kind: DataType, compute: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, compute(batch)], [*batch.schema.names, name])

    return points.mapInArrow(add, StructType([*points.schema.fields, StructField(name, kind)]))


def assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``points`` with the ``cluster`` of the nearest centroid."""
    return _with_column(points, "cluster", IntegerType(), lambda batch: pa.array(_squares(_matrix(batch), centroids).argmin(1), pa.int32()))


def silhouettes(assigned: DataFrame, members: int = MEMBERS) -> DataFrame:
    """``assigned`` points with their ``silhouette``.

    The mean distance to a cluster is taken over about ``members`` of its points,
    drawn by their ids, or over all if it has no more; then the result is exact.
    With 4000 members its standard error is about 0.01.  A point alone in its
    cluster has 0.  Fewer than two clusters are an error.
    """
    sizes = {row["cluster"]: row["count"] for row in assigned.groupBy("cluster").count().collect()}
    if len(sizes) < 2:
        raise ValueError("silhouettes need at least two non-empty clusters")
    shares = F.create_map(*[F.lit(x) for cluster, size in sizes.items() for x in (cluster, min(1.0, members / size))])
    # At most about ``members`` points of each cluster come to the driver.
    drawn = assigned.where(F.pmod("draw", F.lit(1 << 30)) < shares[F.col("cluster")] * (1 << 30)).select("cluster", "features").collect()
    order = sorted(sizes)
    groups = [np.array([row["features"] for row in drawn if row["cluster"] == cluster]) for cluster in order]
    counts = np.array([sizes[cluster] for cluster in order])

    def compute(batch: pa.RecordBatch) -> pa.Array:
        x, own = _matrix(batch), np.searchsorted(order, batch["cluster"].to_numpy())
        means = np.concatenate([np.zeros((0, len(order))), *[np.column_stack([np.sqrt(_squares(x[i:i + BLOCK], group)).mean(1) for group in groups])
                                                             for i in range(0, len(x), BLOCK)]])
        rows = np.arange(len(x))
        inner = means[rows, own] * counts[own] / np.maximum(counts[own] - 1, 1)  # a point is no neighbour of its own
        means[rows, own] = np.inf
        outer = means.min(1) if len(x) else inner
        greater = np.maximum(np.maximum(inner, outer), 1e-300)
        return pa.array(np.where(counts[own] > 1, (outer - inner) / greater, 0.0))

    return _with_column(assigned, "silhouette", DoubleType(), compute)
