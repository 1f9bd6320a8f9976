"""K-means and silhouettes on made-up features against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from segwise.operators.clustering import TooFewPointsError
from segwise.operators.feature_clustering import assign_clusters, feature_points, fit_clusters, silhouettes


def _points(spark, values, partitions=6):
    rows = [(i, *map(float, row), 1) for i, row in enumerate(values)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, cluster_size int").repartition(partitions)
    return feature_points(df, "id", [F.col("a"), F.col("b")])


def _standardised(values):
    return (values - values.mean(0)) / values.std(0)


def _least_cost(x, clusters, tries=60):
    rng, best = np.random.default_rng(12), np.inf
    for _ in range(tries):
        centroids = x[rng.choice(len(x), clusters, replace=False)]
        for _ in range(100):
            near = ((x[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array([x[near == c].mean(0) if (near == c).any() else centroids[c] for c in range(clusters)])
        best = min(best, ((x[:, None] - centroids) ** 2).sum(2).min(1).sum())
    return best


def _silhouettes(x, clusters):
    distances = np.sqrt(((x[:, None] - x) ** 2).sum(2))
    result = []
    for i, own in enumerate(clusters):
        means = {c: distances[i, clusters == c].sum() / max(1, (clusters == c).sum() - (c == own)) for c in set(clusters)}
        inner, outer = means.pop(own), min(means.values())
        result.append((outer - inner) / max(inner, outer) if (clusters == own).sum() > 1 else 0.0)
    return np.array(result)


def test_fit_and_silhouettes_match_plain_computation(spark):
    rng = np.random.default_rng(13)
    values = np.concatenate([rng.normal(centre, 1, (150, 2)) for centre in ((0, 0), (6, 1), (2, 7), (9, 9))] + [np.full((40, 2), 3.0), [[40.0, -30.0]]])
    points, x = _points(spark, values), _standardised(values)
    fit = fit_clusters(points, 5, restarts=8)
    assert fit.cost <= 1.02 * _least_cost(x, 5) and len(fit.costs) == 8
    assigned = assign_clusters(points, fit.centroids)
    rows = sorted(assigned.collect(), key=lambda row: row["id"])
    clusters = np.array([row["cluster"] for row in rows])
    assert (clusters == ((x[:, None] - fit.centroids) ** 2).sum(2).argmin(1)).all() and set(clusters) == set(range(5))
    np.testing.assert_allclose(fit.centroids, [x[clusters == c].mean(0) for c in range(5)], atol=1e-4)
    exact, expected = ({row["id"]: row["silhouette"] for row in silhouettes(assigned, members).collect()} for members in (4000, 60)), _silhouettes(x, clusters)
    whole, drawn = (np.array([found[i] for i in range(len(x))]) for found in exact)
    np.testing.assert_allclose(whole, expected, atol=1e-6)
    assert np.abs(drawn - expected).max() < 0.3  # a standard error of about 0.06 with 60 members


def test_fit_does_not_depend_on_partitions(spark):
    values = np.random.default_rng(14).normal(size=(500, 2))
    fits = [fit_clusters(_points(spark, values, partitions), 3, restarts=3) for partitions in (1, 7)]
    np.testing.assert_allclose(fits[0].centroids, fits[1].centroids, atol=1e-9)


def test_too_few_points_and_constant_features(spark):
    values = np.column_stack([np.arange(60) % 3, np.full(60, 7)])
    assert sorted(fit_clusters(_points(spark, values), 3, restarts=2).centroids[:, 1]) == [0, 0, 0]
    for few in (values, values[:0]):
        with pytest.raises(TooFewPointsError):
            fit_clusters(_points(spark, few), 4, restarts=2)
