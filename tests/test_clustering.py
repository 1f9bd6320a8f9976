"""Clustering against brute-force NumPy and hand-made cases."""

from __future__ import annotations

import numpy as np
import pytest

from segwise.operators import clustering as C
from segwise.plans import clusters as CL
from segwise.plans import clusters_sql as Q
from tests.conftest import assert_same_rows, duck_for, scale_dir, spark_rows


@pytest.mark.parametrize("query,sql", [(CL.standardized_scores, Q.STANDARDIZED_SCORES_SQL),
                                       (CL.nearest_centroid, Q.NEAREST_CENTROID_SQL)],
                         ids=["standardized_scores", "nearest_centroid"])
def test_matches_reference_sql(spark, query, sql):
    data_dir = scale_dir("sf0.01")
    expected = duck_for(data_dir).execute(sql).fetchall()
    assert_same_rows(spark_rows(query(spark, data_dir)), expected, rel=1e-12, abs_tol=1e-12)


def _brute_lloyd(x, cents, tol=1e-9):
    assign = None
    while True:
        d = np.sqrt(((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
        best = d.min(axis=1)
        new = np.argmax(d <= best[:, None] + tol, axis=1)
        if assign is not None and np.array_equal(new, assign):
            return new, cents
        assign = new
        cents = np.array([x[assign == c].mean(axis=0) if (assign == c).any() else cents[c]
                          for c in range(len(cents))])


def _silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        s[i] = (b - a) / max(a, b)
    return s.mean()


def test_lloyd_and_silhouette_match_brute_force(spark):
    data_dir = scale_dir("sf0.01")
    z = {r["customer_id"]: (r["r_z"], r["f_z"], r["m_z"]) for r in CL.standardized_scores(spark, data_dir).collect()}
    ids = sorted(z)
    x = np.array([z[i] for i in ids])
    dc = CL.deterministic_clusters(spark, data_dir)
    start = np.array(C.reference_centroids(dc.std, 5))
    labels, cents = _brute_lloyd(x, start)
    got = {r["customer_id"]: (r["cluster"], r["sq_distance"]) for r in CL.lloyd_from_fixed_centroids(spark, data_dir).collect()}
    assert [got[i][0] - 1 for i in ids] == labels.tolist()
    sq = ((x - cents[labels]) ** 2).sum(axis=1)
    assert np.allclose([got[i][1] for i in ids], sq, rtol=1e-9, atol=1e-12)
    sil = CL.silhouette(spark, data_dir).first()
    assert sil["customers"] == len(ids) and sil["clusters"] == len(set(labels.tolist()))
    assert abs(sil["silhouette"] - _silhouette(x, labels)) < 1e-9


def test_kmeans_fit_laws(spark):
    data_dir = scale_dir("sf0.01")
    fit = CL.kmeans_fit(spark, data_dir).collect()
    assert len(fit) == 5 and all(r["customers"] > 0 for r in fit)
    cents = np.array([[r["r_z"], r["f_z"], r["m_z"]] for r in sorted(fit, key=lambda r: r["cluster"])])
    z = np.array([(r["r_z"], r["f_z"], r["m_z"]) for r in CL.standardized_scores(spark, data_dir).collect()])
    d2 = ((z[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    own = d2.argmin(axis=1)
    for c in range(5):
        assert np.allclose(z[own == c].mean(axis=0), cents[c], atol=1e-9)
        assert (own == c).sum() == [r["customers"] for r in fit if r["cluster"] == c][0]
    assert abs(d2.min(axis=1).sum() - fit[0]["cost"]) < 1e-6


def test_restart_costs_and_ntile_kmeans(spark):
    data_dir = scale_dir("sf0.001")
    costs = CL.kmeans_restart_costs(spark, data_dir).collect()
    assert len(costs) == 20 and sum(r["chosen"] for r in costs) == 1
    chosen = [r for r in costs if r["chosen"]][0]
    assert chosen["cost"] == min(r["cost"] for r in costs)
    rows = CL.kmeans_on_ntile_scores(spark, data_dir).collect()
    by_triple = {}
    for r in rows:
        by_triple.setdefault((r["r_score"], r["f_score"], r["m_score"]), set()).add(r["cluster"])
    assert all(len(v) == 1 for v in by_triple.values())
    assert sorted({r["segment"] for r in rows}) == sorted(["Champions", "Loyal", "At Risk", "Potential", "Lost"])


def test_hand_made_cases(spark):
    # Made-up scores: one column 1, 2, 4, 5 and one constant column.
    scores = spark.createDataFrame([(1, 3, 3), (2, 3, 3), (4, 3, 3), (5, 3, 3)], "r_score int, f_score int, m_score int")
    std = C.Standardizer.fit(scores)
    assert abs(std.sds[0] - 1.5811388300841898) < 1e-12 and std.sds[1] == 0.0
    line = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (4, 1, 1), (5, 1, 1)], "r_score int, f_score int, m_score int")
    lstd = C.Standardizer.fit(line)
    points = C.weighted_points(C.score_points(line), lstd)
    cents = [lstd.image((1.5, 1, 1)), lstd.image((4.5, 1, 1))]
    sil = C.silhouette(points, cents, 2).first()["silhouette"]
    assert abs(sil - 0.6571) < 1e-4
    few = spark.createDataFrame([(1, 1, 1), (2, 2, 2), (3, 3, 3)], "r_score int, f_score int, m_score int")
    with pytest.raises(C.TooFewPointsError):
        C.fit_kmeans(few, k=5, restarts=2)
    labels = C.rank_labels([(1.0, 0, 0), (1.0 + 1e-12, 0, 0), (3.0, 0, 0)], [0, 1, 2])
    assert labels == {2: (1, "Champions"), 0: (2, "Loyal"), 1: (3, "At Risk")}


def test_a_centroid_without_customers_moves_only_when_asked(spark):
    triples = [(1, 1, 1), (1, 1, 2), (5, 5, 5), (5, 5, 4), (3, 1, 5)]
    points = C.score_points(spark.createDataFrame(triples, "r_score int, f_score int, m_score int"))
    std = C.Standardizer.from_points(points)
    start = [(0.0, 0.0, 0.0), (-1.0, -1.0, -1.0), (90.0, 90.0, 90.0), (91.0, 91.0, 91.0), (92.0, 92.0, 92.0)]
    stays, moves = C.lloyd_from(points, start, std), C.lloyd_from(points, start, std, refill=True)
    assert stays.centroids[2:] == start[2:]
    assert [s[0] for s in moves.sums] == [1] * 5 and moves.cost == pytest.approx(0)
