"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import numpy as np

from segwise.plans import rfm
from tests.conftest import scale_dir

METRICS = ["recency_days", "frequency", "monetary"]


def _exact(spark, data_dir):
    rows = [r for r in rfm.customer_metrics(spark, data_dir).collect() if r["recency_days"] is not None]
    return {m: np.sort(np.array([float(r[m]) for r in rows])) for m in METRICS}, rows


def _rank_window_hit(values, v, pos, slack):
    lo = np.searchsorted(values, v, side="left")
    hi = np.searchsorted(values, v, side="right") - 1
    return lo <= hi and hi >= pos - slack and lo <= pos + slack


def test_customer_count_within_two_percent(spark):
    data_dir = scale_dir("sf0.01")
    approx = rfm.approx_customer_count(spark, data_dir).first()
    exact = rfm.transaction_profile(spark, data_dir).first()
    assert approx["transactions"] == exact["transactions"]
    assert abs(approx["customers"] - exact["customers"]) <= 0.02 * exact["customers"]


def test_customer_metrics_frequency_estimate(spark):
    data_dir = scale_dir("sf0.01")
    exact = {r["customer_id"]: r for r in rfm.customer_metrics(spark, data_dir).collect()}
    approx = {r["customer_id"]: r for r in rfm.approx_customer_metrics(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for cid, e in exact.items():
        a = approx[cid]
        assert a["recency_days"] == e["recency_days"] and a["monetary"] == e["monetary"]
        f = e["frequency"]
        assert abs(a["frequency"] - f) <= (1 if f < 20 else 0.05 * f), (cid, f, a["frequency"])


def test_quantile_edges_within_rank_error(spark):
    data_dir = scale_dir("sf0.01")
    values, _ = _exact(spark, data_dir)
    n = len(values["frequency"])
    edges = rfm.approx_quantile_edges(spark, data_dir).collect()
    assert len(edges) == 12
    for e in edges:
        pos = e["edge"] / 5 * (n - 1)
        assert _rank_window_hit(values[e["metric"]], e["edge_value"], pos, 0.001 * n), e


def test_quantile_scores_error(spark):
    data_dir = scale_dir("sf0.01")
    exact = {r["customer_id"]: r for r in rfm.quantile_scores(spark, data_dir).collect()}
    approx = {r["customer_id"]: r for r in rfm.approx_quantile_scores(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    n = len(exact)
    for metric, score in (("recency_days", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        values = np.sort(np.array([float(r[metric]) for r in exact.values()]))
        positions = [j / 5 * (n - 1) for j in range(1, 5)]
        for cid, e in exact.items():
            gap = abs(approx[cid][score] - e[score])
            if gap:
                assert gap == 1
                assert any(_rank_window_hit(values, float(e[metric]), p, 0.001 * n) for p in positions)


def test_score_statistics_quartiles(spark):
    data_dir = scale_dir("sf0.01")
    exact = {r["measure"]: r for r in rfm.score_statistics(spark, data_dir).collect()}
    approx = {r["measure"]: r for r in rfm.approx_score_statistics(spark, data_dir).collect()}
    scores = rfm.composite_scores(spark, data_dir).collect()
    for measure, e in exact.items():
        a = approx[measure]
        for k in ("n", "mean", "std", "min_value", "max_value"):
            assert a[k] == e[k]
        values = np.sort(np.array([float(r[measure]) for r in scores]))
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_window_hit(values, a[q], p * (len(values) - 1), 0.01 * len(values))
