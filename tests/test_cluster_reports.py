"""Cluster reports against a brute-force recomputation from per-customer rows."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from segwise.plans import clusters as CL
from segwise.plans import jobs, rfm
from tests.conftest import scale_dir


def _half_up(x, places):
    return float(Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def frame(spark):
    data_dir = scale_dir("sf0.01")
    q = pd.DataFrame([r.asDict() for r in rfm.quantile_scores(spark, data_dir).collect()])
    z = pd.DataFrame([r.asDict() for r in CL.standardized_scores(spark, data_dir).collect()])
    lloyd = pd.DataFrame([r.asDict() for r in CL.lloyd_from_fixed_centroids(spark, data_dir).collect()])
    return data_dir, q.merge(z, on="customer_id").merge(lloyd, on="customer_id")


def test_centroids_and_labels(spark, frame):
    data_dir, df = frame
    got = {r["cluster"]: r for r in CL.cluster_centroids(spark, data_dir).collect()}
    means = df.groupby("cluster")[["r_z", "f_z", "m_z"]].mean()
    sizes = df.groupby("cluster").size()
    assert set(got) == set(means.index)
    for c, row in means.iterrows():
        assert got[c]["customers"] == sizes[c]
        assert np.allclose([got[c]["r_z"], got[c]["f_z"], got[c]["m_z"]], row.values, atol=1e-12)
        assert abs(got[c]["total"] - row.sum()) < 1e-9
    order = sorted(means.index, key=lambda c: (-means.loc[c].sum(), c))
    names = ["Champions", "Loyal", "At Risk", "Potential", "Lost"]
    labels = {r["cluster"]: (r["label_rank"], r["segment"]) for r in CL.cluster_labels(spark, data_dir).collect()}
    assert labels == {c: (i + 1, names[i]) for i, c in enumerate(order)}


def test_cluster_summary(spark, frame):
    data_dir, df = frame
    labels = {r["cluster"]: r["segment"] for r in CL.cluster_labels(spark, data_dir).collect()}
    df = df.assign(segment=df["cluster"].map(labels))
    money = df["monetary"].map(lambda v: Decimal(str(v)))
    rows = {r["segment"]: r for r in CL.cluster_summary(spark, data_dir).collect()}
    n = len(df)
    rounded_rev = {s: Decimal(str(money[df.segment == s].sum())).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
                   for s in labels.values()}
    total_rounded = sum(rounded_rev.values())
    for seg, g in df.groupby("segment"):
        r = rows[seg]
        k = len(g)
        assert r["customers"] == k
        assert r["pct_customers"] == _half_up(Decimal(100 * k) / Decimal(n), 1)
        assert r["avg_recency"] == _half_up(Decimal(int(g.recency_days.sum())) / Decimal(k), 1)
        assert r["avg_frequency"] == _half_up(Decimal(int(g.frequency.sum())) / Decimal(k), 1)
        seg_money = sum(money[g.index])
        assert r["avg_monetary"] == _half_up(seg_money / Decimal(k), 1)
        assert r["total_revenue"] == float(rounded_rev[seg])
        assert r["pct_revenue"] == _half_up(Decimal(100) * rounded_rev[seg] / total_rounded, 1)
    assert [r["segment"] for r in CL.cluster_summary(spark, data_dir).collect()] == sorted(rows)


def test_rules_vs_clusters(spark, frame):
    data_dir, df = frame
    labels = {r["cluster"]: r["segment"] for r in CL.cluster_labels(spark, data_dir).collect()}
    rules = pd.DataFrame([r.asDict() for r in rfm.rule_segments(spark, data_dir).collect()])[["customer_id", "segment"]]
    both = rules.merge(df.assign(cluster_segment=df["cluster"].map(labels))[["customer_id", "cluster_segment"]],
                       on="customer_id")
    expected = both.groupby(["segment", "cluster_segment"]).size().to_dict()
    got = {(r["rule_segment"], r["cluster_segment"]): r["customers"]
           for r in CL.rules_vs_clusters(spark, data_dir).collect()}
    assert got == expected
    assert sum(got.values()) == len(rules)


def test_end_to_end_laws(spark):
    data_dir = scale_dir("sf0.01")
    rows = jobs.end_to_end_segmentation(spark, data_dir).collect()
    scores = rfm.quantile_scores(spark, data_dir).collect()
    assert len(rows) == 5 and all(r["customers"] > 0 for r in rows)
    assert sum(r["customers"] for r in rows) == len(scores)
    total = sum(Decimal(str(r["monetary"])) for r in scores)
    assert abs(sum(r["revenue"] for r in rows) - float(total)) < 1e-6
    assert abs(sum(r["pct_customers"] for r in rows) - 100.0) < 1e-9
