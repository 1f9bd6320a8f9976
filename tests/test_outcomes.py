"""Retention, backtest and saved model against reference SQL and their laws."""

from __future__ import annotations

import pytest

from segwise.operators.segment_model import SegmentModel
from segwise.plans import clusters, outcomes, outcomes_sql
from segwise.plans.rfm import purchases
from tests.conftest import assert_same_rows, duck_for, scale_dir, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(outcomes.cohort_retention, outcomes_sql.COHORT_RETENTION_SQL),
                                      (outcomes.segment_backtest, outcomes_sql.SEGMENT_BACKTEST_SQL)], ids=["retention", "backtest"])
def test_matches_reference_sql(spark, scale, job, sql):
    data_dir = scale_dir(scale)
    rows = spark_rows(job(spark, data_dir))
    assert rows
    assert_same_rows(rows, duck_for(data_dir).execute(sql).fetchall())


def test_saved_model_gives_its_training_segments_and_ignores_other_customers(spark, tmp_path):
    metrics = outcomes.metrics_before(purchases(spark, scale_dir("sf0.01")), outcomes.TRAINED_AT)
    model = SegmentModel.fit(metrics)
    model.save(spark, str(tmp_path / "model"))
    loaded = SegmentModel.load(spark, str(tmp_path / "model"))
    assert loaded == model
    rows = {row["customer_id"]: row for row in loaded.segments(metrics).collect()}
    assert {row["segment"] for row in rows.values()} == {"Champions", "Loyal", "At Risk", "Potential", "Lost"}
    some = loaded.segments(metrics.where("customer_id < 'C0001'")).collect()
    assert all(rows[row["customer_id"]] == row for row in some)


def test_segments_kept_over_restarts(spark):
    rows = clusters.cluster_stability(spark, scale_dir("sf0.01")).collect()
    assert {row["segment"] for row in rows} == {"Champions", "Loyal", "At Risk", "Potential", "Lost"}
    assert all(1 <= row["restarts_kept"] <= 20 for row in rows)
    of_scores = {(row["r_score"], row["f_score"], row["m_score"]): (row["segment"], row["restarts_kept"]) for row in rows}
    assert all(of_scores[row["r_score"], row["f_score"], row["m_score"]] == (row["segment"], row["restarts_kept"]) for row in rows)


def test_more_clusters_cost_less(spark):
    rows = sorted(clusters.cluster_count_choice(spark, scale_dir("sf0.01")).collect())
    assert [row["k"] for row in rows] == list(range(2, 11))
    assert all(a["cost"] > b["cost"] for a, b in zip(rows, rows[1:]))
    assert all(row["smallest_cluster"] > 0 and -1 <= row["silhouette"] <= 1 for row in rows)
