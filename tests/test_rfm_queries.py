"""RFM queries on the purchase table against their reference SQL."""

from __future__ import annotations

import pytest

from segwise.plans import rfm
from segwise.plans import rfm_sql as Q
from tests.conftest import assert_same_rows, duck_for, spark_rows

CASES = [
    (rfm.customer_metrics, Q.CUSTOMER_METRICS_SQL),
    (rfm.customer_metrics_elapsed_days, Q.CUSTOMER_METRICS_ELAPSED_DAYS_SQL),
    (rfm.deduplicated_customer_metrics, Q.DEDUPLICATED_CUSTOMER_METRICS_SQL),
    (rfm.transaction_profile, Q.TRANSACTION_PROFILE_SQL),
    (rfm.lineitem_customer_metrics, Q.LINEITEM_CUSTOMER_METRICS_SQL),
    (rfm.event_purchase_metrics, Q.EVENT_PURCHASE_METRICS_SQL),
    (rfm.ntile_scores, Q.NTILE_SCORES_SQL),
    (rfm.quantile_edges, Q.QUANTILE_EDGES_SQL),
    (rfm.quantile_scores, Q.QUANTILE_SCORES_SQL),
    (rfm.composite_scores, Q.COMPOSITE_SCORES_SQL),
    (rfm.rule_segments, Q.RULE_SEGMENTS_SQL),
    (rfm.quantile_rule_segments, Q.QUANTILE_RULE_SEGMENTS_SQL),
    (rfm.ranked_customers, Q.RANKED_CUSTOMERS_SQL),
    (rfm.sql_rfm_segments, Q.SQL_RFM_SEGMENTS_SQL),
    (rfm.sql_segment_distribution, Q.SQL_SEGMENT_DISTRIBUTION_SQL),
    (rfm.quantile_segment_distribution, Q.QUANTILE_SEGMENT_DISTRIBUTION_SQL),
    (rfm.orders_segment_revenue, Q.ORDERS_SEGMENT_REVENUE_SQL),
    (rfm.score_statistics, Q.SCORE_STATISTICS_SQL),
    (rfm.score_value_ranges, Q.SCORE_VALUE_RANGES_SQL),
    (rfm.rf_code_counts, Q.RF_CODE_COUNTS_SQL),
    (rfm.scorer_agreement, Q.SCORER_AGREEMENT_SQL),
    (rfm.top_customers, Q.TOP_CUSTOMERS_SQL),
    (rfm.top_customers_per_segment, Q.TOP_CUSTOMERS_PER_SEGMENT_SQL),
    (rfm.segment_revenue_pareto, Q.SEGMENT_REVENUE_PARETO_SQL),
    (rfm.monthly_segment_snapshots, Q.MONTHLY_SEGMENT_SNAPSHOTS_SQL),
    (rfm.segment_migration, Q.SEGMENT_MIGRATION_SQL),
    (rfm.monthly_segment_migration, Q.MONTHLY_SEGMENT_MIGRATION_SQL),
    (rfm.segment_action_plan, Q.SEGMENT_ACTION_PLAN_SQL),
    (rfm.win_back_targets, Q.WIN_BACK_TARGETS_SQL),
    (rfm.customer_segment_history, Q.CUSTOMER_SEGMENT_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, scale):
    from tests.conftest import scale_dir
    data_dir = scale_dir(scale)
    expected = duck_for(data_dir).execute(sql).fetchall()
    assert_same_rows(spark_rows(query(spark, data_dir)), expected)
