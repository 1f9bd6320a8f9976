"""Segment export reports and the quality report against reference SQL."""

from __future__ import annotations

import pytest

from segwise.plans import exports as X
from segwise.plans import exports_sql as Q
from segwise.sources import csv_sql
from tests.conftest import assert_same_rows, duck_for, scale_dir, spark_rows

CASES = [
    (X.read_transaction_csv, csv_sql.READ_TRANSACTION_CSV_SQL),
    (X.transaction_csv_rejects, csv_sql.TRANSACTION_CSV_REJECTS_SQL),
    (X.segment_file_validation, csv_sql.SEGMENT_FILE_VALIDATION_SQL),
    (X.read_segment_files, csv_sql.READ_SEGMENT_FILES_SQL),
    (X.segment_report_job, Q.SEGMENT_REPORT_SQL),
    (X.segment_report_filtered, Q.SEGMENT_REPORT_FILTERED_SQL),
    (X.combined_segment_report, Q.COMBINED_SEGMENT_REPORT_SQL),
    (X.report_totals, Q.REPORT_TOTALS_SQL),
    (X.segment_filter, Q.SEGMENT_FILTER_SQL),
    (X.segment_points, Q.SEGMENT_POINTS_SQL),
    (X.segment_file_actions, Q.SEGMENT_FILE_ACTIONS_SQL),
    (X.transaction_quality_report, Q.TRANSACTION_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, query, sql, scale):
    data_dir = scale_dir(scale)
    expected = duck_for(data_dir).execute(sql).fetchall()
    assert_same_rows(spark_rows(query(spark, data_dir)), expected)


def test_report_order_and_filter(spark):
    from segwise.operators import reports as R
    from segwise.operators.segments import ActionCatalog
    actions = spark.createDataFrame(
        [("report", "Champions", "Reward", None), ("report", "Lost", "Win back", None)],
        "action_set string, segment string, action_en string, action_es string")
    catalog = ActionCatalog.load(actions, "report")
    # Made-up records of one file, including a label outside the fixed order.
    recs = spark.createDataFrame(
        [(1, i, None, seg, 1.0, 1.0, mon) for i, (seg, mon) in enumerate(
            [("New Customers", 50.0), ("Lost", 1.0), ("Champions", 2.0), ("AT RISK", 3.0),
             ("At Risk", 4.0), ("VIP", 60.0)])],
        "file_id bigint, line_no int, customer_id string, segment string, recency double, "
        "frequency double, monetary double")
    rows = R.segment_report(recs, catalog).orderBy("position").collect()
    assert [r["segment"] for r in rows] == ["Champions", "At Risk", "Lost", "VIP", "New Customers", "AT RISK"]
    assert rows[-2]["action"] == "—" and rows[0]["action"] == "Reward"
    filtered = R.segment_report(recs, catalog, segment_filter="at risk").collect()
    assert sorted(r["segment"] for r in filtered) == ["AT RISK", "At Risk"]
    assert abs(sum(r["pct_customers"] for r in filtered) - 100.0) < 1e-9
    zero = recs.withColumn("monetary", recs.monetary * 0)
    assert all(r["pct_revenue"] is None for r in R.segment_report(zero, catalog).collect())


def test_huge_amounts_are_kept(spark):
    from segwise.operators import reports as R
    from segwise.operators.segments import ActionCatalog
    actions = spark.createDataFrame([], "action_set string, segment string, action_en string, action_es string")
    # Made-up record whose amount has more digits than any decimal holds.
    recs = spark.createDataFrame([(1, 2, None, "VIP", 1.0, 1.0, 1e40), (1, 3, None, "VIP", 1.0, 1.0, 5.0)],
                                 "file_id bigint, line_no int, customer_id string, segment string, "
                                 "recency double, frequency double, monetary double")
    row = R.segment_report(recs, ActionCatalog.load(actions, "report")).first()
    assert row["revenue"] == 1e40 + 5.0 and row["pct_revenue"] == 100.0
    assert R.report_totals(recs).first()["total_revenue"] == 1e40 + 5.0
