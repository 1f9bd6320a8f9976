"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from segwise.plans import exports, rfm
from tests.conftest import assert_same_rows, scale_dir, spark_rows

QUERIES = [rfm.customer_metrics_elapsed_days, rfm.event_purchase_metrics, rfm.segment_migration,
           exports.read_transaction_csv, exports.transaction_quality_report]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_in_other_zone(spark, query):
    data_dir = scale_dir("sf0.001")
    base = spark_rows(query(spark, data_dir))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = spark_rows(query(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(other, base)
