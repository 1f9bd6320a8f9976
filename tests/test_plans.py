"""Physical plans: built-ins only, no single-task ranking, pruned scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from segwise.plans import exports, rfm
from tests.conftest import scale_dir

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [rfm.customer_metrics, rfm.ntile_scores, rfm.quantile_scores, rfm.ranked_customers,
           rfm.rule_segments, rfm.monthly_segment_snapshots, rfm.top_customers_per_segment,
           exports.read_transaction_csv, exports.read_segment_files, exports.segment_report_job]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plans(spark, query):
    plan = _plan(query(spark, scale_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("query", [rfm.ntile_scores, rfm.ranked_customers, rfm.monthly_segment_snapshots],
                         ids=["ntile_scores", "ranked_customers", "monthly_segment_snapshots"])
def test_ranking_never_uses_one_partition(spark, query):
    # A single-partition exchange may only gather the per-partition block
    # counts (one row per range partition), never customer rows.
    lines = _plan(query(spark, scale_dir("sf0.001"))).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[_pid" in lines[i + 1], lines[i + 1]


def test_metrics_scan_is_pruned_and_filtered(spark):
    plan = _plan(rfm.customer_metrics(spark, scale_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "isnotnull(customer_id" in scan.lower()
    read_schema = scan[scan.index("ReadSchema"):]
    assert "note" not in read_schema and "channel" not in read_schema and "ingested_at" not in read_schema


def test_top_per_segment_limits_before_shuffle(spark):
    plan = _plan(rfm.top_customers_per_segment(spark, scale_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_range_partitions_stay_balanced_with_a_hot_value(spark):
    # Made-up metrics: 60% of customers share one frequency value.
    n = 20000
    df = spark.range(n).select(F.format_string("C%06d", "id").alias("customer_id"),
                               F.when(F.col("id") % 10 < 6, F.lit(1.0)).otherwise(F.col("id").cast("double"))
                               .alias("sort_key"))
    sizes = (df.repartitionByRange(8, "sort_key", "customer_id")
             .groupBy(F.spark_partition_id().alias("p")).count().collect())
    counts = [r["count"] for r in sizes]
    assert len(counts) == 8 and max(counts) < 2 * (n / 8)
