"""Jobs that follow customers over time: retention, a backtest of the rule segments, and a saved segment model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.functions.days import ntz_constant
from segwise.operators import outcomes as O
from segwise.operators.metrics import customer_metrics
from segwise.operators.scoring import scores_output
from segwise.operators.segment_model import SegmentModel
from segwise.operators.snapshots import month_starts, snapshot_segments
from segwise.plans.outputs import output_base
from segwise.plans.rfm import AS_OF, purchases

# Purchases outside these days are clock errors of the source.
FIRST_DAY, END_DAY = "2023-01-01", "2026-01-01"
QUARTERS = month_starts("2023-04-01", "2025-10-01")[::3]
OUTCOME_MONTHS = 3
TRAINED_AT = "2025-07-01"


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many were active in each later month, and their spend."""
    return O.cohort_retention(purchases(spark, data_dir), FIRST_DAY, END_DAY)


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quarter's rule segments bought in the three months after they were formed."""
    tx = purchases(spark, data_dir)
    return O.segment_outcomes(snapshot_segments(tx, QUARTERS), O.later_purchases(tx, QUARTERS, OUTCOME_MONTHS))


def metrics_before(tx: DataFrame, day: str | dt.date) -> DataFrame:
    """Customer metrics as they stood at the start of ``day``."""
    return customer_metrics(tx.where(F.col("purchase_ts") < ntz_constant(day)), day)


def saved_model_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of today's customers by a model that was fitted and saved half a year earlier."""
    tx = purchases(spark, data_dir)
    folder = output_base(spark, "segment_model", data_dir)
    SegmentModel.fit(metrics_before(tx, TRAINED_AT)).save(spark, folder)
    return scores_output(SegmentModel.load(spark, folder).segments(metrics_before(tx, AS_OF)))
