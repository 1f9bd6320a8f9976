"""RFM jobs over the purchase table (``customer_transactions``) and the shared
``orders`` / ``lineitem`` / ``events`` tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.functions.days import calendar_days, elapsed_days
from segwise.operators import metrics as M
from segwise.operators import scoring as S
from segwise.operators import summaries as Y
from segwise.operators.segments import ActionCatalog, with_rule_segments
from segwise.operators.snapshots import (consecutive_moves, customer_moves, month_starts, segment_moves,
                                         segment_sizes, snapshot_segments)
from segwise.operators.value_summaries import period_edges, read_summaries, store_summaries
from segwise.session import new_output_dir
from segwise.sources import tables as T
from segwise.plans.outputs import output_base
from segwise.sources.files import publish

# As-of date of the warehouse queries over the purchase table.
AS_OF = "2026-01-01"
VALUE_DAYS = ("2023-01-01", "2025-12-31")  # first and last day of the amounts summed up by period
# Fixed date and time the scoring script measures elapsed days to.
SCRIPT_AS_OF = "2026-02-26 00:00:00"
# As-of dates of the shared demo tables.
ORDERS_AS_OF = "2001-08-02"
EVENTS_AS_OF = "2024-01-31 00:00:00"

PURCHASES = "customer_transactions"


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.purchase_transactions(T.read_table(spark, data_dir, PURCHASES))


def metrics_table(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                  day_count: str = "calendar") -> DataFrame:
    """Internal metrics (exact decimal monetary) of the purchase table."""
    return M.customer_metrics(purchases(spark, data_dir), as_of, day_count)


# ---------------------------------------------------------------- metrics

def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-day recency, distinct orders and exact spend per customer."""
    return M.metrics_output(metrics_table(spark, data_dir))


def customer_metrics_elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency as whole elapsed days to the scoring script's fixed time."""
    return M.metrics_output(metrics_table(spark, data_dir, SCRIPT_AS_OF, "elapsed"))


def deduplicated_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics after dropping re-delivered copies of a source line."""
    raw = T.deduplicate_lines(T.read_table(spark, data_dir, PURCHASES).select(
        "line_id", "customer_id", "order_id", "purchase_date", "order_value"))
    return M.metrics_output(M.customer_metrics(T.purchase_transactions(raw), AS_OF))


def approx_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics with a sketch estimate of distinct orders."""
    return M.metrics_output(M.approx_customer_metrics(purchases(spark, data_dir), AS_OF))


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct customers of the purchase table."""
    return M.transaction_profile(T.read_table(spark, data_dir, PURCHASES).select("customer_id"))


def approx_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and a HyperLogLog estimate of distinct customers."""
    return M.approx_customer_count(T.read_table(spark, data_dir, PURCHASES).select("customer_id"))


def lineitem_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics from order lines joined to orders; an order counts once."""
    tx = T.lineitem_transactions(T.read_table(spark, data_dir, "lineitem"),
                                 T.read_table(spark, data_dir, "orders"))
    return M.metrics_output(M.customer_metrics(tx, ORDERS_AS_OF, money_places=2))


def event_purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics from purchase events, with calendar and elapsed recency."""
    tx = T.event_transactions(T.read_table(spark, data_dir, "events"))
    per_order = (tx.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "order_id")
                 .agg(F.max("purchase_ts").alias("last_ts"), F.sum("value").alias("value")))
    per_user = per_order.groupBy("customer_id").agg(
        F.max("last_ts").alias("last_ts"), F.count("order_id").alias("frequency"),
        F.sum("value").alias("monetary"))
    return per_user.select(
        F.col("customer_id").alias("user_id"),
        calendar_days(EVENTS_AS_OF, F.col("last_ts")).alias("recency_days"),
        elapsed_days(EVENTS_AS_OF, F.col("last_ts")).alias("recency_elapsed"),
        F.col("frequency").cast("bigint"),
        F.round(F.coalesce(F.col("monetary"), F.lit(0)), 2).cast("double").alias("monetary"),
    )


# ---------------------------------------------------------------- scores

def ntile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-count 1-5 scores, ties broken by customer id."""
    return S.scores_output(S.ntile_scores(metrics_table(spark, data_dir)))


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated 20/40/60/80% edges of each metric."""
    return S.quantile_edges(S.materialize(metrics_table(spark, data_dir)))


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch edges within a small rank error."""
    return S.approx_quantile_edges(metrics_table(spark, data_dir))


def _quantile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.quantile_scores(metrics_table(spark, data_dir))


def quantile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-based 1-5 scores; equal values share a score."""
    return S.scores_output(_quantile_scores(spark, data_dir))


def approx_quantile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-based scores on sketch edges."""
    return S.scores_output(S.approx_quantile_scores(metrics_table(spark, data_dir)))


def composite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile scores with total and recency-frequency code."""
    return S.scores_output(S.with_composite(_quantile_scores(spark, data_dir)))


def _rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rule_segments(S.ntile_scores(metrics_table(spark, data_dir)))


def rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six ordered business rules on equal-count scores."""
    return S.scores_output(_rule_segments(spark, data_dir))


def quantile_rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rules on value-based scores."""
    return S.scores_output(with_rule_segments(_quantile_scores(spark, data_dir)))


def quantile_segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment distribution of rule segments on value-based scores."""
    segs = with_rule_segments(_quantile_scores(spark, data_dir))
    return Y.segment_distribution(segs)


def score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution summary of the quantile scores and their total."""
    return Y.score_statistics(S.with_composite(_quantile_scores(spark, data_dir)))


def approx_score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution summary with sketch quartiles."""
    return Y.approx_score_statistics(S.with_composite(_quantile_scores(spark, data_dir)))


def score_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and metric range per metric and score."""
    return Y.score_value_ranges(_quantile_scores(spark, data_dir))


def rf_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue per recency-frequency cell of equal-count scores."""
    return Y.rf_code_counts(S.ntile_scores(metrics_table(spark, data_dir)))


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the two scorers disagree, per metric.

    Both scorers read the same materialised metrics; the quantile edges are
    applied to the equal-count result row by row, so no join is needed.
    """
    metrics = S.materialize(metrics_table(spark, data_dir))
    edges = S.Edges.from_frame(S.quantile_edges(metrics))
    edges.check_distinct()
    ntile = S.ntile_scores(metrics)
    both = ntile.select(
        "*", *[edges.score(name, F.col(col), higher).alias(f"q_{score}")
               for name, col, score, higher in S.METRICS])
    return Y.scorer_agreement(both)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best totals of the quantile scores."""
    return Y.top_customers(S.with_composite(_quantile_scores(spark, data_dir)))


def top_customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five biggest spenders of every rule segment."""
    return Y.top_customers_per_segment(_rule_segments(spark, data_dir))


def segment_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule segments by revenue with running shares."""
    return Y.segment_revenue_pareto(_rule_segments(spark, data_dir))


# ---------------------------------------------------------------- warehouse job

RFM_SEGMENT_COLUMNS = ["customer_id", "recency_days", "frequency", "monetary", "r_score",
                       "f_score", "m_score", "rfm_total", "segment", "recommended_action"]


def rfm_segments_exact(tx: DataFrame, actions: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Equal-count scores, rule segment and bilingual action per customer,
    with monetary kept as an exact decimal."""
    catalog = ActionCatalog.load(actions, "rules")
    segs = with_rule_segments(S.ntile_scores(M.customer_metrics(tx, as_of)))
    return segs.withColumn("recommended_action", catalog.combined(F.col("segment"), "Potential"))


def rfm_segments(tx: DataFrame, actions: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Public columns of :func:`rfm_segments_exact`."""
    return S.scores_output(rfm_segments_exact(tx, actions, as_of)).select(*RFM_SEGMENT_COLUMNS)


def sql_rfm_segments_table(spark: SparkSession, data_dir: str) -> str:
    """Build the ranked customer table and publish it as the current version.

    Returns the folder of the committed run.  The table is range-sorted by
    ``rfm_total`` descending then customer id, so its files are in rank order.
    """
    raw = T.read_table(spark, data_dir, PURCHASES)
    tx = T.as_transactions(raw, "customer_id", "order_id", "purchase_date", "order_value")
    result = rfm_segments(tx, T.read_table(spark, data_dir, "segment_actions"))
    ordered = result.orderBy(F.desc("rfm_total"), F.asc("customer_id"))
    return publish(ordered, output_base(spark, "rfm_segments", data_dir))


def sql_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse job: ranked customer table with segments and actions, stored.

    Returns the rows of the run just committed.
    """
    return spark.read.parquet(sql_rfm_segments_table(spark, data_dir))


def sql_segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse report: distribution of the rule-segmented customer table."""
    raw = T.read_table(spark, data_dir, PURCHASES)
    tx = T.as_transactions(raw, "customer_id", "order_id", "purchase_date", "order_value")
    segs = rfm_segments_exact(tx, T.read_table(spark, data_dir, "segment_actions"))
    return Y.segment_distribution(segs)


def ranked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule-segmented customer with a gap-free rank position."""
    raw = T.read_table(spark, data_dir, PURCHASES)
    tx = T.as_transactions(raw, "customer_id", "order_id", "purchase_date", "order_value")
    segs = rfm_segments(tx, T.read_table(spark, data_dir, "segment_actions"))
    ranked = Y.ranked_positions(segs)
    return ranked.select("position", *RFM_SEGMENT_COLUMNS)


# ---------------------------------------------------------------- orders slice

def orders_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rule segments bring in the revenue, on the shared ``orders`` table."""
    tx = T.order_transactions(T.read_table(spark, data_dir, "orders"))
    metrics = M.customer_metrics(tx, ORDERS_AS_OF, money_places=2)
    segs = with_rule_segments(S.ntile_scores(metrics))
    return Y.segment_distribution(segs)


# ---------------------------------------------------------------- snapshots

SNAPSHOT_FIRST = "2023-02-01"
SNAPSHOT_LAST = "2026-01-01"
MIGRATION_DATES = ("2025-07-01", "2026-01-01")


def monthly_segment_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule segment sizes and revenue at each month start."""
    dates = month_starts(SNAPSHOT_FIRST, SNAPSHOT_LAST)
    return segment_sizes(snapshot_segments(purchases(spark, data_dir), dates))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between rule segments from mid-2025 to the start of 2026."""
    before, after = (dt.date.fromisoformat(d) for d in MIGRATION_DATES)
    segs = snapshot_segments(purchases(spark, data_dir), [before, after])
    return segment_moves(segs, before, after)


def monthly_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between rule segments from each month start to the next."""
    dates = month_starts(SNAPSHOT_FIRST, SNAPSHOT_LAST)
    return consecutive_moves(snapshot_segments(purchases(spark, data_dir), dates), dates[0])


# Segments a customer falls from and into to become a win-back target.
WIN_BACK_FROM = ("Champions", "Loyal")
WIN_BACK_TO = ("At Risk", "Lost")


def segment_action_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign plan: each rule segment's size, revenue, shares and action."""
    raw = T.read_table(spark, data_dir, PURCHASES)
    actions = T.read_table(spark, data_dir, "segment_actions")
    tx = T.as_transactions(raw, "customer_id", "order_id", "purchase_date", "order_value")
    catalog = ActionCatalog.load(actions, "rules")
    dist = Y.segment_distribution(with_rule_segments(S.ntile_scores(M.customer_metrics(tx, AS_OF))))
    return dist.select("segment", "customers", "pct_customers", "total_revenue", "pct_revenue",
                       catalog.english(F.col("segment")).alias("action_en"),
                       catalog.spanish(F.col("segment")).alias("action_es"))


def win_back_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who fell from Champions or Loyal to At Risk or Lost between
    mid-2025 and the start of 2026, with their metrics and win-back action."""
    before, after = (dt.date.fromisoformat(d) for d in MIGRATION_DATES)
    catalog = ActionCatalog.load(T.read_table(spark, data_dir, "segment_actions"), "rules")
    moves = customer_moves(snapshot_segments(purchases(spark, data_dir), [before, after]), before, after)
    fallen = moves.where(F.col("from_segment").isin(*WIN_BACK_FROM) & F.col("to_segment").isin(*WIN_BACK_TO))
    return fallen.select(
        "customer_id", "from_segment", "to_segment", F.col("recency_days").cast("bigint"),
        F.col("frequency").cast("bigint"), F.col("monetary").cast("double"),
        catalog.english(F.col("to_segment")).alias("action_en"),
        catalog.spanish(F.col("to_segment")).alias("action_es"))


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's rule segment and scores at every month start it was a customer."""
    dates = month_starts(SNAPSHOT_FIRST, SNAPSHOT_LAST)
    segs = snapshot_segments(purchases(spark, data_dir), dates)
    return segs.select("customer_id", "as_of", "segment", F.col("r_score").cast("int"),
                       F.col("f_score").cast("int"), F.col("m_score").cast("int"))


def purchase_value_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile edges of purchase amounts per month, quarter and year, from stored daily summaries."""
    path = new_output_dir(spark, "purchase_value_summaries")
    store_summaries(purchases(spark, data_dir), path)
    return period_edges(read_summaries(spark, path), *(dt.date.fromisoformat(day) for day in VALUE_DAYS))
