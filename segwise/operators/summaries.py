"""Per-segment and per-score summaries.

Every summary aggregates first (map-side partial aggregation, one small
shuffle) and only then applies windows, so windows without ``PARTITION BY``
run on a handful of aggregated rows, never on customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwise.functions.numbers import half_up, half_up_ratio
from segwise.operators.ranking import rank_rows


def _all_rows():
    """Window over every row; only ever applied to a few aggregated rows."""
    return Window.partitionBy()


def _money_scale(df: DataFrame, column: str = "monetary") -> int:
    dtype = df.schema[column].dataType
    return getattr(dtype, "scale", 0)


def segment_distribution(segments: DataFrame, label: str = "segment") -> DataFrame:
    """Customers, average recency, frequency and spend, revenue and shares per segment.

    Shares and averages are rounded half-up on exact values: shares and the
    recency and frequency means to 1 place, money to 2.  Ordered by revenue,
    largest first.
    """
    scale = _money_scale(segments)
    grouped = segments.groupBy(label).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("recency_days").alias("_rec"),
        F.sum("frequency").alias("_freq"),
        F.sum("monetary").alias("_money"),
    )
    grouped = grouped.withColumn("_all_customers", F.sum("customers").over(_all_rows())) \
        .withColumn("_all_money", F.sum("_money").over(_all_rows()))
    return grouped.select(
        F.col(label).alias("segment"),
        F.col("customers").cast("bigint"),
        half_up_ratio(F.col("customers"), F.col("_all_customers"), 1, multiplier=100).alias("pct_customers"),
        half_up_ratio(F.col("_rec"), F.col("customers"), 1).alias("avg_recency_days"),
        half_up_ratio(F.col("_freq"), F.col("customers"), 1).alias("avg_frequency"),
        half_up_ratio(F.col("_money"), F.col("customers"), 2).alias("avg_monetary"),
        half_up(F.col("_money"), 2).alias("total_revenue"),
        half_up_ratio(F.col("_money"), F.col("_all_money"), 1, scale=scale,
                      multiplier=100).alias("pct_revenue"),
    ).orderBy(F.desc("total_revenue"), "segment")


def segment_revenue_pareto(segments: DataFrame) -> DataFrame:
    """Segments from most to least revenue with running shares (unrounded)."""
    grouped = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                              F.sum("monetary").alias("_money"))
    order = Window.orderBy(F.desc("_money"), "segment")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    out = grouped.select(
        "segment",
        F.row_number().over(order).cast("int").alias("position"),
        F.col("customers").cast("bigint"),
        F.col("_money").cast("double").alias("revenue"),
        (F.lit(100.0) * F.sum("customers").over(running).cast("double")
         / F.sum("customers").over(_all_rows()).cast("double")).alias("cum_pct_customers"),
        F.when(F.sum("_money").over(_all_rows()) != 0,
               F.lit(100.0) * F.sum("_money").over(running).cast("double")
               / F.sum("_money").over(_all_rows()).cast("double")).alias("cum_pct_revenue"),
    )
    return out.orderBy("position")


def rf_code_counts(scores: DataFrame) -> DataFrame:
    """Customers and exact revenue per recency-frequency grid cell."""
    code = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"))
    return (scores.groupBy(code.alias("rf_code"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue"))
            .select("rf_code", F.col("customers").cast("bigint"),
                    F.col("revenue").cast("double")))


SCORE_MEASURES = ["r_score", "f_score", "m_score", "rfm_total"]


def _stack_measures(scores: DataFrame, measures: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value"))
               for m in measures]
    return scores.select(F.inline(F.array(*entries)))


def _moments(stacked: DataFrame) -> DataFrame:
    return stacked.groupBy("measure").agg(
        F.count("value").alias("n"),
        F.sum("value").alias("_s1"),
        F.sum(F.col("value") * F.col("value")).alias("_s2"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
    )


def _std_from_moments(n, s1, s2):
    """Sample deviation from exact integer moments: sqrt((n*s2 - s1^2) / (n(n-1)))."""
    num = (n.cast("decimal(38,0)") * s2.cast("decimal(38,0)")
           - s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)"))
    den = n.cast("double") * (n - 1).cast("double")
    return F.when(n > 1, F.sqrt(num.cast("double") / den))


def _interpolated(hist: DataFrame, quarters: list[int]) -> DataFrame:
    """Exact interpolated quantiles from a value histogram per measure.

    The histogram has one row per distinct value, so for scores (at most 13
    distinct totals) it is tiny whatever the number of customers.
    """
    w = Window.partitionBy("measure").orderBy("value")
    cum = hist.withColumn("_end", F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_start", F.col("_end") - F.col("cnt")) \
        .withColumn("_n", F.sum("cnt").over(Window.partitionBy("measure")))
    aggs = []
    for k in quarters:
        scaled = F.lit(k) * (F.col("_n") - 1)
        low = F.floor(scaled / 4)
        rem = scaled - low * 4
        high = F.when(rem > 0, low + 1).otherwise(low)
        frac = rem.cast("double") / F.lit(4.0)
        covers_low = (F.col("_start") <= low) & (low < F.col("_end"))
        covers_high = (F.col("_start") <= high) & (high < F.col("_end"))
        lo_v = F.max(F.when(covers_low, F.col("value"))).cast("double")
        hi_v = F.max(F.when(covers_high, F.col("value"))).cast("double")
        aggs.append((lo_v + (hi_v - lo_v) * F.max(frac)).alias(f"q{25 * k}"))
    return cum.groupBy("measure").agg(*aggs)


def score_statistics(scores: DataFrame, measures: list[str] = SCORE_MEASURES) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max, to 2 places."""
    stacked = _stack_measures(scores, measures)
    moments = _moments(stacked)
    hist = stacked.where(F.col("value").isNotNull()).groupBy("measure", "value") \
        .agg(F.count(F.lit(1)).alias("cnt"))
    quartiles = _interpolated(hist, [1, 2, 3])
    joined = moments.join(quartiles, "measure", "left")
    return _statistics_output(joined, measures)


def approx_score_statistics(scores: DataFrame, measures: list[str] = SCORE_MEASURES,
                            accuracy: int = 10_000) -> DataFrame:
    """As :func:`score_statistics` with sketch quartiles (``percentile_approx``)."""
    stacked = _stack_measures(scores, measures)
    grouped = stacked.groupBy("measure").agg(
        F.count("value").alias("n"),
        F.sum("value").alias("_s1"),
        F.sum(F.col("value") * F.col("value")).alias("_s2"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    grouped = grouped.select("*", *[F.col("_q")[i].cast("double").alias(f"q{25 * (i + 1)}")
                                    for i in range(3)])
    return _statistics_output(grouped, measures)


def _statistics_output(df: DataFrame, measures: list[str]) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(m) for m in measures]), F.col("measure"))
    return df.select(
        "measure",
        F.col("n").cast("bigint"),
        half_up_ratio(F.col("_s1"), F.col("n"), 2).alias("mean"),
        F.round(_std_from_moments(F.col("n"), F.col("_s1"), F.col("_s2")), 2).alias("std"),
        F.col("_min").cast("double").alias("min_value"),
        F.round(F.col("q25"), 2).alias("q25"),
        F.round(F.col("q50"), 2).alias("q50"),
        F.round(F.col("q75"), 2).alias("q75"),
        F.col("_max").cast("double").alias("max_value"),
    ).orderBy(order)


def score_value_ranges(scores: DataFrame) -> DataFrame:
    """Customers and metric range behind each score value of each metric."""
    pairs = [("recency_days", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")]
    entries = [F.struct(F.lit(metric).alias("metric"), F.col(score).alias("score"),
                        F.col(metric).cast("double").alias("value")) for metric, score in pairs]
    stacked = scores.select(F.inline(F.array(*entries)))
    return (stacked.groupBy("metric", "score")
            .agg(F.count(F.lit(1)).alias("customers"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"))
            .select("metric", F.col("score").cast("int"), F.col("customers").cast("bigint"),
                    "min_value", "max_value"))


def scorer_agreement(both: DataFrame) -> DataFrame:
    """Per metric: customers, how many get different scores from the two scorers,
    and the largest gap.  ``both`` holds ``<x>_score`` and ``q_<x>_score``."""
    entries = [F.struct(F.lit(name).alias("metric"),
                        F.abs(F.col(score) - F.col(f"q_{score}")).alias("gap"))
               for name, score in (("recency", "r_score"), ("frequency", "f_score"),
                                   ("monetary", "m_score"))]
    stacked = both.select(F.inline(F.array(*entries)))
    return stacked.groupBy("metric").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum(F.when(F.col("gap") != 0, 1).otherwise(0)).cast("bigint").alias("differing"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("max_gap"),
    )


def top_customers(scores: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest totals, ties by customer id; a distributed top-k
    (each task keeps ``n`` rows) followed by numbering of those rows."""
    top = scores.orderBy(F.desc("rfm_total"), F.asc("customer_id")).limit(n)
    order = Window.orderBy(F.desc("rfm_total"), F.asc("customer_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("position"),
        "customer_id", F.col("recency_days").cast("bigint"), F.col("frequency").cast("bigint"),
        F.col("monetary").cast("double"), F.col("rfm_total").cast("int"),
    )


def top_customers_per_segment(segments: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` biggest spenders of each segment.

    ``row_number() <= n`` lets Spark insert a partial window-group limit before
    the shuffle, so a segment holding most customers ships only ``n`` rows
    per task.
    """
    w = Window.partitionBy("segment").orderBy(F.desc("monetary"), F.asc("customer_id"))
    ranked = segments.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    return ranked.select("segment", F.col("position").cast("int"), "customer_id",
                         F.col("monetary").cast("double"), F.col("frequency").cast("bigint"),
                         F.col("recency_days").cast("bigint"), F.col("rfm_total").cast("int"))


def ranked_positions(df: DataFrame) -> DataFrame:
    """1-based ``position`` by ``rfm_total`` descending, then customer id, over all rows.

    Uses the distributed ranking, not a single-partition window.
    """
    keyed = df.withColumn("_neg_total", -F.col("rfm_total").cast("bigint"))
    ranked = rank_rows(keyed, [], ["_neg_total", "customer_id"])
    return ranked.withColumn("position", (F.col("rank") + 1).cast("bigint")) \
        .drop("_neg_total", "rank", "n")
