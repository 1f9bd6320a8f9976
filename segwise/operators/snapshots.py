"""Customer metrics and segments as they stood at several as-of dates.

Instead of recomputing the pipeline once per date, every purchase row is
tagged with the first snapshot that includes it (the first as-of date after
its purchase time).  Aggregating per (customer, first snapshot) and taking
running totals over snapshots gives every snapshot's metrics in one pass:

* frequency: an order counts from the snapshot of its earliest row;
* monetary: running sum of amounts;
* recency: running max of purchase times, measured to each as-of date.

A customer contributes at most one aggregated row per snapshot, so the
per-customer window is bounded by the number of snapshots, not by how many
rows a hot account holds.  Each (customer, snapshot) state is then expanded
forward to the snapshots before the customer's next purchase.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwise.functions.days import ntz_constant
from segwise.operators import scoring as S
from segwise.operators.segments import with_rule_segments


def month_starts(first: str, last: str) -> list:
    """First days of each month from ``first`` to ``last`` inclusive."""
    day = dt.date.fromisoformat(first).replace(day=1)
    end = dt.date.fromisoformat(last)
    out = []
    while day <= end:
        out.append(day)
        day = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def snapshot_metrics(tx: DataFrame, as_of_dates: list) -> DataFrame:
    """Metrics of every customer at every as-of date after its first purchase.

    Returns ``as_of, customer_id, recency_days, frequency, monetary``; only
    rows with a customer and a purchase time before the as-of date count.
    """
    dates = sorted(as_of_dates)
    bounds = F.array(*[ntz_constant(d) for d in dates])
    first_snapshot = F.size(F.filter(bounds, lambda b: b <= F.col("purchase_ts"))) + 1
    tagged = (tx.where(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())
              .withColumn("j", first_snapshot.cast("int"))
              .where(F.col("j") <= len(dates)))
    per_order = tagged.groupBy("customer_id", "order_id", "j").agg(
        F.max("purchase_ts").alias("last_ts"), F.sum("value").alias("value"))
    first_seen = (per_order.where(F.col("order_id").isNotNull())
                  .groupBy("customer_id", "order_id").agg(F.min("j").alias("j"))
                  .groupBy("customer_id", "j").agg(F.count(F.lit(1)).alias("new_orders")))
    money = per_order.groupBy("customer_id", "j").agg(
        F.max("last_ts").alias("last_ts"), F.sum("value").alias("value"))
    steps = (money.join(first_seen, ["customer_id", "j"], "left")
             .fillna({"new_orders": 0}))
    w = Window.partitionBy("customer_id").orderBy("j")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    running = steps.select(
        "customer_id", "j",
        F.lead("j").over(w).alias("next_j"),
        F.max("last_ts").over(upto).alias("last_ts"),
        F.sum("new_orders").over(upto).alias("frequency"),
        F.sum("value").over(upto).alias("monetary"),
    )
    until = F.coalesce(F.col("next_j") - 1, F.lit(len(dates)))
    expanded = running.withColumn("k", F.explode(F.sequence(F.col("j"), until)))
    as_of = F.element_at(F.array(*[F.lit(d) for d in dates]), F.col("k"))
    money_type = steps.schema["value"].dataType
    return expanded.select(
        as_of.alias("as_of"), "customer_id",
        F.datediff(as_of, F.to_date("last_ts")).cast("bigint").alias("recency_days"),
        F.col("frequency").cast("bigint"),
        F.coalesce(F.col("monetary"), F.lit(0).cast(money_type)).alias("monetary"),
    )


def snapshot_segments(tx: DataFrame, as_of_dates: list) -> DataFrame:
    """Equal-count scores and rule segment of each customer at each date."""
    scores = S.ntile_scores(snapshot_metrics(tx, as_of_dates), group_cols=["as_of"], group_count=len(as_of_dates))
    return with_rule_segments(scores)


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Customers and exact revenue per (as_of, segment)."""
    return (segments.groupBy("as_of", "segment")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
                 F.sum("monetary").cast("double").alias("revenue")))


def customer_moves(segments: DataFrame, before, after) -> DataFrame:
    """Per customer present at ``after``: its segment then and at ``before``
    ('none' if absent), with its metrics at ``after``.

    One aggregation by customer puts both snapshots side by side.
    """
    at = F.col("as_of") == F.lit(after)
    pair = segments.where(F.col("as_of").isin(before, after)).groupBy("customer_id").agg(
        F.max(F.when(F.col("as_of") == F.lit(before), F.col("segment"))).alias("from_segment"),
        F.max(F.when(at, F.col("segment"))).alias("to_segment"),
        *[F.max(F.when(at, F.col(c))).alias(c) for c in ("recency_days", "frequency", "monetary")])
    return pair.where(F.col("to_segment").isNotNull()).withColumn(
        "from_segment", F.coalesce("from_segment", F.lit("none")))


def segment_moves(segments: DataFrame, before, after) -> DataFrame:
    """Customers per (from_segment, to_segment) between two snapshot dates."""
    return (customer_moves(segments, before, after)
            .groupBy("from_segment", "to_segment")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))


def consecutive_moves(segments: DataFrame, first) -> DataFrame:
    """Customers per (as_of, from_segment, to_segment) between consecutive snapshots.

    The previous segment comes from ``lag`` over a customer's snapshots, a
    window bounded by the number of dates; customers new at a date come from
    'none'.  ``first``, the first snapshot date asked for, has no previous one and
    is left out; if nobody had bought by then, the next date's customers are new.
    """
    w = Window.partitionBy("customer_id").orderBy("as_of")
    moved = segments.select("as_of", F.lag("segment").over(w).alias("prev"), F.col("segment").alias("to_segment"))
    return (moved.where(F.col("as_of") > F.lit(first))
            .select("as_of", F.coalesce("prev", F.lit("none")).alias("from_segment"), "to_segment")
            .groupBy("as_of", "from_segment", "to_segment")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customers")))
