"""Per-customer recency, frequency and monetary value.

The distinct-order count is computed in two aggregation levels: first per
(customer, order), then per customer.  The first level's key includes the
order, so a customer holding a large share of all rows (a walk-in or trade
account) is spread over many tasks, and both levels combine map-side before
shuffling.  This is the plan Spark would pick for ``count(DISTINCT order_id)``
written out explicitly, with the max and sum riding along.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.functions.days import calendar_days, elapsed_days

DAY_COUNTS = ("calendar", "elapsed")


def customer_metrics(tx: DataFrame, as_of=None, day_count: str = "calendar",
                     money_places: int | None = None, drop_undated: bool = False) -> DataFrame:
    """One row per non-null ``customer_id`` of canonical purchases.

    ``recency_days``  days from the latest non-null purchase to ``as_of``
                      (``calendar`` dates or whole ``elapsed`` days); negative
                      for later purchases; null when no purchase is dated
    ``frequency``     distinct non-null order ids (0 if none)
    ``monetary``      exact decimal sum of all non-null amounts (0 if none),
                      optionally rounded half-up to ``money_places``

    ``as_of`` is today unless it is given.  ``drop_undated`` leaves out customers
    whose recency is null, as scoring does.
    """
    as_of = dt.date.today() if as_of is None else as_of
    if day_count not in DAY_COUNTS:
        raise ValueError(f"day_count must be one of {DAY_COUNTS}")
    per_order = (tx.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "order_id")
                 .agg(F.max("purchase_ts").alias("last_ts"), F.sum("value").alias("value")))
    per_customer = per_order.groupBy("customer_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.count("order_id").alias("frequency"),
        F.sum("value").alias("monetary"),
    )
    days = calendar_days(as_of, F.col("last_ts")) if day_count == "calendar" \
        else elapsed_days(as_of, F.col("last_ts"))
    money = F.coalesce(F.col("monetary"), F.lit(0).cast(per_customer.schema["monetary"].dataType))
    if money_places is not None:
        money = F.round(money, money_places)
    out = per_customer.select(
        "customer_id",
        days.alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        money.alias("monetary"),
    )
    if drop_undated:
        out = out.where(F.col("recency_days").isNotNull())
    return out


def approx_customer_metrics(tx: DataFrame, as_of, lg_config_k: int = 14) -> DataFrame:
    """Customer metrics whose order count is an HLL sketch estimate.

    One aggregation level and one shuffle instead of two: each customer keeps
    a sketch of at most ``2**lg_config_k`` registers (exact-ish list mode for
    small counts, about 0.8% relative error at the default), so a customer with
    millions of orders costs a fixed few kilobytes.  Recency and monetary stay
    exact.
    """
    agg = (tx.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.max("purchase_ts").alias("last_ts"),
                F.hll_sketch_agg(F.col("order_id"), lg_config_k).alias("orders_sketch"),
                F.sum("value").alias("monetary")))
    money_type = agg.schema["monetary"].dataType
    return agg.select(
        "customer_id",
        calendar_days(as_of, F.col("last_ts")).alias("recency_days"),
        F.hll_sketch_estimate("orders_sketch").cast("bigint").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0).cast(money_type)).alias("monetary"),
    )


def metrics_output(metrics: DataFrame, id_name: str = "customer_id") -> DataFrame:
    """Public column types: bigint counts, double money."""
    return metrics.select(
        F.col("customer_id").alias(id_name),
        F.col("recency_days").cast("bigint").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    )


def transaction_profile(raw: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Row count (every row) and exact count of distinct non-null customers."""
    return raw.agg(F.count(F.lit(1)).alias("transactions"),
                   F.count_distinct(F.col(customer)).alias("customers"))


def approx_customer_count(raw: DataFrame, customer: str = "customer_id",
                          rsd: float = 0.005) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct customers.

    One pass, no shuffle of keys: each task keeps a fixed-size register array.
    ``rsd`` 0.005 keeps the estimate well inside 2% of the true count.
    """
    return raw.agg(F.count(F.lit(1)).alias("transactions"),
                   F.approx_count_distinct(F.col(customer), rsd).cast("bigint").alias("customers"))
