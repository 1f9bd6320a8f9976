"""What customers did later: retention by first purchase month, and purchases after a segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwise.functions.days import ntz_constant


def cohort_retention(tx: DataFrame, first_day: str, end_day: str) -> DataFrame:
    """Customers of each first purchase month that were active in each later month.

    Only purchases from ``first_day`` up to but without ``end_day`` count.  Every
    cohort has a row for each month up to the last, also when nobody was active.
    Purchases are summed per customer and month first, so a customer's window
    holds no more rows than there are months.
    """
    rows = tx.where(F.col("customer_id").isNotNull() & (F.col("purchase_ts") >= ntz_constant(first_day))
                    & (F.col("purchase_ts") < ntz_constant(end_day)))
    monthly = (rows.groupBy("customer_id", F.trunc(F.to_date("purchase_ts"), "month").alias("month"))
               .agg(F.sum("value").alias("value")))
    cohorts = (monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
               .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("value").alias("value"))
               .groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct(
                   "month", F.struct("active", "value")))).alias("months")))  # one entry per month at most
    last = F.trunc(F.date_sub(F.lit(end_day).cast("date"), 1), "month")
    grid = cohorts.select("cohort", F.element_at("months", F.col("cohort"))["active"].alias("cohort_size"), "months",
                          F.posexplode(F.sequence("cohort", last, F.expr("interval 1 month"))).alias("months_since", "month"))
    found = F.try_element_at("months", F.col("month"))
    active = F.coalesce(found["active"], F.lit(0))
    return grid.select("cohort", "months_since", "cohort_size", active.alias("active_customers"),
                       (F.lit(100.0) * active / F.col("cohort_size")).alias("pct_active"),
                       F.coalesce(found["value"].cast("double"), F.lit(0.0)).alias("revenue"))


def later_purchases(tx: DataFrame, as_of_dates: list, months: int) -> DataFrame:
    """Orders and exact revenue of each customer in the ``months`` from each as-of date on.

    Returns ``as_of, customer_id, orders, revenue`` for customers with a purchase
    in the period.  Orders are counted over one row per order, which spreads a
    customer with very many rows over the tasks.
    """
    dates = F.array(*[F.lit(day) for day in as_of_dates])
    day = F.to_date("purchase_ts")
    periods = F.filter(dates, lambda d: (d <= day) & (day < F.add_months(d, months)))
    per_order = (tx.where(F.col("customer_id").isNotNull() & F.col("purchase_ts").isNotNull())
                 .select("customer_id", "order_id", "value", F.explode(periods).alias("as_of"))
                 .groupBy("as_of", "customer_id", "order_id").agg(F.sum("value").alias("value")))
    return per_order.groupBy("as_of", "customer_id").agg(F.count("order_id").alias("orders"), F.sum("value").alias("revenue"))


def segment_outcomes(segments: DataFrame, later: DataFrame) -> DataFrame:
    """Per as-of date and segment: its customers and what they bought later."""
    joined = segments.select("as_of", "customer_id", "segment").join(later, ["as_of", "customer_id"], "left")
    return joined.groupBy("as_of", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("orders") > 0).alias("returning_customers"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("later_orders"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("later_revenue"))
