"""Daily batch upserts into a stored customer metrics table.

The store keeps, per customer, the latest purchase time, the running count
of distinct orders and the exact running spend, plus the (customer, order)
pairs seen so far, which later batches need to count an order once when its
lines land on different days.  Days are merged in their order.  A merge:

1. takes the purchase lines of the given landing days after the last merged one;
2. anti-joins their (customer, order) pairs with the stored pairs;
3. aggregates the days per customer (max time, new orders, spend);
4. full-outer-joins that onto the stored metrics.

New pairs and the new metrics are stored under the last day of the merge, the
metrics at the end.  They say how far the table has come: a merge that was stopped
before is repeated and replaces its own rows, and a finished one changes nothing.
The metrics of the day before stay readable throughout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from segwise.functions.days import calendar_days
from segwise.streaming.batches import BATCH, last_batch, read_batches, write_batch


class MetricsStore:
    def __init__(self, spark: SparkSession, base: str, value_type, order_type=LongType()):
        self.spark = spark
        self.metrics_path, self.orders_path = f"{base}/metrics", f"{base}/orders"
        if isinstance(value_type, DecimalType):
            # Running sums use the widest decimal of the amount's scale.
            value_type = DecimalType(38, value_type.scale)
        self.value_type = value_type
        self.metrics_schema = StructType([
            StructField("customer_id", StringType()), StructField("last_ts", TimestampNTZType()),
            StructField("frequency", LongType()), StructField("monetary", value_type)])
        self.orders_schema = StructType([StructField("customer_id", StringType()),
                                         StructField("order_id", order_type)])

    def _state(self) -> tuple[int, DataFrame, DataFrame]:
        """Last merged day (as a number), metrics and order pairs."""
        metrics = read_batches(self.spark, self.metrics_path, self.metrics_schema)
        orders = read_batches(self.spark, self.orders_path, self.orders_schema)
        day = last_batch(metrics) or 0
        return day, metrics.where(F.col(BATCH) == day).drop(BATCH), orders.where(F.col(BATCH) <= day).drop(BATCH)

    def merge(self, purchases: DataFrame, days: list) -> bool:
        """Merge the lines that landed on ``days``; False if all of these were merged."""
        done, metrics, seen = self._state()
        todo = [day for day in days if day.toordinal() > done]
        if not todo:
            return False
        batch = landed_on(purchases, todo)
        pairs = (batch.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull()).select("customer_id", "order_id").distinct()
                 .join(seen, ["customer_id", "order_id"], "left_anti"))
        last = max(todo).toordinal()
        write_batch(pairs, self.orders_path, last)
        stored = read_batches(self.spark, self.orders_path, self.orders_schema).where(F.col(BATCH) == last)
        new_orders = stored.groupBy("customer_id").agg(F.count(F.lit(1)).alias("new_orders"))
        # Lines without a customer keep a row here, so that every merge leaves its mark.
        deltas = (batch.groupBy("customer_id")
                  .agg(F.max("purchase_ts").alias("d_ts"), F.sum("value").alias("d_value"))
                  .join(new_orders, "customer_id", "left"))
        zero = F.lit(0).cast(self.value_type)
        same = F.col("customer_id").eqNullSafe(F.col("customer"))
        merged = metrics.withColumnRenamed("customer_id", "customer").join(deltas, same, "full_outer").select(
            F.coalesce("customer_id", "customer").alias("customer_id"),
            F.greatest("last_ts", "d_ts").alias("last_ts"),
            (F.coalesce("frequency", F.lit(0)) + F.coalesce("new_orders", F.lit(0))).cast("bigint").alias("frequency"),
            F.when(F.col("monetary").isNotNull() | F.col("d_value").isNotNull(), F.coalesce("monetary", zero) + F.coalesce("d_value", zero))
            .cast(self.value_type).alias("monetary"))
        write_batch(merged, self.metrics_path, last)
        return True

    def read(self, as_of) -> DataFrame:
        _, metrics, _ = self._state()
        return metrics.where(F.col("customer_id").isNotNull()).select(
            "customer_id", calendar_days(as_of, F.col("last_ts")).alias("recency_days"),
            F.col("frequency").cast("bigint"),
            F.coalesce(F.col("monetary"), F.lit(0).cast(self.value_type)).alias("monetary"))


def landed_on(purchases: DataFrame, days: list) -> DataFrame:
    """Purchases that landed on one of ``days``.

    The range of landing times reaches the scan, which skips all other files and
    row groups; a condition on the computed day alone would not.
    """
    after = max(days) + dt.timedelta(days=1)
    return purchases.where((F.col("ingested_at") >= F.lit(min(days))) & (F.col("ingested_at") < F.lit(after))
                           & F.col("ingest_day").isin(days))


def with_ingest_day(raw: DataFrame) -> DataFrame:
    """Canonical purchases plus the time and the calendar day their row landed."""
    return raw.select(F.col("customer_id"), F.col("order_id"), F.col("purchase_date").alias("purchase_ts"),
                      F.col("order_value").alias("value"), "ingested_at",
                      F.to_date("ingested_at").alias("ingest_day"))
