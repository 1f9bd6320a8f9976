"""Customer metrics kept current while purchase lines keep arriving.

The streaming query is a stateful aggregation per customer on Spark's state
store (RocksDB when available), with the checkpoint holding source progress
and state, so a stop and restart neither loses nor re-counts rows:

* first-seen (customer, order) pairs come from a stateful ``dropDuplicates``,
  so an order whose lines arrive in different batches counts once;
* every row adds its amount and its purchase time to the customer's running
  sum and max, repeated rows included.

In ``update`` mode each micro-batch emits the changed customers with their
full running values.  ``foreachBatch`` appends them, keyed by batch id, to a
metrics table; the current value of a customer is its row from the latest batch
(an upsert by customer id, merge-on-read).  Every ``FOLD_EVERY``-th batch takes in
the current values of all customers, so a read touches it and the batches after it.  Recency is measured to the
as-of date when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segwise.functions.days import calendar_days
from segwise.streaming.batches import BATCH, last_batch, read_batches, write_batch

FOLD_EVERY = 50
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def glob_path(path: str) -> str:
    """File sources take folders; a single file is addressed as a one-file glob."""
    return path if path.endswith("/") or "*" in path else f"{path[:-1]}[{path[-1]}]"


def running_metrics(stream: DataFrame) -> DataFrame:
    """Per-customer running frequency, latest purchase and exact spend of a purchase stream."""
    tx = stream.where(F.col("customer_id").isNotNull())
    first_orders = (tx.where(F.col("order_id").isNotNull())
                    .select("customer_id", "order_id")
                    .dropDuplicates(["customer_id", "order_id"]))
    value_type = stream.schema["value"].dataType
    opened = first_orders.select("customer_id", F.lit(1).cast("bigint").alias("new_orders"),
                                 F.lit(None).cast("timestamp_ntz").alias("purchase_ts"),
                                 F.lit(None).cast(value_type).alias("value"))
    lines = tx.select("customer_id", F.lit(0).cast("bigint").alias("new_orders"), "purchase_ts", "value")
    return (opened.unionByName(lines).groupBy("customer_id")
            .agg(F.sum("new_orders").alias("frequency"), F.max("purchase_ts").alias("last_ts"),
                 F.sum("value").alias("monetary")))


def start_metrics_stream(spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True, fold_every: int = FOLD_EVERY):
    """Start the streaming query; ``source`` is a streaming DataFrame of canonical purchases."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    schema = running_metrics(source).schema

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % fold_every == 0:
            earlier = _since_fold(read_batches(spark, table_path, schema).where(F.col(BATCH) < batch_id), fold_every)
            batch = _latest_rows(earlier.unionByName(batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")))).select(
                "customer_id", "m.frequency", "m.last_ts", "m.monetary")
        write_batch(batch, table_path, batch_id)

    writer = (running_metrics(source).writeStream.outputMode("update")
              .foreachBatch(upsert).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _since_fold(rows: DataFrame, fold_every: int) -> DataFrame:
    """The last batch that holds all customers, and those after it."""
    return rows.where(F.col(BATCH) >= (last_batch(rows, f"({BATCH} + 1) % {fold_every} = 0") or 0))


def _latest_rows(rows: DataFrame) -> DataFrame:
    """Each customer's newest row."""
    return rows.groupBy("customer_id").agg(F.max_by(F.struct("frequency", "last_ts", "monetary"), BATCH).alias("m"))


def read_metrics_table(spark: SparkSession, table_path: str, as_of, schema: StructType, fold_every: int = FOLD_EVERY) -> DataFrame:
    """Current metrics: each customer's row from its latest batch.

    ``schema`` is the schema of :func:`running_metrics` on the source.
    """
    value_type = schema["monetary"].dataType
    latest = _latest_rows(_since_fold(read_batches(spark, table_path, schema), fold_every))
    return latest.select(
        "customer_id",
        calendar_days(as_of, F.col("m.last_ts")).alias("recency_days"),
        F.col("m.frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("m.monetary"), F.lit(0).cast(value_type)).alias("monetary"))
