"""Streaming and incremental jobs over the stored tables.

Each function runs its stream to the end of the available input
(``availableNow``) with a fresh checkpoint and output folder below the shared
folder, then returns the maintained result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segwise.operators.metrics import metrics_output
from segwise.plans.rfm import AS_OF
from segwise.session import new_output_dir
from segwise.sources.tables import purchase_transactions, read_table, table_path
from segwise.streaming import file_streams as FS
from segwise.streaming.incremental import MetricsStore, with_ingest_day
from segwise.streaming.metrics_stream import (glob_path, read_metrics_table, running_metrics,
                                               start_metrics_stream)

# Latest landing days that are merged one by one, after a first load of all before.
DAILY_MERGES = 7
# Every batch opens and saves the state of all customers, so batches are cut by size, however small the files are.
BATCH_BYTES = 1 << 30


def _stream(spark: SparkSession, data_dir: str, name: str, **options: int) -> DataFrame:
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).options(**options).parquet(glob_path(path))


def streaming_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer metrics maintained by a restartable streaming aggregation."""
    base = new_output_dir(spark, "streaming_customer_metrics")
    source = purchase_transactions(_stream(spark, data_dir, "customer_transactions", maxBytesPerTrigger=BATCH_BYTES))
    start_metrics_stream(spark, source, f"{base}/metrics", f"{base}/checkpoint").awaitTermination()
    schema = running_metrics(source).schema
    return metrics_output(read_metrics_table(spark, f"{base}/metrics", AS_OF, schema))


def incremental_metrics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer metrics merged batch by batch from the days rows landed.

    A first load takes all but the latest days, which then follow day by day.
    """
    raw = read_table(spark, data_dir, "customer_transactions")
    purchases = with_ingest_day(raw)
    store = MetricsStore(spark, new_output_dir(spark, "incremental_metrics"),
                         purchases.schema["value"].dataType)
    # One row per calendar day rows landed on: a bounded list of dates.
    days = [r[0] for r in purchases.select("ingest_day").distinct().orderBy("ingest_day").collect()]
    for step in [days[:-DAILY_MERGES], *[[day] for day in days[-DAILY_MERGES:]]]:
        store.merge(purchases, step)
    return metrics_output(store.read(AS_OF))


def streaming_transaction_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchase rows of export files ingested as a stream."""
    base = new_output_dir(spark, "transaction_csv_ingest")
    # One batch takes all that has arrived, as the lines of an export may be stored in several files.
    lines = _stream(spark, data_dir, "transaction_csv_lines")
    FS.start_transaction_ingest(spark, lines, base, f"{base}/_checkpoint").awaitTermination()
    return FS.read_output(spark, base, "rows", FS.TYPED_SCHEMA)


def streaming_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file segment report of segment exports ingested as a stream."""
    base = new_output_dir(spark, "segment_report_stream")
    # One batch takes all that has arrived, as the lines of an export may be stored in several files.
    lines = _stream(spark, data_dir, "segment_csv_lines")
    actions = read_table(spark, data_dir, "segment_actions")
    FS.start_segment_report_stream(spark, lines, actions, base, f"{base}/_checkpoint").awaitTermination()
    return FS.read_output(spark, base, "report", FS.REPORT_SCHEMA)
