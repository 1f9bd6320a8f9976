"""Export files arriving as a stream of text lines, each file whole.

Each micro-batch skips files already processed (an anti-join with the file
ids of earlier batches), parses the rest with the batch readers, and writes its
outputs as partitions of its own.  A batch stopped halfway is replayed with the same
files and replaces them, so no file is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

from segwise.operators import reports as R
from segwise.operators.scoring import materialize
from segwise.operators.segments import ActionCatalog
from segwise.sources import segment_files as SF
from segwise.sources import transaction_files as TF
from segwise.streaming.batches import BATCH, read_batches, write_batch

TYPED_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("line_no", IntegerType()),
    StructField("customer_id", StringType()), StructField("order_id", StringType()),
    StructField("purchase_date", TimestampNTZType()), StructField("order_value", DecimalType(12, 2))])
REJECT_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("line_no", IntegerType()),
    StructField("reason", StringType()), StructField("line", StringType())])
FILES_SCHEMA = StructType([StructField("file_id", LongType())])
VALIDATION_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("valid", BooleanType()),
    StructField("reason", StringType()), StructField("records", LongType())])
REPORT_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("segment", StringType()),
    StructField("position", IntegerType()), StructField("customers", LongType()),
    StructField("pct_customers", DoubleType()), StructField("revenue", DoubleType()),
    StructField("pct_revenue", DoubleType()), StructField("avg_recency", DoubleType()),
    StructField("avg_frequency", DoubleType()), StructField("avg_monetary", DoubleType()),
    StructField("action", StringType())])


def _start(lines: DataFrame, base: str, checkpoint: str, available_now: bool, files: str,
           process: Callable[[DataFrame], dict[str, DataFrame]]):
    """Write the outputs that ``process`` makes of each batch's new files; ``files`` names the one that lists them all."""

    def write(batch: DataFrame, batch_id: int) -> None:
        done = read_batches(batch.sparkSession, f"{base}/{files}", FILES_SCHEMA).where(F.col(BATCH) < batch_id)
        fresh = materialize(batch.join(done.select("file_id"), "file_id", "left_anti"))
        for name, rows in process(fresh).items():
            write_batch(rows, f"{base}/{name}", batch_id)

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_transaction_ingest(spark: SparkSession, lines: DataFrame, base: str, checkpoint: str,
                             available_now: bool = True):
    """Typed rows and quarantine of purchase exports, each file exactly once."""

    def process(fresh: DataFrame) -> dict[str, DataFrame]:
        rows, rejects = TF.parse_with_quarantine(fresh, materialize)
        return {"rows": rows, "rejects": rejects, "files": fresh.select("file_id").distinct()}

    return _start(lines, base, checkpoint, available_now, "files", process)


def start_segment_report_stream(spark: SparkSession, lines: DataFrame, actions: DataFrame, base: str,
                                checkpoint: str, available_now: bool = True):
    """Validation log and per-file segment report of arriving segment exports."""
    catalog = ActionCatalog.load(actions, "report")

    def process(fresh: DataFrame) -> dict[str, DataFrame]:
        validation, records = SF.validated_records(fresh, materialize)
        return {"report": R.segment_report(records, catalog), "validation": validation}

    return _start(lines, base, checkpoint, available_now, "validation", process)


def read_output(spark: SparkSession, base: str, name: str, schema: StructType) -> DataFrame:
    """Rows of one output over all batches."""
    return read_batches(spark, f"{base}/{name}", schema).drop(BATCH)
