"""Streams and merges: batch sizes, restarts and replays do not change results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from segwise.operators.metrics import metrics_output
from segwise.plans import exports, rfm, streams
from segwise.sources.tables import purchase_transactions, read_table
from segwise.streaming import file_streams as FS
from segwise.streaming import incremental
from segwise.streaming.incremental import MetricsStore, landed_on, with_ingest_day
from segwise.streaming.metrics_stream import read_metrics_table, running_metrics, start_metrics_stream
from tests.conftest import assert_same_rows, scale_dir, spark_rows

CUTOFF = dt.datetime(2024, 6, 1)


def _write_phase(df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_metrics_stream_survives_restart(spark):
    data_dir = scale_dir("sf0.001")
    raw = read_table(spark, data_dir, "customer_transactions")
    src = tempfile.mkdtemp(prefix="src-")
    out = tempfile.mkdtemp(prefix="out-")
    _write_phase(raw.where(F.col("ingested_at") < F.lit(CUTOFF)), src, 3)

    def run():
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(src)
        start_metrics_stream(spark, purchase_transactions(stream), f"{out}/metrics", f"{out}/checkpoint", fold_every=2).awaitTermination()
        return running_metrics(purchase_transactions(stream)).schema

    run()
    _write_phase(raw.where(F.col("ingested_at") >= F.lit(CUTOFF)), src, 2)
    schema = run()
    got = metrics_output(read_metrics_table(spark, f"{out}/metrics", rfm.AS_OF, schema, fold_every=2))
    assert_same_rows(spark_rows(got), spark_rows(rfm.customer_metrics(spark, data_dir)))


def test_incremental_merge_is_idempotent(spark):
    data_dir = scale_dir("sf0.001")
    purchases = with_ingest_day(read_table(spark, data_dir, "customer_transactions"))
    days = [r[0] for r in purchases.select("ingest_day").distinct().orderBy("ingest_day").collect()]
    store = MetricsStore(spark, tempfile.mkdtemp(prefix="merge-"), purchases.schema["value"].dataType)
    for day in days[:5]:
        assert store.merge(purchases, [day])
    assert not store.merge(purchases, [days[2]])  # a repeated day changes nothing
    assert store.merge(purchases, days)           # the rest at once
    assert not store.merge(purchases, days)
    got = metrics_output(store.read(rfm.AS_OF))
    assert_same_rows(spark_rows(got), spark_rows(rfm.customer_metrics(spark, data_dir)))


def test_a_merge_stopped_halfway_is_repeated(spark, monkeypatch):
    purchases = with_ingest_day(read_table(spark, scale_dir("sf0.001"), "customer_transactions"))
    days = [r[0] for r in purchases.select("ingest_day").distinct().orderBy("ingest_day").collect()]
    store = MetricsStore(spark, tempfile.mkdtemp(prefix="merge-"), purchases.schema["value"].dataType)
    store.merge(purchases, days[:500])
    before = spark_rows(store.read(rfm.AS_OF))
    write = incremental.write_batch

    def stop_before_metrics(df, path, batch_id):
        if path == store.metrics_path:
            raise RuntimeError("stopped")
        write(df, path, batch_id)

    monkeypatch.setattr(incremental, "write_batch", stop_before_metrics)
    with pytest.raises(RuntimeError, match="stopped"):
        store.merge(purchases, days[500:])
    assert sorted(spark_rows(store.read(rfm.AS_OF))) == sorted(before)  # the last state stays readable
    monkeypatch.undo()
    assert store.merge(purchases, days[500:])
    assert_same_rows(spark_rows(metrics_output(store.read(rfm.AS_OF))), spark_rows(rfm.customer_metrics(spark, scale_dir("sf0.001"))))


def test_a_batch_stopped_halfway_is_replayed(spark, monkeypatch):
    data_dir = scale_dir("sf0.001")
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    lines = read_table(spark, data_dir, "transaction_csv_lines")
    lines.write.mode("append").parquet(src)
    write = FS.write_batch

    def run():
        stream = spark.readStream.schema(lines.schema).parquet(src)
        FS.start_transaction_ingest(spark, stream, out, f"{out}/checkpoint").awaitTermination()

    def stop_after_rows(df, path, batch_id):
        write(df, path, batch_id)
        raise RuntimeError("stopped")

    monkeypatch.setattr(FS, "write_batch", stop_after_rows)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.undo()
    run()
    assert_same_rows(spark_rows(FS.read_output(spark, out, "rows", FS.TYPED_SCHEMA)), spark_rows(exports.read_transaction_csv(spark, data_dir)))


def _lines_phases(spark, data_dir, table, src):
    lines = read_table(spark, data_dir, table)
    ids = sorted(r[0] for r in lines.select("file_id").distinct().collect())
    half = ids[len(ids) // 2]
    lines.where(F.col("file_id") < half).repartition(2, "file_id").write.mode("append").parquet(src)
    return lines, half


def test_transaction_ingest_once_per_file(spark):
    data_dir = scale_dir("sf0.01")
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    lines, half = _lines_phases(spark, data_dir, "transaction_csv_lines", src)

    def run():
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
        FS.start_transaction_ingest(spark, stream, out, f"{out}/_checkpoint").awaitTermination()

    run()
    lines.where(F.col("file_id") >= half).repartition(2, "file_id").write.mode("append").parquet(src)
    run()
    assert_same_rows(spark_rows(FS.read_output(spark, out, "rows", FS.TYPED_SCHEMA)),
                     spark_rows(exports.read_transaction_csv(spark, data_dir)))
    assert_same_rows(spark_rows(FS.read_output(spark, out, "rejects", FS.REJECT_SCHEMA)),
                     spark_rows(exports.transaction_csv_rejects(spark, data_dir)))


def test_segment_report_stream_matches_batch(spark):
    data_dir = scale_dir("sf0.01")
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    lines, half = _lines_phases(spark, data_dir, "segment_csv_lines", src)
    actions = read_table(spark, data_dir, "segment_actions")

    def run():
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
        FS.start_segment_report_stream(spark, stream, actions, out, f"{out}/_checkpoint").awaitTermination()

    run()
    lines.where(F.col("file_id") >= half).repartition(2, "file_id").write.mode("append").parquet(src)
    run()
    run()  # nothing new: no file is reported twice
    assert_same_rows(spark_rows(FS.read_output(spark, out, "report", FS.REPORT_SCHEMA)),
                     spark_rows(exports.segment_report_job(spark, data_dir)))
    assert_same_rows(spark_rows(FS.read_output(spark, out, "validation", FS.VALIDATION_SCHEMA)),
                     spark_rows(exports.segment_file_validation(spark, data_dir)))


def test_a_merge_reads_only_its_days(spark):
    purchases = with_ingest_day(read_table(spark, scale_dir("sf0.001"), "customer_transactions"))
    day = purchases.agg(F.max("ingest_day")).first()[0]
    plan = landed_on(purchases, [day])._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ingested_at" in plan and "LessThan(ingested_at" in plan
    assert landed_on(purchases, [day]).count() == purchases.where(F.col("ingest_day") == day).count() > 0


def test_small_files_share_a_batch(spark, tmp_path, monkeypatch):
    day = dt.datetime(2025, 12, 30)
    rows = spark.createDataFrame([(f"C{i % 5}", i // 2, day, 1.5) for i in range(60)], "customer_id string, order_id long, purchase_date timestamp_ntz, order_value double")
    rows.repartition(6).write.parquet(str(tmp_path / "customer_transactions.parquet"))
    monkeypatch.setattr(streams, "new_output_dir", lambda spark, name: str(tmp_path / name))
    found = spark_rows(streams.streaming_customer_metrics(spark, str(tmp_path)))
    assert sorted(found) == [(f"C{i}", 2, 12, 18.0) for i in range(5)]
    batches = [name for name in os.listdir(tmp_path / "streaming_customer_metrics/checkpoint/commits") if name.isdigit()]
    assert batches == ["0"]


def _store_in_parts(spark, folder, table, lines):
    """Store the lines of export 1 one by one, each in a file of its own."""
    for number, line in enumerate(lines, 1):
        row = spark.createDataFrame([(1, number, line)], "file_id long, line_no int, line string")
        row.coalesce(1).write.mode("append").parquet(str(folder / f"{table}.parquet"))


def test_an_export_stored_in_parts_is_ingested_whole(spark, tmp_path):
    # Made-up export.
    _store_in_parts(spark, tmp_path, "transaction_csv_lines", ["customer_id,order_id,purchase_date,order_value", "C1,1,2024-01-01,2.5", "C2,2,2024-01-02,3"])
    rows = streams.streaming_transaction_csv_ingest(spark, str(tmp_path)).collect()
    assert sorted((row["line_no"], row["customer_id"]) for row in rows) == [(2, "C1"), (3, "C2")]


def test_a_segment_file_stored_in_parts_is_reported_whole(spark, tmp_path):
    # Made-up export.
    _store_in_parts(spark, tmp_path, "segment_csv_lines", ["segment,recency,frequency,monetary", "Lost,300,1,2", "Loyal,3,10,20"])
    spark.createDataFrame([("report", "Lost", "Call", "Llamar")], "action_set string, segment string, action_en string, action_es string").write.parquet(
        str(tmp_path / "segment_actions.parquet"))
    rows = streams.streaming_segment_report(spark, str(tmp_path)).collect()
    assert sorted((row["segment"], row["customers"]) for row in rows) == [("Lost", 1), ("Loyal", 1)]
