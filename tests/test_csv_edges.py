"""Exports with very long, unclosed and oddly spaced fields, and exact CSV round trips."""

from __future__ import annotations

import datetime as dt

from segwise.operators.snapshots import consecutive_moves
from segwise.sources import segment_files as SF
from segwise.sources import transaction_files as TF
from segwise.sources.score_files import SEGMENTS_SCHEMA, read_csv, write_csv


def _lines(spark, files):
    rows = [(fid, i + 1, line) for fid, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, line string")


# All file contents below are made up for the tests.
def test_long_quoted_field_and_strict_ends(spark):
    header = "customer_id,order_id,purchase_date,order_value,note"
    note = 'a ""b"" ' * 25_000
    lines = _lines(spark, {1: [header, f'C1,1,2024-01-01,1.50,"{note}"', "C2,2,2024-01-01,12.5\r\r,x",
                               "C3,3,2024-01-01,12345678901.00,x", "C4,4,2024-01-01,2.00,x\r"]})
    assert [(r["customer_id"], float(r["order_value"])) for r in TF.parse_transaction_files(lines).orderBy("line_no").collect()] == [
        ("C1", 1.5), ("C4", 2.0)]
    rejects = TF.transaction_file_rejects(lines).orderBy("line_no").collect()
    assert [(r["line_no"], r["reason"]) for r in rejects] == [(3, "bad value"), (4, "bad value")]


def test_segment_labels_and_unclosed_quotes(spark):
    header = "segment,recency,frequency,monetary"
    lines = _lines(spark, {1: [header, ' "Lost,1,2,3'], 2: [header, ' "At Risk",1,2,3', " Lost ,1,2,3"]})
    assert {r["file_id"]: r["reason"] for r in SF.validate_segment_files(lines).collect()} == {1: "parse error", 2: "ok"}
    assert [r["segment"] for r in SF.read_segment_files(lines).orderBy("line_no").collect()] == ["At Risk", "Lost"]


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    rows = [(key, 1, 2, 3.25, 1, 2, 3, 6, "12", None, "a, b", 'say "hi"', "") for key in (" C1 ", "C1", "", None, 'C"2"', "ñ,")]
    written = spark.createDataFrame(rows, SEGMENTS_SCHEMA)
    back = read_csv(spark, write_csv(written, f"file://{tmp_path}/segments", SEGMENTS_SCHEMA), SEGMENTS_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_moves_count_customers_new_after_an_empty_first_date(spark):
    first, second, third = (dt.date(2023, m, 1) for m in (1, 2, 3))
    segments = spark.createDataFrame([("C1", second, "Lost"), ("C1", third, "Loyal"), ("C2", third, "Lost")],
                                     "customer_id string, as_of date, segment string")
    assert sorted(map(tuple, consecutive_moves(segments, first).collect())) == [
        (second, "none", "Lost", 1), (third, "Lost", "Loyal", 1), (third, "none", "Lost", 1)]
