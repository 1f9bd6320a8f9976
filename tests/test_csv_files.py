"""CSV export readers against their reference SQL, and hand-made edge cases."""

from __future__ import annotations

import pytest

from segwise.sources import csv_sql as Q
from segwise.sources import segment_files as SF
from segwise.sources import transaction_files as TF
from segwise.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_for, scale_dir, spark_rows

CASES = [
    ("transaction_csv_lines", TF.parse_transaction_files, Q.READ_TRANSACTION_CSV_SQL),
    ("transaction_csv_lines", TF.transaction_file_rejects, Q.TRANSACTION_CSV_REJECTS_SQL),
    ("segment_csv_lines", SF.validate_segment_files, Q.SEGMENT_FILE_VALIDATION_SQL),
    ("segment_csv_lines", SF.read_segment_files, Q.READ_SEGMENT_FILES_SQL),
]


@pytest.mark.parametrize("table,fn,sql", CASES, ids=[c[1].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_readers_match_reference_sql(spark, table, fn, sql, scale):
    data_dir = scale_dir(scale)
    expected = duck_for(data_dir).execute(sql).fetchall()
    assert_same_rows(spark_rows(fn(read_table(spark, data_dir, table))), expected)


def _lines(spark, files):
    rows = [(fid, i + 1, line) for fid, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, line string")


def test_transaction_rules(spark):
    # Made-up export files covering each rejection reason.
    lines = _lines(spark, {
        1: ["customer_id,order_id,purchase_date,order_value,note",
            " C1 ,7,2024-02-29,10.5,\"a, \"\"quoted\"\" note\"",
            "C2,8,2025-02-30,1.00,x",
            "C3,9,2024-01-01 25:00:00,1,x",
            "C4,10,,abc,x",
            "C5,11,2024-01-01 10:00:00,-3,x,extra",
            "",
            ",,,,\r"],
        2: ["customer_id,order_id,purchase_date,amount", "C1,1,2024-01-01,1"],
        3: ["order_value,purchase_date,order_id,customer_id"],
    })
    typed = {r["line_no"]: r for r in TF.parse_transaction_files(lines).where("file_id = 1").collect()}
    assert set(typed) == {2, 8}
    assert typed[2]["customer_id"] == "C1" and str(typed[2]["order_value"]) == "10.50"
    assert typed[8]["customer_id"] is None and typed[8]["purchase_date"] is None
    rejects = {(r["file_id"], r["line_no"]): r["reason"] for r in TF.transaction_file_rejects(lines).collect()}
    assert rejects == {(1, 3): "bad date", (1, 4): "bad date", (1, 5): "bad value",
                       (1, 6): "field count", (2, 1): "missing column"}


def test_segment_validation_rules(spark):
    # Made-up segment exports: accepted header variants and each failure.
    lines = _lines(spark, {
        1: [" Segment ,MONETARY,recency,frequency,extra", "Lost ,abc,3,1,x", " \tChampions,10,1,2,y"],
        2: ["segment,recency,frequency", "Lost,1,2"],
        3: ["segment,recency,frequency,monetary"],
        4: ["segment,recency,frequency,monetary", "Lost,1,2"],
        5: ["segment,recency,frequency,monetary", '"Lost,1,2,3'],
        6: ["segment,monetary,recency,frequency,monetary", "VIP,1,2,3,4"],
    })
    got = {r["file_id"]: (r["valid"], r["reason"], r["records"])
           for r in SF.validate_segment_files(lines).collect()}
    assert got == {1: (True, "ok", 2), 2: (False, "missing column", 1), 3: (False, "no data", 0),
                   4: (False, "parse error", 1), 5: (False, "parse error", 1), 6: (True, "ok", 1)}
    recs = {(r["file_id"], r["line_no"]): r for r in SF.read_segment_files(lines).collect()}
    assert recs[(1, 2)]["segment"] == "Lost" and recs[(1, 2)]["monetary"] == 0.0
    assert recs[(1, 3)]["segment"] == "Champions" and recs[(1, 3)]["monetary"] == 10.0
    assert recs[(6, 2)]["monetary"] == 4.0
