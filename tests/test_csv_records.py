"""CSV records over several lines, read in small ranges, against Python's csv reader."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from segwise.operators.scoring import DuplicateEdgesError
from segwise.plans.files import import_purchases, score_all_sources
from segwise.sources.csv_lines import split_fields, well_formed
from segwise.sources.csv_records import read_records
from segwise.sources.score_files import SCORES_SCHEMA, read_csv, write_csv


@pytest.fixture
def small_ranges(spark):
    """Files are divided every 200 bytes."""
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_records_do_not_depend_on_where_files_are_divided(spark, small_ranges, tmp_path):
    rng, expected = random.Random(11), []
    parts = ["a", "b c", ",", '"', "\n", "\n\n", "é", "12", "\r\n", " ", "x" * 150]
    for number in range(3):
        rows = [["".join(rng.choice(parts) for _ in range(rng.randrange(5))) for _ in range(3)] for _ in range(150)]
        text = io.StringIO()
        csv.writer(text, lineterminator="\n").writerows(rows)
        (tmp_path / f"{number}.csv").write_text(text.getvalue(), encoding="utf-8", newline="")
        expected += [tuple(row) for row in rows]
    records = read_records(spark, str(tmp_path))
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    found = records.orderBy("file_name", "line_no").select(well_formed(F.col("line"), False), split_fields(F.col("line"), False)).collect()
    assert all(ok for ok, _ in found) and [tuple(fields) for _, fields in found] == expected


def test_quotes_inside_plain_fields_open_nothing(spark, small_ranges, tmp_path):
    lines = ['name,size', 'pipe,5" wide', '"tall', 'pipe",6"', "", "end,1"] * 40
    (tmp_path / "sizes.csv").write_text("\n".join(lines), encoding="utf-8")
    rows = read_records(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [row["line"] for row in rows] == ['name,size', 'pipe,5" wide', '"tall\npipe",6"', "", "end,1"] * 40
    assert [row["line_no"] for row in rows][:6] == [1, 2, 3, 5, 6, 7]


def test_lines_are_not_shuffled(spark, small_ranges, tmp_path):
    (tmp_path / "notes.csv").write_text("\n".join(f'{i},"one\n\ntwo"' for i in range(100)), encoding="utf-8")
    records = read_records(spark, str(tmp_path))
    assert "hashpartitioning" not in records._jdf.queryExecution().executedPlan().toString()
    assert sorted(row["line_no"] for row in records.collect()) == list(range(1, 301, 3))


def test_typed_rows_of_exports(spark, tmp_path):
    # Made-up exports: other column order, CRLF line ends, a note over three lines.
    (tmp_path / "a.csv").write_bytes("note,line_id,customer_id,order_id,purchase_date,order_value\r\n"
                                     '"Ring, then\r\n\n wait ",1, C1,7,2024-01-02 03:04:05.000006,-1.5\r\n,2,,,,\r\n'.encode())
    assert [tuple(row) for row in import_purchases(spark, str(tmp_path)).orderBy("line_id").collect()] == [
        (1, " C1", 7, dt.datetime(2024, 1, 2, 3, 4, 5, 6), Decimal("-1.50"), "Ring, then\r\n\n wait "), (2, None, None, None, None, None)]
    (tmp_path / "b.csv").write_text("line_id,customer_id,order_id,purchase_date,order_value,note\n1,2\n", encoding="utf-8")
    with pytest.raises(Exception, match="b.csv line 2 field count"):
        import_purchases(spark, str(tmp_path)).collect()


def test_partner_files_are_scored_alone(spark, tmp_path):
    rows = [f'C{i},{i % 7},2024-01-{i % 28 + 1:02},{i}.50,"second\nline"' for i in range(200)] + ["C1,1,never,3,x"]
    (tmp_path / "shop.csv").write_text("\n".join(["customer_id,order_id,purchase_date,order_value,note", *rows]), encoding="utf-8")
    with pytest.raises(DuplicateEdgesError):  # every customer has one order
        score_all_sources(spark, str(tmp_path))
    rows += [f"C{i},{i}-{k},2024-01-01,1," for i in range(200) for k in range(i // 10)]
    (tmp_path / "shop.csv").write_text("\n".join(["customer_id,order_id,purchase_date,order_value,note", *rows]), encoding="utf-8")
    days = [{row["customer_id"]: (row["r_score"], row["f_score"], row["m_score"]) for row in score_all_sources(spark, str(tmp_path), as_of=day).collect()}
            for day in (None, dt.date(2024, 3, 1))]
    assert len(days[0]) == 200 and days[0] == days[1]


def test_scores_with_line_breaks_in_ids_survive_their_file(spark, tmp_path):
    rows = [(f"C{mark}1", 1, 2, 3.5, 1, 1, 1, 3, "11") for mark in ("\n", "\r", "\r\n", "\n\n", ",\n", '"\n"', "")]
    path = write_csv(spark.createDataFrame(rows, SCORES_SCHEMA), str(tmp_path), SCORES_SCHEMA)
    assert sorted(map(tuple, read_csv(spark, path, SCORES_SCHEMA).collect())) == sorted(rows)
