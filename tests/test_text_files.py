"""Reading CSV files from disk through the line-based readers."""

from __future__ import annotations

import pytest

from segwise.sources.text_files import read_lines, read_segments_csv, read_transactions_csv


def _write(folder, name, text):
    path = folder / name
    path.write_text(text, encoding="utf-8")
    return path


def test_transactions_csv_file(spark, tmp_path):
    # Made-up purchase export with one rejected record and a quoted note.
    _write(tmp_path, "a.csv", 'order_id,customer_id,purchase_date,order_value,note\n'
                              '1, C1 ,2024-01-02,10.50,"hello, ""world"""\n'
                              '2,C2,2024-02-30,1.00,x\n'
                              '\n'
                              '3,C3,2024-03-01 10:00:00,-2,y\n')
    rows = sorted((r["line_no"], r["customer_id"], str(r["order_value"]))
                  for r in read_transactions_csv(spark, str(tmp_path)).collect())
    assert rows == [(2, "C1", "10.50"), (5, "C3", "-2.00")]


def test_segments_csv_files(spark, tmp_path):
    # Made-up segment exports: one valid with odd header case, one header-only.
    good = tmp_path / "good"
    good.mkdir()
    _write(good, "s.csv", " Segment ,MONETARY,recency,frequency\r\nLost,abc,3,1\r\n\tChampions,10,1,2\r\n")
    recs = sorted((r["segment"], r["monetary"]) for r in read_segments_csv(spark, str(good)).collect())
    assert recs == [("Champions", 10.0), ("Lost", 0.0)]
    _write(good, "t.csv", "segment,recency,frequency,monetary\n")
    with pytest.raises(ValueError, match="no data"):
        read_segments_csv(spark, str(good))
    assert len(read_segments_csv(spark, str(good), require_valid=False).collect()) == 2


def test_line_numbers_are_contiguous_per_file(spark, tmp_path):
    _write(tmp_path, "x.csv", "".join(f"line {i}\n" for i in range(1, 501)))
    _write(tmp_path, "y.csv", "a\nb\n")
    rows = read_lines(spark, str(tmp_path)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for lines in by_file.values():
        lines.sort()
        assert [n for n, _ in lines] == list(range(1, len(lines) + 1))
    x = [v for k, v in by_file.items() if k.endswith("x.csv")][0]
    assert x[0] == (1, "line 1") and x[-1] == (500, "line 500")
