"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from segwise.cli import available_jobs, main
from segwise.plans.files import scores_of_files
from tests.conftest import scale_dir


def test_lists_jobs(capsys):
    assert main([]) == 0
    listed = capsys.readouterr().out.split()
    assert "customer_metrics" in listed and "streaming_segment_report" in listed
    assert len(available_jobs()) >= 60


def test_runs_a_job(spark, capsys):
    assert main(["transaction_profile", scale_dir("sf0.001")]) == 0
    assert "transactions" in capsys.readouterr().out


def test_publishes_output(spark, tmp_path, capsys):
    out = str(tmp_path / "profile")
    assert main(["transaction_profile", scale_dir("sf0.001"), "--output", out]) == 0
    from segwise.sources.files import read_current
    rows = read_current(spark, out).collect()
    assert len(rows) == 1 and rows[0]["transactions"] > 0


def test_reports_one_segment_of_a_file(spark, tmp_path, capsys):
    path = tmp_path / "segments.csv"  # made up for the test
    path.write_text("segment,recency,frequency,monetary\nLost,90,1,10\nlost ,30,3,30\nChampions,1,9,500\n")
    assert main(["segment_report_of_files", str(path), "--segment", "LOST",
                 "--actions", scale_dir("sf0.001") + "/segment_actions.parquet"]) == 0
    shown = capsys.readouterr().out
    assert "Lost" in shown and "lost" in shown and "Champions" not in shown
    assert main(["segment_report_of_files", str(path)]) == 0
    assert "Champions" in capsys.readouterr().out


def test_scores_purchase_files(spark, tmp_path):
    lines = ["order_id,customer_id,purchase_date,order_value"]  # made up for the test
    lines += [f"{c * 100 + o},c{c},2024-01-{c + 1:02d},{c}.50" for c in range(1, 21) for o in range(c)]
    (tmp_path / "purchases.csv").write_text("\n".join(lines) + "\n")
    rows = {r["customer_id"]: r for r in scores_of_files(spark, str(tmp_path), "2024-02-01").collect()}
    assert len(rows) == 20 and rows["c20"]["recency"] == 11
    assert [rows["c20"][c] for c in ("r_score", "f_score", "m_score")] == [5, 5, 5]
    today = {r["customer_id"]: r["recency"] for r in scores_of_files(spark, str(tmp_path)).collect()}
    assert today["c20"] > 365
