"""File-writing jobs: typed round trips, valid exports, strict edge checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from segwise.operators.scoring import DuplicateEdgesError
from segwise.plans import jobs, jobs_sql
from segwise.sources import segment_files as SF
from segwise.sources.files import current_run, publish, read_current
from tests.conftest import assert_same_rows, duck_for, scale_dir, spark_rows


def test_scoring_job_matches_reference_sql(spark):
    data_dir = scale_dir("sf0.001")
    expected = duck_for(data_dir).execute(jobs_sql.QUANTILE_SCORING_JOB_SQL).fetchall()
    got = jobs.quantile_scoring_job(spark, data_dir)
    assert_same_rows(spark_rows(got), expected)
    assert_same_rows(spark_rows(jobs.scores_csv_roundtrip(spark, data_dir)), expected)
    assert_same_rows(spark_rows(jobs.restartable_scoring_run(spark, data_dir)), expected)


def test_scoring_job_fails_on_repeated_edges(spark):
    # The test-scale exports give repeated frequency edges (1, 1, 2, 4).
    with pytest.raises(DuplicateEdgesError):
        jobs.quantile_scoring_job(spark, scale_dir("sf0.01"))


def test_segments_file_round_trip_and_validation(spark):
    data_dir = scale_dir("sf0.001")
    back = jobs.segments_csv_roundtrip(spark, data_dir)
    rows = back.collect()
    assert rows and all(r["cluster"] is None for r in rows)
    assert any("," in (r["action_en"] or "") or "é" in (r["action_es"] or "") for r in rows)
    import glob
    from segwise.session import local_path
    base = jobs.output_base(spark, "segments_roundtrip", data_dir)
    parts = sorted(glob.glob(local_path(current_run(spark, base)) + "/part-*.csv"))
    assert parts
    frames = []
    for file_id, part in enumerate(parts):
        # One part file read in order; its lines are numbered from 1.
        text = spark.read.text(part).coalesce(1)
        frames.append(text.select(F.lit(file_id).cast("bigint").alias("file_id"),
                                  (F.monotonically_increasing_id() + 1).cast("int").alias("line_no"),
                                  F.col("value").alias("line")))
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    validation = SF.validate_segment_files(lines).collect()
    assert {r["reason"] for r in validation} == {"ok"}
    assert sum(r["records"] for r in validation) == len(rows)


def test_kmeans_segmentation_job(spark):
    rows = jobs.kmeans_segmentation_job(spark, scale_dir("sf0.001")).collect()
    assert {r["segment"] for r in rows} == {"Champions", "Loyal", "At Risk", "Potential", "Lost"}
    assert all(r["action_en"] and r["action_es"] for r in rows)
    assert len({r["cluster"] for r in rows}) == 5


def test_publish_keeps_previous_until_commit(spark, tmp_path):
    base = str(tmp_path / "table")
    first = spark.range(3).toDF("x")
    publish(first, base)
    assert sorted(r.x for r in read_current(spark, base).collect()) == [0, 1, 2]
    # A run that stops before its commit leaves only an uncommitted folder behind.
    spark.range(5).toDF("x").write.parquet(base + "/run-stopped")
    assert sorted(r.x for r in read_current(spark, base).collect()) == [0, 1, 2]
    publish(spark.range(10, 12).toDF("x"), base)
    assert sorted(r.x for r in read_current(spark, base).collect()) == [10, 11]
