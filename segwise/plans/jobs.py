"""End-to-end jobs: scoring from CSV exports, k-means segmentation, reports.

Each job returns a result object with every output it produces; the
``(spark, data_dir)`` functions return its main table.  Outputs are published
below the shared folder (``spark.checkpoint.dir``) as new versions, never by
overwriting or deleting earlier ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwise.operators import clustering as C
from segwise.operators import metrics as M
from segwise.operators import scoring as S
from segwise.operators import summaries as Y
from segwise.operators.segments import ActionCatalog, with_bilingual_actions, with_rule_segments
from segwise.plans import clusters as CL
from segwise.plans.outputs import output_base, publish_reports
from segwise.plans.rfm import AS_OF, SCRIPT_AS_OF, metrics_table
from segwise.sources import score_files as SFILES
from segwise.sources import transaction_files as TF
from segwise.sources.files import publish
from segwise.sources.tables import read_table


def scores_file_columns(scores: DataFrame) -> DataFrame:
    """The nine columns of the scores file from composite quantile scores."""
    return scores.select(
        "customer_id", F.col("recency_days").cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint"), F.col("monetary").cast("double"),
        F.col("r_score").cast("int"), F.col("f_score").cast("int"), F.col("m_score").cast("int"),
        F.col("rfm_total").cast("int").alias("rfm_score"), F.col("rf_code").alias("rf_score"))


# ---------------------------------------------------------------- scoring job

@dataclass
class ScoringRun:
    scores: DataFrame        # nine-column scores
    rejects: DataFrame       # quarantined export records
    profile: DataFrame       # transaction rows and distinct customers
    statistics: DataFrame    # score distribution summary
    top: DataFrame           # five best totals
    path: str | None = None  # published scores file set


def score_exports(lines: DataFrame, as_of: str | None = SCRIPT_AS_OF) -> ScoringRun:
    """Typed export rows -> metrics (elapsed days) -> quantile scores."""
    typed, rejects = TF.parse_with_quarantine(lines, S.materialize)
    metrics = M.customer_metrics(TF.as_purchases(typed), as_of, day_count="elapsed", drop_undated=True)
    composite = S.materialize(S.with_composite(S.quantile_scores(metrics)))
    return ScoringRun(
        scores=scores_file_columns(composite),
        rejects=rejects,
        profile=M.transaction_profile(typed),
        statistics=Y.score_statistics(composite),
        top=Y.top_customers(composite),
    )


def run_scoring_job(spark: SparkSession, data_dir: str, publish_scores: bool = True) -> ScoringRun:
    """Score the purchase exports; publish the quarantine, the reports and the
    scores file.  Nothing is published if scoring fails."""
    run = score_exports(read_table(spark, data_dir, "transaction_csv_lines"))
    if publish_scores:
        publish_reports(spark, "rfm_scores_report", {
            "quarantine": run.rejects, "profile": run.profile,
            "statistics": run.statistics, "top_customers": run.top}, data_dir)
        run.path = SFILES.write_csv(run.scores, output_base(spark, "rfm_scores", data_dir), SFILES.SCORES_SCHEMA)
    return run


def quantile_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the purchase exports, as saved to the scores file."""
    run = run_scoring_job(spark, data_dir)
    return SFILES.read_csv(spark, run.path, SFILES.SCORES_SCHEMA)


def scores_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scores as CSV and read them back with declared types."""
    run = run_scoring_job(spark, data_dir, publish_scores=False)
    path = SFILES.write_csv(run.scores, output_base(spark, "scores_roundtrip", data_dir), SFILES.SCORES_SCHEMA)
    return SFILES.read_csv(spark, path, SFILES.SCORES_SCHEMA)


def restartable_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring job whose saved output changes only by an atomic commit.

    The scores are written to a fresh folder and a commit file then names
    it; a stop before the commit leaves the previous result current, and a
    rerun simply writes another fresh folder.  Readers resolve the newest
    commit, so they never see a partial file set.
    """
    from segwise.sources.files import current_run
    base = output_base(spark, "rfm_scores_restartable", data_dir)
    run = score_exports(read_table(spark, data_dir, "transaction_csv_lines"))
    SFILES.write_csv(run.scores, base, SFILES.SCORES_SCHEMA)
    return SFILES.read_csv(spark, current_run(spark, base), SFILES.SCORES_SCHEMA)


# ---------------------------------------------------------------- k-means job

@dataclass
class SegmentationRun:
    segments: DataFrame      # 13-column customer segments
    summary: DataFrame       # per segment, rounded as the clustering report
    silhouette: DataFrame
    fit: C.Fit
    path: str | None = None


def segment_scores(scores: DataFrame, actions: DataFrame, k: int = CL.K, restarts: int = CL.RESTARTS,
                   seed: int = CL.SEED) -> SegmentationRun:
    """Nine-column scores -> k-means clusters named by rank -> bilingual actions."""
    catalog = ActionCatalog.load(actions, "clusters")
    ks = CL.kmeans_segments(scores, k, restarts, seed)
    assigned = CL.assign_segments(ks)
    segments = with_bilingual_actions(assigned, catalog).select(
        *[f.name for f in SFILES.SCORES_SCHEMA.fields], "cluster", "segment", "action_en", "action_es")
    summary_input = assigned.select(F.col("recency").alias("recency_days"), "frequency",
                                    F.col("monetary").cast("decimal(38,2)").alias("monetary"), "segment")
    sil = C.silhouette(ks.fit.points, ks.fit.centroids, k)
    return SegmentationRun(segments, CL.summarize_clusters(summary_input), sil, ks.fit)


def kmeans_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the scored exports and save the 13-column segments file."""
    scoring = run_scoring_job(spark, data_dir)
    scores = SFILES.read_csv(spark, scoring.path, SFILES.SCORES_SCHEMA)
    run = segment_scores(scores, read_table(spark, data_dir, "segment_actions"))
    publish_reports(spark, "customer_segments_report", {"silhouette": run.silhouette, "summary": run.summary},
                    data_dir)
    run.path = SFILES.write_csv(run.segments, output_base(spark, "customer_segments", data_dir),
                                SFILES.SEGMENTS_SCHEMA)
    return SFILES.read_csv(spark, run.path, SFILES.SEGMENTS_SCHEMA)


def segments_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule segments with bilingual actions through a 13-column CSV and back."""
    catalog = ActionCatalog.load(read_table(spark, data_dir, "segment_actions"), "rules")
    segs = with_rule_segments(S.ntile_scores(metrics_table(spark, data_dir)))
    segs = with_bilingual_actions(S.with_composite(segs), catalog)
    table = segs.select(
        "customer_id", F.col("recency_days").alias("recency"), "frequency", "monetary",
        "r_score", "f_score", "m_score", F.col("rfm_total").alias("rfm_score"),
        F.col("rf_code").alias("rf_score"), F.lit(None).cast("int").alias("cluster"),
        "segment", "action_en", "action_es")
    path = SFILES.write_csv(table, output_base(spark, "segments_roundtrip", data_dir), SFILES.SEGMENTS_SCHEMA)
    return SFILES.read_csv(spark, path, SFILES.SEGMENTS_SCHEMA)


# ---------------------------------------------------------------- end to end

def end_to_end(spark: SparkSession, data_dir: str) -> SegmentationRun:
    """Purchase table -> metrics -> quantile scores -> k-means -> named segments."""
    metrics = metrics_table(spark, data_dir, AS_OF)
    composite = S.with_composite(S.quantile_scores(metrics))
    run = segment_scores(scores_file_columns(composite), read_table(spark, data_dir, "segment_actions"))
    run.path = publish(run.segments, output_base(spark, "end_to_end_segments", data_dir))
    publish_reports(spark, "end_to_end_report", {"silhouette": run.silhouette, "summary": run.summary}, data_dir)
    return run


def segment_shares(segments: DataFrame) -> DataFrame:
    """Unrounded size, revenue and shares of each segment."""
    from pyspark.sql import Window
    money = F.col("monetary").cast("decimal(38,2)")
    grouped = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(money).alias("_rev"),
        F.sum("recency").alias("_rec"), F.sum("frequency").alias("_freq"))
    whole = Window.partitionBy()  # over the five aggregated rows
    n = F.col("customers").cast("double")
    total = F.sum("_rev").over(whole)
    return grouped.select(
        "segment", F.col("customers").cast("bigint"),
        (F.lit(100.0) * n / F.sum("customers").over(whole).cast("double")).alias("pct_customers"),
        F.col("_rev").cast("double").alias("revenue"),
        F.when(total != 0, F.lit(100.0) * F.col("_rev").cast("double") / total.cast("double")).alias("pct_revenue"),
        (F.col("_rec").cast("double") / n).alias("avg_recency_days"),
        (F.col("_freq").cast("double") / n).alias("avg_frequency"),
        (F.col("_rev").cast("double") / n).alias("avg_monetary"))


def end_to_end_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means segments of the purchase table with their shares."""
    run = end_to_end(spark, data_dir)
    return segment_shares(spark.read.parquet(run.path))
