"""Jobs over CSV export files stored as line tables, and the quality report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from segwise.operators import reports as R
from segwise.operators.quality import quality_report
from segwise.operators.scoring import materialize
from segwise.operators.segments import ActionCatalog
from segwise.plans.outputs import publish_reports
from segwise.sources import segment_files as SF
from segwise.sources import transaction_files as TF
from segwise.sources.tables import read_table

TRANSACTION_LINES = "transaction_csv_lines"
SEGMENT_LINES = "segment_csv_lines"
ACTIONS = "segment_actions"

# Label picked by the filtered report and the record filter.
REPORT_FILTER = "at risk"
RECORD_FILTER = "champions"


def read_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchase rows from the accepted records of purchase exports."""
    return TF.parse_transaction_files(read_table(spark, data_dir, TRANSACTION_LINES))


def transaction_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of rejected purchase export records and files."""
    return TF.transaction_file_rejects(read_table(spark, data_dir, TRANSACTION_LINES))


def segment_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each segment export may be read, and why not."""
    return SF.validate_segment_files(read_table(spark, data_dir, SEGMENT_LINES))


def read_segment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the valid segment exports."""
    return SF.read_segment_files(read_table(spark, data_dir, SEGMENT_LINES))


def segment_file_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bilingual cluster actions for every exported record."""
    catalog = ActionCatalog.load(read_table(spark, data_dir, ACTIONS), "clusters")
    return R.with_file_actions(read_segment_files(spark, data_dir), catalog)


def segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of one segment, label matched ignoring case."""
    return R.filter_segment(read_segment_files(spark, data_dir), RECORD_FILTER)


def segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the five cluster segments for the 3-D chart."""
    return R.segment_points(read_segment_files(spark, data_dir))


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct labels and revenue of each valid export."""
    return R.report_totals(read_segment_files(spark, data_dir))


@dataclass
class SegmentReport:
    """Everything the report job produces."""

    validation: DataFrame
    report: DataFrame
    totals: DataFrame


def run_segment_report(lines: DataFrame, actions: DataFrame, segment_filter: str = "",
                       by_file: bool = True, materialize=None) -> SegmentReport:
    """Validate every export, then report per file (or pooled) and total.

    With ``materialize`` (a reliable checkpoint) the lines are parsed once for the
    validation, the report and the totals.
    """
    catalog = ActionCatalog.load(actions, "report")
    if materialize is None:
        validation, records = SF.validate_segment_files(lines), SF.read_segment_files(lines)
    else:
        validation, records = SF.validated_records(lines, materialize)
        records = materialize(records)
    kept = R.filter_segment(records, segment_filter)
    return SegmentReport(
        validation=validation,
        report=R.segment_report(records, catalog, by_file=by_file, segment_filter=segment_filter),
        totals=R.report_totals(kept),
    )


def segment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file segment report of every valid export.

    The validation list (with the reason each rejected file was refused) and
    the per-file totals are published next to the report.
    """
    run = run_segment_report(read_table(spark, data_dir, SEGMENT_LINES), read_table(spark, data_dir, ACTIONS),
                             materialize=materialize)
    publish_reports(spark, "segment_report", {"validation": run.validation, "totals": run.totals}, data_dir)
    return run.report


def segment_report_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-file report restricted to one label, ignoring case."""
    return run_segment_report(read_table(spark, data_dir, SEGMENT_LINES),
                              read_table(spark, data_dir, ACTIONS), REPORT_FILTER).report


def combined_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report over the pooled records of all valid exports."""
    return run_segment_report(read_table(spark, data_dir, SEGMENT_LINES),
                              read_table(spark, data_dir, ACTIONS), by_file=False).report


def transaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each basic data-quality check of the purchase table."""
    raw = read_table(spark, data_dir, "customer_transactions").select(
        "line_id", "customer_id", "order_id", "purchase_date", "order_value", "ingested_at")
    return quality_report(raw)
