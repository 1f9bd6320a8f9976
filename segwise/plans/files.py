"""Jobs over CSV files on disk or in an object store, named by their path."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segwise.operators.metrics import customer_metrics
from segwise.operators.reports import printed_reports, segment_report
from segwise.operators.scoring import materialize, quantile_scores, with_composite
from segwise.operators.segments import ActionCatalog
from segwise.plans.jobs import score_exports
from segwise.plans.outputs import output_base, publish_reports
from segwise.sources.score_files import read_csv, write_csv
from segwise.sources.segment_files import validated_records
from segwise.sources.text_files import read_lines, read_segments_csv, read_typed_csv
from segwise.sources.transaction_files import as_purchases, parse_with_quarantine


def _schema(**columns: str) -> StructType:
    schema = StructType()
    for name, kind in columns.items():
        schema.add(name, kind)
    return schema


# Columns of an export of the purchase table, and of the saved scores.
PURCHASES = _schema(line_id="long", customer_id="string", order_id="long", purchase_date="timestamp_ntz", order_value="decimal(12,2)", note="string")
ALL_SOURCES_SCORES = _schema(
    customer_id="string", last_purchase="date", as_of="date", recency_days="long", frequency="long", monetary="double",
    r_score="integer", f_score="integer", m_score="integer", rfm_score="integer")


def _catalog(spark: SparkSession, actions: str | None) -> ActionCatalog:
    return ActionCatalog.load(spark.read.parquet(actions), "report") if actions else ActionCatalog("report", {})


def segment_report_of_files(spark: SparkSession, path: str, segment: str = "",
                            actions: str | None = None) -> DataFrame:
    """Segment report over the pooled records of the segment files under ``path``.

    ``segment`` restricts it to one label, ignoring case.  ``actions`` is the path
    of a table of recommended actions; without it no actions are shown.  An
    invalid file raises ``ValueError`` with its name and what is wrong.
    """
    records = read_segments_csv(spark, path)
    return segment_report(records, _catalog(spark, actions), by_file=False, segment_filter=segment.strip()).orderBy("position")


def scores_of_files(spark: SparkSession, path: str, as_of: str | None = None) -> DataFrame:
    """Quantile scores of the customers in the purchase files under ``path``.

    Recency counts up to ``as_of``, or to today if it is not given.
    """
    return score_exports(read_lines(spark, path).drop("file_name"), as_of).scores


@dataclass
class PrintedReports:
    report: DataFrame      # rounded rows per requested label, file and segment, with the file's totals
    validation: DataFrame  # whether each file could be read, and why not


def printed_reports_of_files(spark: SparkSession, path: str, requested: list[str], actions: str | None = None) -> PrintedReports:
    """Rounded reports of each segment file under ``path``, one for each ``requested`` label ('' for all).

    Invalid files are listed in ``validation`` and left out.  Both tables name the
    files in ``file_name``.
    """
    lines = materialize(read_lines(spark, path))
    names = lines.select("file_id", "file_name").distinct()
    validation, records = validated_records(lines.drop("file_name"), materialize)
    report = printed_reports(records, _catalog(spark, actions), requested)
    return PrintedReports(report.join(names, "file_id").drop("file_id"), validation.join(names, "file_id").drop("file_id"))


def import_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of purchase table exports under ``path``, whose notes may run over several lines."""
    return read_typed_csv(spark, path, PURCHASES)


def score_all_sources(spark: SparkSession, path: str, purchases: DataFrame | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Quantile scores of all customers in the partner files under ``path`` and in ``purchases``.

    ``purchases`` has the canonical purchase columns; without it only the files are
    scored.  An order number stands for different orders in the two sources.
    Recency counts up to ``as_of``, or to today.  The scores are saved as a headed CSV
    that replaces the one of the last run, next to the rejected records.
    """
    as_of = as_of or dt.date.today()
    typed, rejects = parse_with_quarantine(materialize(read_lines(spark, path)).drop("file_name"), materialize)
    sources = {"partner": as_purchases(typed)} | ({} if purchases is None else {"own": purchases})
    tagged = [rows.withColumn("order_id", F.when(F.col("order_id").isNotNull(), F.concat(F.lit(f"{name}:"), F.col("order_id").cast("string"))))
              for name, rows in sources.items()]
    everything = tagged[0] if purchases is None else tagged[0].unionByName(tagged[1])
    scores = with_composite(quantile_scores(customer_metrics(everything, as_of, drop_undated=True)))
    scores = scores.withColumns({"as_of": F.lit(as_of), "last_purchase": F.date_sub(F.lit(as_of), F.col("recency_days").cast("int")), "rfm_score": F.col("rfm_total")})
    saved = write_csv(scores, output_base(spark, "all_sources_scores", path), ALL_SOURCES_SCORES)
    publish_reports(spark, "all_sources_report", {"quarantine": rejects}, path)
    return read_csv(spark, saved, ALL_SOURCES_SCORES)
