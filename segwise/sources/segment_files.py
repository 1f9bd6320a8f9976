"""Exported customer segment files, read as the segment report reads them.

Header names are trimmed and lower-cased; a repeated name means its last
column.  Leading spaces and tabs of every field are dropped.  A file may be
read only if every record has the header's field count and closed quotes
('parse error'), at least one record follows the header ('no data'), and
``segment, recency, frequency, monetary`` are all named ('missing column').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segwise.sources.csv_lines import last_position, split_files

REQUIRED = ["segment", "recency", "frequency", "monetary"]
NUMBER_PATTERN = r"^-?\d+(\.\d+)?\z"


def strip_space(col: Column) -> Column:
    """Trim surrounding white space of any kind (spaces, also no-break ones, tabs, line breaks)."""
    return F.regexp_replace(col, r"(?U)^\s++|\s++\z", "")


def number_or_zero(col: Column) -> Column:
    """The field's number if it is ``-?digits(.digits)?``, else 0."""
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double")).otherwise(F.lit(0.0))


def _split(lines: DataFrame):
    headers, records = split_files(lines, trim_leading=True)
    names = F.transform(F.col("header_fields"), lambda x: F.lower(strip_space(x)))
    headers = headers.select("file_id", "header_ok", F.size("header_fields").alias("_width"),
                             names.alias("names"))
    return headers, records


def validate_segment_files(lines: DataFrame) -> DataFrame:
    """One row per file: ``valid``, ``reason`` and the number of data ``records``."""
    return _validation(lines, *_split(lines))


def validated_records(lines: DataFrame, materialize) -> tuple[DataFrame, DataFrame]:
    """The results of :func:`validate_segment_files` and :func:`read_segment_files` from one parse of the lines.

    ``materialize`` (for example a reliable checkpoint) keeps what both need.
    """
    headers, records = map(materialize, _split(lines))
    validation = materialize(_validation(lines, headers, records))
    return validation, _valid_records(headers, records, validation)


def _validation(lines: DataFrame, headers: DataFrame, records: DataFrame) -> DataFrame:
    per_file = records.join(headers.select("file_id", "_width"), "file_id").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(~F.col("ok") | (F.size("fields") != F.col("_width")), 1).otherwise(0)).alias("_bad"))
    files = lines.select("file_id").distinct()
    missing = F.lit(False)
    for name in REQUIRED:
        missing = missing | ~F.array_contains(F.col("names"), F.lit(name))
    joined = files.join(headers, "file_id", "left").join(per_file, "file_id", "left")
    records_n = F.coalesce(F.col("records"), F.lit(0))
    reason = (F.when(F.col("names").isNotNull() & (~F.col("header_ok") | (F.coalesce(F.col("_bad"), F.lit(0)) > 0)),
                     F.lit("parse error"))
              .when(records_n == 0, F.lit("no data"))
              .when(missing, F.lit("missing column"))
              .otherwise(F.lit("ok")))
    return joined.select(F.col("file_id").cast("bigint"), (reason == "ok").alias("valid"),
                         reason.alias("reason"), records_n.cast("bigint").alias("records"))


def read_segment_files(lines: DataFrame, validation: DataFrame | None = None) -> DataFrame:
    """Records of valid files: id, trimmed label and the three numbers.

    ``validation`` (from :func:`validate_segment_files` on the same lines) may
    be passed in when the caller already has it, so the lines are not
    validated twice.
    """
    headers, records = _split(lines)
    return _valid_records(headers, records, validation if validation is not None else _validation(lines, headers, records))


def _valid_records(headers: DataFrame, records: DataFrame, validation: DataFrame) -> DataFrame:
    valid = validation.where("valid").select("file_id")
    positions = headers.join(valid, "file_id").select(
        "file_id", *[last_position(F.col("names"), n).alias(f"_p_{n}")
                     for n in REQUIRED + ["customer_id"]])
    joined = records.join(positions, "file_id")

    def field(name):
        return F.try_element_at(F.col("fields"), F.col(f"_p_{name}"))

    return joined.select(
        F.col("file_id").cast("bigint"), F.col("line_no").cast("int"),
        F.when(F.col("_p_customer_id") > 0, field("customer_id")).alias("customer_id"),
        strip_space(field("segment")).alias("segment"),
        number_or_zero(field("recency")).alias("recency"),
        number_or_zero(field("frequency")).alias("frequency"),
        number_or_zero(field("monetary")).alias("monetary"),
    )
