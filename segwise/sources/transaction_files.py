"""Purchase export files: typed rows and a quarantine of rejects.

Header names are taken exactly and must include ``customer_id``,
``order_id``, ``purchase_date`` and ``order_value`` (any order, extra columns
ignored).  A data record is rejected, first failing reason wins, for:

* ``field count``  its field count differs from the header's (or its quoting
  is malformed, which makes the count unknowable);
* ``bad date``     ``purchase_date`` is not empty, ``YYYY-MM-DD`` or
  ``YYYY-MM-DD HH:MM:SS`` naming a real calendar time;
* ``bad value``    ``order_value`` is not empty or ``-?digits(.d{1,2})?``.

A file whose header lacks a required name is rejected whole, as one
quarantine row for its header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.sources.csv_lines import last_position, split_files

REQUIRED = ["customer_id", "order_id", "purchase_date", "order_value"]
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
VALUE_PATTERN = r"^-?\d+(\.\d{1,2})?\z"


def _checked(lines: DataFrame):
    headers, records = split_files(lines, trim_leading=False)
    positions = [last_position(F.col("header_fields"), name).alias(f"_p_{name}") for name in REQUIRED]
    headers = headers.select("*", F.size("header_fields").alias("_width"), *positions)
    complete = F.lit(True)
    for name in REQUIRED:
        complete = complete & (F.col(f"_p_{name}") > 0)
    headers = headers.withColumn("_complete", complete & F.col("header_ok"))
    joined = records.join(headers.select("file_id", "_width", "_complete",
                                         *[f"_p_{n}" for n in REQUIRED]), "file_id")

    def field(name):
        return F.try_element_at(F.col("fields"), F.col(f"_p_{name}"))

    date_text = field("purchase_date")
    value_text = field("order_value")
    date_ok = (date_text == "") | (date_text.rlike(DATE_PATTERN)
                                   & F.try_to_timestamp(date_text, _date_format(date_text)).isNotNull())
    value_ok = (value_text == "") | (value_text.rlike(VALUE_PATTERN)
                                     & value_text.try_cast("decimal(12,2)").isNotNull())
    count_ok = F.col("ok") & (F.size("fields") == F.col("_width"))
    reason = (F.when(~count_ok, F.lit("field count"))
              .when(~date_ok, F.lit("bad date"))
              .when(~value_ok, F.lit("bad value")))
    checked = joined.where(F.col("_complete")).select(
        "file_id", "line_no", "raw", "fields", *[f"_p_{n}" for n in REQUIRED],
        reason.alias("reason"))
    return headers, checked


def _date_format(text):
    return F.when(F.length(text) == 10, F.lit("yyyy-MM-dd")).otherwise(F.lit("yyyy-MM-dd HH:mm:ss"))


def _blank_to_null(col):
    trimmed = F.trim(col)
    return F.when(trimmed != "", trimmed)


def parse_transaction_files(lines: DataFrame) -> DataFrame:
    """Typed purchase rows of the accepted records of complete files."""
    _, checked = _checked(lines)
    return _typed(checked)


def _typed(checked: DataFrame) -> DataFrame:
    """Typed rows of the records that passed every check."""

    def field(name):
        return F.try_element_at(F.col("fields"), F.col(f"_p_{name}"))

    date_text = field("purchase_date")
    # Only accepted records reach here, so every non-empty date parses.
    ts = F.when(date_text != "", F.to_timestamp_ntz(date_text, _date_format(date_text)))
    value_text = field("order_value")
    return checked.where(F.col("reason").isNull()).select(
        F.col("file_id").cast("bigint"), F.col("line_no").cast("int"),
        _blank_to_null(field("customer_id")).alias("customer_id"),
        _blank_to_null(field("order_id")).alias("order_id"),
        ts.alias("purchase_date"),
        F.when(value_text != "", value_text.try_cast("decimal(12,2)")).alias("order_value"),
    )


def transaction_file_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: one row per rejected record, plus one per incomplete header."""
    headers, checked = _checked(lines)
    return _rejects(headers, checked)


def parse_with_quarantine(lines: DataFrame, materialize=None):
    """``(typed rows, quarantine)`` from one parse of the lines.

    ``materialize`` (for example a reliable checkpoint) is applied to the
    checked records so both outputs reuse one pass over the lines.
    """
    headers, checked = _checked(lines)
    if materialize is not None:
        checked = materialize(checked)
    return _typed(checked), _rejects(headers, checked)


def _rejects(headers: DataFrame, checked: DataFrame) -> DataFrame:
    """Rejected records with their first failing reason, plus incomplete headers."""
    bad_records = checked.where(F.col("reason").isNotNull()).select(
        F.col("file_id").cast("bigint"), F.col("line_no").cast("int"), "reason",
        F.col("raw").alias("line"))
    bad_headers = headers.where(~F.col("_complete")).select(
        F.col("file_id").cast("bigint"), F.col("header_no").cast("int").alias("line_no"),
        F.lit("missing column").alias("reason"), F.col("header_raw").alias("line"))
    return bad_records.unionByName(bad_headers)


def as_purchases(typed: DataFrame) -> DataFrame:
    """Typed export rows in canonical purchase form (order ids compared as text)."""
    return typed.select("customer_id", "order_id",
                        F.col("purchase_date").alias("purchase_ts"),
                        F.col("order_value").alias("value"))
