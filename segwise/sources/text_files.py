"""CSV files on disk, read as (file_id, line_no, line) rows, one per record.

A record with line breaks in its quoted fields is one row.  The line-based
readers then apply the same header and record rules as for stored line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segwise.operators.scoring import materialize
from segwise.sources import segment_files as SF
from segwise.sources import transaction_files as TF
from segwise.sources.csv_lines import last_position, split_fields, well_formed
from segwise.sources.csv_records import read_records


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Records of every file under ``path``: ``file_id`` (a 64-bit hash of the file's path), ``file_name``, ``line_no``, ``line``."""
    return read_records(spark, path).select(F.xxhash64("file_name").alias("file_id"), "file_name", F.col("line_no").cast("int").alias("line_no"), "line")


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of headed CSV files with the columns of ``schema``, found by their names in each file's header.

    Texts are kept exactly, line breaks and outer spaces included; empty fields are
    null.  A missing column, a record with another number of fields than its header,
    or a value of the wrong type fails the read.
    """
    lines = read_records(spark, path).withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    fields = split_fields(F.col("line"), trim_leading=False)
    heads = lines.where("line_no = 1").select("file_name", fields.alias("names"))
    places = heads.select("file_name", F.size("names").alias("width"), F.array(*[last_position(F.col("names"), name) for name in schema.names]).alias("places"))
    places = F.broadcast(materialize(places))  # one small row per file; the records stay where they are read
    rows = lines.where("line_no > 1 and line <> ''").select("file_name", "line_no", "line", fields.alias("fields")).join(places, "file_name")
    wrong = (F.when(F.array_contains("places", 0), "missing column").when(~well_formed(F.col("line"), False) | (F.size("fields") != F.col("width")), "field count"))
    where = F.concat_ws(" ", "file_name", F.lit("line"), "line_no", wrong)
    fields = F.when(wrong.isNotNull(), F.raise_error(where).cast("array<string>")).otherwise(F.col("fields"))
    rows = rows.select("places", fields.alias("fields"))
    value = lambda i: F.element_at("fields", F.element_at("places", i + 1))
    return rows.select(*[F.when(value(i) != "", value(i)).cast(field.dataType).alias(field.name) for i, field in enumerate(schema)])


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed purchase rows of headed purchase CSV files (rejected records left out)."""
    return TF.parse_transaction_files(read_lines(spark, path).drop("file_name"))


def read_segments_csv(spark: SparkSession, path: str, require_valid: bool = True) -> DataFrame:
    """Records of segment CSV files, validated as the segment report requires.

    Raises ``ValueError`` naming the first invalid file unless ``require_valid`` is false,
    in which case invalid files are skipped.
    """
    lines = read_lines(spark, path)
    names = lines.select("file_id", "file_name").distinct()
    if require_valid:
        bad = (SF.validate_segment_files(lines.drop("file_name")).where(~F.col("valid"))
               .join(names, "file_id").select("file_name", "reason").limit(1).collect())
        if bad:
            raise ValueError(f"{bad[0]['file_name']}: {bad[0]['reason']}")
    return SF.read_segment_files(lines.drop("file_name"))
