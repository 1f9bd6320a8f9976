"""Headed CSV files of customer scores and segments.

Writing goes through :func:`segwise.sources.files.publish`, so a new file set
replaces the previous one as a unit.  Quoting is standard CSV: fields holding
commas or quotes are double-quoted and quotes are doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from segwise.sources.files import publish

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# What the reader puts for a quoted empty field; it would take "" itself for null.
_EMPTY = "\x00empty"

SCORES_SCHEMA = StructType([
    StructField("customer_id", StringType()),
    StructField("recency", LongType()),
    StructField("frequency", LongType()),
    StructField("monetary", DoubleType()),
    StructField("r_score", IntegerType()),
    StructField("f_score", IntegerType()),
    StructField("m_score", IntegerType()),
    StructField("rfm_score", IntegerType()),
    StructField("rf_score", StringType()),
])

SEGMENTS_SCHEMA = StructType(SCORES_SCHEMA.fields + [
    StructField("cluster", IntegerType()),
    StructField("segment", StringType()),
    StructField("action_en", StringType()),
    StructField("action_es", StringType()),
])


def write_csv(df: DataFrame, base: str, schema: StructType) -> str:
    """Publish ``df`` (columns in ``schema`` order) as a headed UTF-8 CSV set."""
    ordered = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return publish(ordered, base, fmt="csv", options=CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV set with declared types; malformed rows fail the read."""
    rows = (spark.read.schema(schema)
            .options(**CSV_OPTIONS | {"emptyValue": _EMPTY})
            .option("multiLine", "true").option("lineSep", "\n")  # ids and texts may hold line breaks
            .option("mode", "FAILFAST")
            .option("enforceSchema", "false")
            .csv(path))
    return rows.select(*[F.when(F.col(f.name) != _EMPTY, F.col(f.name)).when(F.col(f.name) == _EMPTY, "").alias(f.name)
                         if isinstance(f.dataType, StringType) else f.name for f in schema.fields])
