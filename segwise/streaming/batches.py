"""Tables that grow batch by batch, each batch in a partition of its own.

Spark replaces exactly the partitions that a write holds rows for.  So a batch that is
replayed after a failure replaces what its first attempt left behind, and nothing
is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Make ``df`` the rows of one batch of the table at ``path``."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of all batches with their ``batch_id``; none before the first batch."""
    whole = StructType([*schema.fields, StructField(BATCH, LongType())])
    # An empty append makes the folder, if there is none yet.
    spark.createDataFrame([], whole).write.mode("append").partitionBy(BATCH).parquet(path)
    return spark.read.schema(whole).parquet(path)


def last_batch(rows: DataFrame, of: str = "true") -> int | None:
    """The highest batch id for which the condition ``of`` holds."""
    return rows.where(of).agg(F.max(BATCH)).first()[0]
