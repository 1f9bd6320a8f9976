"""Shared steps of the jobs: intermediate tables and joins with small sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwise.session import new_output_dir

# Most rows of a few numbers that are sent to every executor; larger sides are
# joined by a shuffle, whose hot keys adaptive execution splits.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared working directory and read it back.

    Later steps start from these files, so a lost executor costs only its own
    tasks and nothing before this point is computed again.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast if its counted rows allow it; otherwise leave it as it is."""
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows <= limit else df
