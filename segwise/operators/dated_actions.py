"""Recommended actions from a catalogue whose entries are valid for a time.

A catalogue has ``segment``, ``action_en``, ``action_es``, ``valid_from`` and ``valid_to``; the
last day is not included, and a null one means that the entry has no end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwise.operators.ranking import broadcast_bounded


def with_dated_actions(segments: DataFrame, catalog: DataFrame) -> DataFrame:
    """``segments`` (as_of, segment, ...) with the action valid on each date: of several the one that started last.

    Actions are looked up once per date and segment, so the catalogue may be of any
    size and no customer's row is repeated.  Without a valid entry they are null.
    """
    asked = segments.select("as_of", "segment").distinct()
    entries = catalog.select(F.col("segment").alias("label"), "action_en", "action_es", "valid_from", "valid_to")
    valid = (F.col("label") == F.col("segment")) & (F.col("valid_from") <= F.col("as_of")) & (F.col("valid_to").isNull() | (F.col("as_of") < F.col("valid_to")))
    found = asked.join(entries, valid).groupBy("as_of", "segment").agg(F.max(F.struct("valid_from", "action_en", "action_es")).alias("action"))
    joined = segments.join(broadcast_bounded(found, found.count()), ["as_of", "segment"], "left")
    return joined.select(*segments.columns, "action.action_en", "action.action_es", "action.valid_from")


def overlapping_periods(catalog: DataFrame) -> DataFrame:
    """Times at which two entries of a segment are valid: ``segment``, ``from``, ``to`` (null: no end) and the later entry's ``action_en``."""
    earlier = Window.partitionBy("segment").orderBy("valid_from", F.asc_nulls_last("valid_to"), "action_en").rowsBetween(Window.unboundedPreceding, -1)
    never = F.lit("9999-12-31").cast("date")
    end = F.coalesce("valid_to", never)
    before = F.max(end).over(earlier)  # null for a segment's first entry
    rows = catalog.withColumn("until", F.when(before < end, before).when(before.isNotNull(), end)).where(F.col("until") > F.col("valid_from"))
    return rows.select("segment", F.col("valid_from").alias("from"), F.when(F.col("until") < never, F.col("until")).alias("to"), "action_en")
